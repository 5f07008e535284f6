"""Format conversations as round-trip validated training text with a loss mask, in pure Spark SQL.

Each turn is first rendered unescaped and parsed back. If the result differs from the input, the
content conflicts with the template and is re-rendered with stronger escaping: first of the
control strings it contains, then of every character that could start one.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpulse.llm.columns import let

ESCAPE_CHAR = "%"
ESCAPE_LEVELS = (0, 1, 2)

# Spans are extracted from pages of this many characters, as seeking to an offset is a linear scan.
_PAGE_CHARS = 512


def _percent_encode(character: str) -> str:
    return "".join(f"{ESCAPE_CHAR}{byte:02X}" for byte in character.encode())


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar `(turn_start role text_start text turn_end)*`.

    No role or text may contain one of these three markers or a `reserved` string. Content is
    escaped by percent-encoding such a string's first character.
    """

    turn_start: str = "<|"
    text_start: str = "|>\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.match(f"[^{ESCAPE_CHAR}0-9A-F]", control) for control in self.controls
        ):
            raise ValueError(
                "a control string cannot be empty or begin like part of an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def _escapable(self) -> list[str]:
        return [ESCAPE_CHAR, *sorted({control[0] for control in self.controls})]

    def escape(self, content: Column, level: int) -> Column:
        targets = ((), self.controls, self._escapable)[level]
        return _replace_all(
            content,
            [(target, _percent_encode(target[0]) + target[1:]) for target in targets],
        )

    def unescape(self, content: Column) -> Column:
        return _replace_all(
            content,
            [(_percent_encode(char), char) for char in reversed(self._escapable)],
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of `role` and `text` structs; null if it is malformed.

        Parsing runs left to right, and each field ends at the first marker that can terminate it.
        """
        start, separator, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )

        def parse_turn(fields: Column) -> Column:
            role, text = fields[0], fields[1]
            has_control = [
                field.contains(control)
                for field in (role, text)
                for control in self.controls
            ]
            unescaped = F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )
            return F.when(~reduce(or_, has_control), unescaped)

        def parse_turns(matches: Column) -> Column:
            marker_chars = F.size(matches) * len(self.turn_start + self.turn_end)
            fully_consumed = F.length(
                F.array_join(matches, "")
            ) + marker_chars == F.length(rendered)
            parsed = F.transform(
                matches,
                lambda raw_turn: let(F.split(raw_turn, separator, 2), parse_turn),
            )
            return let(
                parsed,
                lambda turns: F.when(
                    fully_consumed & F.forall(turns, F.isnotnull), turns
                ),
            )

        turn_pattern = rf"(?s)\G{start}((?>.*?{separator}).*?){end}"
        return let(F.regexp_extract_all(rendered, F.lit(turn_pattern)), parse_turns)


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Render a turn's `head` and `body` at the lowest escape level that round-trips."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))
    candidates = []
    for level in ESCAPE_LEVELS:
        markers = F.lit(template.turn_start), F.lit(template.text_start)
        head = F.concat(markers[0], template.escape(role, level), markers[1])
        body = template.escape(text, level)
        parsed = template.parse(F.concat(head, body, F.lit(template.turn_end)))
        candidate = F.struct(
            head.alias("head"), body.alias("body"), F.lit(level).alias("level")
        )
        candidates.append(F.when(parsed == expected, candidate))
    return F.coalesce(
        *candidates, F.raise_error(f"the markers of {template} are ambiguous")
    )


def render_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn, returning `conv_id`, `turn`, `role`, `head`, `body` and the escape `level`.

    Concatenating head, body and the template's `turn_end` for each turn gives the conversation
    text. There is no shuffle, so this also works for conversations too long to fit in one row.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rendered_df = turns_df.select("conv_id", "turn", role, text)
    rendered_df = rendered_df.withColumn(
        "part", _render_turn(F.col("role"), F.col("text"), template)
    )
    return rendered_df.select("conv_id", "turn", "role", "part.*")


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per `conv_id`.

    - `formatted`: the rendered turns in order, which `template.parse` recovers exactly.
    - `loss_spans`: zero-based `start` and `length`, in code points, of each loss role's text.
    - `n_turns` and `n_escaped`: the number of turns, and how many of them needed escaping.

    Turns are rendered and validated before the shuffle; only concatenation needs a whole
    conversation in one task, as the single output row does anyway. A null role or text is treated
    as empty. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    count as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    sort_keys = F.col("turn").asc_nulls_last(), "role", template.unescape(F.col("body"))
    running_window = Window.partitionBy("conv_id").orderBy(*sort_keys)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_text = F.concat("head", "body", F.lit(template.turn_end))
    body_start = (
        F.sum(F.length(turn_text)).over(running_window)
        - len(template.turn_end)
        - F.length("body")
    )
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("start", turn_text.alias("whole")))
    )
    return (
        render_turns(turns_df, template)
        .withColumn("start", body_start)
        .groupBy("conv_id")
        .agg(
            F.array_join(sorted_turns.whole, "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*template.loss_roles), span))
            ).alias("loss_spans"),
            F.count("*").alias("n_turns"),
            F.count_if(F.col("level") > 0).alias("n_escaped"),
        )
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the unescaped texts covered by a conversation's loss mask."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span.start / _PAGE_CHARS) + 1
        n_pages = F.floor(span.length / _PAGE_CHARS) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int"), n_pages.cast("int")), ""
        )
        return template.unescape(
            F.substr(page_text, span.start % _PAGE_CHARS + 1, span.length)
        )

    page_array = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return let(
        page_array,
        lambda pages: F.transform(spans, lambda span: extract_span(pages, span)),
    )
