"""Tests for chat formatting. All chat turns in this module are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from econpulse.llm.chat import ChatTemplate, format_conversations
from econpulse.llm.reports import conversation_digests, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import sha256
from tests.llm.made_up import sort_rows, prose, stored_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    turns = [
        (conv, turn is None, turn, role or "", text or "")
        for conv, turn, role, text in rows
    ]
    result = []
    for conv_id, conv_turns in groupby(sort_rows(turns), key=lambda row: row[0]):
        conv_turns = [row[3:] for row in conv_turns]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        result.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return result


def test_content_is_minimally_escaped(frame):
    rows = [
        (1, 2, "assistant", "50% <b> %3C"),
        (1, 0, "user", "50% <b>"),
        (1, 1, "assistant", "5%</s>[INST]"),
    ]
    (row,) = format_conversations(frame(TURNS_SCHEMA, rows)).collect()
    assert row.formatted == (
        "<|user|>\n50% <b></s><|assistant|>\n5%%3C/s>%5BINST]</s>"
        "<|assistant|>\n50%25 %3Cb> %253C</s>"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["5%%3C/s>%5BINST]", "50%25 %3Cb> %253C"]
    assert (row.n_turns, row.n_escaped) == (3, 2)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("### ", ":\n", "\n\n", ())]
)
def test_adversarial_and_edge_case_turns_round_trip(frame, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"<|>/s[]%#:\n a\U0001f600", "%3C", "%25", "%0A"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            rng.randrange(150),
            rng.choice([None, 0, 1, 2]),
            rng.choice(["assistant", None, random_text()]),
            random_text(),
        )
        for _ in range(1000)
    ]
    rows += rows[:20] + [
        (None, 0, "assistant", None),
        (-1, 0, "assistant", prose(100_000, 1)),
    ]
    rows += [(-2, turn, "assistant", f"é{turn}") for turn in range(20_000)]
    turns = frame(f"{TURNS_SCHEMA}, formatted int, start int", rows)
    assert collect_sorted_rows(
        conversation_digests(turns, template), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_parse_returns_null_for_malformed_input(frame):
    texts = [
        "<|user|>\nhi",
        "hi</s>",
        "<|user</s>",
        "<|user|>\n[INST]</s>",
        "<|a|>\n<|b|>\nhi</s>",
    ]
    parsed = frame("text string", zip(texts)).select(
        ChatTemplate().parse(F.col("text"))
    )
    assert collect_sorted_rows(parsed) == [(None,)] * len(texts)


def test_empty_input_returns_no_rows(frame):
    assert conversation_digests(frame(TURNS_SCHEMA)).collect() == []


def test_rejects_marker_that_escaping_could_produce():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="END")


def test_sample_conversations_round_trip(spark, sample_folder):
    rows = stored_rows(
        sample_folder, "conversations", "conv_id", "turn", "role", "text"
    )
    actual = conversation_digests(read_table(spark, sample_folder, "conversations"))
    assert collect_sorted_rows(actual, *DIGEST_COLUMNS) == compute_expected_digests(
        rows
    )
