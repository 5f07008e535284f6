"""Tests shared by all document operators: empty input, column passthrough and query plans."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from econpulse.llm.chat import format_conversations
from econpulse.llm.decontamination import drop_contaminated, find_contamination
from econpulse.llm.licenses import scan_licenses
from econpulse.llm.line_dedup import remove_common_lines
from econpulse.llm.mixing import MixtureConfig, allocate_documents, mix_sources
from econpulse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from econpulse.llm.quality_classifier import (
    fit_quality_model,
    build_quality_examples,
    score_quality,
)
from econpulse.llm.repetition import apply_quality_rules, drop_low_quality
from econpulse.llm.reports import read_table
from econpulse.operators.joins import broadcast_if_small
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, prose

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
CONFLICTING_COLUMNS = (
    "key row node size hash position batch count group draw weight features trusted kept copies "
    "n_words n_lines licenses score contaminated _key _fact _fields _quality _hits _draw _DRAW_"
).split()


def make_benchmark(docs):
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'a question' AS text")


FILTERS = {
    "quality": drop_low_quality,
    "duplicates": drop_near_duplicates,
    "contamination": lambda docs: drop_contaminated(docs, make_benchmark(docs)),
    "mix": lambda docs: mix_sources(docs, MixtureConfig()),
}
ANNOTATORS = {
    "licenses": scan_licenses,
    "rules": apply_quality_rules,
    "lines": lambda docs: remove_common_lines(docs, batches=1),
    "allotment": lambda docs: allocate_documents(docs, MixtureConfig()),
    "hits": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "score": lambda docs: score_quality(
        docs, fit_quality_model(build_quality_examples(docs, docs.limit(0)))
    ),
}
OPERATORS = FILTERS | ANNOTATORS | {"groups": find_near_duplicates}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(frame, name):
    assert OPERATORS[name](frame(SOURCE_DOCS_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", FILTERS | ANNOTATORS)
def test_extra_columns_pass_through_unless_overwritten(frame, name):
    docs = frame(
        SOURCE_DOCS_SCHEMA, [(doc_id, prose(60, doc_id), "web") for doc_id in range(3)]
    )
    extra_columns = {
        column: F.lit(column) for column in [*CONFLICTING_COLUMNS, "with.dot"]
    }
    baseline = OPERATORS[name](docs)
    with_extra = OPERATORS[name](docs.withColumns(extra_columns))
    assert name in ANNOTATORS or baseline.columns == docs.columns
    passthrough = {
        column: column for column in extra_columns if column not in baseline.columns
    }
    actual = sorted(
        (row.asDict() for row in with_extra.collect()), key=lambda row: row["doc_id"]
    )
    assert len(actual) == 3
    assert actual == [
        dict(zip(baseline.columns, row)) | passthrough
        for row in collect_sorted_rows(baseline)
    ]


@pytest.mark.parametrize(
    "operator",
    [drop_near_duplicates, partial(mix_sources, mixture=MixtureConfig(budget=0.5))],
)
def test_shuffle_joins_match_broadcast_joins(
    spark, sample_folder, configure, monkeypatch, operator
):
    docs = read_table(spark, sample_folder, "documents")
    with_broadcasts = collect_sorted_rows(operator(docs), "doc_id")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (0,))
    assert collect_sorted_rows(operator(docs), "doc_id") == with_broadcasts


@pytest.mark.parametrize("name", ["quality", "contamination"])
def test_filters_evaluate_udf_once_without_shuffle(spark, sample_folder, name):
    plan = get_physical_plan(
        FILTERS[name](read_table(spark, sample_folder, "documents"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sql_operators_use_no_python_udfs(spark, sample_folder):
    docs, turns = (
        read_table(spark, sample_folder, name)
        for name in ("documents", "conversations")
    )
    for result in (
        scan_licenses(docs),
        ANNOTATORS["lines"](docs),
        format_conversations(turns),
    ):
        assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result))
