"""Compare reports with their reference SQL on the sample tables and on synthetic edge cases."""

import pytest

from econpulse.llm import reports, reports_sql
from tests.comparison import assert_matches_sql
from tests.llm.made_up import DOCS_SCHEMA, mutate_words, prose

SQL_BY_REPORT = {
    reports.common_line_report: reports_sql.COMMON_LINE_REPORT,
    reports.contamination_report: reports_sql.CONTAMINATION_REPORT,
    reports.near_duplicate_groups: reports_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def odd_folder(frame, tmp_path_factory) -> str:
    benchmark_text = prose(20, 99)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        " \t\n\v",
        "one",
        "ONE",
        "É two",
        "é two",
        "A question?",
        benchmark_text.upper(),
    ]
    texts += [f"{prose(30, seed)}\n\v Read MORE\r\n\nread more" for seed in range(10)]
    texts += [f"{prose(30, seed)}\nin nine only" for seed in range(10, 19)]
    texts += [
        mutate_words(prose(300, 20), n_edits, n_edits) for n_edits in range(0, 20, 2)
    ]
    texts += [f"{prose(length, length)} {benchmark_text}" for length in (380, 381)]
    benchmark_rows = [
        (9, benchmark_text),
        (10, benchmark_text),
        (11, "a question"),
        (12, None),
        (13, "?"),
    ]
    frame(DOCS_SCHEMA, list(enumerate(texts))).write.parquet(
        f"{folder}/documents.parquet"
    )
    frame("item_id long, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, folder, report):
    assert_matches_sql(report(spark, folder), SQL_BY_REPORT[report], folder)
