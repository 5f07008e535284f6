"""Tests for stored tables and file formats, using synthetic edge-case strings."""

import csv
import json
import random
from datetime import UTC, date, datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from econpulse.plans.features import research_dataset_export
from econpulse.schemas import NEWS, READINGS, SCORES
from econpulse.settings import Period
from econpulse.sources import csv_records, stored
from econpulse.sources.csv_exports import (
    CACHE_HEADER,
    merge_score_checkpoints,
    read_scores,
    write_scores,
)
from econpulse.sources.news_files import read_raw_news
from econpulse.sources.series_files import (
    read_landed_series,
    read_series,
    find_undated_readings,
)
from econpulse.sources.stored import KeyedTable, StoredTable
from econpulse.sources.tables import Tables
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.odd_tables import EDGE_CASE_STRINGS, write_table


def write_csv(
    path: Path, rows, line_end: str = "\n", encoding: str = "utf-8", **options
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end, **options).writerows(rows)


@pytest.fixture(params=["whole", "in_blocks"])
def any_block_size(request, configure, monkeypatch):
    """Run a test twice: with each file read whole, and split into blocks of a few lines."""
    if request.param == "in_blocks":
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "1500",
                "spark.sql.files.openCostInBytes": "0",
            }
        )
        monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", 2)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
        assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_empty_append_creates_no_load(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert table.append(spark.range(9).filter("id < 0")).count() == 0
    assert table.loads() == []


def test_labeled_append_is_idempotent_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    snapshot_df = table.read()
    assert collect_sorted_values(table.append(spark.range(5), "first"), "id") == [0, 1]
    table.append(spark.range(1))
    table.replace(table.read().filter("id = 0"))
    assert (
        collect_sorted_values(snapshot_df, "id"),
        collect_sorted_values(table.read(), "id"),
    ) == ([0, 1], [0, 0])


def test_partition_overwrite_preserves_other_partitions_and_updates_stats(
    spark, frame, tmp_path
):
    schema = "id bigint, year int"
    table = StoredTable(spark, str(tmp_path), schema, partition="year", id_col="id")
    for write, rows, expected in [
        (table.append, [(1, 2001), (2, 2002), (3, 2002), (4, 2003)], [1, 2, 3, 4]),
        (table.replace_partitions, [(5, 2002)], [1, 4, 5]),
        (table.append, [(6, 2001), (7, 2002)], [1, 4, 5, 6, 7]),
        (table.replace_partitions, [(8, 2001), (9, 2004)], [4, 5, 7, 8, 9]),
        (table.replace_partitions, [], [4, 5, 7, 8, 9]),
        (table.replace, [(2, 2003)], [2]),
    ]:
        write(frame(schema, rows))
        parquet_df = spark.read.parquet(table.location(), recursiveFileLookup=True)
        assert (
            collect_sorted_values(table.read(), "id")
            == collect_sorted_values(parquet_df, "id")
            == expected
        )
        assert table.size_and_largest_id() == (len(expected), max(expected))


def test_compaction_preserves_upserts(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "LOADS_BEFORE_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, n int", ["key"])
    expected = {}
    for n, key in enumerate([None, 1, None, 2, 1, 1, None]):
        table.upsert(frame("key int, n int", [(key, n)]))
        expected[key] = n
        assert collect_sorted_rows(table.read()) == list(expected.items())
    assert len(table.stored.loads()) <= 3


def test_nan_is_read_as_null_and_missing_table_raises(spark, tmp_path):
    write_table(tmp_path, SCORES, [(1, None, None, float("nan"))])
    assert collect_sorted_rows(
        Tables(spark, tmp_path).read_table(SCORES, ["sentiment_score"])
    ) == [(None,)]
    with pytest.raises(FileNotFoundError, match="daily_news"):
        Tables(spark, tmp_path).read_table(NEWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.usefixtures("any_block_size")
def test_news_csv_round_trip(spark, tmp_path, line_end):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices('",\n\r\\ #a', k=rng.randrange(6))) for _ in range(150)
    ]
    texts = EDGE_CASE_STRINGS + random_texts
    full_rows = [(n, *rng.choices(texts, k=3), text) for n, text in enumerate(texts)]
    large_path = tmp_path / "large.csv"
    small_path = tmp_path / "deep" / "a b+c%.csv"
    write_csv(
        large_path,
        [("article_id", "Title", "Tag", "Time", "Content"), *full_rows],
        line_end,
    )
    header = ("Content", "Extra, unused", "Time", "Title")
    reordered_rows = [header, (), ("Body", "x", "1/2/2020", "Head")]
    write_csv(small_path, reordered_rows, line_end, "utf-8-sig", quoting=csv.QUOTE_ALL)
    write_csv(tmp_path / "incomplete.csv", [("Title", "content"), ("Head", "Body")])
    write_csv(
        tmp_path / "notes.txt", [("Title", "Time", "Content"), ("Not", "a", "feed")]
    )

    result = read_raw_news(spark, str(tmp_path))

    assert collect_sorted_rows(result.rows) == [
        (str(small_path), 1, None, "Head", None, "1/2/2020", "Body"),
        *[
            (str(large_path), n + 1, n, *[text or None for text in row])
            for n, *row in full_rows
        ],
    ]
    assert collect_sorted_rows(result.skipped) == [
        (str(tmp_path / "incomplete.csv"), ["Time", "Content"])
    ]


@pytest.mark.usefixtures("any_block_size")
def test_unescaped_quotes_are_parsed_as_literals_at_any_block_size(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        '5" disks',
        'a""b',
        'x"',
        '"two\nlines"',
        '"""\n\n""\n"',
        '"a"b',
        '",\n,"',
        "",
        '""',
    ]
    lines = [",".join(rng.choices(fields, k=3)) for _ in range(300)]
    (tmp_path / "a.csv").write_text("\n".join(["Title,Time,Content", *lines]))
    with (tmp_path / "a.csv").open(newline="") as file:
        expected = [
            (n, *[text or None for text in row])
            for n, row in enumerate(csv.reader(file))
        ]
    news_df = read_raw_news(spark, str(tmp_path)).rows
    assert (
        collect_sorted_rows(news_df, "row_no", "title", "time_text", "content")
        == expected[1:]
    )


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Title,Time,Content\nA,1/1/2020,"x\nNext,2/1/2020,y\n'
    )
    with pytest.raises(Exception, match="quote in row 1 of .* is never closed"):
        read_raw_news(spark, str(tmp_path)).rows.collect()


def test_unparseable_series_dates_are_reported(spark, tmp_path):
    dates = ["2020-01-01", "01/02/2020", "2020M03"]
    rows = [("A", "UNRATE", day, 1, None) for day in dates] + [
        ("A", "INDPRO", dates[0], 1, None)
    ]
    write_csv(tmp_path / "a.csv", [READINGS.columns, *rows])
    with pytest.raises(
        Exception, match="unreadable date '01/02/2020' in series A UNRATE"
    ):
        read_series(spark, str(tmp_path), "csv").count()
    assert read_series(spark, str(tmp_path), "csv", ["INDPRO"]).count() == 1
    assert (
        collect_sorted_values(
            find_undated_readings(spark, str(tmp_path), "csv"), "obs_date"
        )
        == dates[1:]
    )


def test_reads_series_from_csv_json_and_parquet(spark, tmp_path):
    fetched_at = datetime(2024, 1, 1, tzinfo=UTC)
    day = date(2020, 1, 31)
    raw_values = ["1.5", ".", "NaN", "Infinity"]
    excluded_rows = [
        ("A ", "X", "2021-01-01", "1", fetched_at),
        ("A ", "x", day, "1", fetched_at),
    ]
    csv_rows = [
        READINGS.columns,
        *[("A ", "X", day, text, fetched_at) for text in raw_values],
        *excluded_rows,
    ]
    write_csv(tmp_path / "readings.csv", csv_rows)
    metadata = {
        "agency_code": "A ",
        "indicator_code": "X",
        "fetched_at": fetched_at.isoformat(),
    }
    observations = [{"date": str(day), "value": text} for text in raw_values]
    (tmp_path / "readings.json").write_text(
        json.dumps(metadata | {"observations": observations})
    )
    numbers = [1.5, None, float("nan"), float("-inf")]
    write_table(
        tmp_path, READINGS, [("A ", "X", day, number, fetched_at) for number in numbers]
    )
    file_names = {
        "csv": "readings.csv",
        "json": "readings.json",
        "parquet": f"{READINGS.name}.parquet",
    }
    paths = {
        file_format: str(tmp_path / name) for file_format, name in file_names.items()
    }

    readings_df = read_landed_series(spark, paths, ["X"], Period(day, day))

    assert collect_sorted_rows(
        readings_df.withColumn("fetched_at", F.col("fetched_at") == fetched_at)
    ) == [
        ("A ", "X", day, value, True, file_format)
        for value, count in [(None, 3), (1.5, 1)]
        for file_format in paths
        for _ in range(count)
    ]


@pytest.mark.usefixtures("like_large_tables")
def test_checkpoints_are_merged_into_cache_sorted_by_date(spark, frame, tmp_path):
    rng = random.Random(0)
    dates = [None, *[date(2020, 1, day) for day in range(1, 9)]]
    scores = [
        (1, rng.choice(dates), text or None, rng.random() / 3, "neutral")
        for text in EDGE_CASE_STRINGS
    ]
    for name in ("batch_00000.csv", "batch_00001.csv", "other.csv"):
        write_csv(tmp_path / "batches" / name, [CACHE_HEADER, *scores])

    cache_df = merge_score_checkpoints(
        spark, str(tmp_path / "batches"), str(tmp_path / "cache")
    )

    assert collect_sorted_rows(cache_df) == collect_sorted_rows(
        frame(SCORES, scores * 2)
    )
    written_dates = []
    for part_file in sorted((tmp_path / "cache").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            written_dates += [row["Date"] or "last" for row in csv.DictReader(file)]
    assert written_dates == sorted(written_dates) and len(written_dates) == 2 * len(
        scores
    )


def test_cache_overwrite_is_visible_to_all_readers_and_archives_old_files(
    spark, frame, tmp_path
):
    for article_id in (1, 2):
        write_scores(frame(SCORES, [(article_id,)]), str(tmp_path))
    assert collect_sorted_values(read_scores(spark, str(tmp_path)), "article_id") == [2]
    for recursive in (False, True):
        csv_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=recursive
        )
        assert collect_sorted_values(csv_df, "article_id") == ["2"]
    assert len(list(tmp_path.glob("_previous/*/*.csv"))) == 1


def test_export_rejects_directory_with_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.csv"):
        write_scores(frame(SCORES, [(1,)]), str(tmp_path))


@pytest.mark.usefixtures("any_block_size")
def test_reads_single_cache_file_at_any_block_size(spark, frame, tmp_path):
    scores = [(n, date(2020, 1, 1), f"two\nlines {n}", n / 7, None) for n in range(200)]
    write_csv(tmp_path / "cache.csv", [CACHE_HEADER, *scores])
    assert (
        collect_sorted_rows(read_scores(spark, str(tmp_path / "cache.csv"))) == scores
    )


def test_exports_empty_research_dataset(spark, odd, tmp_path):
    assert research_dataset_export(
        spark, odd.folder, str(tmp_path), date(1990, 1, 1)
    ).isEmpty()


def test_merge_fails_without_checkpoints(spark, tmp_path):
    write_csv(tmp_path / "other.csv", [CACHE_HEADER])
    with pytest.raises(FileNotFoundError, match="batch_"):
        merge_score_checkpoints(spark, str(tmp_path), str(tmp_path / "cache"))


@pytest.mark.usefixtures("like_large_tables")
def test_research_export_is_grouped_by_agency_and_sorted_by_month(
    spark, odd, tmp_path, caplog
):
    caplog.set_level("INFO", "econpulse")
    exported_df = research_dataset_export(spark, odd.folder, str(tmp_path))
    written_keys = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            written_keys += [
                (row["agency_code"], row["month_date"]) for row in csv.DictReader(file)
            ]
    agency_groups = [
        list(rows) for _, rows in groupby(written_keys, key=lambda row: row[0])
    ]
    assert (
        len(agency_groups)
        == len(set(collect_sorted_values(exported_df, "agency_code")))
        > 1
    )
    assert all(rows == sorted(rows) for rows in agency_groups)
    assert "months_without_sentiment" in caplog.text
