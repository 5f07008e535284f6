"""Test generic operators against brute-force results, using the query plans of large inputs."""

import random
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from econpulse.operators import integrity, ordering, relational
from econpulse.operators.components import connected_components
from econpulse.operators.joins import (
    broadcast_if_small,
    prefilter_keys_by_batch,
    salted_join,
)
from econpulse.operators.relational import Lookup
from econpulse.operators.statistics import describe_series, exact_quantiles
from econpulse.schemas import ASSETS, GRANT_KEY, GRANTS, REGIONS, USERS
from econpulse.settings import Period
from tests.comparison import collect_sorted_rows, collect_sorted_values

pytestmark = pytest.mark.usefixtures("like_large_tables")


def max_partition_size(df) -> int:
    return max(
        Counter(
            collect_sorted_values(df.withColumn("part", F.spark_partition_id()), "part")
        ).values()
    )


@pytest.fixture
def skewed(spark):
    """Return 900 rows in 9 partitions: a third share hot key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 900, 1, 9).select(key.alias("key"))


def test_ids_are_consecutive_in_sort_order(frame):
    rng = random.Random(0)
    rows = [(rng.choice([None, 1, 2, 3]), n) for n in range(500)]
    ids_df = ordering.assign_ids(
        frame("day int, n int", rows), [F.desc("day"), "n"], "id", 41
    )
    expected = sorted(rows, key=lambda row: (-(row[0] or 0), row[1]))
    assert collect_sorted_rows(ids_df) == [
        (41 + index, *row) for index, row in enumerate(expected)
    ]


def test_id_assignment_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 900, 1, 9).select((F.col("id") * 0).alias("key"))
    ids_df, count = ordering.assign_ids_and_count(duplicates_df, ["key"], "id")
    assert count == 900 and collect_sorted_values(ids_df, "id") == list(range(1, 901))
    assert max_partition_size(ids_df) <= 200


def test_ids_are_checkpointed_and_not_recomputed(spark):
    random_uuid = F.expr("reflect('java.util.UUID', 'randomUUID')")
    ids_df = ordering.assign_ids(
        spark.range(50).select(random_uuid).toDF("u"), ["u"], "id"
    )
    assert collect_sorted_rows(ids_df) == collect_sorted_rows(ids_df.where("id > 0"))
    assert b"ReliableCheckpointRDD" in ids_df.rdd.toDebugString()


def test_id_assignment_on_empty_input(frame):
    ids_df, count = ordering.assign_ids_and_count(frame("n int"), ["n"], "id")
    assert (collect_sorted_rows(ids_df), count) == ([], 0)


@pytest.mark.parametrize("deepest_top_k", [0, 100])
def test_pagination_returns_each_row_once(spark, monkeypatch, deepest_top_k):
    monkeypatch.setattr(ordering, "DEEPEST_TOP_K", deepest_top_k)
    pages = [
        collect_sorted_rows(ordering.paginate(spark.range(41), [F.desc("id")], n))
        for n in (1, 2, 3, 4)
    ]
    assert [len(page) for page in pages] == [20, 20, 1, 0]
    assert sum(pages, []) == [(index + 1, 40 - index, 41, 3) for index in range(41)]
    with pytest.raises(ValueError):
        ordering.paginate(spark.range(1), ["id"], page=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(frame, skewed, how):
    lookup_rows = [(0, "hot"), (0, "hot too"), (4, "cold"), (None, "null")]
    lookup = frame("key bigint, name string", lookup_rows)
    salted = salted_join(skewed, lookup, ["key"], how, rows_per_salt=20)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_keys(spark, skewed, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup = spark.range(900).toDF("key")
    assert max_partition_size(skewed.join(lookup, "key", "left")) >= 300
    assert (
        max_partition_size(
            salted_join(skewed, lookup, ["key"], "left", rows_per_salt=20)
        )
        < 200
    )


@pytest.mark.parametrize("max_rows, broadcast", [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, capsys, max_rows, broadcast):
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert joined.count() == 10


def test_stored_keys_are_prefiltered_only_for_small_batches(frame, skewed):
    batch = frame("key bigint", [(4,), (None,), (-1,)])
    assert set(
        collect_sorted_values(
            prefilter_keys_by_batch(skewed, batch, ["key"], max_rows=3), "key"
        )
    ) == {4, None}
    assert prefilter_keys_by_batch(skewed, batch, ["key"], max_rows=2).count() == 900


def test_exact_quantiles_match_numpy(frame):
    rng = random.Random(0)
    large_group = [float(rng.randrange(40)) for _ in range(400)]
    groups = {None: [5.0], "pair": [1.0, 2.0], "big": large_group}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "greatest": 1.0}
    result = collect_sorted_rows(
        exact_quantiles(frame("key string, v double", rows), ["key"], "v", quantiles)
    )
    assert len(result) == len(groups)
    for key, *actual in result:
        assert actual == pytest.approx(
            np.quantile(groups[key], list(quantiles.values()))
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_describe_series_matches_pandas(frame, keys):
    values = [1.0, 2.0, 3.0, 4.0, None]
    df = frame("key int, v double", [(1, value) for value in values])
    (summary,) = collect_sorted_rows(
        describe_series(df, ["v"], keys, decimals=3).drop("key", "feature")
    )
    assert list(summary) == pd.Series(values).describe().round(3).tolist()


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_connected_components_match_naive_union_find(frame, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(-50, 1000), 80)
    chain = list(zip(nodes, nodes[1:]))
    edges = (
        chain
        if shape == "chain"
        else [tuple(rng.choices(nodes, k=2)) for _ in range(60)] * 2
    )
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        collect_sorted_rows(
            connected_components(frame("a bigint, b bigint", edges), "a", "b")
        )
        == expected
    )


def test_period_and_region_filter(frame):
    rows = [
        (date(2020, 1, day), region) for day in (1, 2, 3, 4) for region in (1, 2, None)
    ]
    df = frame("day date, region_id bigint", rows)
    period = Period(rows[3][0], rows[6][0])
    region_filters = [None, [1], [], frame("region_id bigint", [(2,), (2,)])]
    counts = [
        relational.filter_period(df, "day", period, regions).count()
        for regions in region_filters
    ]
    assert counts == [6, 2, 0, 2]
    with pytest.raises(ValueError, match="after its end"):
        Period(period.end, period.start)


def test_unknown_codes_raise_or_use_default(frame):
    lookup = Lookup(
        frame("code string, id bigint", [("OK", 7), ("OK", 9)]), "code", "id"
    )
    df = frame("code string", [("ZZ",), ("OK",), ("AA",), ("ZZ",)])
    assert collect_sorted_values(
        relational.resolve_keys(df, lookup, default=1), "id"
    ) == [1, 1, 1, 7]
    with pytest.raises(relational.UnknownCodeError, match=r"\['AA', 'ZZ'\]"):
        relational.resolve_keys(df, lookup)


def test_resolve_natural_keys_drops_unmatched_and_keeps_null_keys(frame):
    lookup = Lookup(frame("code string, id bigint", [("US", 1)]), "code", "id")
    requests = frame("n int, code string", [(1, "US"), (2, "us"), (3, None)])
    assert collect_sorted_rows(relational.resolve_natural_keys(requests, [lookup])) == [
        (1, 1),
        (3, None),
    ]


def test_insert_if_absent_is_null_safe(frame):
    incoming_df = frame(
        "a int, b int, n int", [(1, None, 1), (2, None, 3), (2, None, 2)]
    )
    existing_df = frame("a int, b int", [(1, None), (2, 0)])
    new_df = relational.insert_if_absent(incoming_df, existing_df, ["a", "b"], ["n"])
    assert collect_sorted_rows(new_df) == [(2, None, 2)]


def test_duplicate_key_with_nulls_violates_uniqueness(frame):
    grants = frame(
        GRANTS, [(1, 5, "general"), (2, 5, "general"), (3, 5, "general", None, 1)]
    )
    assert collect_sorted_rows(integrity.check_unique(grants, GRANT_KEY)) == [
        (5, "general", None, None, 2)
    ]


def test_column_constraint_violations_are_reported(frame):
    regions = frame(
        REGIONS, [(1, "X" * 11, None, "planet"), (2, "é" * 10, "Fine", "country")]
    )
    violations = integrity.check_columns(regions.drop("created_at"), REGIONS)
    assert collect_sorted_rows(violations.drop("table_name")) == [
        (1, "region_code", "length"),
        (1, "region_name", "required"),
        (1, "region_type", "allowed_value"),
    ]
    assets = frame(
        "asset_id bigint, market_value double", [(1, 2e16), (2, -5.0), (3, None)]
    )
    violations = integrity.check_columns(assets, ASSETS)
    assert collect_sorted_rows(violations) == [("assets", 1, "market_value", "range")]


def test_defaults_fill_only_omitted_columns(frame):
    input_df = frame("username string, created_at date", [("reader", None)])
    filled_df = integrity.apply_defaults(
        input_df, USERS, datetime(2024, 7, 1, 23, 59, tzinfo=UTC)
    )
    columns = ("is_active", "created_at", "updated_at", "first_name")
    assert collect_sorted_rows(filled_df, *columns) == [
        (True, None, date(2024, 7, 1), None)
    ]
