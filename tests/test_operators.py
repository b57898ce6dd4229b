"""Tests for the generic operators, checked against brute-force results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gaugehouse.operators.components import component_roots
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.operators.key_tests import (
    KeyTest,
    KeyTestError,
    require_passing,
    run_key_tests,
)
from gaugehouse.operators.merge import DuplicateKeyError, append_new_rows, merge_into
from gaugehouse.operators.multiset import apply_changes, repeat_rows
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.numbering import with_row_number
from gaugehouse.operators.runs import find_value_runs
from gaugehouse.operators.skew import salted_join
from gaugehouse.operators.upsert import UpsertTable
from gaugehouse.sources.table import Table
from tests.support import SimulatedJobFailure, frame, to_sorted_tuples

KEY_VALUE_SCHEMA = "k int, v int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by={"tens": "k DIV 10"}
    )


def test_latest_per_key_groups_null_keys_and_preserves_null_values(spark):
    rows = [
        ("a", 1, "9", 1),
        ("a", 2, "10", 2),
        ("a", 2, "9", None),
        (None, 1, "1", 4),
    ] * 2
    versions_df = frame(spark, rows, "k string, time int, id string, v int")
    latest_df = get_latest_per_key(versions_df, ["k"], ["time", "id"], count_as="n")
    assert to_sorted_tuples(latest_df) == [(None, 1, "1", 4, 2), ("a", 2, "9", None, 6)]


def test_merge_updates_all_matching_rows_and_inserts_null_keys(table, pairs):
    table.replace(pairs((1, 1), (1, 2), (2, 2), (None, 0), (50, 5)))
    batch_df = pairs((1, None), (3, 3), (None, 9))
    merge_into(table, batch_df, ["k"])
    after_first_merge = [
        (None, 0),
        (None, 9),
        (1, None),
        (1, None),
        (2, 2),
        (3, 3),
        (50, 5),
    ]
    assert to_sorted_tuples(table.read()) == after_first_merge

    untouched_partition_writes = table.version().writes["tens=5"]
    merge_into(table, batch_df, ["k"])
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        [*after_first_merge, (None, 9)]
    )
    assert table.version().writes["tens=5"] == untouched_partition_writes


def test_merge_creates_table_and_rejects_duplicate_source_keys(table, pairs):
    merge_into(table, pairs((1, 1)), ["k"])
    with pytest.raises(DuplicateKeyError, match="'k': 2"):
        merge_into(table, pairs((1, 7), (2, 2), (2, 2)), ["k"])
    assert to_sorted_tuples(table.read()) == [(1, 1)]


def test_append_new_rows_deduplicates_and_skips_existing_keys(table, pairs):
    append_new_rows(table, pairs((1, 1), (1, 1), (20, 2)), ["k"])
    append_new_rows(table, pairs((1, 1), (3, 3), (3, 3)), ["k"])
    assert to_sorted_tuples(table.read()) == [(1, 1), (3, 3), (20, 2)]


def test_upsert_table_returns_latest_rows_before_and_after_compaction(table, pairs):
    upsert_table = UpsertTable(table, ["k"], ["v"], max_pending=2)
    upsert_table.upsert(pairs((1, 5), (20, 1)))
    upsert_table.upsert(pairs((1, 3), (2, 2)))
    assert to_sorted_tuples(upsert_table.read()) == [(1, 5), (2, 2), (20, 1)]

    upsert_table.upsert(pairs((2, 4)))
    assert (
        to_sorted_tuples(upsert_table.read())
        == to_sorted_tuples(table.read())
        == [(1, 5), (2, 4), (20, 1)]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(
            spark.range(0, 500, 1, 3), [F.desc("id")], "n", first=10
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 1
    assert to_sorted_tuples(numbered_df) == [
        (value, 509 - value) for value in range(500)
    ]


def test_rows_are_repeated_across_blocks(pairs):
    repeated_df = repeat_rows(
        pairs((1, 7), (2, 3), (3, 0), (4, -1)), "v", number_as="n", block=3
    )
    assert to_sorted_tuples(repeated_df) == [
        (k, n) for k, count in [(1, 7), (2, 3)] for n in range(1, count + 1)
    ]


def test_apply_changes_adds_and_removes_individual_duplicates(spark, pairs):
    changes_df = frame(
        spark,
        [(None, 1, -2), (2, 2, -1), (4, None, 2)],
        f"{KEY_VALUE_SCHEMA}, change bigint",
    )
    result_df = apply_changes(
        pairs(*[(None, 1)] * 3, (2, 2), (3, 3)), changes_df, "change"
    )
    assert to_sorted_tuples(result_df) == [(None, 1), (3, 3), (4, None), (4, None)]


@pytest.mark.parametrize("ranges", [1, 7, 60])
@pytest.mark.parametrize("change_rate", [0.02, 0.6])
def test_value_runs_are_independent_of_partition_boundaries(spark, ranges, change_rate):
    rng = random.Random(ranges)
    rows, expected = [], []
    for key, row_count in enumerate([3, 200, 1, 1, 25, 90, 2]):
        values = [None]
        while len(values) < row_count:
            values.append(
                rng.choice([None, 1, 2]) if rng.random() < change_rate else values[-1]
            )
        rows += [(key, time, value) for time, value in enumerate(values)]
        start, previous_value = 0, None
        for run_no, (value, group) in enumerate(groupby(values), 1):
            run_length = len(list(group))
            next_start = start + run_length if start + run_length < row_count else None
            expected.append(
                (
                    key,
                    start,
                    value,
                    run_no,
                    run_length,
                    run_no > 1,
                    previous_value,
                    next_start,
                )
            )
            start, previous_value = start + run_length, value
    rng.shuffle(rows)

    runs_df = find_value_runs(
        frame(spark, rows, "k int, t int, v int"), ["k"], ["t"], ["v"], ranges=ranges
    )
    flatten_exprs = (
        "previous IS NOT NULL",
        "previous.v AS before",
        "following.t AS after",
    )
    assert (
        to_sorted_tuples(
            runs_df.selectExpr("k", "t", "v", "run_no", "run_length", *flatten_exprs)
        )
        == expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = list(zip(path, path[1:], strict=False)) + [(star[0], node) for node in star]
    edges += list(zip(cycle, cycle[1:] + cycle[:1], strict=True)) * 2

    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert to_sorted_tuples(
        component_roots(frame(spark, edges, "a int, b int"))
    ) == sorted(expected)


def test_salted_join_splits_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 997, 5)) AS k"
    )
    summary_df = session.range(500).selectExpr("id AS k", "-id AS v")

    for how in "inner", "left":
        joined_df = salted_join(skewed_df, summary_df, "k", how, spread_by="id")
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            skewed_df.join(summary_df, "k", how)
        )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("v"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


def test_key_tests_count_duplicate_and_null_keys(pairs):
    models = {
        "bad": pairs((1, 1), (1, 1), (1, 2), (None, 1), (None, 1)),
        "empty": pairs(),
    }
    tests = [
        KeyTest(model, test, "k") for model in models for test in ("unique", "not_null")
    ]
    results_df = run_key_tests(models, tests)
    assert to_sorted_tuples(results_df) == [
        ("bad", "not_null", 5, 2, False),
        ("bad", "unique", 5, 1, False),
        ("empty", "not_null", 0, 0, True),
        ("empty", "unique", 0, 0, True),
    ]
    require_passing(results_df.where("model = 'empty'"))
    with pytest.raises(KeyTestError, match="bad.not_null: 2"):
        require_passing(results_df)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    def fail():
        raise SimulatedJobFailure

    counts = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
