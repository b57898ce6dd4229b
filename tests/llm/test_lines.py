"""Tests for line deduplication and its minimal perfect hash index."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.dedup import lines
from gaugehouse.llm.dedup.lines import build_line_index, drop_frequent_lines
from gaugehouse.llm.dedup.perfect_hash import CountTable, PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    run_duckdb_query,
)
from tests.support import assert_same_table, get_executed_plan, to_sorted_tuples

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "limit", [lines.MAX_BROADCAST_BYTES, -1]
)


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=(count, 2), dtype=np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = random_keys(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert sum(perfect_hash.level_bits) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_deserialized_count_table_returns_counts_only_for_known_keys():
    keys = random_keys(5000)
    counts = np.append(np.arange(1, 5000), 2**40)
    table = CountTable.from_row(CountTable.build(keys, counts).to_row())
    assert list(table.probe(keys)) == [*range(1, 5000), 2**32 - 1]
    assert not table.probe(random_keys(50_000, seed=1)).any()


def test_line_dedup_matches_duckdb_without_join_or_shuffle(spark, medium_dir):
    actual = queries.line_dedup(spark, medium_dir)
    expected = run_duckdb_query(
        "line_dedup", pq.read_table(f"{medium_dir}/documents.parquet")
    )
    assert_same_table(actual, expected)
    assert "Join" not in get_executed_plan(
        actual
    ) and "Exchange" not in get_executed_plan(actual)


@WITH_AND_WITHOUT_BROADCAST
def test_lines_are_counted_once_per_document_across_shards(spark, limit, monkeypatch):
    monkeypatch.setattr(lines, "PROBES_PER_LANE", 2)
    texts = [
        "Menu\nÉ\n\ntwice\ntwice",
        " MENU\r\né\n \nmenu\ntwice",
        "own\n\tmenu\nÉ\n",
        "menu",
    ]
    docs = documents(spark, texts)
    index = build_line_index(docs, keys_per_shard=1)
    cleaned = drop_frequent_lines(docs, 3, index=index, max_broadcast_bytes=limit)
    assert index.shard_count == 5
    assert to_sorted_tuples(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        (0, "É\n\ntwice\ntwice", 5, 1),
        (1, "é\n \ntwice", 5, 2),
        (2, "own\nÉ\n", 4, 1),
        (3, "", 1, 1),
    ]


@WITH_AND_WITHOUT_BROADCAST
def test_edge_case_documents(odd_documents, limit):
    cleaned = collect_records(
        drop_frequent_lines(odd_documents, 3, max_broadcast_bytes=limit)
    )
    expected = [
        (row[0], "" if row[1] == prose(50, 60) else row[1] or "")
        for row in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        [(row["doc_id"], row["text"]) for row in cleaned]
    ) == to_sorted_tuples(expected)
    assert all(row["n_lines"] >= 1 and row["hits"] == "theirs" for row in cleaned)


@WITH_AND_WITHOUT_BROADCAST
def test_empty_input(no_documents, limit):
    assert drop_frequent_lines(no_documents, max_broadcast_bytes=limit).collect() == []


def test_rejects_threshold_below_index_min_frequency(no_documents):
    with pytest.raises(ValueError, match="at least 10"):
        drop_frequent_lines(no_documents, 2, index=build_line_index(no_documents, 10))
