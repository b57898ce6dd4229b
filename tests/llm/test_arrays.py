"""Tests for the NumPy array primitives and the Spark helpers that run them."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm import frames, workers
from gaugehouse.llm.arrays import unicode
from gaugehouse.llm.arrays.hashing import hash_strings
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.arrays.words import split_words
from gaugehouse.operators.columns import aggregate
from tests.llm.corpus import words_of
from tests.support import to_sorted_tuples

TEXTS = st.lists(st.text() | st.text("ab \n\t\x00é😀"), min_size=1)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture
def without_adaptive_help(spark):
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@hypothesis_settings
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    words, counts = split_words(Ragged.of_strings(texts))
    assert [str(word, "utf-8") for word in words] == [
        w for text in texts for w in words_of(text)
    ]
    assert list(counts) == [len(words_of(text)) for text in texts]


@hypothesis_settings
@given(TEXTS)
def test_utf8_round_trip(texts):
    code_points = unicode.decode_utf8(Ragged.of_strings(texts))
    assert ["".join(map(chr, row)) for row in code_points] == texts
    assert [str(row, "utf-8") for row in unicode.encode_utf8(code_points)] == texts


@hypothesis_settings
@given(TEXTS)
def test_hashes_are_equal_iff_strings_are_equal(texts):
    texts = [
        *texts,
        *texts,
        *(text + "\x00" for text in texts),
        *(text[::-1] for text in texts),
    ]
    hashes = hash_strings(Ragged.of_strings(texts))
    assert (
        len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts, strict=True)))
    )


def test_iter_slices_limits_size_without_splitting_texts():
    sizes = [0] * 5000 + [workers.SLICE_BYTES + 1] + [100_000] * 11
    texts = pa.array([b"x" * size for size in sizes])
    chunks = [chunk for chunk, _ in workers.iter_slices(texts, texts)]
    assert [len(chunk) for chunk in chunks] == [4096, 904, 1, 5, 5, 1]
    assert list(np.concatenate([chunk.lengths for chunk in chunks])) == sizes


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert df.select(workers.to_utf8("text")).first()[0] == "a�b".encode()


def test_join_summary_balances_skewed_key_without_aqe(spark, without_adaptive_help):
    df = spark.range(0, 90_000, 1, 4).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    summary = aggregate(df, ["key"], size="count(*)")
    joined = frames.join_summary(df, summary, "key", row_count="size", spread_by=["id"])
    partition_sizes = [
        row.n
        for row in aggregate(joined, ["spark_partition_id()"], n="count(*)").collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * min(
        partition_sizes
    )


def test_running_total_spans_range_partitions_of_skewed_group(
    spark, without_adaptive_help
):
    df = spark.range(600).selectExpr("id", "IF(id % 3 = 0, id % 9, 1) AS kind")
    totals = frames.with_running_total(
        df, "id", group="kind", order=["id"], name="total"
    )
    groups = [
        [n for n in range(600) if (n % 9 if n % 3 == 0 else 1) == kind]
        for kind in range(9)
    ]
    expected = [
        pair for ids in groups for pair in zip(ids, accumulate(ids), strict=True)
    ]
    assert to_sorted_tuples(totals, "id", "total") == sorted(expected)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_sorted_tuples(frames.bounded_sample(spark.range(0, 999, 1, n), 50))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_count_docs_by_language_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        frames.count_docs_by_language(spark.range(300).selectExpr("string(id) AS lang"))
