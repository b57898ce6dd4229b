"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.mixing import apply_mix, cycling_weights, fixed_weights, plan_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    by_id,
    collect_records,
    words_of,
)
from tests.support import frame, to_sorted_tuples


def make_corpus_by_source(spark, doc_counts: dict):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return frame(
        spark,
        [(n, "w " * 10, "en", source, 20) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    docs = make_corpus_by_source(spark, {"B": 1, "a": 7, "é": 42, None: 50})
    plan = plan_mix(docs, cycling_weights((5, 2, 1)))
    # "B" hits its cap first, then its excess caps "a". The other two sources split 760 words 1:5.
    expected = {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    assert dict(to_sorted_tuples(plan, "source", "target")) == pytest.approx(expected)


def test_excludes_unweighted_sources_and_respects_max_copies(spark):
    docs = make_corpus_by_source(spark, {"a": 4, None: 2, "unnamed": 30})
    plan = plan_mix(docs, fixed_weights({"a": 1, None: 9, "absent": 5}), max_copies=2)
    assert Counter(to_sorted_tuples(apply_mix(docs, plan), "source")) == {
        ("a",): 8,
        (None,): 4,
    }


def test_each_source_meets_its_target_within_one_document(
    spark, medium_dir, sample_documents
):
    plan = by_id(queries.source_mixing(spark, medium_dir))
    rows_by_source = defaultdict(list)
    for doc in sample_documents:
        assert plan[doc["doc_id"]]["size"] == len(words_of(doc["text"]))
        rows_by_source[doc["source"]].append(plan[doc["doc_id"]])
    for rows in rows_by_source.values():
        target = rows[0]["target"]
        sizes = [row["size"] for row in rows]
        rate = target / sum(sizes)
        assert {row["source_size"] for row in rows} == {sum(sizes)} and rate <= 3
        assert {row["copies"] for row in rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row["taken"] for row in rows) - target) < max(sizes)
    total_words = sum(row["size"] for row in plan.values())
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        total_words
    )


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus_by_source(spark, {"a": 200})
    weights = fixed_weights({"a": 1})
    baseline = to_sorted_tuples(plan_mix(docs, weights, share=0.5))
    assert baseline == to_sorted_tuples(
        plan_mix(docs.repartition(7), weights, share=0.5)
    )
    assert baseline != to_sorted_tuples(plan_mix(docs, weights, share=0.5, seed=1))


def test_edge_case_documents(odd_documents):
    plan = plan_mix(odd_documents, cycling_weights([1]), share=5)
    mixed = collect_records(apply_mix(odd_documents, plan))
    assert list(mixed[0]) == odd_documents.columns and mixed[0]["copies"] == "theirs"
    non_blank_rows = [row for row in EDGE_CASE_ROWS if words_of(row[1])]
    assert Counter(tuple(row.values())[:5] for row in mixed) == Counter(
        non_blank_rows * 3
    )


def test_empty_input(no_documents):
    assert (
        apply_mix(no_documents, plan_mix(no_documents, cycling_weights([1]))).collect()
        == []
    )
