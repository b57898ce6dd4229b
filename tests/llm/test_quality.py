"""Tests for the quality classifier and quality rules. The low-quality text is synthetic."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from gaugehouse.llm.quality.rules import apply_rules, jensen_shannon, learn_references
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    prose,
    collect_records,
    words_of,
)
from tests.support import frame, get_executed_plan, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_indices),
        "base_failed": len(words) < 20 or 100 * len(repeat_indices) > 30 * len(words),
    }


def test_scores_match_two_class_gaussian_posterior():
    rng = np.random.default_rng(0)
    good = rng.normal(0, 1, (60, 3))
    bad = rng.normal(1, 3, (40, 3))
    features = np.vstack([good, bad])

    def weighted_density(samples):
        covariance = np.cov(samples.T, bias=True)
        centered = features - samples.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            len(samples)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    expected = weighted_density(good) / (weighted_density(good) + weighted_density(bad))
    model = QualityModel.fit(features, np.arange(100) < 60, pooling=0, shrinkage=0)
    assert model.score(features) == pytest.approx(expected)


def test_classifier_accuracy_on_held_out_labels(spark, medium_dir, sample_quality):
    scored = by_id(queries.quality_classifier(spark, medium_dir))
    for doc_id, row in scored.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out = [doc_id for doc_id in sample_quality if scored[doc_id]["held_out"]]
    assert (
        np.mean([scored[n]["predicted"] == sample_quality[n] for n in held_out]) >= 0.97
    )


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 1.0),
        ([(50, 1)], 1.0),
        ([(9, 0)], 0.0),
        (
            [(50, 1), (50, 1), (60, 1), (60, 0), (9, 0), (0, 1), (None, 0), (4, None)],
            None,
        ),
    ],
)
def test_classifier_on_edge_case_documents_and_labels(
    spark, odd_documents, labels, constant
):
    model = fit_quality_model(odd_documents, frame(spark, labels, LABELS_SCHEMA))
    scores = [
        row["score"] for row in collect_records(score_quality(odd_documents, model))
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert len(set(scores)) > 1 if constant is None else set(scores) == {constant}


def test_filtering_by_score_evaluates_udf_once_without_shuffle(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    plan = get_executed_plan(
        score_quality(docs, QualityModel(None, None)).where("predicted = 1")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_jensen_shannon_distance():
    counts = np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0], [1, 0, 0]])
    distances = jensen_shannon(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, 0, 0.557923], abs=1e-6)


def test_rules_match_reference_counts_and_flag_low_quality_text(
    spark, medium_dir, sample_documents, sample_quality
):
    results = by_id(queries.quality_rules(spark, medium_dir))
    for doc in sample_documents:
        assert (
            compute_base_counts(doc["text"]).items() <= results[doc["doc_id"]].items()
        )
    assert not any(row["kept"] and row["base_failed"] for row in results.values())
    passed_ids = [
        doc_id for doc_id in sample_quality if not results[doc_id]["base_failed"]
    ]
    assert (
        np.mean([results[n]["kept"] for n in passed_ids if sample_quality[n] == 1])
        >= 0.99
    )
    assert (
        np.mean([results[n]["kept"] for n in passed_ids if sample_quality[n] == 0])
        <= 0.1
    )


def test_histogram_rules_flag_keyword_lists_and_digit_heavy_text(spark):
    references = learn_references(documents(spark, [prose(n, 300) for n in range(12)]))
    assert references["en"].common_words[:2] == ("the", "of")
    words = prose(99, 200).split()
    keywords = " ".join(word for word in words if len(word) > 3)
    digit_heavy = " ".join(word + "0123456789" * (len(word) > 4) for word in words)
    texts = [" ".join(words), keywords, digit_heavy, " ".join(keywords.split()[:22])]

    def get_kept_flags(lang):
        results = apply_rules(documents(spark, texts, lang), references)
        return [is_kept for _, is_kept in to_sorted_tuples(results, "doc_id", "kept")]

    assert get_kept_flags("en") == get_kept_flags(None) == [True, False, False, True]
    assert get_kept_flags("fi") == [True, True, False, True]


@pytest.mark.parametrize("min_documents", [1, 100])
def test_rules_on_edge_case_documents(odd_documents, min_documents):
    references = learn_references(odd_documents, min_documents=min_documents)
    results = collect_records(apply_rules(odd_documents, references))
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        assert compute_base_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"])
        assert (row["nearest_lang"] is None) == (not references)


def test_empty_input(spark, no_documents):
    model = fit_quality_model(no_documents, frame(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_quality(no_documents, model).collect() == []
    assert apply_rules(no_documents, learn_references(no_documents)).collect() == []
