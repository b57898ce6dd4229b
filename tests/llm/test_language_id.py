"""Tests for language identification."""

from zlib import crc32

import numpy as np

from gaugehouse.llm import queries
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.arrays.unicode import decode_utf8
from gaugehouse.llm.language_id import (
    fit_language_model,
    identify_language,
    ngram_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, documents, collect_records
from tests.support import to_sorted_tuples


def get_bucket_counts(*texts):
    buckets, counts = ngram_counts(decode_utf8(Ragged.of_strings(texts)))
    return [
        dict(zip(*row, strict=True)) for row in zip(buckets, buckets.holding(counts))
    ]


def test_ngrams_ignore_case_non_letters_and_adjacent_texts():
    [baseline] = get_bucket_counts("ab cd")
    assert sum(baseline.values()) == 7 + 6 + 5 + 4
    assert get_bucket_counts("zzz", "", "1. AB,  cd!", "yyy")[2] == baseline


def test_accuracy_on_held_out_documents(spark, medium_dir, sample_documents):
    results = by_id(queries.language_id(spark, medium_dir))
    assert all(
        row["held_out"] == (crc32(str(n).encode()) % 3 == 1)
        for n, row in results.items()
    )
    held_out = [doc for doc in sample_documents if results[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [results[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same words"], "nl").union(
        documents(spark, ["same words"], "af")
    )
    predictions = identify_language(docs, fit_language_model(docs))
    assert to_sorted_tuples(predictions, "lang_pred", "score") == [("af", 0.5)] * 2


def test_edge_case_documents(odd_documents):
    predictions = collect_records(
        identify_language(odd_documents, fit_language_model(odd_documents))
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ("", "de", "en") and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_empty_input(no_documents, odd_documents):
    model = fit_language_model(no_documents)
    assert identify_language(no_documents, model).collect() == []
    assert set(
        to_sorted_tuples(identify_language(odd_documents, model), "lang_pred")
    ) == {("und",)}
