"""Tests for the n-gram Jaccard join and SpotSigs, checked against a brute-force reference."""

from base64 import b64decode
from functools import partial
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.dedup import minhash, set_join
from gaugehouse.llm.dedup.minhash import MinHashBanding, choose_banding
from gaugehouse.llm.dedup.set_join import similarity_classes
from gaugehouse.llm.dedup.spot_signatures import (
    SpotSigs,
    jaccard_similarity,
    match_fingerprints,
    with_fingerprints,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_classes,
    documents,
    prose,
    collect_records,
    run_duckdb_query,
    words_of,
)
from tests.support import assert_same_table, frame, to_sorted_tuples


def make_near_duplicate_texts() -> list[str]:
    """Generate duplicates, variants around the threshold, an edit chain and a shared passage."""
    rng = Random(0)
    base = prose(0, 150).split()
    chain_words = prose(1, 400).split()

    def make_variant() -> str:
        edited = set(rng.sample(range(len(base)), rng.randint(1, 4)))
        return " ".join(
            f"new{rng.random()}" if n in edited else w for n, w in enumerate(base)
        )

    numbered_words = [f"w{number}" for number in range(15)]
    texts = [
        *[" ".join(base)] * 40,
        *(make_variant() for _ in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 8)),
        *(f"{prose(2, 60)} {prose(seed, 20)}" for seed in range(100, 130)),
        *(" ".join(numbered_words[:length]) for length in (12, 14, 15)),
        LONG_TEXT,
        LONG_TEXT[:-50_000],
        LONG_TEXT[:500_000],
    ]
    rng.shuffle(texts)
    return texts


def signatures(*texts: str, method: SpotSigs = SpotSigs()) -> list[set]:
    return [set(row.tolist()) for row in method.sets(Ragged.of_strings(texts))]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_choose_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows = choose_banding(threshold, recall, 128)
    miss_prob = 1 - threshold**rows
    assert bands * rows <= 128 and 1 - miss_prob**bands >= recall > 1 - miss_prob ** (
        bands - 1
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBanding(threshold=0.1, max_hashes=4)


def test_band_collision_rate_matches_independent_hashes():
    method = MinHashBanding(ngram=1, recall=0.9)
    n_pairs = 4000
    spans = [(pair, start) for pair in range(n_pairs) for start in (0, 10)]
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair, start in spans
    ]
    sketches = method.sketches(method.sets(Ragged.of_strings(texts))).values.reshape(
        n_pairs, 2, -1
    )
    bands, rows = choose_banding(0.8, 0.9, 128)
    collision_rate = (sketches[:, 0] == sketches[:, 1]).any(axis=1).mean()
    assert collision_rate == pytest.approx(1 - (1 - 0.8**rows) ** bands, abs=0.02)


def test_jaccard_join_matches_duckdb(spark, medium_dir):
    expected = run_duckdb_query(
        "ngram_jaccard_join", pq.read_table(f"{medium_dir}/documents.parquet")
    )
    assert_same_table(queries.ngram_jaccard_join(spark, medium_dir), expected)


def test_large_bucket_split_into_tiles_counts_each_link_exactly_once(spark):
    texts = make_near_duplicate_texts()
    ngrams = {
        n: set(zip(*(words_of(text)[k:] for k in range(5))))
        for n, text in enumerate(texts)
    }
    docs = documents(spark, texts)
    expected = brute_force_classes(ngrams, 0.8)
    run_join = partial(similarity_classes, docs, MinHashBanding(), block_members=8000)
    assert to_sorted_tuples(run_join()) == expected
    assert to_sorted_tuples(run_join(count_links=False)) == [
        (*row[:2], row[3]) for row in expected
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the input rows across all tile comparisons."""
    row_count = spark.sparkContext.accumulator(0)
    original_compare = set_join._compare

    def counting_compare(tile, method):
        row_count.add(len(tile))
        return original_compare(tile, method)

    monkeypatch.setattr(set_join, "_compare", counting_compare)
    return row_count


def test_shared_passage_causes_no_bucket_skew_or_missed_links(spark, compared):
    texts = [f"{prose(0, 75)} {prose(seed, 25)}" for seed in range(1, 3001)]
    docs = documents(spark, [*texts, f"{texts[1500]} more"])
    classes = similarity_classes(docs, MinHashBanding(), block_members=8000)
    assert to_sorted_tuples(classes.where("n_links > 0")) == [
        (1500, 1500, 1, 0),
        (3000, 1500, 1, 0),
    ]
    # Putting every document in one candidate group would process 450,000 rows.
    assert classes.count() == 3001 and compared.value < 10_000


def test_clustering_large_bucket_scales_linearly(spark, compared):
    docs = documents(spark, [f"{prose(0, 100)} {number}" for number in range(2000)])
    classes = similarity_classes(
        docs, MinHashBanding(), count_links=False, block_members=8000
    )
    assert set(to_sorted_tuples(classes, "class_id")) == {(0,)}
    # An all-pairs comparison of the 100 blocks would process 200,000 rows.
    assert compared.value < 10_000


def test_jaccard_join_on_edge_case_documents(odd_documents):
    classes = minhash.jaccard_join(odd_documents)
    linked = [row for row in to_sorted_tuples(classes) if row[2]]
    duplicates = [(sign * 2**62, -(2**62), 1, 1) for sign in (-1, 1)]
    assert linked == [
        duplicates[0],
        *((blank_id, 0, 3, 3) for blank_id in range(4)),
        duplicates[1],
    ]

    deduped = collect_records(minhash.deduplicate_by_class(odd_documents, classes))
    expected = [None, None, -(2**62), 0, *range(4, 11), 50, 60]
    assert to_sorted_tuples([(row["doc_id"],) for row in deduped]) == [
        (doc_id,) for doc_id in expected
    ]
    assert list(deduped[0]) == odd_documents.columns and deduped[0]["place"] == "theirs"


def test_empty_input(no_documents):
    classes = minhash.jaccard_join(no_documents)
    assert minhash.deduplicate_by_class(no_documents, classes).collect() == []
    assert with_fingerprints(no_documents, {"fingerprint": "text"}).collect() == []


def test_signature_combines_anchor_with_following_content_words():
    full_sigs, *phrase_sigs = signatures(
        "Home | News | The rally of a Weekend campaign!",
        "the rally weekend",
        "of weekend campaign",
        "a weekend campaign",
    )
    assert full_sigs == set.union(*phrase_sigs) and len(full_sigs) == 3
    method = SpotSigs(spot_distance=2)
    spaced_sigs = signatures(
        "the one two three four", "the 1 two 3 four", method=method
    )
    assert spaced_sigs[0] == spaced_sigs[1]


def test_texts_without_anchors_have_distinct_signatures():
    base_sigs, extended_sigs = signatures("red green blue", "red green blue pink")
    edge_case_sigs = signatures("", "#", "$", "the")
    assert base_sigs & extended_sigs and base_sigs != extended_sigs
    assert len(set.union(*edge_case_sigs)) == len(edge_case_sigs)


@pytest.mark.parametrize(
    "text", [" | ".join(f"item{n}" for n in range(100)), "again " * 100]
)
def test_lists_and_repetitive_text_stay_similar_after_appending_prose(text):
    base_sigs, extended_sigs = signatures(text, f"{text} {prose(0, 30)}")
    assert len(base_sigs & extended_sigs) / len(base_sigs | extended_sigs) > 0.7


def test_length_pruning_preserves_jaccard_similarity(spark):
    words = prose(0, 3000).split()
    texts = [
        " ".join(words[:length]) for length in (0, 9, 30, 280, 300, 320, 2000, 3000)
    ]
    pairs = frame(
        spark,
        [(left, right) for left in texts for right in texts],
        "a string, b string",
    )
    fingerprinted = with_fingerprints(pairs, {"one": "a", "other": "b"})
    for row in collect_records(
        fingerprinted.withColumn("near", jaccard_similarity("one", "other"))
    ):
        left, right = signatures(row["a"], row["b"])
        exact_jaccard = len(left & right) / len(left | right)
        assert row["near"] == (exact_jaccard if exact_jaccard >= 0.1 else 0)


def test_match_fingerprints_finds_every_pair(spark):
    texts = make_near_duplicate_texts()
    expected = brute_force_classes(dict(enumerate(signatures(*texts))), 0.8)
    assert to_sorted_tuples(match_fingerprints(documents(spark, texts))) == expected


def test_fingerprints_on_edge_case_documents(odd_documents):
    rows = collect_records(with_fingerprints(odd_documents, {"fingerprint": "text"}))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        decoded = np.frombuffer(
            b64decode(row["fingerprint"]["encoded"]), "<i4"
        ).tolist()
        assert (
            decoded
            == row["fingerprint"]["signatures"]
            == sorted(*signatures(row["text"] or ""))
        )
