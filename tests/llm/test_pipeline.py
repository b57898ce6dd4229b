"""Tests for each stage of the corpus pipeline. The low-quality text is synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from gaugehouse.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    by_id,
    collect_records,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, frame

FOOTER = "Read more of these stories in the archive."


def test_each_stage_produces_expected_output(
    spark, medium_dir, sample_documents, sample_quality
):
    good_texts = [
        doc["text"] for doc in sample_documents if sample_quality.get(doc["doc_id"])
    ]
    texts = [
        *{
            text[-200:]: " ".join(text.split()) for text in good_texts if text[2000:]
        }.values()
    ][:20]
    rows = [
        (100 + n, f"{text}\n{FOOTER}", "en", "web", 0) for n, text in enumerate(texts)
    ]
    rows += [
        (200, " ".join(f"{word}###" for word in texts[0].split()), "en", "web", 0),
        (201, f"{texts[1]} And more.", "en", "web", 0),
        (202, texts[2][:1000], "en", "rare", 0),
    ]
    docs = frame(spark, rows + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_conflicting_columns(docs), medium_dir))
        outputs.append(collect_records(docs))
    filtered, cleaned, deduped = map(by_id, outputs[:3])
    mixed, encoded = outputs[3:]

    assert {*range(100, 120), 201, 202} <= set(filtered) and 200 not in filtered
    assert set(cleaned) == set(filtered)
    assert (cleaned[100]["text"], cleaned[100]["n_chars"]) == (texts[0], len(texts[0]))
    assert {101, 102, 202} <= set(deduped) and 201 not in deduped
    assert [row["doc_id"] for row in mixed].count(202) == 3
    digests = sorted(sha256(row["text"].encode()).hexdigest() for row in mixed)
    assert sorted(row["decoded_sha256"] for row in encoded) == digests


def test_empty_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([], "doc_id long, quality int"), tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
