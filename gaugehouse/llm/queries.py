"""Queries that run the operators with production settings, each taking `(spark, data_dir)`.

`data_dir` contains the `documents`, `labels` and `pages` tables. Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.llm.dedup.lines import drop_frequent_lines
from gaugehouse.llm.dedup.minhash import jaccard_join
from gaugehouse.llm.html.extraction import extract_main_text, fit_labeller
from gaugehouse.llm.language_id import fit_language_model, identify_language
from gaugehouse.llm.mixing import cycling_weights, plan_mix
from gaugehouse.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from gaugehouse.llm.quality.rules import apply_rules, learn_references
from gaugehouse.llm.tokens import bpe
from gaugehouse.llm.tokens.files import (
    TextTokenizer,
    read_token_files,
    write_token_files,
)
from gaugehouse.llm.tokens.vocabulary import Vocabulary
from gaugehouse.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = cycling_weights((5, 2, 1))
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
HELD_OUT_FOR_QUALITY = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
HELD_OUT_FOR_LANGUAGE = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
ROUND_TRIP_DIGESTS = (
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(
        f"NOT ({HELD_OUT_FOR_QUALITY})"
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, trained_quality_model(spark, data_dir)).selectExpr(
        "doc_id", f"{HELD_OUT_FOR_QUALITY} AS held_out", "score", "predicted"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus, with at most three copies per document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    vocabulary = Vocabulary.read(tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(docs, vocabulary, ("n_tokens", "packed_ids", "decoded"))
    return encoded.selectExpr("doc_id", "n_tokens", *ROUND_TRIP_DIGESTS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(f"NOT ({HELD_OUT_FOR_LANGUAGE})"))
    return identify_language(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT_FOR_LANGUAGE} AS held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances to the nearest language and `kept` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return apply_rules(docs, learn_references(docs)).drop("text", "lang")


def token_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back for per-document offsets and checksums.

    The files are temporary unless `work_dir` is provided.
    """
    folder = work_dir or create_scratch_folder(spark)
    tokenizer = TextTokenizer.read(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer, END_OF_DOCUMENT
    )
    return read_token_files(spark, folder, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and cleaned-text digests."""
    return drop_frequent_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
