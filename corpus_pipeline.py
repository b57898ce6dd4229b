"""From raw documents to token ids: filter, deduplicate lines and documents, mix, and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels`
tables. Every stage but the last returns only the columns of `documents`. See the underlying
operators for how nulls, empty texts, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm import queries
from gaugehouse.llm.dedup.lines import drop_frequent_lines
from gaugehouse.llm.dedup.minhash import jaccard_join, deduplicate_by_class
from gaugehouse.llm.mixing import apply_mix, plan_mix
from gaugehouse.llm.quality.classifier import score_quality
from gaugehouse.llm.tokens import bpe
from gaugehouse.llm.tokens.vocabulary import Vocabulary
from gaugehouse.session import build_session
from gaugehouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier trained on the labelled corpus."""
    scored_df = score_quality(docs, queries.trained_quality_model(spark, sf_dir))
    return scored_df.where("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. This may leave a document empty."""
    cleaned_df = drop_frequent_lines(docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    duplicate_classes = jaccard_join(docs, count_links=False)
    return deduplicate_by_class(docs.select(DOCUMENT_COLUMNS), duplicate_classes)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving their ids."""
    return apply_mix(
        docs.select(DOCUMENT_COLUMNS), plan_mix(docs, queries.SOURCE_WEIGHTS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level token ids, with digests of the ids and the decoded bytes."""
    vocabulary = Vocabulary.read(queries.tokenizer_path(queries.BYTE_VOCABULARY))
    encoded_df = bpe.encode(
        docs, vocabulary, ("n_tokens", "ids", "packed_ids", "decoded")
    )
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", *queries.ROUND_TRIP_DIGESTS, "lang", "source", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_round_trip", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of `documents` and `labels`"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
