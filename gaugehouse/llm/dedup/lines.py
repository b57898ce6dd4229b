"""Remove lines that occur in many documents, using an index lookup instead of a line-level join.

A line's key is the line stripped of leading and trailing ASCII whitespace, with A to Z lowercased.
Only 128-bit key hashes are shuffled to compute document frequencies. The counts are sharded by
hash, and each shard is built into a `CountTable` on an executor.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, compress
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.dedup.perfect_hash import CountTable
from gaugehouse.llm.workers import (
    Columns,
    summarize_partitions,
    unused_column_name,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.sources.scratch import materialize

KEYS_PER_SHARD = 500_000
MAX_SHARDS = 2**20
MAX_BROADCAST_BYTES = 2**26
PROBES_PER_LANE = 2_000_000
_BLANK_LINE_DIGEST = xxhash.xxh3_128_digest(b"")
_DOC_HASH_EXPR = "xxhash64(doc_id, text)"
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the line keys that occur in at least `min_documents` documents.

    `shards` is a materialized table with one row per non-empty shard: the shard number, its
    `CountTable`, and the sum of its counts as `postings`.
    """

    shards: DataFrame
    shard_count: int
    min_documents: int

    def size_in_bytes(self) -> int:
        """Return the total size of the arrays across all shards."""
        size_expr = (
            "coalesce(sum(length(bitmap) + length(fingerprints) + length(counts)), 0)"
        )
        return aggregate(self.shards, [], size=size_expr).first().size


def build_line_index(
    docs: DataFrame, min_documents: int = 1, *, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Index the document frequency of each non-empty key. Duplicate rows count separately."""
    key_counts = aggregate(_build_postings(docs), ["high", "low"], documents="count(*)")
    key_counts = materialize(key_counts.where(f"documents >= {min_documents}"))
    shard_count = min(max(1, ceil(key_counts.count() / keys_per_shard)), MAX_SHARDS)

    def build_shard(rows: pa.Table) -> pa.Table:
        counts = rows["documents"].to_numpy()
        table = CountTable.build(_extract_keys(rows), counts)
        metadata = {"shard": rows["shard"][0].as_py(), "postings": int(counts.sum())}
        return pa.Table.from_pylist([metadata | table.to_row()])

    by_shard = key_counts.selectExpr("*", _shard_expr(shard_count)).groupBy("shard")
    shards = by_shard.applyInArrow(
        build_shard, f"shard long, postings long, {CountTable.SCHEMA}"
    )
    return LineIndex(materialize(shards), shard_count, min_documents)


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    *,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from `text` every line whose key occurs in at least `min_documents` documents.

    Adds `n_lines` (the original line count) and `n_dropped`. Lines are split on line feeds, and
    blank lines are kept. A null or empty text counts as one empty line. No rows are dropped, even
    if their text becomes empty.

    If `index` is omitted, one is built from `docs`, excluding keys below `min_documents`. An index
    of up to `max_broadcast_bytes` is broadcast, so no text is shuffled. A larger index stays
    partitioned, and the line hashes are shuffled to its shards. Both give the same result.
    """
    index = index or build_line_index(docs, min_documents)
    if min_documents < max(index.min_documents, 1):
        raise ValueError(
            f"the index knows only lines of at least {index.min_documents} documents"
        )
    if index.size_in_bytes() <= max_broadcast_bytes:
        return _probe_broadcast(docs, index, min_documents)
    return _probe_partitioned(docs, index, min_documents)


def _probe_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    tables = {
        row.shard: CountTable.from_row(row.asDict()) for row in index.shards.collect()
    }
    tables_bc = docs.sparkSession.sparkContext.broadcast(tables)
    shard_count = index.shard_count

    def is_frequent(keys: np.ndarray) -> np.ndarray:
        return _probe_all(tables_bc.value, shard_count, keys) >= min_documents

    return with_computed_columns(
        docs,
        lambda texts: _remove_lines(texts, is_frequent),
        _RESULT_SCHEMA,
        to_utf8("text"),
    )


def _probe_all(
    tables: Mapping[int, CountTable], shard_count: int, keys: np.ndarray
) -> np.ndarray:
    shard_ids = (keys[:, 0] >> 1) % shard_count
    counts = np.zeros(len(keys), np.int64)
    for shard_id, table in tables.items():
        counts[shard_ids == shard_id] = table.probe(keys[shard_ids == shard_id])
    return counts


def _probe_partitioned(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Remove frequent lines by cogrouping probes with index shards, salting each shard by load."""
    probes = materialize(
        _build_postings(docs).selectExpr("*", _shard_expr(index.shard_count))
    )
    load_expr = f"postings + {probes.count() // index.shard_count}"
    shards = index.shards.selectExpr(
        "*", f"ceil(({load_expr}) / {PROBES_PER_LANE}) AS lanes"
    )
    # Safe to broadcast: two numbers per shard, and at most MAX_SHARDS shards.
    salted_probes = probes.join(
        F.broadcast(materialize(shards.select("shard", "lanes"))), "shard"
    )
    salted_probes = salted_probes.selectExpr(
        *probes.columns, "pmod(sender, lanes) AS lane"
    )
    shard_replicas = shards.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountTable.from_row(shard.to_pylist()[0]).probe(
            _extract_keys(probe_rows)
        )
        return probe_rows.select(["sender", "low"]).filter(counts >= min_documents)

    def remove_matched_lines(texts: Ragged, hits: pa.Array) -> Columns:
        frequent_hashes = Ragged.from_list(hits).values.view(np.uint64)
        return _remove_lines(texts, lambda keys: np.isin(keys[:, 1], frequent_hashes))

    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        shard_replicas.groupBy("shard", "lane")
    )
    matches = cogrouped.applyInArrow(probe_shard, "sender long, low long")
    doc_hash_col = unused_column_name(docs, "sender")
    hits_col = unused_column_name(docs, "hits")
    doc_hits = prepare_for_skew_join(
        aggregate(matches, ["sender"], hits="collect_set(low)").toDF(
            doc_hash_col, hits_col
        )
    )
    joined = docs.join(doc_hits, F.expr(f"{doc_hash_col} = {_DOC_HASH_EXPR}"), "left")
    return with_computed_columns(
        joined, remove_matched_lines, _RESULT_SCHEMA, to_utf8("text"), F.col(hits_col)
    ).drop(doc_hash_col, hits_col)


def _build_postings(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct non-empty line key.

    `sender` is the document hash; `high` and `low` are the two halves of the key hash.
    """

    def emit_postings(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, doc_hashes in batches:
            digest_sets = [
                set(map(_hash_line, lines)) - {_BLANK_LINE_DIGEST}
                for lines in _split_lines(texts)
            ]
            high, low = (
                _digests_to_keys(chain.from_iterable(digest_sets)).view(np.int64).T
            )
            repeated_doc_hashes = np.repeat(
                doc_hashes.to_numpy(), [*map(len, digest_sets)]
            )
            yield {"sender": repeated_doc_hashes, "high": high, "low": low}

    hashed_docs = docs.select(
        to_utf8("text").alias("text"), F.expr(f"{_DOC_HASH_EXPR} AS sender")
    )
    return summarize_partitions(
        hashed_docs, emit_postings, "sender long, high long, low long"
    )


def _remove_lines(
    texts: Ragged, is_frequent: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    doc_lines = _split_lines(texts)
    keys = _digests_to_keys(map(_hash_line, chain.from_iterable(doc_lines)))
    keep_masks = Ragged.of_lengths(~is_frequent(keys), [*map(len, doc_lines)])
    return {
        "text": [
            b"\n".join(compress(lines, mask))
            for lines, mask in zip(doc_lines, keep_masks, strict=True)
        ],
        "n_lines": keep_masks.lengths,
        "n_dropped": keep_masks.lengths - keep_masks.sums(),
    }


def _split_lines(texts: Ragged) -> list[list[bytes]]:
    return [text.tobytes().split(b"\n") for text in texts]


def _hash_line(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line.strip().lower())


def _digests_to_keys(digests: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _shard_expr(shard_count: int) -> str:
    return f"shiftrightunsigned(high, 1) % {shard_count} AS shard"
