"""Byte-level BPE encoding and decoding of documents, with tiktoken-compatible token ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.ragged import Ragged, lengths_to_offsets
from gaugehouse.llm.tokens.piece_cache import PieceCache
from gaugehouse.llm.tokens.pretokenizer import split_pieces
from gaugehouse.llm.tokens.vocabulary import Vocabulary
from gaugehouse.llm.workers import (
    Columns,
    prepare_workers,
    to_utf8,
    with_computed_columns,
)

CACHE_SLOTS = 2**20
COLUMN_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<int>",
    "decoded": "binary",
}


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder with a cache that each Python worker populates and reuses locally."""

    vocabulary: Vocabulary

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self.vocabulary.encode, CACHE_SLOTS)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        pieces, counts = split_pieces(texts)
        return self._cache.encode(pieces).joined(counts)

    def offsets(self, ids: Ragged) -> Ragged:
        """Return each token's starting byte offset within its text."""
        batch_offsets = lengths_to_offsets(self.vocabulary.tokens.lengths[ids.values])
        return ids.holding(
            (batch_offsets[:-1] - ids.spread(batch_offsets[ids.starts])).astype(
                np.int32
            )
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str] = ("n_tokens", "ids", "offsets"),
) -> DataFrame:
    """Encode each text and add the requested `columns`:

    - `n_tokens` and `ids`: an empty text has no tokens, and no special tokens are used.
    - `packed_ids`: the ids as little-endian unsigned 32-bit integers.
    - `offsets`: each token's starting byte offset in the UTF-8 text, for partial decoding.
    - `decoded`: the bytes decoded from the ids, to verify the round trip in the same pass.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode_batch(texts: Ragged) -> Columns:
        encoder = broadcast_encoder.value
        ids = encoder.encode(texts)
        result = {
            "n_tokens": ids.lengths,
            "ids": ids.to_list(),
            "packed_ids": ids.to_binary(),
        }
        if "offsets" in columns:
            result["offsets"] = encoder.offsets(ids).to_list()
        if "decoded" in columns:
            result["decoded"] = encoder.vocabulary.decode(ids).to_binary()
        return result

    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    return with_computed_columns(docs, encode_batch, schema, to_utf8("text"))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: Column | str = "ids"
) -> DataFrame:
    """Decode an array column of token ids into a binary `decoded` column.

    The output is binary because a slice of a text's ids may end mid-character. Null arrays and null
    ids produce no bytes. An out-of-vocabulary id fails the job.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return (
            broadcast_vocab.value.decode(Ragged.from_list(id_lists))
            .to_binary()
            .cast(pa.binary())
        )

    return df.withColumn("decoded", decode_ids(F.array_compact(ids)))


def ids_between(start: Column, end: Column) -> Column:
    """Select the `ids` whose `offsets` are in the byte range `[start, end)`, for `decode`."""
    offsets = F.col("offsets")
    return F.filter(
        "ids", lambda _, index: (offsets[index] >= start) & (offsets[index] < end)
    )
