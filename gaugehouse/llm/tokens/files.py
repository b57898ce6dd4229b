"""Tokenize a corpus into compact binary files sorted by document id, and read them back.

Each task writes one uniquely named file (see `file_format`). The `manifest` Parquet table, which
Spark commits once all tasks finish, lists the files in order. Orphaned files from failed or retried
tasks are not listed in the manifest and are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.arrays.words import split_words
from gaugehouse.llm.tokens.file_format import read_frames, write_frames
from gaugehouse.llm.tokens.piece_cache import PieceCache
from gaugehouse.llm.workers import (
    Columns,
    prepare_workers,
    summarize_partitions,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.operators.columns import aggregate
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import materialize

CACHE_SLOTS = 2**21
_WORDS_PER_CALL = 128
_MANIFEST_SCHEMA = "position int, file string, n_tokens long"


@dataclass(frozen=True)
class TextTokenizer:
    """A wrapper around a Hugging Face `tokenizers` tokenizer, built from its JSON `definition`.

    Set `by_word` only if the tokenizer, like those of BERT and CLIP, discards whitespace, never
    merges across it, and splits where punctuation follows a letter. Each distinct word is then
    encoded once and cached, which produces the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @staticmethod
    def read(path: str, *, by_word: bool = False) -> "TextTokenizer":
        """Read a local `tokenizer.json` file."""
        return TextTokenizer(Path(path).read_text(encoding="utf-8"), by_word)

    def id_count(self) -> int:
        """Return the maximum token id plus one."""
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, with no added special tokens, padding or truncation."""
        if self.by_word:
            words, counts = split_words(texts, self._signs_after_letters(texts.values))
            return self._cache.encode(words).joined(counts)
        encoded = (
            self._library.encode(text, add_special_tokens=False)
            for text in _to_strings(texts)
        )
        return Ragged.of_lists([encoding.ids for encoding in encoded], np.int32)

    def _signs_after_letters(self, data: np.ndarray) -> np.ndarray:
        lower = data | 0x20
        return self._is_sign.take(data) & np.roll(
            (lower >= ord("a")) & (lower <= ord("z")), 1
        )

    @cached_property
    def _is_sign(self) -> np.ndarray:
        """Byte mask of ASCII punctuation not used in any added token, such as `<|endoftext|>`."""
        added_chars = "".join(
            map(str, self._library.get_added_tokens_decoder().values())
        )
        return np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in added_chars],
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(partial(_encode_words, self._library), CACHE_SLOTS)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: TextTokenizer, end_id: int
) -> None:
    """Encode each text, append `end_id`, and write the tokens to `folder` by ascending `doc_id`.

    Token ids are ranked by corpus frequency, with ties broken by id. An empty text produces only
    `end_id`. Null document ids sort first, and rows with duplicate ids are all written, ordered by
    a hash of their tokens. The folder must be accessible to Arrow from the executors (shared disk,
    HDFS, S3, GCS or Azure) and must not already contain token files.
    """
    target = Folder(docs.sparkSession, folder)
    if target.exists("manifest"):
        raise FileExistsError(f"{target.path} holds token files already")
    location = target.path
    id_count = max(tokenizer.id_count(), end_id + 1)
    id_type = np.min_scalar_type(id_count - 1)
    staged = materialize(
        _tokenize_documents(docs, tokenizer, end_id, id_type), compression="zstd"
    )
    ids_by_rank = np.argsort(
        -_count_token_frequencies(staged, id_count, id_type), kind="stable"
    )

    def write_partition(batches: Iterator[tuple]) -> Iterator[Columns]:
        frames = (
            (ids, Ragged.from_binary(packed.to_binary(), id_type))
            for packed, ids in batches
        )
        if first_frame := next(frames, None):
            partition_id = TaskContext.get().partitionId()
            filename = f"tokens-{partition_id:06d}-{uuid4().hex}.svb"
            fs, path = _resolve_filesystem(location)
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}") as stream:
                n_tokens = write_frames(
                    stream, ids_by_rank, chain([first_frame], frames)
                )
            yield {
                "position": [partition_id],
                "file": [filename],
                "n_tokens": [n_tokens],
            }

    ordered = staged.orderBy("doc_id", "tie_break").select("tokens", "doc_id")
    summarize_partitions(ordered, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{location}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers. The
    job fails if a file's token count does not match the manifest.
    """
    prepare_workers(spark)
    location = Folder(spark, folder).path
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    # The manifest has only one small row per write task, so an unpartitioned window is safe.
    files = manifest.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY position) - n_tokens AS start"
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                for doc_ids, tokens in read_frames(stream):
                    yield _build_document_batch(doc_ids, tokens, start, packed)
                    start += len(tokens.values)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold {entry['n_tokens']} tokens"
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files.repartition(max(manifest.count(), 1)).mapInArrow(read_files, schema)


def _to_strings(texts: Ragged) -> list[str]:
    return (
        texts.to_binary()
        .view(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _encode_words(library: Tokenizer, words: Ragged) -> Ragged:
    strings, ids, counts = _to_strings(words), [], []
    for start in range(0, len(strings), _WORDS_PER_CALL):
        batch = strings[start : start + _WORDS_PER_CALL]
        encoding = library.encode(batch, is_pretokenized=True, add_special_tokens=False)
        ids += encoding.ids
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    return Ragged.of_lengths(np.array(ids, np.int32), np.concatenate(counts))


def _tokenize_documents(
    docs: DataFrame, tokenizer: TextTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize each document, packing its ids in the smallest dtype that fits the vocabulary."""
    uncached_tokenizer = replace(tokenizer)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(uncached_tokenizer)

    def tokenize(texts: Ragged) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts).padded(end_id, after=1)
        return {"tokens": ids.holding(ids.values.astype(id_type)).to_binary()}

    tokenized = with_computed_columns(
        docs.select("doc_id", "text"), tokenize, "tokens binary", to_utf8("text")
    )
    return tokenized.selectExpr(
        "CAST(doc_id AS BIGINT)", "xxhash64(tokens) AS tie_break", "tokens"
    )


def _count_token_frequencies(
    staged: DataFrame, id_count: int, id_type: np.dtype
) -> np.ndarray:
    def count_ids(batches: Iterator[tuple]) -> Iterator[Columns]:
        totals = np.zeros(id_count, np.int64)
        for (packed,) in batches:
            totals += np.bincount(packed.values.view(id_type), minlength=id_count)
        yield {"id": np.flatnonzero(totals), "found": totals[totals > 0]}

    partial_counts = summarize_partitions(
        staged.select("tokens"), count_ids, "id long, found long"
    )
    token_counts = aggregate(partial_counts, ["id"], found="sum(found)").toArrow()
    frequencies = np.zeros(id_count, np.int64)
    frequencies[token_counts["id"].to_numpy()] = token_counts["found"].to_numpy()
    return frequencies


def _build_document_batch(
    doc_ids: pa.Array, tokens: Ragged, start: int, packed: bool
) -> pa.RecordBatch:
    if packed:
        ids = tokens.to_binary().cast(pa.binary())
    else:
        ids = tokens.to_list().cast(pa.list_(pa.int32()))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": start + tokens.starts,
            "n_tokens": tokens.lengths,
            "ids": ids,
        }
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
