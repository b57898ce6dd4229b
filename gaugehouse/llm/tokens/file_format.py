"""The token file format, which training code can read using only numpy.

The magic bytes are followed by arrays, each prefixed with its length in bytes (uint64). All values
are little-endian. The first array lists the token ids by descending frequency (uint32). It is
followed by frames of whole documents, each containing four arrays:

1. the document ids (int64); documents with a null id come first and are omitted from this array;
2. the token count of each document (uint32);
3. the Stream VByte control bytes of the token ranks (indices into the first array);
4. the corresponding Stream VByte data bytes.

The 256 most frequent tokens therefore take 1.25 bytes each, regardless of their ids.
"""

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.tokens import stream_vbyte

MAGIC = b"TOKSVB01"
_LENGTH_PREFIX_BYTES = 8

Frame = tuple[pa.Array, Ragged]
"""A batch of document ids and the token ids of each document."""


def write_frames(
    stream: BinaryIO, ids_by_rank: np.ndarray, frames: Iterable[Frame]
) -> int:
    """Write a complete token file and return the number of tokens written."""
    rank_by_id = np.argsort(ids_by_rank).astype(np.uint32)
    stream.write(MAGIC)
    _write_array(stream, ids_by_rank.astype("<u4"))
    n_tokens = 0
    for doc_ids, tokens in frames:
        _write_array(stream, doc_ids.drop_null().to_numpy().astype("<i8"))
        _write_array(stream, tokens.lengths.astype("<u4"))
        for part in stream_vbyte.encode(rank_by_id.take(tokens.values)):
            _write_array(stream, part)
        n_tokens += len(tokens.values)
    return n_tokens


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield each frame. Raises ValueError if the stream is not a token file or is truncated."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    ids_by_rank = _read_array(stream, "<u4")
    while length_prefix := stream.read(_LENGTH_PREFIX_BYTES):
        non_null_ids = _read_array(stream, "<i8", length_prefix)
        lengths = _read_array(stream, "<u4")
        control = _read_array(stream, "u1")
        data = _read_array(stream, "u1")
        ranks = stream_vbyte.decode(control, data, int(lengths.sum()))
        doc_ids = [
            pa.nulls(len(lengths) - len(non_null_ids), pa.int64()),
            pa.array(non_null_ids),
        ]
        yield pa.concat_arrays(doc_ids), Ragged.of_lengths(
            ids_by_rank.take(ranks), lengths
        )


def _write_array(stream: BinaryIO, array: np.ndarray) -> None:
    stream.write(array.nbytes.to_bytes(_LENGTH_PREFIX_BYTES, "little"))
    stream.write(array.tobytes())


def _read_array(stream: BinaryIO, dtype: str, length_prefix: bytes = b"") -> np.ndarray:
    length_prefix = length_prefix or stream.read(_LENGTH_PREFIX_BYTES)
    expected_bytes = int.from_bytes(length_prefix, "little")
    content = stream.read(expected_bytes)
    if len(length_prefix) < _LENGTH_PREFIX_BYTES or len(content) < expected_bytes:
        raise ValueError("the token file is cut off")
    return np.frombuffer(content, dtype)
