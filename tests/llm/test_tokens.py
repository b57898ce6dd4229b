"""Tests for byte-level BPE and token files, checked against tiktoken and Hugging Face tokenizers."""

import io
from base64 import b64decode
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugehouse.llm import queries
from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.tokens import bpe, file_format, stream_vbyte
from gaugehouse.llm.tokens.files import (
    TextTokenizer,
    read_token_files,
    write_token_files,
)
from gaugehouse.llm.tokens.piece_cache import PieceCache
from gaugehouse.llm.tokens.pretokenizer import split_pieces
from gaugehouse.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, collect_records
from tests.support import frame, read_rows, to_sorted_tuples

PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [
    *"'stmdlrevSé1²!.,<|_ \n\t\xa0\x1c\x85́Σ東😀",
    "'ll",
    "'re",
    "<|endoftext|>",
    "a" * 70,
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(Vocabulary.read(queries.tokenizer_path(queries.BYTE_VOCABULARY)))


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = (
        Path(queries.tokenizer_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer.read(
        queries.tokenizer_path(queries.WORD_TOKENIZER), by_word=True
    )


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    hf_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def to_lists(rows: Ragged) -> list[list[int]]:
    return [row.tolist() for row in rows]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(text)
        for length in range(7)
        for text in product("'slx1! \n", repeat=length)
    ]
    pieces, counts = split_pieces(Ragged.of_strings(texts))
    expected = [*map(regex.compile(PRETOKENIZE_PATTERN).findall, texts)]
    assert counts.tolist() == [*map(len, expected)]
    assert pieces.lengths.tolist() == [
        len(piece) for matches in expected for piece in matches
    ]


@thorough_settings
@given(TEXTS)
def test_bpe_matches_tiktoken_and_round_trips(encoder, tiktoken_ids, texts):
    ids = encoder.encode(Ragged.of_strings(texts))
    assert to_lists(ids) == [*map(tiktoken_ids, texts)]
    assert [str(row, "utf-8") for row in encoder.vocabulary.decode(ids)] == texts


def test_classification_of_recent_unicode_letters_matches_tiktoken(
    encoder, tiktoken_ids
):
    text = "".join(f"{chr(code_point)}'s" for code_point in range(0x10000, 0x20000, 3))
    assert to_lists(encoder.encode(Ragged.of_strings([text]))) == [tiktoken_ids(text)]


def test_piece_cache_reduces_encode_calls_and_stays_correct_on_overflow(encoder):
    miss_counts = []

    def encode(pieces):
        miss_counts.append(len(pieces))
        return encoder.vocabulary.encode(pieces)

    cache = PieceCache(encode, slots=128)
    for seed in [0] * 10 + list(range(30)):
        pieces = Ragged.of_strings(prose(seed, 40).split())
        assert to_lists(cache.encode(pieces)) == to_lists(
            encoder.vocabulary.encode(pieces)
        )
    assert len(miss_counts) < 34


def test_bpe_round_trip_query(spark, small_dir, tiktoken_ids):
    def make_expected_row(doc):
        ids = tiktoken_ids(doc["text"])
        text = doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text).hexdigest(),
        )

    rows = read_rows(small_dir, "documents")
    assert to_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sorted(
        map(make_expected_row, rows)
    )


def test_bpe_round_trip_on_edge_case_documents(odd_documents, encoder, tiktoken_ids):
    rows = collect_records(
        bpe.decode(bpe.encode(odd_documents, encoder.vocabulary), encoder.vocabulary)
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["ids"] == tiktoken_ids(row["text"] or "")
        assert row["n_tokens"] == len(row["ids"]) == len(row["offsets"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_offsets_support_partial_decoding(spark, encoder):
    encoded = bpe.encode(
        documents(spark, ["é one two three", "abcdef six"]), encoder.vocabulary
    )
    decoded = bpe.decode(
        encoded, encoder.vocabulary, bpe.ids_between(F.lit(6), F.lit(10))
    )
    assert to_sorted_tuples(decoded, "decoded") == [(b" six",), (b" two",)]


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, encoder):
    df = frame(spark, [(None,), ([None, 0],)], "ids array<int>")
    assert to_sorted_tuples(bpe.decode(df, encoder.vocabulary), "decoded") == [
        (b"",),
        (b"!",),
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        encoder.vocabulary.decode(Ragged.of_lists([[-1]], np.int32))


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7, 0, 0, 0]


@thorough_settings
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_stream_vbyte_round_trip(numbers):
    control, data = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_read_frames_rejects_truncated_file():
    file = io.BytesIO()
    frames = [(pa.array([5]), Ragged.of_lists([[2, 0, 1]], np.int32))]
    file_format.write_frames(file, np.array([2, 1, 0]), frames)
    with pytest.raises(ValueError, match="cut off"):
        list(file_format.read_frames(io.BytesIO(file.getvalue()[:-1])))


@thorough_settings
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    assert to_lists(tokenizer.encode(Ragged.of_strings(texts))) == [
        *map(library_ids, texts)
    ]


def test_token_files_store_corpus_in_order_and_orphan_files_are_ignored(
    spark, small_dir, library_ids, tmp_path
):
    output_dir = tmp_path / "token files"
    output_dir.mkdir()
    (output_dir / "tokens-000000-lost.svb").write_bytes(
        b"made up: what a lost task left behind"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = to_sorted_tuples(
            queries.token_files(spark, small_dir, work_dir=str(output_dir))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    docs = sorted(read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected_ids = [[*library_ids(doc["text"]), 2] for doc in docs]
    entries = zip(
        docs, accumulate(map(len, expected_ids), initial=0), expected_ids, strict=False
    )
    assert actual == [
        (doc["doc_id"], offset, len(ids), crc32(pack_token_ids(ids)))
        for doc, offset, ids in entries
    ]

    files = sorted(path for path in output_dir.glob("*.svb") if "lost" not in path.name)
    buffers = [io.BytesIO(path.read_bytes()) for path in files]
    frames = [
        tokens for buffer in buffers for _, tokens in file_format.read_frames(buffer)
    ]
    assert (
        len(files) > 1
        and [row for tokens in frames for row in to_lists(tokens)] == expected_ids
    )
    top_token_id = np.frombuffer(
        files[0].read_bytes(), "<u4", 1, len(file_format.MAGIC) + 8
    )
    assert top_token_id == np.bincount(np.concatenate(expected_ids)).argmax()


def test_token_files_round_trip_on_edge_case_documents(spark, odd_documents, tmp_path):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    hf_tokenizer = Tokenizer.from_file(path)
    eos_id = 70_000
    write_token_files(odd_documents, str(tmp_path), TextTokenizer.read(path), eos_id)
    rows = sorted(
        collect_records(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    expected = to_sorted_tuples(
        [
            (row[0], [*hf_tokenizer.encode(row[1] or "").ids, eos_id])
            for row in EDGE_CASE_ROWS
        ]
    )
    assert to_sorted_tuples([(row["doc_id"], row["ids"]) for row in rows]) == expected
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in expected]
    assert [row["start"] for row in rows[1:]] == [
        *accumulate(row["n_tokens"] for row in rows[:-1])
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            odd_documents, str(tmp_path), TextTokenizer.read(path), eos_id
        )


def test_empty_input(spark, no_documents, encoder, tokenizer, tmp_path):
    assert bpe.encode(no_documents, encoder.vocabulary).collect() == []
    write_token_files(no_documents, str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
