"""Unsupervised quality rules based on how far a text diverges from a language's typical prose.

Each text is described by two histograms: characters by class, and words by frequency rank band in
a language (the most frequent word, the next two, the next four and so on, plus a bin for all other
words). Each histogram is compared with the language's reference using Jensen-Shannon distance.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.literals import number_array_literal
from gaugehouse.llm.arrays.hashing import hash_strings
from gaugehouse.llm.arrays.ragged import Ragged, find_sorted_indices
from gaugehouse.llm.frames import count_docs_by_language
from gaugehouse.llm.quality.statistics import CharacterClass, TextStatistics, histograms
from gaugehouse.llm.workers import (
    Columns,
    summarize_partitions,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.operators.columns import aggregate

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RANK_BANDS = 5
COMMON_WORDS = 2**RANK_BANDS - 1
DOCUMENTS_PER_COMMON_WORD = 20
SHARE_STEPS = 500
_SLICES_PER_AGGREGATION = 8
# `kind` identifies what a row counts: documents by their quantised ratio of a character class
# (one kind per class), occurrences of one word (_WORD), or total words (_ALL_WORDS).
_WORD = len(CharacterClass)
_ALL_WORDS = len(CharacterClass) + 1
_COUNTS_SCHEMA = pa.schema(
    {
        "language": pa.int32(),
        "kind": pa.int32(),
        "item": pa.binary(),
        "found": pa.int64(),
    }
)
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageReference:
    """A language's common words, by descending frequency, and its two reference histograms."""

    common_words: tuple[str, ...]
    word_shares: np.ndarray
    character_shares: np.ndarray


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum allowed distance between a histogram and its reference.

    Sampling noise adds a squared distance proportional to 1 / n for a histogram of n items, so
    `chance` / n is added to the squared `distance`. Histograms below `min_items` always pass.
    """

    distance: float
    chance: float
    min_items: int

    def allows(self, distances: np.ndarray, n_items: np.ndarray) -> np.ndarray:
        """Return whether each histogram is within the limit or has too few items to evaluate."""
        max_squared_distance = self.distance**2 + self.chance / np.maximum(n_items, 1)
        return (n_items < self.min_items) | (distances**2 <= max_squared_distance)


CHARACTER_LIMIT = DistanceLimit(distance=0.2, chance=20.0, min_items=100)
WORD_LIMIT = DistanceLimit(distance=0.19, chance=3.0, min_items=25)


def jensen_shannon(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's distance (0 to 1) from the expected distribution; 0 for all-zero rows."""
    totals = counts.sum(axis=1, keepdims=True)
    observed = np.where(totals > 0, counts / np.maximum(totals, 1), expected)
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def learn_references(
    docs: DataFrame, *, min_documents: int = 10
) -> dict[str, LanguageReference]:
    """Build a reference for each `lang` from all its documents that pass the base rules.

    Languages with fewer than `min_documents` passing documents are skipped. Character ratios are
    medians across documents, so they are robust to outliers. Word counts are pre-aggregated before
    the shuffle. A common word must occur at least once per `DOCUMENTS_PER_COMMON_WORD` documents,
    so the number of words to rank does not grow with the corpus.
    """
    doc_counts = count_docs_by_language(docs)
    languages = list(doc_counts)

    def count_partition(batches: Iterator[tuple]) -> Iterator[Columns]:
        tables = (
            _count_reference_items(texts, labels, languages)
            for texts, labels in batches
        )
        while chunk := list(islice(tables, _SLICES_PER_AGGREGATION)):
            grouped = pa.concat_tables(chunk).group_by(
                _COUNTS_SCHEMA.names[:-1], use_threads=False
            )
            summed = grouped.aggregate([("found", "sum")]).rename_columns(
                {"found_sum": "found"}
            )
            yield from summed.to_batches()

    labelled = docs.where("lang IS NOT NULL").select(
        to_utf8("text").alias("text"), "lang"
    )
    partial = summarize_partitions(
        labelled, count_partition, "language int, kind int, item binary, found long"
    )
    totals = aggregate(partial, ["language", "kind", "item"], found="sum(found)")
    doc_count_expr = f"{number_array_literal(doc_counts.values(), 'bigint')}[language]"
    is_rare_word = (
        f"kind = {_WORD} AND found * {DOCUMENTS_PER_COMMON_WORD} < {doc_count_expr}"
    )
    ranked = totals.where(f"NOT ({is_rare_word})").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY language, kind ORDER BY found DESC, item) AS place",
    )
    by_language = {}
    for row in ranked.where(f"place <= {max(SHARE_STEPS + 1, COMMON_WORDS)}").collect():
        item_counts = by_language.setdefault(
            languages[row.language], {_WORD: {}}
        ).setdefault(row.kind, {})
        item_counts[bytes(row.item)] = row.found
    return {
        language: _build_reference(counts)
        for language, counts in sorted(by_language.items())
        if sum(counts[CharacterClass.SMALL_LETTER].values()) >= min_documents
    }


def apply_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add the base `TextStatistics` counts, the reference distances and the pass/fail flags.

    `base_failed` flags texts with fewer than `MIN_WORDS` words (including empty texts) or more than
    `MAX_REPEAT_PERCENT` of their words in repeated n-grams. Any other text is `kept` if both
    histograms are within their limits for the nearest reference, so a wrong or null `lang` is
    tolerated. That reference is `nearest_lang`, with ties going to the first; `character_distance`
    and `word_distance` are measured against it. The word limit is skipped if a text's `lang` has no
    reference. If `references` is empty, these three columns are null and only the base rules apply.
    """

    def evaluate_rules(texts: Ragged, unknown_language: pa.Array) -> Columns:
        stats = TextStatistics(texts)
        failed = _fails_base_rules(stats)
        columns = {name: getattr(stats, name) for name in _BASE_COUNTS}
        nearest = character_distance = word_distance = pa.nulls(len(texts))
        passed = ~failed
        if references:
            nearest, character_distance, word_distance = _find_nearest_language(
                stats, references
            )
            passed &= character_limit.allows(
                character_distance, stats.characters.sum(axis=1)
            )
            passed &= word_limit.allows(word_distance, stats.n_words) | np.asarray(
                unknown_language
            )
        return columns | {
            "base_failed": failed,
            "kept": passed,
            "nearest_lang": nearest,
            "character_distance": character_distance,
            "word_distance": word_distance,
        }

    schema = (
        f"{', '.join(f'{name} long' for name in _BASE_COUNTS)}, base_failed boolean, kept boolean, "
        "nearest_lang string, character_distance double, word_distance double"
    )
    is_unknown_language = F.col("lang").isNotNull() & ~F.col("lang").isin(
        list(references)
    )
    return with_computed_columns(
        docs, evaluate_rules, schema, to_utf8("text"), is_unknown_language
    )


def _fails_base_rules(stats: TextStatistics) -> np.ndarray:
    repetitive = 100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    return (stats.n_words < MIN_WORDS) | repetitive


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _rank_bands(n_words: int) -> np.ndarray:
    return np.log2(np.arange(1, n_words + 1)).astype(np.intp)


def _count_reference_items(
    texts: Ragged, labels: pa.Array, languages: list[str]
) -> pa.Table:
    """Return unaggregated count rows for the texts that pass the base rules."""
    stats = TextStatistics(texts)
    passed = ~_fails_base_rules(stats)
    lang_ids = pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()[passed]
    char_counts = stats.characters[passed]
    n_words = stats.n_words[passed]
    bins = np.rint(
        SHARE_STEPS * char_counts / char_counts.sum(axis=1, keepdims=True)
    ).astype(int)

    def build_rows(row_lang_ids: np.ndarray, kind: int, items, counts) -> pa.Table:
        n_rows = len(row_lang_ids)
        columns = [
            row_lang_ids,
            np.full(n_rows, kind, np.int32),
            items,
            np.full(n_rows, counts),
        ]
        return pa.table(columns, schema=_COUNTS_SCHEMA)

    words = stats.words.to_binary().filter(stats.hashes.spread(passed))
    return pa.concat_tables(
        [
            *(
                build_rows(lang_ids, kind, bins[:, kind].astype(bytes), 1)
                for kind in CharacterClass
            ),
            build_rows(np.repeat(lang_ids, n_words), _WORD, words, 1),
            build_rows(lang_ids, _ALL_WORDS, [b""] * len(lang_ids), n_words),
        ]
    )


def _build_reference(counts: Mapping[int, Mapping[bytes, int]]) -> LanguageReference:
    medians = np.zeros(len(CharacterClass))
    for kind in CharacterClass:
        bins = list(map(int, counts[kind]))
        doc_counts = list(counts[kind].values())
        medians[kind] = np.quantile(
            bins, 0.5, weights=doc_counts, method="inverted_cdf"
        )
    freqs = {
        word: n
        for word, n in counts[_WORD].items()
        if any(map(str.isalpha, word.decode()))
    }
    common = sorted(freqs, key=lambda word: (-freqs[word], word))[:COMMON_WORDS]
    bands = np.bincount(
        _rank_bands(len(common)), [freqs[word] for word in common], RANK_BANDS + 1
    )
    bands[-1] = counts[_ALL_WORDS][b""] - bands.sum()
    words = tuple(word.decode() for word in common)
    return LanguageReference(
        words, bands / bands.sum(), medians / max(medians.sum(), 1)
    )


def _find_nearest_language(
    stats: TextStatistics, references: Mapping[str, LanguageReference]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest language by summed distance, along with both distances."""
    common_hashes = [
        hash_strings(Ragged.of_strings(ref.common_words)) for ref in references.values()
    ]
    vocabulary = np.unique(np.concatenate(common_hashes))
    indices = stats.hashes.holding(find_sorted_indices(vocabulary, stats.hashes.values))
    indices = indices.where(indices.values >= 0)

    distances = np.empty((len(references), 2, len(indices)))
    for row, reference, hashes in zip(
        distances, references.values(), common_hashes, strict=True
    ):
        bands = np.full(len(vocabulary), RANK_BANDS)
        bands[find_sorted_indices(vocabulary, hashes)] = _rank_bands(len(hashes))
        band_counts = histograms(indices.holding(bands[indices.values]), RANK_BANDS + 1)
        band_counts[:, -1] += stats.n_words - indices.lengths
        row[0] = jensen_shannon(stats.characters, reference.character_shares)
        row[1] = jensen_shannon(band_counts, reference.word_shares)
    nearest = distances.sum(axis=1).argmin(axis=0)
    character_distance, word_distance = distances[nearest, :, np.arange(len(indices))].T
    return (
        np.array(list(references), object)[nearest],
        character_distance,
        word_distance,
    )
