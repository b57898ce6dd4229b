"""Mix sources to target weights using systematic sampling.

A document's expected number of copies is its source's target divided by the source's size. The
expected counts are accumulated per source from a single random offset, and a document is emitted
once for each integer that its interval of the running total crosses. Its copy count is therefore
the expected count rounded up or down. Because documents are sorted by size, the number of words
sampled from a source differs from the target by less than the length of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.literals import number_array_literal
from gaugehouse.llm.arrays.words import WORD_PATTERN
from gaugehouse.llm.frames import join_summary, with_running_total
from gaugehouse.llm.workers import unused_column_name
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.numbering import with_row_number
from gaugehouse.sources.scratch import materialize

Weights = Callable[[DataFrame], DataFrame]
"""A function that adds a `weight` column to a DataFrame with one row per `source`."""

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "DECIMAL(18, 12)"


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = sources.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()],
            "name string, weight double",
        )
        return sources.join(weights_df, F.expr("source <=> name"), "left").fillna(
            0.0, "weight"
        )

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [F.asc_nulls_last("source")], "place", first=0
        )
        cycle = number_array_literal(map(float, weights), "double")
        return numbered.selectExpr(
            "*", f"{cycle}[CAST(place % {len(weights)} AS INT)] AS weight"
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `share` times the corpus word count.

    The word budget is split across sources by weight. Each target is capped at `max_copies` times
    the source's size; the excess is redistributed by weight, or dropped if all sources are capped.

    Returns `doc_id`, `source`, `text_hash`, `size` (word count), `source_size`, `target`, `copies`
    and `taken` (words across all copies). Null is treated as its own source. Texts without words
    are never sampled. Rows with the same id, source and text are planned together and all get the
    same `copies`. Ties in size are broken by hash, so the plan depends only on the rows and seed.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select("doc_id", "source", _text_hash(), size.alias("size"))
    unique_docs = materialize(
        aggregate(doc_sizes, doc_sizes.columns, words="sum(size)")
    )
    sources = aggregate(
        unique_docs, ["source"], documents="count(*)", source_size="sum(words)"
    )
    targets = _compute_word_targets(materialize(weights(sources)), share, max_copies)

    # Wrap the source in a struct to make the join null-safe.
    join_key = "struct(source) AS origin"
    with_expected = join_summary(
        unique_docs.selectExpr(
            "*", join_key, f"xxhash64(doc_id, text_hash, {seed}) AS draw"
        ),
        targets.selectExpr(join_key, "documents", "source_size", "target"),
        "origin",
        row_count="documents",
        spread_by=["draw"],
    ).selectExpr(
        "*",
        f"CAST(IF(size = 0, 0, target / source_size) AS {_DECIMAL_TYPE}) AS expected",
    )
    running_totals = with_running_total(
        with_expected,
        "expected",
        group="origin",
        order=["words", "draw", "doc_id"],
        name="reached",
    )
    offset = f"CAST(pmod(xxhash64(source, {seed}), {10**12}) / 1e12 AS {_DECIMAL_TYPE})"
    copies_expr = f"floor({offset} + reached) - floor({offset} + reached - expected)"
    return running_totals.selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        f"CAST({copies_expr} AS INT) AS copies",
        "copies * words AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its copy count in the plan."""
    key = unused_column_name(docs, "key")
    copies = unused_column_name(docs, "copies")
    sampled = plan.where("copies > 0").selectExpr(
        f"struct(doc_id, source, text_hash) AS {key}", f"copies AS {copies}"
    )
    joined = docs.withColumn(key, F.struct("doc_id", "source", _text_hash())).join(
        sampled, key
    )
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(
        key, copies
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _compute_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling, so uncapped sources absorb any excess."""
    cap = f"{max_copies} * source_size"
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND weight * {words_per_weight!r}D >= {cap}"
        totals = aggregate(
            sources,
            [],
            full_sources=f"count_if({is_capped})",
            words_left=f"{float(share)!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))",
            weight_left=f"sum(IF({is_capped}, 0, greatest(weight, 0)))",
        ).first()
        if totals.full_sources == n_capped or not totals.weight_left:
            break
        n_capped = totals.full_sources
        words_per_weight = max(words_per_weight, totals.words_left / totals.weight_left)
    return sources.selectExpr(
        "*", f"least(greatest(weight, 0) * {words_per_weight!r}D, {cap}) AS target"
    )
