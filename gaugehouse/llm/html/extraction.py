"""Train the block labeller on a sample of a crawl and extract the main text of every page."""

from collections.abc import Iterator
from itertools import compress
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays.ragged import Ragged
from gaugehouse.llm.frames import bounded_sample
from gaugehouse.llm.html.blocks import Page, parse_page
from gaugehouse.llm.html.features import SHAPE_SIZE, BlockVectors
from gaugehouse.llm.html.labeller import BlockLabeller, train_labeller
from gaugehouse.llm.html.layouts import generate_example
from gaugehouse.llm.html.regions import labels_from_markup
from gaugehouse.llm.workers import (
    Columns,
    summarize_partitions,
    to_utf8,
    with_computed_columns,
)
from gaugehouse.sources.scratch import materialize

_EXAMPLE_BLOCK_SCHEMA = "example long, place int, path array<int>, words binary, shape array<float>, label tinyint"


def fit_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 300,
    max_blocks: int = 300,
    layouts: int = 4000,
    steps: int = 800,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on the `html` column of at most `max_pages` pages, sampled by hash.

    No labelled data is required. Executors generate about `layouts` synthetic pages with known
    labels from the sampled text. Sampled pages with at most `max_blocks` blocks are also used
    directly, with any labels that can be inferred from their markup. Only the featurized examples
    are collected to the driver, which runs `steps` steps of gradient descent. If the input is
    empty, the synthetic pages are filled with stock phrases.
    """
    spark = pages.sparkSession
    sample_df = bounded_sample(pages.select("html"), max_pages).union(
        spark.sql("SELECT ''")
    )
    sample_df = materialize(sample_df.select(to_utf8("html").alias("html")).distinct())
    variants_df = sample_df.selectExpr(
        "html", f"explode(sequence(0, {ceil(layouts / sample_df.count())})) AS variant"
    )
    seeded_df = variants_df.selectExpr(
        "*", f"xxhash64(html, variant, {seed}) AS example"
    ).repartition(spark.sparkContext.defaultParallelism)

    def featurize_examples(batches: Iterator[tuple]) -> Iterator[Columns]:
        for htmls, variants, example_ids in batches:
            specs = zip(
                _parse_pages(htmls),
                variants.to_pylist(),
                example_ids.to_pylist(),
                strict=True,
            )
            examples, labels = zip(
                *(_build_training_example(*spec, max_blocks) for spec in specs),
                strict=True,
            )
            vectors = BlockVectors.of(examples)
            labels = Ragged.of_lists(labels, np.int8)
            yield {
                "example": labels.spread(example_ids.to_numpy()),
                "place": labels.positions,
                "path": vectors.paths.to_list(),
                "words": vectors.words.to_binary(),
                "shape": list(vectors.shapes),
                "label": labels.values,
            }

    table = summarize_partitions(
        seeded_df, featurize_examples, _EXAMPLE_BLOCK_SCHEMA
    ).toArrow()
    table = table.sort_by([("example", "ascending"), ("place", "ascending")])
    blocks = BlockVectors(
        Ragged.from_list(table["path"].combine_chunks()),
        Ragged.from_binary(table["words"].combine_chunks()),
        Ragged.from_list(table["shape"].combine_chunks()).values.reshape(
            -1, SHAPE_SIZE
        ),
        np.unique(table["example"].to_numpy(), return_counts=True)[1],
    )
    return train_labeller(blocks, table["label"].to_numpy(), steps, seed)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, threshold: float = 0.5
) -> DataFrame:
    """Add `text`, the blocks of `html` classified as main text, and its length `n_chars`.

    Blocks are joined in page order with a single space. Every block is classified, even on very
    long or malformed pages. Null HTML and pages without main text produce an empty string.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(htmls: Ragged) -> Columns:
        parsed_pages = _parse_pages(htmls)
        blocks = BlockVectors.of(parsed_pages)
        is_main = Ragged.of_lengths(
            broadcast_labeller.value.probabilities(blocks) >= threshold, blocks.counts
        )
        main_blocks = (
            compress(page.blocks, mask)
            for page, mask in zip(parsed_pages, is_main, strict=True)
        )
        return {
            "text": [
                " ".join(block.text for block in page_blocks)
                for page_blocks in main_blocks
            ]
        }

    extracted_df = with_computed_columns(pages, extract, "text string", to_utf8("html"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(htmls: Ragged) -> list[Page]:
    return [parse_page(str(html, "utf-8")) for html in htmls]


def _build_training_example(
    page: Page, variant: int, seed: int, max_blocks: int
) -> tuple[Page, list[int]]:
    if variant == 0 and len(page.blocks) <= max_blocks:
        return page, labels_from_markup(page)
    return generate_example(page, seed)
