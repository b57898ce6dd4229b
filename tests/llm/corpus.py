"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import cross_check
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    result Result_ score predicted size copies key place hits sender lane node class_id n_lines
    n_words kept ids tokens n_tokens lang_pred version digest target fingerprint a.b
""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English function words."""
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the the the of of and to a in is".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() + "." * (i % 12 == 11) for i in range(num_words))


LONG_TEXT = "\n".join(prose(seed, 400) for seed in range(1000, 1400))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    "12 + 34 = 46",
    "no\xa0break em\x1cseparator\x85next \x00null",
    "İstanbul ΟΔΟΣ straße 東京 😀 é it's <|endoftext|>!",
    "x" * 5000,
    "again " * 200,
    LONG_TEXT,
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(50, prose(50, 60), "en", "web", None)] * 3,
    (-(2**62), prose(51, 60), None, None, None),
    (2**62, prose(51, 60), "", "", -1),
    (60, prose(60, 60), "en", "books", 1),
    (60, prose(61, 60), "de", "books", 1),
    (None, prose(70, 60), "en", "books", 1),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, texts, lang: str = "en") -> DataFrame:
    """Create a multi-partition documents DataFrame from `texts`, with IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def by_id(rows: DataFrame | list[dict]) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in (rows if isinstance(rows, list) else collect_records(rows))
    }


def run_duckdb_query(query_name: str, docs: pa.Table) -> pa.Table:
    """Run the named query's DuckDB statement against a table of documents."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register("documents", docs)
        return connection.sql(cross_check.load_statement(query_name)).to_arrow_table()


def brute_force_classes(sets: dict[int, set], threshold: float) -> list[tuple]:
    """Cluster sets into connected components using all-pairs Jaccard similarity.

    Return sorted (ID, component ID, neighbour count, exact duplicate count) tuples.
    """

    def are_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= threshold
        )

    neighbours = {
        node: {other for other in sets if are_similar(sets[node], sets[other])}
        for node in sets
    }
    labels = {node: node for node in sets}
    while labels != (
        new_labels := {node: min(map(labels.get, neighbours[node])) for node in sets}
    ):
        labels = new_labels
    exact_match_counts = {
        node: sum(sets[node] == sets[other] for other in neighbours[node])
        for node in sets
    }
    return sorted(
        (node, labels[node], len(neighbours[node]) - 1, exact_match_counts[node] - 1)
        for node in sets
    )
