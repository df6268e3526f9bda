"""Small test corpora. All texts in this module are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_dataframe, get_sample_tables_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "input_0 node root bucket first count size score rate identity n doc_no text_hash removed "
    "lines lang_pred copy ids partition n_shingles component_id toxic place part turns vector rank"
).split()


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame, adding any missing `CONFLICTING_COLUMNS` as strings."""
    df = make_dataframe(spark, StructType.fromDDL(schema_ddl), rows).repartition(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def random_text(seed: object, n_words: int) -> str:
    """Generate random words that are unlikely to repeat across seeds."""
    rng = random.Random(repr(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    words = (rng.choices(letters, k=rng.randint(4, 12)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with random words."""
    words = text.split(" ")
    for index in random.Random(repr(seed)).sample(range(len(words)), n_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering null IDs, duplicates, and null, blank, unspaced and very long texts."""
    duplicate_row = (
        9_004,
        "A row that is given twice.\nWith a second line.",
        "en",
        "web",
    )
    return [
        (9_000, None, None, None),
        (9_001, "", "en", "web"),
        (9_002, " \n\t\r\n", "en", None),
        (
            9_003,
            "\n".join(random_text(("long", i), 100) for i in range(1_500)),
            None,
            "books",
        ),
        duplicate_row,
        duplicate_row,
        (None, "No id, but 😀 and 漢字\x00 and\u00a0more.", None, "web"),
        (-9_005, "x" * 20_000, None, "web"),
        (2**62, "1234 ... !!!", "en", "web"),
    ]


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table's rows without Spark."""
    return pq.read_table(f"{get_sample_tables_path(scale)}/{name}.parquet").to_pylist()


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
