"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row hash word bits again cut kept spans start data chunk node label fingerprint component_id "
    "score share length ids host path rule verdict lang_pred group_size n_links"
).split()


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta vé ri po ün"
) -> str:
    """Generate ``n_words`` seeded random words from the given syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(extra_columns)
        .checkpoint()
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def min_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are index pairs into ``ids``."""
    labels, changed = list(ids), True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def run_duckdb_query(docs_df: DataFrame, query: str) -> pa.Table:
    """Run a query in DuckDB with ``docs_df`` registered as ``documents``."""
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    return connection.sql(query).to_arrow_table()
