"""Training utilities shared by the classifiers: bounded sampling and the Adam optimizer."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from panelsmith.llm.tables import store, sanitize_utf8

MAX_LABELS = 256


class Sample(NamedTuple):
    """Sampled texts and their labels, with the class counts of the full labeled dataset."""

    texts: pa.Array
    labels: list
    class_sizes: dict


def balanced_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int,
    max_bytes: int,
    max_labels: int = MAX_LABELS,
) -> Sample:
    """Collect a class-balanced sample of up to ``max_docs`` texts and ``max_bytes`` to the driver.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either are ignored, and an
    id with multiple labels gets the maximum. Both limits are split evenly across classes, as far as
    each class has enough data. Texts are never truncated; if the byte budget is exceeded, each class
    drops its longest texts first. The sample and its order are deterministic. Raises ``ValueError``
    if there are more than ``max_labels`` distinct labels.
    """
    labeled = store(
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = dict(labeled.groupBy("label").count().take(max_labels + 1))
    if len(class_sizes) > max_labels:
        raise ValueError(f"There are more than {max_labels} different labels")
    if not class_sizes:
        return Sample(pa.array([], pa.string()), [], {})

    # A uniform hash scaled by the class size is roughly proportional to the row's rank in its class.
    size_map = create_map(*(lit(part) for item in class_sizes.items() for part in item))
    sort_key = (
        shiftrightunsigned(xxhash64("doc_id"), 11).cast("double")
        * size_map[col("label")]
    )
    sampled = (
        labeled.withColumn("draw", sort_key).orderBy("draw", "doc_id").limit(max_docs)
    )
    texts = store(
        docs.select("doc_id", sanitize_utf8().alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    doc_sizes = texts.select(octet_length("text"), "draw", "doc_id", "label").collect()
    excluded_ids = _find_ids_over_budget(doc_sizes, max_bytes)
    excluded_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(excluded_ids, "int64")})
    )
    table = texts.join(broadcast(excluded_df), "doc_id", "left_anti").toArrow()
    table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    return Sample(
        table["text"].combine_chunks(), table["label"].to_pylist(), class_sizes
    )


def _find_ids_over_budget(doc_sizes: list[tuple], max_bytes: int) -> list[int]:
    """Return the ids of the texts that do not fit the byte budget.

    Each class's shortest text is allocated first, then the remaining bytes are shared evenly.
    """
    bytes_by_label = Counter()
    candidates = []
    excluded_ids = []
    for size, _, doc_id, label in sorted(doc_sizes):
        candidates.append(
            (bytes_by_label[label] > 0, bytes_by_label[label] + size, doc_id, size)
        )
        bytes_by_label[label] += size
    for *_, doc_id, size in sorted(candidates):
        if size <= max_bytes:
            max_bytes -= size
        else:
            excluded_ids.append(doc_id)
    return excluded_ids


class Adam:
    """Adam optimizer that updates a dict of weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.n_steps = weights, 0
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        """Apply one optimization step with learning rate ``rate``."""
        self.n_steps += 1
        rate *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
