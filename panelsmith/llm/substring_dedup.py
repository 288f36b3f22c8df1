"""Removing the passages that an earlier document already holds, with sharded suffix arrays.

``anchors`` brings equal windows together in a shard. The shard's suffix array puts them side by
side, its common prefixes say where each group of equal windows ends, and all windows of a group
but those of its first document are repeats.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from panelsmith.llm import arrays
from panelsmith.llm.anchors import PASSAGE_SCHEMA, slice_passages, find_shared_passages
from panelsmith.llm.induced_sort import build_plcp_array, build_suffix_array
from panelsmith.llm.tables import repartition_and_group, store, text_bytes
from panelsmith.operators.skew import look_up

WINDOW_BYTES = 50
SHARD_BYTES = 1 << 20

_SHARDS_PER_TASK = 8
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """For each row: ``doc_id, n_bytes``, the ``spans`` removed and the bytes ``kept``.

    A byte of the UTF-8 text goes if it lies in a string of ``window`` bytes that a document with a
    smaller id also holds. Spans are the maximal removed runs, as byte offsets with the end
    excluded. A null text is empty. Rows with the same id never remove from each other, and each is
    returned. A row with a null id neither loses nor removes anything. A very long text is searched
    whole. Other columns are ignored, and an empty table gives an empty result. ``shard_bytes``
    sizes the tasks, not the result.
    """
    cut = _with_spans_removed(
        docs.select("doc_id", "text"), window, shard_bytes, whole_characters=False
    )
    n_bytes = octet_length(text_bytes("row.text")).cast("long")
    return cut.select("row.doc_id", n_bytes.alias("n_bytes"), "cut.spans", "cut.kept")


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The rows with the ``repeated_spans`` cut out of ``text``, and all other columns as they are.

    What a cut leaves of a character goes too. A row that loses its whole text is dropped.
    """
    cut = _with_spans_removed(docs, window, shard_bytes, whole_characters=True)
    untouched = size("cut.spans") == 0
    text = when(untouched, col("row.text")).otherwise(col("cut.kept").cast("string"))
    stays = untouched | (length("cut.kept") > 0)
    row = col("row").withField("text", text)
    # As a filter, the test would be moved below the Python step and make it run twice.
    return cut.select(inline(when(stays, array(row))))


def _with_spans_removed(
    docs: DataFrame, window: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if window < 1 or shard_bytes < 16 * window:
        raise ValueError(
            "The window must be positive, and a shard must hold at least 16 windows"
        )
    repeats = _find_repeated_ranges(docs, window, shard_bytes).groupBy(
        "doc_id", "text_key"
    )
    found = repeats.agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )
    rows = docs.select(*_document_key_columns(), struct("*").alias("row"))

    @arrow_udf(_CUT_RESULT_SCHEMA)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for some in arrays.text_batch_slices(texts, shard_bytes):
                yield _remove_spans(texts[some], spans[some], whole_characters)

    joined = rows.join(found, ["doc_id", "text_key"], "left")
    return joined.select("row", cut(text_bytes("row.text"), "repeats").alias("cut"))


def _document_key_columns() -> list[Column]:
    """The id, and a hash that tells apart different texts with one id."""
    return [col("doc_id").cast("long"), xxhash64(text_bytes()).alias("text_key")]


def _find_repeated_ranges(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Byte ranges, which may overlap, that cover exactly the repeated windows.

    A home too large for one shard is salted. Each of its shards settles what it can and passes its
    first occurrences on to a further pass, which anchors on whole windows. Such a home holds few
    distinct windows, so each further pass leaves a fraction of its input.
    """
    passages = _split_into_passages(docs, window, shard_bytes // 16)
    anchor = -(-window * 5 // 8)
    found = []
    n_bytes = _total_bytes(docs, "text")
    while n_bytes or not found:
        shared = store(
            find_shared_passages(passages, n_bytes, window, anchor, shard_bytes)
        )
        judged = store(_find_repeats_by_shard(shared, window, shard_bytes))
        found.append(judged.where("data IS NULL"))
        passages = judged.where("data IS NOT NULL").drop("end")
        anchor = window
        n_bytes = _total_bytes(passages, "data")
    return reduce(DataFrame.union, found)


def _split_into_passages(docs: DataFrame, window: int, n_windows: int) -> DataFrame:
    """The texts in overlapping pieces, such that each window lies in exactly one."""
    texts = docs.where(col("doc_id").isNotNull() & (octet_length("text") >= window))
    texts = texts.select(*_document_key_columns(), text_bytes().alias("data"))
    starts = sequence(lit(0), length("data") - window, lit(n_windows))
    return texts.withColumn("start", explode(starts)).select(
        "doc_id",
        "text_key",
        col("start").cast("long"),
        substring("data", col("start") + 1, n_windows + window - 1).alias("data"),
    )


def _total_bytes(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(octet_length(column))).first()[0] or 0


def _find_repeats_by_shard(
    shared: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Deal homes into shards that are half full on average. A row weighs a window more."""
    homes = store(
        shared.groupBy("home").agg(F.sum(length("data") + window).alias("size"))
    )
    n_shards = 2 * (homes.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    sized = look_up(shared, homes.where(2 * col("size") > shard_bytes), "home", "size")
    n_salts = ceil(2 * col("size") / shard_bytes)
    salt = pmod(xxhash64("doc_id", "text_key", "start"), n_salts)
    shard = when(salt.isNull(), col("home") % n_shards).otherwise(col("home"))
    dealt = sized.withColumns({"shard": shard, "salt": salt}).drop("home", "size")
    return repartition_and_group(
        dealt, n_shards // _SHARDS_PER_TASK, "shard", "salt"
    ).applyInArrow(
        lambda rows: _find_repeats_in_shard(rows, window), f"{PASSAGE_SCHEMA}, end long"
    )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """The shard's repeats, without data, and if it is salted its other windows, with data."""
    doc_ids = shard["doc_id"].to_numpy()
    encoded = shard["data"].combine_chunks().dictionary_encode()
    copy_of = encoded.indices.to_numpy()
    data, bounds = arrays.byte_view(encoded.dictionary)
    owners = np.full(len(bounds) - 1, doc_ids.max())
    np.minimum.at(owners, copy_of, doc_ids)

    # Equal passages are indexed once, under their first document, and share its runs.
    starts = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)
    passages = np.repeat(np.arange(len(owners)), np.diff(bounds) - window + 1)
    first_holders = _min_doc_id_per_window(data, starts, owners[passages], window)
    firsts, n_windows = arrays.runs(passages, first_holders)
    first_run, n_runs = arrays.runs(passages[firsts])
    rows = np.repeat(np.arange(len(shard)), n_runs[copy_of])
    runs = arrays.concat_ranges(first_run[copy_of], n_runs[copy_of])

    repeated = first_holders[firsts[runs]] < doc_ids[rows]
    wanted = repeated | shard["salt"][0].is_valid
    rows = rows[wanted]
    runs = runs[wanted]
    repeated = repeated[wanted]
    sizes = n_windows[runs] + window - 1
    parts = slice_passages(
        shard, rows, starts[firsts[runs]] - bounds[copy_of[rows]], sizes
    )
    unsettled = pc.if_else(pa.array(repeated), None, parts["data"])
    ends = pa.array(parts["start"].to_numpy() + sizes)
    return (
        parts.drop_columns("data")
        .append_column("data", unsettled)
        .append_column("end", ends)
    )


def _min_doc_id_per_window(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """For the window at each start, the smallest id among the starts of equal windows."""
    suffixes = build_suffix_array(data)
    opens_group = build_plcp_array(data, suffixes)[suffixes] < window
    groups = np.empty(len(data), np.int32)
    groups[suffixes] = np.cumsum(opens_group, dtype=np.int32)
    groups = groups[starts]
    smallest = np.full(groups.max() + 1, doc_ids.max())
    np.minimum.at(smallest, groups, doc_ids)
    return smallest[groups]


def _remove_spans(
    texts: pa.Array, repeats: pa.Array, whole_characters: bool
) -> pa.Array:
    all_spans, all_kept = [], []
    for text, ranges in zip(texts.to_pylist(), repeats.to_pylist()):
        spans = []
        for span in ranges or ():
            if spans and span["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], span["end"])
            else:
                spans.append(span)
        edges = [0, *(edge for span in spans for edge in span.values()), len(text)]
        parts = [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
        if whole_characters and spans:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        all_spans.append(spans)
        all_kept.append(b"".join(parts))
    columns = [pa.array(all_spans, _SPANS_TYPE), pa.array(all_kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
