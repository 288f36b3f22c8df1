"""Minimizer-based sharding of a corpus, so that identical byte windows land in the same shard.

The *anchor* of a window is its minimizer: the fixed-length substring that ranks first in a
pseudo-random order. Identical windows have identical anchors, so if an anchor occurs in only one
document, all its windows can be pruned. Every other anchor is assigned a shard key (``home``),
derived from one of its occurrences, and its windows are routed to that shard. The anchors of a
duplicated passage mostly have the same shard key, so the passage is shuffled in one piece. Hashes
are only used for routing: a collision can cause false positives, but never false negatives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from panelsmith.llm import arrays
from panelsmith.llm.tables import repartition_and_group

PASSAGE_SCHEMA = "doc_id long, text_key long, start long, data binary"

_MESSAGE_SCHEMA = "chunk long, bucket long, records binary"
_RECORD_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4")])
_CHUNKS_PER_BUCKET = 4
_CHUNKS_PER_TASK = 8
_BATCH_BYTES = 1 << 17


def find_shared_passages(
    passages: DataFrame,
    n_bytes: int,
    window_size: int,
    anchor_size: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the sub-passages whose windows may occur in another document, with their ``home``.

    Passages are hash-partitioned into chunks of bounded size. Each chunk reports its distinct
    anchors to their hash buckets, which reply with the shard keys of the shared anchors. Reports
    and replies are both packed as eight bytes per anchor.
    """
    n_anchors = 2 * n_bytes // (window_size - anchor_size + 2)
    n_chunks = 4 * n_anchors // shard_bytes + 1
    n_buckets = n_chunks // _CHUNKS_PER_BUCKET + 1
    n_tasks = n_chunks // _CHUNKS_PER_TASK
    router = _AnchorRouter(
        window_size,
        anchor_size,
        n_buckets,
        home_windows=shard_bytes // (16 * window_size),
    )

    chunk_id = pmod(xxhash64("doc_id", "text_key", "start"), lit(n_chunks))
    n_tasks = max(n_tasks, passages.sparkSession.sparkContext.defaultParallelism)
    partitioned = passages.withColumn("chunk", chunk_id).repartition(n_tasks, "chunk")
    chunks = partitioned.distinct().groupBy("chunk")
    reports = chunks.applyInArrow(lambda chunk: router.report(chunk), _MESSAGE_SCHEMA)
    replies = repartition_and_group(reports, n_tasks, "bucket").applyInArrow(
        _resolve_shared_anchors, _MESSAGE_SCHEMA
    )
    return chunks.cogroup(
        repartition_and_group(replies, n_tasks, "chunk")
    ).applyInArrow(
        lambda chunk, messages: router.cut(chunk, messages),
        f"{PASSAGE_SCHEMA}, home long",
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor: passage index, start offset, window count and key."""

    passage: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class _AnchorRouter:
    window: int
    anchor: int
    n_buckets: int
    home_windows: int

    def report(self, chunk: pa.Table) -> pa.Table:
        """Propose a shard key per anchor, with the low bit set if multiple documents share it."""
        anchor_runs = self._stretches(*arrays.byte_view(chunk["data"]))
        doc_ids = chunk["doc_id"].to_numpy()[anchor_runs.passage]
        text_keys = chunk["text_key"].to_numpy()[anchor_runs.passage]
        blocks = (
            chunk["start"].to_numpy()[anchor_runs.passage] + anchor_runs.start
        ) // self.home_windows
        shard_keys = arrays.mix64((text_keys + blocks).view(np.uint64)) >> 33 << 1

        order = arrays.stable_argsort(anchor_runs.key & 0xFFFFFFFF)
        order = order[arrays.stable_argsort(anchor_runs.key[order] >> 32)]
        keys = anchor_runs.key[order]
        doc_ids = doc_ids[order]
        run_starts, _ = arrays.runs(keys)
        is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
            doc_ids, run_starts
        )
        proposals = np.minimum.reduceat(shard_keys[order], run_starts) | is_shared
        buckets, records = _pack_records(
            keys[run_starts] >> 32, keys[run_starts] & 0xFFFFFFFF, proposals
        )
        chunk_ids = pa.repeat(chunk["chunk"][0], len(buckets))
        return pa.table({"chunk": chunk_ids, "bucket": buckets, "records": records})

    def cut(self, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        """Extract the windows with shared anchors, merging adjacent ones with equal shard keys."""
        data, bounds = arrays.byte_view(chunk["data"])
        anchor_runs = self._stretches(data, bounds)
        buckets, records = _unpack_records(replies.sort_by("bucket"), "bucket")
        keys = np.append(
            buckets.astype(np.uint64) << 32 | records["anchor"], ~np.uint64(0)
        )
        indices = np.searchsorted(keys, anchor_runs.key)
        shard_keys = np.where(
            keys[indices] == anchor_runs.key,
            np.append(records["home"], -1)[indices],
            -1,
        )

        run_starts, _ = arrays.runs(anchor_runs.passage, shard_keys)
        sizes = np.add.reduceat(anchor_runs.n_windows, run_starts) + self.window - 1
        run_starts, sizes = (
            run_starts[shard_keys[run_starts] >= 0],
            sizes[shard_keys[run_starts] >= 0],
        )
        segments = slice_passages(
            chunk, anchor_runs.passage[run_starts], anchor_runs.start[run_starts], sizes
        )
        return segments.append_column(
            "home", pa.array(shard_keys[run_starts], pa.int64())
        )

    def _stretches(self, data: np.ndarray, bounds: np.ndarray) -> _AnchorRuns:
        sizes, batch_runs = np.diff(bounds), []
        for batch in arrays.batch_slices(sizes, _BATCH_BYTES):
            base = bounds[batch.start]
            window_starts = arrays.concat_ranges(
                bounds[batch] - base, sizes[batch] - self.window + 1
            )
            run_starts, hashes = self._minimizers(
                data[base : bounds[batch.stop]], window_starts
            )
            passages = (
                np.searchsorted(bounds, base + window_starts[run_starts], "right") - 1
            )
            merged_starts, _ = arrays.runs(passages, hashes)
            run_starts = run_starts[merged_starts]
            passages = passages[merged_starts]
            hashes = hashes[merged_starts]
            keys = (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF
            offsets = base + window_starts[run_starts] - bounds[passages]
            batch_runs.append(
                (
                    passages,
                    offsets,
                    np.diff(run_starts, append=len(window_starts)),
                    keys,
                )
            )
        return _AnchorRuns(*map(np.concatenate, zip(*batch_runs)))

    def _minimizers(
        self, data: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices where the anchor position changes, and each anchor's hash."""
        words = arrays.sliding_uint64(data) & (1 << 8 * min(self.anchor, 8)) - 1
        ranks = words * 0x9E3779B97F4A7C15 >> 32 << 32 | np.arange(
            len(words), dtype=np.uint64
        )
        span = 1
        n_candidates = self.window - self.anchor + 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span = span + step
        min_ranks = ranks[window_starts]
        run_starts, _ = arrays.runs(min_ranks)
        positions = (min_ranks[run_starts] & 0xFFFFFFFF).view(np.int64)
        hashes = np.uint64(0)
        for offset in [*range(0, self.anchor - 8, 8), max(0, self.anchor - 8)]:
            hashes = arrays.mix64(hashes ^ words[positions + offset])
        return run_starts, hashes


def slice_passages(
    passages: pa.Table, row_indices: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Extract byte ranges from the given passage rows, as a table with the passage schema."""
    data, bounds = arrays.byte_view(passages["data"])
    starts = (bounds[row_indices] + offsets).tolist()
    segments = [
        data[start : start + size].tobytes()
        for start, size in zip(starts, sizes.tolist())
    ]
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(row_indices),
            "text_key": passages["text_key"].take(row_indices),
            "start": passages["start"].to_numpy()[row_indices] + offsets,
            "data": pa.array(segments, pa.binary()),
        }
    )


def _resolve_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each chunk's shared anchors, with the smallest shard key proposed for each anchor."""
    senders, records = _unpack_records(reports, "chunk")
    order = arrays.stable_argsort(records["anchor"])
    proposals = records["home"][order]
    run_starts, sizes = arrays.runs(records["anchor"][order])
    is_shared = (sizes > 1) | (proposals[run_starts] & 1 == 1)
    shard_keys = np.repeat(
        np.minimum.reduceat(proposals, run_starts)[is_shared] >> 1, sizes[is_shared]
    )
    order = order[np.repeat(is_shared, sizes)]
    chunk_order = arrays.stable_argsort(senders[order])
    order = order[chunk_order]
    chunk_ids, packed = _pack_records(
        senders[order], records["anchor"][order], shard_keys[chunk_order]
    )
    bucket_ids = pa.repeat(reports["bucket"][0], len(chunk_ids))
    return pa.table({"chunk": chunk_ids, "bucket": bucket_ids, "records": packed})


def _pack_records(
    destinations: np.ndarray, anchors: np.ndarray, shard_keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack records, already sorted by destination, into one binary value per destination."""
    records = np.empty(len(destinations), _RECORD_DTYPE)
    records["anchor"], records["home"] = anchors, shard_keys
    run_starts, sizes = arrays.runs(destinations)
    packed = arrays.to_binary_array(
        records.view(np.uint8), arrays.sizes_to_offsets(sizes * _RECORD_DTYPE.itemsize)
    )
    return destinations[run_starts].astype(np.int64), packed.cast(pa.binary())


def _unpack_records(
    messages: pa.Table, sender_col: str
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.byte_view(messages["records"])
    senders = np.repeat(
        messages[sender_col].to_numpy(), np.diff(bounds) // _RECORD_DTYPE.itemsize
    )
    return senders, data.view(_RECORD_DTYPE)
