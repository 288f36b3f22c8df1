"""Sample SentencePiece segmentations by forward filtering and backward sampling, and decode them.

See Kudo, "Subword regularization" (2018). A segmentation's probability is proportional to the
product of its piece probabilities, each raised to the power ``alpha``. No piece can span two bytes
that are never adjacent within a piece, so the lattice splits there into roughly word-sized chunks.
The forward pass runs once per distinct chunk, and each occurrence is sampled independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from panelsmith.llm import arrays
from panelsmith.llm.piece_vocabulary import PieceTrie, Vocabulary

ALPHA = 0.5

_BATCH_BYTES = 1 << 20


def sample_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, sampled ``ids`` and a ``lossless`` round-trip flag for each row.

    Sampling is deterministic given the text, ``doc_id`` and ``seed``, so task retries and duplicate
    rows get the same ids; change the seed for each epoch. A null id is treated like any other key.
    Text is neither normalized nor truncated. Empty text gives an empty id list and null text gives
    null ids. Other columns are ignored, and empty input gives an empty result.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in batches:
            sampler = sampler or SegmentationSampler(vocabulary, alpha)
            for batch_slice in arrays.text_batch_slices(batch["text"], _BATCH_BYTES):
                doc_ids, keys, texts = batch[batch_slice].columns
                ids = sampler.sample(texts, keys.to_numpy())
                lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ids, "lossless": lossless}
                )

    doc_id = col("doc_id").cast("long")
    keyed_df = docs_df.select(
        doc_id, xxhash64(lit(seed), doc_id), col("text").cast("binary")
    )
    return keyed_df.mapInArrow(
        encode_partition, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing that column if it exists.

    A null id list gives null text. Null, unknown and control ids within a list are skipped.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("text", decode("ids").cast("string"))


class _Lattice(NamedTuple):
    """The index of the first edge ending at each byte, and each edge's piece id and probability."""

    first_edge: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class SegmentationSampler(PieceTrie):
    """Samples segmentations from the lattice of a vocabulary's pieces."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        super().__init__(vocabulary)
        self.weights = alpha * vocabulary.log_probs

    def sample(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        """Sample one segmentation per text, using its key as the random seed."""
        data, bounds = arrays.byte_view(texts)
        has_text = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][has_text], ord(" "))
        bounds = bounds + arrays.sizes_to_offsets(has_text)
        chunk_bounds = self.cuts(data, bounds)
        chunks = arrays.to_binary_array(data, chunk_bounds).dictionary_encode()
        distinct_data, distinct_bounds = arrays.byte_view(chunks.dictionary)
        lattice = self._filter_forward(distinct_data, np.diff(distinct_bounds))

        # Sample backward from the last byte of all chunks at once, one piece per iteration.
        ids = np.full(len(data), -1, np.int32)
        starts = chunk_bounds[:-1]
        positions = chunk_bounds[1:] - 1
        shifts = distinct_bounds[chunks.indices.to_numpy()] - starts
        seeds = np.repeat(
            keys - bounds[:-1], np.diff(np.searchsorted(chunk_bounds, bounds))
        )
        while len(positions):
            draws = (arrays.mix64((seeds + positions).view(np.uint64)) >> 11) * 2.0**-53
            ids[positions] = piece_ids = _sample_edges(
                lattice, positions + shifts, draws
            )
            positions = positions - self.sizes[piece_ids]
            active = np.flatnonzero(positions >= starts)
            starts = starts[active]
            positions = positions[active]
            shifts = shifts[active]
            seeds = seeds[active]
        end_positions = np.flatnonzero(ids >= 0)
        offsets = np.searchsorted(end_positions, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ids[end_positions], mask=texts.is_null()
        )

    def _filter_forward(self, data: np.ndarray, chunk_sizes: np.ndarray) -> _Lattice:
        """Sum the weights of all paths to each byte, and normalize its incoming edges by that sum."""
        depth = arrays.concat_ranges(np.zeros_like(chunk_sizes), chunk_sizes)
        starts, piece_ids = self.edges(
            data, np.repeat(chunk_sizes, chunk_sizes) - depth
        )
        end_positions = starts + self.sizes[piece_ids] - 1
        depth_rank = np.empty(len(data), np.int32)
        depth_rank[arrays.stable_argsort(depth)] = np.arange(len(data))
        order = arrays.stable_argsort(depth_rank[end_positions])
        starts = starts[order]
        piece_ids = piece_ids[order]
        end_positions = end_positions[order]

        # The extra last entry is a sentinel for the empty path that every chunk starts from.
        log_totals = np.zeros(len(data) + 1)
        predecessors = np.where(depth[starts] > 0, starts - 1, -1)
        scores, (edge_offsets, n_edges) = self.weights[piece_ids], arrays.runs(
            end_positions
        )
        edge_stops = edge_offsets + n_edges
        for first_node, n_nodes in zip(
            *arrays.runs(depth[end_positions[edge_offsets]])
        ):
            level_offsets = edge_offsets[first_node : first_node + n_nodes]
            edges = slice(level_offsets[0], edge_stops[first_node + n_nodes - 1])
            scores[edges] += log_totals[predecessors[edges]]
            log_totals[end_positions[level_offsets]] = np.logaddexp.reduceat(
                scores[edges], level_offsets - level_offsets[0]
            )
        probs = np.exp(scores - log_totals[end_positions])
        probs[edge_stops - 1] = np.inf
        first_edge = np.zeros(len(data), np.int64)
        first_edge[end_positions[edge_offsets]] = edge_offsets
        return _Lattice(first_edge, piece_ids, probs)


def _sample_edges(
    lattice: _Lattice, end_positions: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Pick one piece ending at each position by inverse CDF sampling with the uniform ``draws``."""
    edges = lattice.first_edge[end_positions]
    pending = np.flatnonzero(draws >= lattice.chances[edges])
    while len(pending):
        draws[pending] -= lattice.chances[edges[pending]]
        edges[pending] += 1
        pending = pending[draws[pending] >= lattice.chances[edges[pending]]]
    return lattice.pieces[edges]
