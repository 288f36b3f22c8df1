"""Detect periodic runs (tandem repeats) in text with online, sparse dynamic programming.

A *run* is a maximal span of words with smallest period q and a length of at least
``max(min_length, 2 * q)``. When word i equals word i - q, cell i of the *diagonal* with lag q is
set, so a run is a contiguous segment of its diagonal. Words are scanned from left to right. Each
word's earlier occurrences extend the diagonals at their lags, and all other diagonals end. A
diagonal that is long enough when it ends is emitted as a run immediately.

A naive implementation is quadratic in each word's frequency. However, a run with lag q has q
consecutive matches, so an occurrence only counts if the next q/4 to q/2 words also match. Lags are
grouped into bands of doubling size, each with one such n-gram width. No run is missed, and a text
of n words takes O(n log n) steps regardless of how repetitive it is.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelsmith.llm import arrays
from panelsmith.llm.tables import sanitize_utf8
from panelsmith.llm.words import Words, split_on_whitespace

MIN_RUN_LENGTH = 12

_BATCH_BYTES = 1 << 19
_BATCH_WORDS = 1 << 16
_UNIQUE = -1
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed string"
)


def detect_periodic_runs(
    docs_df: DataFrame, min_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``; runs may overlap and are sorted by start, then period. The collapsed text drops
    everything after the first period of each run and joins the remaining words with single spaces.

    Null or empty text has no words and no runs. Each text, however long, is processed by one task
    in memory proportional to its length, with no shuffle. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input gives an empty result.
    """

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.text_batch_slices(batch["text"], _BATCH_BYTES):
                doc_ids, texts = batch[batch_slice].columns
                yield _build_result_batch(
                    doc_ids, split_on_whitespace(texts), min_length
                )

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return texts_df.mapInArrow(detect_partition, _RESULT_SCHEMA)


def find_runs(symbols: np.ndarray, min_length: int = MIN_RUN_LENGTH) -> np.ndarray:
    """Find the runs in an array of non-negative integers, as (start, length, period) rows."""
    periods = {}
    for band in _iter_lag_bands(symbols, min_length):
        for start, length, lag in _find_long_diagonals(band, min_length):
            # Every multiple of the period that fits twice yields the same span; keep the smallest.
            periods[start, length] = min(lag, periods.get((start, length), lag))
    runs = np.array([(*span, lag) for span, lag in periods.items()], np.int64).reshape(
        -1, 3
    )
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _LagBand(NamedTuple):
    """A range of ``lags``, with an index of the ``width``-word n-grams that must match at them.

    ``names`` holds the id of the n-gram starting at each word. ``occurrences`` holds the start
    positions of the repeated n-grams, sorted by id and then by position.
    """

    lags: range
    width: int
    names: np.ndarray
    occurrences: np.ndarray

    def visits(self) -> Iterator[tuple[int, int, int]]:
        """Yield each position that matches at these lags and its ``occurrences`` bounds, in order."""
        keys = (
            self.names[self.occurrences] * (len(self.names) + self.lags.stop)
            + self.occurrences
        )
        starts = np.searchsorted(keys, keys - self.lags[-1])
        stops = np.searchsorted(keys, keys - self.lags[0], "right")
        match_indices = np.flatnonzero(starts < stops)
        match_indices = match_indices[np.argsort(self.occurrences[match_indices])]
        for offset in range(0, len(match_indices), _BATCH_WORDS):
            batch = match_indices[offset : offset + _BATCH_WORDS]
            yield from zip(
                *(array[batch].tolist() for array in (self.occurrences, starts, stops))
            )

    def n_matches(self, positions: range, lag: int) -> int:
        """Count consecutive matches over fewer than ``width`` positions, in either direction."""
        return bisect_left(positions, True, key=lambda pos: not self._matches(pos, lag))

    def _matches(self, pos: int, lag: int) -> bool:
        in_bounds = lag <= pos < len(self.names)
        return in_bounds and self.names[pos] == self.names[pos - lag] != _UNIQUE


def _iter_lag_bands(symbols: np.ndarray, min_length: int) -> Iterator[_LagBand]:
    """Yield bands by increasing lag. A run's diagonal spans at least two of its band's n-grams."""
    width = max(1, min_length // 4)
    ngram_ids, occurrences = _index_repeated_pairs(symbols, np.zeros_like(symbols))
    unigram_ids = ngram_ids
    for shift in range(1, width):
        ngram_ids, occurrences = _index_repeated_pairs(ngram_ids, unigram_ids[shift:])
    lags = range(1, 4 * width)
    while len(occurrences):
        yield _LagBand(lags, width, ngram_ids, occurrences)
        ngram_ids, occurrences = _index_repeated_pairs(ngram_ids, ngram_ids[width:])
        width = 2 * width
        lags = range(lags.stop, 2 * lags.stop)


def _index_repeated_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to pairs that occur more than once, and list their positions grouped by id."""
    positions = np.flatnonzero((left[: len(right)] != _UNIQUE) & (right != _UNIQUE))
    keys = left[positions] * (right.max(initial=0) + 1) + right[positions]
    order = arrays.stable_argsort(pa.array(keys).dictionary_encode().indices.to_numpy())
    counts = arrays.runs(keys[order])[1]
    occurrences = positions[order[np.repeat(counts > 1, counts)]]
    pair_ids = np.full(len(right), _UNIQUE, np.int64)
    pair_ids[occurrences] = np.repeat(np.flatnonzero(counts > 1), counts[counts > 1])
    return pair_ids, occurrences


def _find_long_diagonals(
    band: _LagBand, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, lag) for each long enough repeat as soon as its diagonal ends.

    Inside a run with a much shorter period, a word has occurrences at many lags. The scan then
    advances by a proportional fraction of the n-gram width. This stride cannot skip a run's entire
    diagonal, and diagonals that start or end within a stride are still measured exactly.
    """

    def flush_diagonals() -> Iterator[tuple[int, int, int]]:
        for lag, n_matched in open_diagonals.items():
            length = lag + n_matched
            start = prev_pos + band.width - length
            length += band.n_matches(range(prev_pos + 1, next_pos), lag)
            if length >= max(min_length, 2 * lag):
                yield start, length, lag

    occurrences = memoryview(band.occurrences)
    open_diagonals: dict[int, int] = {}
    prev_pos, next_pos = -1, 0
    for pos, match_start, match_stop in band.visits():
        if pos < next_pos:
            continue
        if pos > next_pos:
            yield from flush_diagonals()
            open_diagonals, prev_pos = {}, pos - 1
        extended_diagonals = {}
        for match_pos in occurrences[match_start:match_stop]:
            lag = pos - match_pos
            if lag in open_diagonals:
                extended_diagonals[lag] = open_diagonals.pop(lag) + pos - prev_pos
            else:
                extended_diagonals[lag] = band.width + band.n_matches(
                    range(pos - 1, prev_pos, -1), lag
                )
        if open_diagonals:
            yield from flush_diagonals()
        open_diagonals, prev_pos = extended_diagonals, pos
        next_pos = pos + 1 + (match_stop - match_start - 1) // 4
    yield from flush_diagonals()


def _build_result_batch(
    doc_ids: pa.Array, words: Words, min_length: int
) -> pa.RecordBatch:
    """Build result rows by searching the concatenated texts, each with its own symbol range."""
    word_counts = np.diff(words.bounds)
    symbol_offsets = np.repeat(
        np.arange(len(word_counts)) * len(words.vocabulary), word_counts
    )
    starts, lengths, periods = find_runs(symbol_offsets + words.ids, min_length).T
    run_bounds = np.searchsorted(starts, words.bounds).astype(np.int32)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_bounds))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    def count_by_position(positions: np.ndarray) -> np.ndarray:
        return np.bincount(positions, minlength=len(words.ids) + 1)[:-1]

    keep_mask = (
        np.cumsum(
            count_by_position(starts + periods) - count_by_position(starts + lengths)
        )
        == 0
    )
    collapsed_bounds = arrays.sizes_to_offsets(keep_mask)[words.bounds].astype(np.int32)
    collapsed_words = pa.ListArray.from_arrays(
        collapsed_bounds, words.vocabulary.take(words.ids[keep_mask])
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "runs": pa.ListArray.from_arrays(run_bounds, runs),
            "collapsed": pc.binary_join(collapsed_words, " "),
        }
    )
