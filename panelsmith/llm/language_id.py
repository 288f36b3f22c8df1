"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for each language comes from its affixes, character n-grams and a lexicon.
Learned transition weights favor the same language for adjacent words unless the emission scores
outweigh them, and the forward-backward algorithm computes per-word probabilities. Labels exist only
at the document level, so training splices spans from different documents into synthetic
code-switched sequences in which every word's language is known.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelsmith.llm import arrays
from panelsmith.llm.tables import sanitize_utf8
from panelsmith.llm.training import MAX_LABELS, Adam, Sample, balanced_sample
from panelsmith.llm.words import CharSequence, Words, split_words

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_BYTES = 8 << 20

_N_HASH_BUCKETS = 1 << 16
_MAX_AFFIX_LENGTH = 4
_MAX_LEXICON_CELLS = 1 << 22
_N_STEPS = 60
_SPANS_PER_STEP = 512
_SPANS_PER_SEQUENCE = 4
_MEAN_SPAN_WORDS = 16
_BATCH_BYTES_TIMES_LANGUAGES = 12 << 20


class _Features(NamedTuple):
    """Hash buckets for per-character n-grams and per-word affixes, plus a hash of each word."""

    ngrams: np.ndarray
    affixes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(words: pa.Array) -> "_Features":
        chars = CharSequence(words)
        ngrams = chars.ngrams(_MAX_AFFIX_LENGTH + 1)
        prefixes = chars.prefixes()
        starts = chars.starts
        last_indices = chars.starts + chars.sizes - 1
        affixes = [
            prefixes[np.minimum(starts + size, last_indices)]
            for size in range(1, len(ngrams))
        ]
        affixes += [hashes[last_indices] >> 16 for hashes in ngrams[1:]]
        buckets = (
            np.stack(hashes).astype(np.int32) % _N_HASH_BUCKETS
            for hashes in (ngrams[:3], affixes)
        )
        return _Features(*buckets, prefixes[last_indices], starts, chars.sizes)


class _Lexicon(NamedTuple):
    """Sorted word hashes and each word's per-language log frequency, centered across languages."""

    hashes: np.ndarray
    log_ratios: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return self.log_ratios[indices] * (self.hashes[indices] == hashes)[:, None]


@dataclass
class LanguageModel:
    """A trained CRF. If ``languages`` is empty, every text is labeled as undetermined."""

    languages: list[str]
    lexicon: _Lexicon | None = None
    weights: dict[str, np.ndarray] | None = None

    def word_scores(self, features: _Features) -> np.ndarray:
        """Return each word's emission score for each language, ignoring context."""
        bucket_weights = self.weights["slots"]
        char_scores = sum(
            bucket_weights.take(buckets, axis=0) for buckets in features.ngrams
        )
        return (
            np.add.reduceat(char_scores, features.starts)
            / np.sqrt(features.sizes)[:, None]
            + sum(bucket_weights.take(buckets, axis=0) for buckets in features.affixes)
            + self.lexicon.look_up(features.hashes) @ self.weights["lexicon"]
        )

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's posterior probability for each language, given its full text."""
        potentials = _compute_potentials(
            self.word_scores(_Features.of(words.vocabulary))
        )
        token_potentials = potentials.take(words.ids, axis=0)
        return forward_backward(
            token_potentials, words.bounds, np.exp(self.weights["transitions"])
        )[0]

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the language with the highest expected share of each text's words, and that share."""
        words = _extract_words_with_letters(texts)
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        sizes = np.diff(words.bounds)
        if self.languages and len(words.ids):
            starts = words.bounds[:-1][sizes > 0]
            totals = np.add.reduceat(self.posteriors(words), starts, dtype=float)
            shares[sizes > 0, 1:] = totals / totals.sum(axis=1, keepdims=True)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            shares.argmax(axis=1)
        )
        return {"lang_pred": predictions, "score": pa.array(shares.max(axis=1))}

    def label(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the words of each text and the most likely language of each word."""
        words = _extract_words_with_letters(texts)
        label_ids = np.zeros(len(words.ids), np.int64)
        if self.languages and len(words.ids):
            label_ids = 1 + self.posteriors(words).argmax(axis=1)
        columns = {
            "words": words.vocabulary.take(words.ids),
            "languages": pa.array([UNDETERMINED, *self.languages]).take(label_ids),
        }
        offsets = words.bounds.astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }


def train(
    docs: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_languages: int = MAX_LABELS,
) -> LanguageModel:
    """Train the CRF on a bounded sample of the documents with a non-null ``lang``.

    Training uses about 1 MB per language. Exceeding ``max_languages`` raises an error.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    return fit(balanced_sample(docs, labels, max_docs, max_bytes, max_languages))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's share of the words) for each row.

    Texts that are null or contain no letters get ``und`` with a score of 0. Ties are broken
    alphabetically. Very long texts are processed in full as a single sequence. Duplicate rows and
    null IDs are preserved. Other columns are ignored, and empty input yields an empty result.
    """
    return _apply_model(
        docs, model, LanguageModel.identify, "lang_pred string, score double"
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the lowercased ``words`` containing a letter, and their ``languages`` for each row.

    Texts that are null or contain no letters yield two empty lists. Other edge cases are handled as
    in ``identify_languages``.
    """
    return _apply_model(
        docs, model, LanguageModel.label, "words array<string>, languages array<string>"
    )


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals and expected transition counts for concatenated sequences.

    Sequences are sorted by descending length, so those still active at a time step form a prefix
    and can be advanced in one vectorized operation.
    """
    sizes = np.diff(bounds)
    seq_order = np.argsort(-sizes, kind="stable")
    positions = arrays.concat_ranges(np.zeros_like(sizes), sizes[seq_order])
    order = arrays.concat_ranges(bounds[seq_order], sizes[seq_order])[
        arrays.stable_argsort(positions)
    ]
    step_offsets = arrays.sizes_to_offsets(np.bincount(positions)).tolist()
    potentials = potentials.take(order, axis=0)
    ones = np.ones((len(transitions), 1), potentials.dtype)

    def iter_step_slices(time_steps: range) -> Iterator[tuple[slice, slice]]:
        for t in time_steps:
            prev_start, start, end = step_offsets[t - 1 : t + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    forward = potentials / (potentials @ ones)
    time_steps = range(1, len(step_offsets) - 1)
    for prev, curr in iter_step_slices(time_steps):
        forward_message = forward[prev] @ transitions
        potentials[curr] /= forward_message * potentials[curr] @ ones
        forward[curr] = forward_message * potentials[curr]
    backward = np.ones_like(forward)
    pair_totals = np.zeros_like(transitions)
    for prev, curr in iter_step_slices(time_steps[::-1]):
        backward_message = potentials[curr] * backward[curr]
        backward[prev] = backward_message @ transitions.T
        pair_totals += forward[prev].T @ backward_message
    backward[order] = forward * backward
    return backward, pair_totals * transitions


def fit(sample: Sample, n_steps: int = _N_STEPS, seed: int = 0) -> LanguageModel:
    """Fit the CRF by maximizing the conditional likelihood of synthetic code-switched sequences."""
    words = _extract_words_with_letters(sample.texts)
    rng = np.random.default_rng(seed)
    nonempty_indices = np.flatnonzero(np.diff(words.bounds))
    if not len(nonempty_indices):
        return LanguageModel([])
    languages, text_labels = np.unique(
        np.array(sample.labels, object)[nonempty_indices], return_inverse=True
    )
    labels = np.repeat(text_labels, np.diff(words.bounds)[nonempty_indices])
    n = len(languages)
    shapes = {"slots": (_N_HASH_BUCKETS, n), "lexicon": (n, n), "transitions": (n, n)}
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    model = LanguageModel(languages.tolist(), _build_lexicon(words, labels, n), weights)

    optimizer = Adam(weights)
    for step in range(n_steps):
        text_indices = rng.choice(nonempty_indices, _SPANS_PER_STEP)
        starts = rng.integers(
            words.bounds[text_indices], words.bounds[text_indices + 1]
        )
        sizes = rng.geometric(1 / _MEAN_SPAN_WORDS, len(starts))
        sizes = np.minimum(sizes, words.bounds[text_indices + 1] - starts)
        word_indices = arrays.concat_ranges(starts, sizes)
        vocab_ids, ids = np.unique(words.ids[word_indices], return_inverse=True)
        bounds = arrays.sizes_to_offsets(sizes)[::_SPANS_PER_SEQUENCE]
        batch = Words(words.vocabulary.take(vocab_ids), ids, bounds)
        optimizer.step(
            _compute_gradients(model, batch, labels[word_indices]),
            rate=0.1 * (1 - step / n_steps),
        )
    return model


def _apply_model(
    docs: DataFrame, model: LanguageModel, predict_fn: Callable, output_ddl: str
) -> DataFrame:
    max_batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(4, len(model.languages))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.text_batch_slices(batch["text"], max_batch_bytes):
                doc_ids, texts = batch[batch_slice].columns
                yield pa.record_batch({"doc_id": doc_ids} | predict_fn(model, texts))

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return texts.mapInArrow(predict_batches, f"doc_id long, {output_ddl}")


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    return words.where(has_letter.to_numpy(zero_copy_only=False))


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp((scores - scores.max(axis=1, keepdims=True)).clip(min=-30)).astype(
        np.float32
    )


def _build_lexicon(words: Words, labels: np.ndarray, n_languages: int) -> _Lexicon:
    """Build a lexicon of the most frequent words.

    A word's first occurrence in each language is excluded to avoid label leakage during training.
    """
    totals = np.bincount(words.ids, minlength=len(words.vocabulary))
    n_entries = min(max(1, (totals > 1).sum()), _MAX_LEXICON_CELLS // n_languages)
    top_ids = np.argsort(-totals, kind="stable")[:n_entries]
    lang_counts = (
        np.bincount(words.ids[labels == k], minlength=len(totals))
        for k in range(n_languages)
    )
    freqs = np.stack(
        [np.maximum(counts[top_ids] - 1, 0) / counts.sum() for counts in lang_counts],
        axis=1,
    )
    log_freqs = np.log1p(freqs * len(labels) / n_languages).astype(np.float32)
    hashes = _Features.of(words.vocabulary.take(top_ids)).hashes
    order = np.argsort(hashes, kind="stable")
    return _Lexicon(
        hashes[order], (log_freqs - log_freqs.mean(axis=1, keepdims=True))[order]
    )


def _compute_gradients(
    model: LanguageModel, batch: Words, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the negative log-likelihood gradients as expected minus observed feature counts."""
    features = _Features.of(batch.vocabulary)
    transitions = np.exp(model.weights["transitions"])
    potentials = _compute_potentials(model.word_scores(features))
    errors, transition_grads = forward_backward(
        potentials[batch.ids], batch.bounds, transitions
    )
    errors[np.arange(len(labels)), labels] -= 1
    non_start_indices = np.setdiff1d(np.arange(len(labels)), batch.bounds)
    np.subtract.at(
        transition_grads, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )

    word_grads = np.stack([np.bincount(batch.ids, column) for column in errors.T])
    char_grads = np.repeat(word_grads / np.sqrt(features.sizes), features.sizes, axis=1)
    buckets = np.concatenate([*features.ngrams, *features.affixes])
    feature_grads = np.hstack(
        [char_grads] * len(features.ngrams) + [word_grads] * len(features.affixes)
    )
    return {
        "slots": np.stack(
            [np.bincount(buckets, row, _N_HASH_BUCKETS) for row in feature_grads],
            axis=1,
        ),
        "lexicon": (word_grads @ model.lexicon.look_up(features.hashes)).T,
        "transitions": transition_grads,
    }
