"""Toxicity scoring with a bidirectional GRU over character and word features.

The network scores overlapping windows of words, and a text's score is the maximum over its windows.
Training uses the same max pooling, so document-level labels are sufficient.

Each word is represented by its own embedding and by the sum of its character n-gram and prefix
embeddings, which generalize to unseen inflections and compounds. All embeddings are initialized to
zero and trained end to end. A full embedding table would overfit a small labeled sample, so the
*vocabulary* holds only the words and n-grams that are significantly overrepresented in toxic texts.
For this selection, a stem is counted once for each of its word forms in a text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from panelsmith.llm import arrays, gru
from panelsmith.llm.tables import sanitize_utf8
from panelsmith.llm.training import Adam, Sample, balanced_sample
from panelsmith.llm.words import CharSequence, Words, split_words

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_DOCS = 5000
MAX_TRAINING_BYTES = 16 << 20
WINDOW_WORDS = 128
WINDOW_STRIDE = 96

_N_HASH_BUCKETS = 1 << 22
_MAX_VOCABULARY_SIZE = 30_000
# Minimum log-likelihood ratio (nats) of a feature's toxic/clean counts for it to get an embedding.
_MIN_SURPRISE = 6
_MAX_WORD_FORMS = 8
_EMBEDDING_SIZE = 4
_N_HIDDEN = 12
_LABEL_NOISE_RATE = 0.05
_DROPOUT = 0.2
_MIN_TOXIC_SCORE = 0.05
_CONFIDENT_FRACTION = 0.25
_AUGMENT_FRACTION = 0.5
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.03
_N_STEPS = 200
_DOCS_PER_CLASS = 16
_WINDOWS_PER_BATCH = 512
_BYTES_PER_BATCH = 2 << 20


class _Features(NamedTuple):
    """Hashed word features: the trigram, 5-gram and prefix bucket at each character position."""

    slots: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(words: pa.Array) -> "_Features":
        chars = CharSequence(words)
        buckets = np.stack([*chars.ngrams(5)[2::2], chars.prefixes()]) % _N_HASH_BUCKETS
        return _Features(buckets.view(np.int32), chars.starts, chars.sizes)

    def take(self, word_ids: np.ndarray) -> "_Features":
        sizes = self.sizes[word_ids]
        buckets = self.slots.take(
            arrays.concat_ranges(self.starts[word_ids], sizes), axis=1
        )
        return _Features(buckets, arrays.sizes_to_offsets(sizes)[:-1], sizes)

    def embedded(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row and input segment id of each in-vocabulary feature.

        Segment ``2 * w`` holds the character features of word ``w``, and segment ``2 * w + 1``
        holds the whole-word feature.
        """
        rows = vocabulary.take(self.slots)
        feature_types, positions = np.nonzero(rows >= 0)
        word_ids = np.searchsorted(self.starts, positions, "right") - 1
        is_whole_word = (feature_types == 2) & (
            positions == (self.starts + self.sizes - 1)[word_ids]
        )
        return rows[feature_types, positions], 2 * word_ids + is_whole_word


@dataclass
class ToxicityModel:
    """A trained toxicity classifier. Without ``weights``, it predicts the prior ``toxic_share``.

    ``vocabulary`` maps each hash bucket to its row in ``embeddings``, or -1 if out of vocabulary.
    """

    toxic_share: float
    weights: gru.Weights | None = None
    vocabulary: np.ndarray | None = None
    embeddings: np.ndarray | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score zero."""
        words = split_words(texts)
        has_words = np.diff(words.bounds) > 0
        if self.weights is None or not has_words.any():
            return has_words * self.toxic_share
        inputs = self.word_inputs(words.vocabulary)
        logits, _, _ = _find_top_windows(self.weights, inputs, words.ids, words.bounds)
        return has_words * gru.sigmoid(logits.astype(np.float64))

    def word_inputs(self, words: pa.Array) -> np.ndarray:
        """Return the network's input vector for each word."""
        return self.summed(*_Features.of(words).embedded(self.vocabulary), len(words))

    def summed(
        self, rows: np.ndarray, segment_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Sum the embeddings selected by ``_Features.embedded`` into one input vector per word."""
        inputs = np.zeros((2 * n_words, _EMBEDDING_SIZE), np.float32)
        np.add.at(inputs, segment_ids, self.embeddings[rows])
        return inputs.reshape(n_words, -1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train the classifier on a bounded sample of the documents labeled 0 or 1 in ``labels.toxic``.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. If either
    class is missing, training is skipped and the model has no ``weights``.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    )
    return fit(balanced_sample(docs, binary_labels, max_docs, max_bytes))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the toxicity score for a column of valid UTF-8 text."""

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in arrays.text_batch_slices(texts, _BYTES_PER_BATCH):
                yield pa.array(model.score(texts[chunk]), pa.float64())

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and run it twice.
    return score_udf.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null texts and texts without words score 0. Long texts use more windows and are not truncated.
    Duplicate rows and rows with null ids are scored normally. Other columns are ignored, and empty
    input gives an empty result.
    """
    return docs.select("doc_id", toxicity_score(model, sanitize_utf8()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns regardless of name.

    Null texts and texts without words are kept. A long text is dropped if any window is toxic.
    Duplicate rows are kept or dropped together, and empty input gives an empty result.
    """
    return docs.where(toxicity_score(model, sanitize_utf8()) < threshold)


def fit(sample: Sample, n_steps: int = _N_STEPS, seed: int = 0) -> ToxicityModel:
    """Train on class-balanced batches, then adjust the output bias to the true class prior."""
    prior = sample.class_sizes.get(True, 0) / max(1, sum(sample.class_sizes.values()))
    words = split_words(sample.texts)
    labels = np.array(sample.labels, bool)
    unique_docs = _drop_near_duplicates(words, labels)
    docs_by_class = [
        unique_docs[labels[unique_docs] == label] for label in (False, True)
    ]
    if not all(map(len, docs_by_class)):
        return ToxicityModel(prior)

    features = _Features.of(words.vocabulary)
    rng = np.random.default_rng(seed)
    vocabulary = _build_vocabulary(words, features, docs_by_class)
    model = ToxicityModel(
        prior,
        gru.init_weights(2 * _EMBEDDING_SIZE, _N_HIDDEN, rng),
        vocabulary,
        np.zeros((vocabulary.max() + 1, _EMBEDDING_SIZE), np.float32),
    )
    # Hard negative mining: sample clean texts more often the higher they score. Until they are
    # scored, favor those with an in-vocabulary feature.
    in_vocab = (
        np.bincount(
            features.embedded(vocabulary)[1] // 2, minlength=len(features.sizes)
        )
        > 0
    )
    sample_weights = np.array(
        [in_vocab[words.of(doc)].any() + _MIN_TOXIC_SCORE for doc in docs_by_class[0]]
    )
    network_optimizer = Adam(model.weights)
    embedding_optimizer = Adam({"embeddings": model.embeddings})
    for step in range(n_steps):
        negatives = rng.choice(
            len(sample_weights),
            _DOCS_PER_CLASS,
            p=sample_weights / sample_weights.sum(),
        )
        batch_docs = [
            *docs_by_class[0][negatives],
            *rng.choice(docs_by_class[1], _DOCS_PER_CLASS),
        ]
        gradients, scores = _compute_gradients(
            model, list(map(words.of, batch_docs)), features, rng
        )
        sample_weights[negatives] = scores[:_DOCS_PER_CLASS] + _MIN_TOXIC_SCORE
        lr_scale = min(1, 2 - 2 * step / n_steps)
        embedding_optimizer.step(
            {"embeddings": gradients.pop("embeddings")},
            lr_scale * _EMBEDDING_LEARNING_RATE,
        )
        network_optimizer.step(gradients, lr_scale * _LEARNING_RATE)
        gru.constrain_attention(model.weights)
    model.weights["offset"] += np.log(prior / (1 - prior))
    return model


def _drop_near_duplicates(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return indices of texts that have words and are not near-duplicates of earlier same-label texts.

    Otherwise, the rare words of a heavily duplicated text would look predictive of its label.
    """
    seen_hashes, unique_docs = (set(), set()), []
    for doc, label in enumerate(labels.tolist()):
        hashes = arrays.mix64(words.of(doc).astype(np.uint64))
        shingle_hashes = arrays.mix64(
            hashes + 3 * np.roll(hashes, 1) + 5 * np.roll(hashes, 2)
        )
        sketch = set(np.sort(shingle_hashes)[:16].tolist())
        if 2 * len(sketch & seen_hashes[label]) < len(sketch):
            unique_docs.append(doc)
        seen_hashes[label].update(sketch)
    return np.array(unique_docs, np.int64)


def _build_vocabulary(
    words: Words, features: _Features, docs_by_class: list[np.ndarray]
) -> np.ndarray:
    """Assign embedding rows to hash buckets that occur in multiple toxic texts and exceed chance."""
    counts = np.zeros((2, _N_HASH_BUCKETS), np.float32)
    toxic_doc_freq = np.zeros(_N_HASH_BUCKETS, np.int32)
    for label, docs in enumerate(docs_by_class):
        for doc in docs:
            buckets = np.sort(features.take(np.unique(words.of(doc))).slots, axis=None)
            run_starts, n_forms = arrays.runs(buckets)
            counts[label, buckets[run_starts]] += np.minimum(n_forms, _MAX_WORD_FORMS)
            toxic_doc_freq[buckets[run_starts]] += label
    candidates = np.flatnonzero(toxic_doc_freq > 1)
    observed = counts[:, candidates].astype(np.float64)
    expected = np.outer(counts.sum(axis=1) / counts.sum(), observed.sum(axis=0))
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    log_likelihood_ratio *= observed[1] > expected[1]
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[
        :_MAX_VOCABULARY_SIZE
    ]
    selected = candidates[
        top_indices[log_likelihood_ratio[top_indices] >= _MIN_SURPRISE]
    ]
    vocabulary = np.full(_N_HASH_BUCKETS, -1, np.int16)
    vocabulary[selected] = np.arange(len(selected))
    return vocabulary


def _compute_gradients(
    model: ToxicityModel,
    batch: list[np.ndarray],
    features: _Features,
    rng: np.random.Generator,
) -> tuple[gru.Weights, np.ndarray]:
    """Return the gradients and scores for a batch of clean texts followed by as many toxic texts."""
    unique_ids, ids = np.unique(np.concatenate(batch), return_inverse=True)
    rows, segment_ids = features.take(unique_ids).embedded(model.vocabulary)
    # Feature dropout forces the model to recognize a word from any subset of its n-grams.
    keep_mask = rng.random(len(rows)) >= _DROPOUT
    rows = rows[keep_mask]
    segment_ids = segment_ids[keep_mask]
    # The extra last row represents an out-of-vocabulary word.
    inputs = model.summed(rows, segment_ids, len(unique_ids) + 1)

    offsets = arrays.sizes_to_offsets(list(map(len, batch)))
    _, starts, ends = _find_top_windows(model.weights, inputs, ids, offsets)
    targets = np.repeat(np.float32([0, 1]), _DOCS_PER_CLASS)
    saliency = np.abs(inputs).sum(axis=1)
    windows, mask = _augment_windows(ids, starts, ends, saliency, targets, rng)
    outputs = gru.forward(
        model.weights, inputs[windows].transpose(0, 2, 1), mask, keep=True
    )
    # Down-weight toxic labels on low-scoring texts to avoid memorizing label noise.
    scores = gru.sigmoid(outputs.logits)
    loss_weights = np.where(
        targets, scores / (scores + _LABEL_NOISE_RATE), np.float32(1)
    )
    d_logits = loss_weights * (scores - targets) / len(targets)
    gradients, d_windows = gru.backward(model.weights, outputs, d_logits)

    d_inputs, gradients["embeddings"] = np.zeros_like(inputs), np.zeros_like(
        model.embeddings
    )
    np.add.at(d_inputs, windows[mask], d_windows.transpose(0, 2, 1)[mask])
    np.add.at(
        gradients["embeddings"],
        rows,
        d_inputs.reshape(-1, _EMBEDDING_SIZE)[segment_ids],
    )
    return gradients, scores


def _augment_windows(
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    saliency: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Mask all but the most salient word in random windows, sometimes cropping so it is at one end.

    Most toxic texts contain several insults. Without augmentation, the network would learn to
    require a second one, or to respond one word late and miss an insult at the end of a text. Toxic
    windows are augmented only if their top word is salient enough to justify the label on its own.
    """
    windows, mask = _pad_windows(ids, starts, ends)
    max_saliency = (saliency[windows] * mask).max(0)
    peaks = starts + (saliency[windows] * mask).argmax(0)
    eligible = (targets == 0) | (
        max_saliency >= np.quantile(max_saliency[targets == 1], 1 - _CONFIDENT_FRACTION)
    )
    is_augmented = eligible & (rng.random(len(starts)) < _AUGMENT_FRACTION)
    crop_side = is_augmented * rng.integers(3, size=len(starts))
    starts = np.where(crop_side == 1, peaks, starts)
    ends = np.where(crop_side == 2, peaks + 1, ends)
    windows, mask = _pad_windows(ids, starts, ends)
    is_word_dropped = is_augmented & (
        starts + np.arange(WINDOW_WORDS)[:, None] != peaks
    )
    return np.where(is_word_dropped, len(saliency) - 1, windows), mask


def _find_top_windows(
    weights: gru.Weights, inputs: np.ndarray, ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score all windows, and return each text's highest logit with that window's start and end."""
    max_offsets = np.maximum(np.diff(text_offsets) - WINDOW_WORDS, 0)
    n_windows = -(-max_offsets // WINDOW_STRIDE) + 1
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    window_offsets = WINDOW_STRIDE * arrays.concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    starts = text_offsets[text_indices] + np.minimum(
        window_offsets, max_offsets[text_indices]
    )
    ends = np.minimum(starts + WINDOW_WORDS, text_offsets[text_indices + 1])
    logits = np.empty(len(starts), np.float32)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows, mask = _pad_windows(ids, starts[batch_slice], ends[batch_slice])
        logits[batch_slice] = gru.forward(
            weights, inputs.take(windows, 0).transpose(0, 2, 1), mask
        ).logits
    top_indices = np.lexsort((logits, text_indices))[np.cumsum(n_windows) - 1]
    return logits[top_indices], starts[top_indices], ends[top_indices]


def _pad_windows(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return padded word ids, one column per window, and a mask of the non-padding positions."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return ids.take(positions, mode="clip"), positions < ends
