"""Score texts with a subword unigram language model, marginalising over all segmentations.

See Kudo, "Subword regularization" (2018). The model generates words until it emits end-of-text.
Each word is either a training word, emitted as a single piece, or a sequence of subword pieces from
an existing vocabulary. A text has many segmentations; the forward algorithm sums their
probabilities in log space. Pieces never cross word boundaries, so a text's probability is the
product of its word probabilities, and each distinct word's lattice is evaluated once.

All probabilities are estimated from the full training set. Whole words use absolute discounting,
with the discounted mass reserved for the subword model. Piece probabilities are fitted by
expectation maximisation (EM) on the distinct training words, each counted once, because unseen
words resemble rare ones.

A word unigram model with add-one smoothing, trained on the same texts, provides a baseline. Its
lexicon grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent
words is broadcast and the rest are joined, which keeps hot keys out of the shuffle.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    when,
)

from panelsmith.llm import arrays
from panelsmith.llm.piece_vocabulary import PieceTrie, Vocabulary
from panelsmith.llm.tables import store, sanitize_utf8
from panelsmith.llm.words import Words, split_on_whitespace

N_COMMON_WORDS = 200_000
N_FITTING_ROUNDS = 2
WORD_DISCOUNT = 0.75
# Total pseudo-count given to the vocabulary's own scores, so no piece gets zero probability.
PRIOR_COUNT = 1000

_MAX_COMMON_WORD_LENGTH = 64
_BATCH_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 19
_WINDOW_CHARS = 1 << 17
_N_SALTS = 32
_SUM_COLUMNS = ["n_known", "log_count", "log_prob"]

# Word baseline only, over documents with an is_training column. A space is the end-of-text token.
WORD_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, is_training, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE is_training GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""


class _TrainingTotals(NamedTuple):
    """Total, distinct and end-of-text token counts for the training set."""

    n_tokens: int
    n_distinct: int
    n_ends: int

    def denominator(self) -> int:
        """Return the add-one smoothing denominator, with one extra entry for all unseen words."""
        return self.n_tokens + self.n_distinct + 1

    def end_chance(self) -> float:
        """Return the end-of-text probability, with Laplace smoothing."""
        return (self.n_ends + 1) / (self.n_tokens + 2)

    def n_words(self) -> int:
        """Return the token count, excluding end-of-text tokens."""
        return self.n_tokens - self.n_ends

    def spelling_chance(self) -> float:
        """Return the probability of backing off to subword pieces (the discounted mass)."""
        n_words = self.n_words()
        return WORD_DISCOUNT * (self.n_distinct - 1) / n_words if n_words else 1.0


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    n_common_words: int = N_COMMON_WORDS,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score`` and ``score`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    ``score`` is the log10 marginal probability of the tokens under the subword model, and
    ``base_score`` is their log10 probability under the word model. Both models are trained on the
    rows matching ``is_training``; ``n_known`` counts a text's tokens that occur in those rows.

    A null or empty text has only the end-of-text token. Long texts and words are not truncated.
    Duplicate rows and rows with null ids are each counted and returned, and a null ``is_training``
    is treated as false. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_utf8().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    word_counts = store(_count_words(texts))
    totals = _compute_totals(word_counts, texts.where("is_training").count())
    lexicon = store(_build_lexicon(word_counts, vocabulary, totals))
    short_words = lexicon.where(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    common_words = (
        short_words.orderBy(desc("n_uses"), "word")
        .limit(n_common_words)
        .drop("n_uses")
        .toArrow()
    )
    common_scores = store(
        _sum_common_word_scores(texts, common_words).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    partial_scores = common_scores.drop("rare").unionByName(
        _join_rare_word_scores(common_scores, lexicon), allowMissingColumns=True
    )
    doc_sums = partial_scores.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        (F.max("n_words") + 1).alias("n_tokens"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    log_counts = col("log_count") + math.log10(totals.n_ends + 1)
    return doc_sums.select(
        "doc_id",
        "n_tokens",
        (col("n_known").cast("long") + min(1, totals.n_ends)).alias("n_known"),
        lit(totals.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(totals.denominator())).alias(
            "base_score"
        ),
        (col("log_prob") + math.log10(totals.end_chance())).alias("score"),
    )


class PieceModel(PieceTrie):
    """A unigram model whose piece probabilities and end-of-text probability sum to one.

    Characters without a piece use byte fallback; each byte starts with the rarest piece's score.
    If piece counts are given in ``uses``, probabilities are estimated from them, with the
    vocabulary scores as a smoothing prior.
    """

    def __init__(
        self, vocabulary: Vocabulary, end_prob: float, uses: np.ndarray | None = None
    ):
        super().__init__(vocabulary)
        scores = np.full(len(vocabulary.log_probs), -np.inf)
        scores[vocabulary.text_ids] = vocabulary.log_probs[vocabulary.text_ids]
        scores[vocabulary.byte_ids] = scores[vocabulary.text_ids].min()
        if uses is not None:
            prior = scores - np.logaddexp.reduce(scores) + math.log(PRIOR_COUNT)
            with np.errstate(divide="ignore"):
                scores = np.logaddexp(prior, np.log(uses))
        self.log_chances = scores - np.logaddexp.reduce(scores) + math.log1p(-end_prob)

    def log10_marginals(
        self, words: pa.Array, window: int = _WINDOW_CHARS
    ) -> np.ndarray:
        """Return each space-prefixed word's log10 probability, summed over all segmentations.

        The lattice is built ``window`` characters at a time, regardless of word length.
        Results do not depend on the window size.
        """
        data, offsets = _prepend_spaces(words)
        cuts = self.cuts(data, offsets)
        segment_log_probs = self._forward(data, cuts, window)[cuts[1:] - 1]
        return np.add.reduceat(
            segment_log_probs, np.searchsorted(cuts, offsets[:-1])
        ) / math.log(10)

    def expected_uses(self, words: pa.Array, window: int = _WINDOW_CHARS) -> np.ndarray:
        """Return the expected count of each piece over all segmentations of the words."""
        data, offsets = _prepend_spaces(words)
        cuts = self.cuts(data, offsets)
        log_alpha = self._forward(data, cuts, window)
        # Backward pass: split each byte's boundary probability among the pieces that end there.
        boundary_probs = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(self.log_chances))
        boundary_probs[cuts[1:] - 1] = 1.0
        for start, stop in reversed(_split_into_windows(data, window)):
            for prev_bytes, last_bytes, piece_ids in reversed(
                self._levels(data[:stop], cuts, start)
            ):
                path_log_probs = log_alpha[prev_bytes] + self.log_chances[piece_ids]
                posteriors = boundary_probs[last_bytes] * np.exp(
                    path_log_probs - log_alpha[last_bytes]
                )
                np.add.at(boundary_probs, prev_bytes, posteriors)
                np.add.at(piece_counts, piece_ids, posteriors)
        return piece_counts

    def _forward(self, data: np.ndarray, cuts: np.ndarray, window: int) -> np.ndarray:
        """Return the forward log probability at each byte, starting from the preceding cut."""
        # The extra last entry (index -1) is the empty path that every segment starts from.
        windows = _split_into_windows(data, window)
        log_alpha = np.append(np.full(len(data), -np.inf), 0.0)
        for start, stop in windows:
            for prev_bytes, last_bytes, piece_ids in self._levels(
                data[:stop], cuts, start
            ):
                path_log_probs = log_alpha[prev_bytes] + self.log_chances[piece_ids]
                log_alpha[last_bytes] = np.logaddexp(
                    log_alpha[last_bytes], path_log_probs
                )
        return log_alpha

    def _levels(
        self, data: np.ndarray, cuts: np.ndarray, start: int
    ) -> list[np.ndarray]:
        """Return the lattice edges that end at or after ``start``, grouped by level.

        Each edge is (preceding byte index, last byte index, piece id). All segments between cuts
        are processed in lockstep. A piece may begin before ``start``.
        """
        positions = np.arange(max(0, start - self.sizes.max()), len(data))
        next_cut = np.searchsorted(cuts, positions, "right")
        depth = positions - cuts[next_cut - 1]
        edge_starts, piece_ids = self.edges(
            data[positions], np.minimum(cuts[next_cut], len(data)) - positions
        )
        last_bytes = positions[edge_starts] + self.sizes[piece_ids] - 1
        levels = np.minimum(depth[edge_starts], edge_starts)
        order = arrays.stable_argsort(levels)
        order = order[last_bytes[order] >= start]
        prev_bytes = np.where(depth[edge_starts] > 0, positions[edge_starts] - 1, -1)
        edges = np.stack([prev_bytes[order], last_bytes[order], piece_ids[order]])
        return [
            edges[:, first : first + size]
            for first, size in zip(*arrays.runs(levels[order]))
        ]


def _prepend_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.byte_view(words)
    return np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))


def _split_into_windows(data: np.ndarray, n_chars: int) -> list[tuple[int, int]]:
    window_starts = np.flatnonzero(data & 0xC0 != 0x80)[::n_chars].tolist()
    return list(pairwise([*window_starts, len(data)]))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in arrays.text_batch_slices(batch["text"], _BATCH_BYTES):
            yield batch[row_slice], split_on_whitespace(
                pc.ascii_lower(batch["text"][row_slice])
            )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all texts (``n_uses``) and across training texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            training_mask = np.repeat(
                np.asarray(batch["is_training"]), np.diff(words.bounds)
            )
            total_counts, training_counts = (
                np.bincount(ids, minlength=len(words.vocabulary))
                for ids in (words.ids, words.ids[training_mask])
            )
            columns = {
                "word": words.vocabulary,
                "n_uses": total_counts,
                "count": training_counts,
            }
            yield pa.record_batch(columns).filter(total_counts > 0)

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition, "word string, n_uses long, count long"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ("n_uses", "count")]
    )


def _compute_totals(word_counts: DataFrame, n_ends: int) -> _TrainingTotals:
    n_words, n_distinct = word_counts.agg(
        F.sum("count"), count_if(col("count") > 0)
    ).first()
    return _TrainingTotals((n_words or 0) + n_ends, n_distinct + min(1, n_ends), n_ends)


def _reestimate_piece_counts(
    words: DataFrame, vocabulary: Vocabulary, end_prob: float, uses: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: return the expected piece counts given the current counts, ``uses``."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = PieceModel(vocabulary, end_prob, uses)
        counts = np.zeros(len(uses))
        for batch in batches:
            for row_slice in arrays.text_batch_slices(batch["word"], _LATTICE_BYTES):
                counts += model.expected_uses(batch["word"][row_slice])
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = words.mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    piece_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        piece_counts["piece"].to_numpy(), piece_counts["uses"].to_numpy(), len(uses)
    )


def _build_lexicon(
    word_counts: DataFrame, vocabulary: Vocabulary, totals: _TrainingTotals
) -> DataFrame:
    """Build a lookup table of each word's per-occurrence contribution to ``_SUM_COLUMNS``."""
    is_known = col("count") > 0
    end_prob = totals.end_chance()
    piece_counts = np.zeros(len(vocabulary.log_probs))
    for _ in range(N_FITTING_ROUNDS):
        piece_counts = _reestimate_piece_counts(
            word_counts.where(is_known).select("word"),
            vocabulary,
            end_prob,
            piece_counts,
        )

    @arrow_udf("double")
    def compute_log10_marginals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(vocabulary, end_prob, piece_counts)
        for words in batches:
            for row_slice in arrays.text_batch_slices(words, _LATTICE_BYTES):
                yield pa.array(model.log10_marginals(words[row_slice]))

    subword_scores = word_counts.withColumn(
        "spelt", compute_log10_marginals("word") + math.log10(totals.spelling_chance())
    )
    whole_word_prob = (col("count") - WORD_DISCOUNT) * (
        (1 - end_prob) / max(1, totals.n_words())
    )
    interpolated_log_prob = log10(whole_word_prob + F.pow(10.0, "spelt"))
    return subword_scores.select(
        "word",
        "n_uses",
        is_known.cast("double").alias("n_known"),
        log10(col("count") + 1).alias("log_count"),
        when(is_known, interpolated_log_prob).otherwise(col("spelt")).alias("log_prob"),
    )


def _sum_common_word_scores(texts: DataFrame, common_words: pa.Table) -> DataFrame:
    """Return each text's ``n_words``, common-word score sums and remaining ``rare`` words."""
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        common_words.combine_chunks()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            lookup_indices = pc.index_in(
                words.vocabulary, broadcast_words.value["word"]
            )
            row_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            columns = {"doc_id": batch["doc_id"], "n_words": np.diff(words.bounds)}
            for name in _SUM_COLUMNS:
                word_scores = (
                    broadcast_words.value[name]
                    .take(lookup_indices)
                    .fill_null(0.0)
                    .to_numpy()
                )
                columns[name] = np.bincount(
                    row_indices, word_scores[words.ids], len(batch)
                ).astype(float)
            columns["rare"] = _count_words_per_text(
                words.where(np.asarray(lookup_indices.is_null()))
            )
            yield pa.record_batch(columns)

    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id long, n_words long, {sum_fields}, rare array<struct<word: string, n: long>>"
    return texts.drop("is_training").mapInArrow(score_partition, schema)


def _count_words_per_text(words: Words) -> pa.ListArray:
    """Return each text's distinct words with their counts."""
    text_indices = np.arange(len(words.bounds))
    vocab_size = max(1, len(words.vocabulary))
    text_word_keys = (
        np.repeat(text_indices[:-1], np.diff(words.bounds)) * vocab_size + words.ids
    )
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    word_strings = words.vocabulary.take(unique_keys % vocab_size)
    word_counts = pa.StructArray.from_arrays([word_strings, counts], ["word", "n"])
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_keys, text_indices * vocab_size), word_counts
    )


def _join_rare_word_scores(common_scores: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return scores per text and rare word. Words too long to broadcast are salted against skew."""
    rare_words = common_scores.select("row", inline("rare"))
    n_salts = when(octet_length("word") > _MAX_COMMON_WORD_LENGTH, _N_SALTS).otherwise(
        1
    )
    # Join long words on their hash, prefixed with a space so it cannot collide with a real word.
    join_key = when(n_salts > 1, concat(lit(" "), sha2("word", 256))).otherwise(
        col("word")
    )
    salt = pmod(F.hash("row"), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_words = rare_words.select(
        "row", "n", join_key.alias("key"), salt.alias("salt")
    )
    salted_lexicon = lexicon.select(
        join_key.alias("key"), all_salts.alias("salt"), *_SUM_COLUMNS
    )
    weighted_scores = [(col("n") * col(name)).alias(name) for name in _SUM_COLUMNS]
    return salted_words.join(salted_lexicon, ["key", "salt"]).select(
        "row", *weighted_scores
    )
