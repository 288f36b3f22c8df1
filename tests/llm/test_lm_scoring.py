"""Test text likelihood scores against brute-force enumeration and reference token counts."""

import math
import tracemalloc
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from panelsmith.llm import queries
from panelsmith.llm.lm_scoring import WORD_BASELINE_SQL, PieceModel, score_documents
from panelsmith.llm.piece_vocabulary import Vocabulary
from tests.llm.corpus import make_documents, prose, run_duckdb_query
from tests.support import assert_rows, assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.read(str(tokenizer_dir / "piece_bpe_32k.model"))


def make_tiny_vocabulary(weights: dict[str, float]) -> Vocabulary:
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in weights
    ]
    scores = np.log([1.0] * 256 + list(weights.values()))
    text_ids = list(range(256, len(surfaces)))
    return Vocabulary(
        pa.array(surfaces), scores, text_ids, np.arange(256, dtype=np.int32)
    )


def enumerate_segmentations(
    text: str, piece_ids: dict[str, int], byte_ids: np.ndarray
) -> Iterator[list[int]]:
    if not text:
        yield []
        return
    heads = [
        (size, [piece_ids[text[:size]]])
        for size in range(1, len(text) + 1)
        if text[:size] in piece_ids
    ]
    if text[0] not in piece_ids:
        heads.append((1, [byte_ids[byte] for byte in text[0].encode()]))
    for size, head in heads:
        yield from (
            head + tail
            for tail in enumerate_segmentations(text[size:], piece_ids, byte_ids)
        )


def test_marginal_matches_hand_computed_sum_over_segmentations():
    model = PieceModel(
        make_tiny_vocabulary({" ": 100, "a": 100, "b": 1, " a": 40, "ab": 3}), 0.5
    )
    space, a, b, space_a, ab = (weight / 1000 for weight in (100, 100, 1, 40, 3))
    expected = [space * a * b + space_a * b + space * ab, space * b**2]
    assert 10 ** model.log10_marginals(pa.array(["ab", "é"])) == pytest.approx(expected)


def test_marginal_matches_enumeration_with_real_vocabulary(vocabulary):
    model = PieceModel(vocabulary, 0.01)
    assert np.exp(model.log_chances).sum() == pytest.approx(0.99)
    piece_ids = {
        vocabulary.surfaces[i].as_py().decode(): i for i in vocabulary.text_ids
    }
    words = [
        "a",
        "the",
        "unthinkable",
        "vérité",
        "x=1;",
        "삼성전자",
        "🦩ing",
        "▁a",
        "\0",
    ]
    for word, actual in zip(words, model.log10_marginals(pa.array(words))):
        segmentations = enumerate_segmentations(
            f" {word}", piece_ids, vocabulary.byte_ids
        )
        prob = sum(math.exp(model.log_chances[ids].sum()) for ids in segmentations)
        assert actual == pytest.approx(math.log10(prob))


def test_long_word_does_not_underflow():
    model = PieceModel(make_tiny_vocabulary({" ": 143, "a": 100, "aa": 1}), 0.5)
    n = 20_000
    larger, smaller = sorted(np.roots([1, -0.1, -0.001]), reverse=True)
    expected = (
        math.log10(0.143) + (n + 1) * math.log10(larger) - math.log10(larger - smaller)
    )
    assert model.log10_marginals(pa.array(["a" * n])) == pytest.approx([expected])


@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_marginals_do_not_depend_on_window_size(vocabulary, window):
    model = PieceModel(vocabulary, 0.01)
    words = pa.array(
        ["unthinkable" * 9, "=" * 120, "─" * 70, "é", "삼성전자🦩vérité" * 5, "a"]
    )
    assert model.log10_marginals(words, window) == pytest.approx(
        model.log10_marginals(words)
    )


def test_long_word_lattice_is_not_fully_materialized(vocabulary):
    model = PieceModel(vocabulary, 0.01)
    word = ("=" * 99 + "\0") * 5000
    tracemalloc.start()
    model.log10_marginals(pa.array([word]), window=2000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30 * len(word)


@pytest.mark.parametrize("n_common_words", [0, 20, 100_000])
def test_scores_match_count_based_reference(
    spark, as_if_large, vocabulary, n_common_words
):
    long_word = "ab" * 50
    texts = [
        None,
        "",
        " \n",
        "Ka\x0bKA É é",
        f"{long_word} " * 40,
        long_word,
        prose(0, 20_000),
    ]
    rows = [*enumerate(texts + [prose(seed, 30) for seed in range(1, 20)])]
    rows += [rows[3], (None, "ka unheard"), (None, "lo")]
    tokenized = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        t for (i, _), tokens in zip(rows, tokenized) if i and i % 4 for t in tokens
    )
    end_prob = (counts[None] + 1) / (counts.total() + 2)
    words = list({word for tokens in tokenized for word in tokens[:-1]})
    seen_words = [word for word in words if word in counts]
    model = PieceModel(vocabulary, end_prob)
    for _ in range(2):
        model = PieceModel(
            vocabulary, end_prob, model.expected_uses(pa.array(seen_words))
        )
    n_words = counts.total() - counts[None]
    subword_mass = 0.75 * len(seen_words) * 10 ** model.log10_marginals(pa.array(words))
    word_mass = [(1 - end_prob) * max(0, counts[word] - 0.75) for word in words]
    marginals = dict(zip(words, np.log10((subword_mass + word_mass) / n_words)))
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(
                math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
                for t in tokens
            ),
            math.log10(end_prob) + float(sum(marginals[word] for word in tokens[:-1])),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]
    docs = make_documents(spark, rows)
    is_training = col("doc_id") % 4 > 0
    assert_rows(
        score_documents(docs, vocabulary, is_training, n_common_words), expected
    )


def test_query_baseline_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.text_likelihoods(spark, data_dir).toArrow()
    folds = [
        zlib.crc32(str(doc_id).encode()) % 7 for doc_id in scores["doc_id"].to_pylist()
    ]
    assert scores["held_out"].to_pylist() == [fold == 2 for fold in folds]
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    docs = queries.read_table(spark, data_dir, "documents")
    expected = run_duckdb_query(
        docs.withColumn("is_training", ~queries.held_out(7)), WORD_BASELINE_SQL
    )
    assert_same_table(scores.drop_columns(["held_out", "score"]), expected)


def test_prose_scores_higher_than_noise_without_training_rows(spark, vocabulary):
    rows = [(1, "the house is near the river"), (2, "xqz jvkwp zq qwxk zxj vqkzx")]
    docs = make_documents(spark, rows)
    scores = score_documents(docs, vocabulary, lit(False))
    (*baseline_fields, prose_score), (*_, noise_score) = collect_sorted_rows(scores)
    assert baseline_fields == [1, 7, 0, 0, 0.0] and noise_score < prose_score - 20 < 0
    assert score_documents(make_documents(spark, []), vocabulary, lit(True)).isEmpty()


@pytest.mark.parametrize("window", [1, 3, 1000])
def test_expected_piece_counts_match_enumeration(vocabulary, window):
    model = PieceModel(vocabulary, 0.01)
    expected = np.zeros(len(vocabulary.log_probs))
    piece_ids = {
        vocabulary.surfaces[i].as_py().decode(): i for i in vocabulary.text_ids
    }
    words = ["a", "the", "unthinkable", "vérité", "x=1;", "삼성전자", "🦩ing"]
    for word in words:
        segmentations = list(
            enumerate_segmentations(f" {word}", piece_ids, vocabulary.byte_ids)
        )
        probs = np.exp([model.log_chances[ids].sum() for ids in segmentations])
        for ids, posterior in zip(segmentations, probs / probs.sum()):
            np.add.at(expected, ids, posterior)
    assert np.allclose(model.expected_uses(pa.array(words), window), expected, 1e-9, 0)

    fitted = np.exp(PieceModel(vocabulary, 0.01, expected).log_chances)
    smoothed = (0.99 * expected + 1000 * np.exp(model.log_chances)) / (
        expected.sum() + 1000
    )
    assert np.allclose(fitted, smoothed, 1e-9, 0)
