import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.llm import gru, queries, toxicity
from panelsmith.llm.training import Sample, balanced_sample
from tests.llm.corpus import make_documents, prose
from tests.support import assert_rows, collect_sorted_rows

# Made-up words used as placeholders for insults.
INSULTS = ["grubwort", "zarkling", "zarkish", "zarkery"]


def insert_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    clean_texts = [prose(i, 5 + i % 120) for i in range(600)]
    texts = clean_texts[:400] + [
        insert_insults(text, i) for i, text in enumerate(clean_texts[400:])
    ]
    return toxicity.fit(
        Sample(pa.array(texts), [False] * 400 + [True] * 200, {False: 9, True: 1})
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in gru.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    forward_pass = gru.forward(weights, inputs, mask, keep=True)
    d_weights, d_inputs = gru.backward(weights, forward_pass, d_logits)
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(array.shape):
            base_logits = gru.forward(weights, inputs, mask).logits
            array[index] += 1e-7
            numeric_gradient = (
                (gru.forward(weights, inputs, mask).logits - base_logits)
                @ d_logits
                / 1e-7
            )
            array[index] -= 1e-7
            assert numeric_gradient == pytest.approx(gradient[index], abs=1e-5)


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Return the maximum window score, running the bidirectional GRU one word at a time."""
    weights = model.weights
    n = model.weights["recurrent"].shape[-1]
    words = text.split()
    inputs = model.word_inputs(pa.array(words))

    def run_gru(window: np.ndarray, direction: int) -> np.ndarray:
        states = [np.zeros(n)]
        for word in window:
            input_proj = (
                weights["input"][direction] @ word + weights["bias"][direction, :, 0]
            )
            recurrent_proj = weights["recurrent"][direction] @ states[-1]
            update, reset = np.split(
                1 / (1 + np.exp(-input_proj[n:] - recurrent_proj[n:])), 2
            )
            candidate = np.tanh(input_proj[:n] + reset * recurrent_proj[:n])
            states.append((1 - update) * states[-1] + update * candidate)
        return np.array(states[1:])

    last_start = max(0, len(words) - toxicity.WINDOW_WORDS)
    logits = []
    for start in [*range(0, last_start, toxicity.WINDOW_STRIDE), last_start]:
        window = inputs[start : start + toxicity.WINDOW_WORDS]
        hidden = np.hstack([run_gru(window, 0), run_gru(window[::-1], 1)[::-1]])
        attention = np.exp(np.tanh(hidden @ weights["key"].T) @ weights["query"])
        logits.append(
            attention @ hidden @ weights["output"] / attention.sum()
            + weights["offset"][0]
        )
    return 1 / (1 + np.exp(-max(logits)))


def test_scores_match_sliding_window_reference(model):
    texts = [prose(2000 + n, n) for n in (1, 2, 63, 64, 65, 112, 113, 300)]
    texts += [insert_insults(text, seed) for seed, text in enumerate(texts)]
    expected = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir)
    labeled = scores.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted_rows(labeled, "predicted", "toxic"), bool
    ).T
    assert predicted[toxic].mean() > 0.88 and predicted[~toxic].mean() < 0.02


def test_detects_insult_anywhere_in_long_text(model):
    words = prose(1000, 30_011).split()
    positions = [0, 63, 64, 15_000, len(words)]
    texts = [" ".join([*words[:pos], "Grubwort,", *words[pos:]]) for pos in positions]
    clean_score, *toxic_scores = model.score(pa.array([" ".join(words), *texts]))
    assert clean_score < toxicity.TOXICITY_THRESHOLD < min(toxic_scores)


def test_character_features_generalize_to_unseen_inflection(model):
    assert (
        model.score(pa.array([f"{prose(1001, 20)} zarklings {prose(1002, 20)}"]))[0]
        > 0.5
    )


def test_words_affect_scores_only_through_trained_embeddings(model):
    clean_text = prose(1004, 30)
    texts = pa.array([f"{clean_text} kalo", f"{clean_text} grubwort"])
    assert np.ptp(model.score(texts)) > 0.5
    assert np.ptp(replace(model, embeddings=0 * model.embeddings).score(texts)) < 1e-9


def test_learns_stem_from_two_texts_with_multiple_inflections():
    # Made-up stems and suffixes used as placeholders for slurs.
    stems = [first + "xq" + last + "zd" for first in "bdfg" for last in "cjwyh"]
    rng = random.Random(0)
    suffixes = [a + b for a in "aeiou" for b in "klmnprst"]

    def make_toxic_text(seed: int, stem: str) -> str:
        words = prose(seed, 80).split() + [
            stem + suffix for suffix in rng.sample(suffixes, 5)
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [prose(i, 80) for i in range(200)]
    labels = [False] * 200 + [True] * 40
    texts += [make_toxic_text(*args) for args in enumerate(stems * 2, 200)]
    trained_model = toxicity.fit(Sample(pa.array(texts), labels, {False: 5, True: 1}))
    toxic_scores = trained_model.score(
        pa.array([make_toxic_text(*args) for args in enumerate(stems, 300)])
    )
    clean_scores = trained_model.score(
        pa.array([prose(i, 80) for i in range(400, 500)])
    )
    assert clean_scores.max() < toxicity.TOXICITY_THRESHOLD < toxic_scores.min()


def test_handles_edge_case_rows(spark, model):
    clean_text = prose(1003, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text),
    ]
    docs = make_documents(spark, [*rows, (5, insert_insults(clean_text, 0))])
    scores = collect_sorted_rows(toxicity.score_documents(docs, model))
    assert len(scores) == 7 and [score for i, score in scores if i in (1, 2, 3)] == [
        0,
        0,
        0,
    ]
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_rows(filtered.select("doc_id", "text"), rows)
    assert 0 <= model.score(pa.array(["x" * 500_000]))[0] <= 1


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, None), (None, 1), (9, 1)]])
def test_training_is_skipped_without_both_classes(spark, marks):
    docs = make_documents(spark, [(1, "a"), (2, "b")])
    model = toxicity.train(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
    assert model.weights is None
    assert_rows(toxicity.score_documents(docs, model), [(1, 0.0), (2, 0.0)])
    assert toxicity.score_documents(docs.limit(0), model).isEmpty()


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_documents(spark, [(i, f"{i:010}") for i in range(2000)])
    labels = docs.selectExpr("doc_id", "doc_id % 10 = 0 AS label")
    sample = balanced_sample(docs, labels, max_docs=200, max_bytes=1000)
    assert len(sample.texts) == 100 and 30 < sum(sample.labels) < 70
    assert sample.class_sizes == {True: 200, False: 1800}
    assert sample == balanced_sample(
        docs.repartition(5), labels.union(labels), 200, 1000
    )


def test_byte_budget_is_split_across_labels_regardless_of_text_length(spark):
    sizes = {**dict.fromkeys(range(100), 10), 100: 200, 101: 250, 102: 300, 103: 5000}
    docs = make_documents(spark, [(i, "x" * size) for i, size in sizes.items()])
    labels = docs.selectExpr("doc_id", "doc_id >= 100 AS label")
    for max_bytes, long_sizes, n_short in [
        (1000, [200, 250], 55),
        (10_000, [200, 250, 300, 5000], 100),
    ]:
        sampled_texts = balanced_sample(docs, labels, 200, max_bytes).texts.to_pylist()
        assert sorted(map(len, sampled_texts)) == [10] * n_short + long_sizes
