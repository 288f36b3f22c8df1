from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.llm import language_id, queries
from panelsmith.llm.training import Sample
from tests.llm.corpus import make_documents, prose, table
from tests.support import assert_rows, collect_sorted_rows

# Three synthetic languages that share some syllables.
SYLLABLES = {"aa": "ka lo mi ne ta", "bb": "zu vé ri ne ta", "cc": "да по ши ne ta"}


@pytest.fixture(scope="module")
def model():
    languages = list(SYLLABLES) * 40
    texts = [prose(i, 60, SYLLABLES[lang]) for i, lang in enumerate(languages)]
    return language_id.fit(Sample(pa.array(texts), languages, {}))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 6, 7])
    potentials = rng.random((7, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((7, 3))
    pair_marginals = np.zeros((3, 3))
    for word_indices in (np.arange(0, 2), np.arange(2, 6), np.arange(6, 7)):
        paths = np.array(list(product(range(3), repeat=len(word_indices))))
        transition_weights = transitions[paths[:, :-1], paths[:, 1:]]
        weights = potentials[word_indices, paths].prod(
            axis=1
        ) * transition_weights.prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += probability
            np.add.at(pair_marginals, (path[:-1], path[1:]), probability)
    actual = language_id.forward_backward(potentials, bounds, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        pair_marginals
    )


def test_prediction_matches_brute_force_on_short_texts(model):
    texts = ["ne", "ta ne", "ka ne zu", "ne ta ши ne", "zu ta lo ne по"]
    for text, predicted_lang, score in zip(
        texts, *model.identify(pa.array(texts)).values()
    ):
        scores = model.word_scores(language_id._Features.of(pa.array(text.split())))
        paths = np.array(list(product(range(3), repeat=len(scores))))
        emission_scores = scores[np.arange(len(scores)), paths].sum(axis=1)
        transition_scores = model.weights["transitions"][paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(emission_scores + transition_scores.sum(axis=1))
        mean_marginals = [
            (paths == label).mean(axis=1) @ path_weights / path_weights.sum()
            for label in range(3)
        ]
        assert predicted_lang.as_py() == model.languages[np.argmax(mean_marginals)]
        assert score.as_py() == pytest.approx(max(mean_marginals), abs=1e-4)


def test_tie_resolves_to_first_language(model):
    zero_weight_model = replace(
        model, weights={name: 0 * array for name, array in model.weights.items()}
    )
    predictions = zero_weight_model.identify(pa.array(["дапо ши"]))
    assert [column[0].as_py() for column in predictions.values()] == [
        "aa",
        pytest.approx(1 / 3),
    ]


def test_unspaced_script_outweighs_a_few_space_delimited_words():
    def make_unspaced_text(seed: int, n_words: int) -> str:
        return prose(seed, n_words, "的 一 是 不 了 人 我 在 有 他 。").replace(" ", "")

    texts = [
        make_text(seed, 60)
        for seed in range(30)
        for make_text in (make_unspaced_text, prose)
    ]
    trained_model = language_id.fit(Sample(pa.array(texts), ["zh", "aa"] * 30, {}))
    predictions = trained_model.identify(
        pa.array([f"{make_unspaced_text(99, 400)} kalo mine suta", "«kalo»—mine 的一"])
    )
    assert (
        predictions["lang_pred"].to_pylist() == ["zh", "aa"]
        and predictions["score"][0].as_py() > 0.98
    )
    assert trained_model.label(pa.array(["«Kalo»—的一是。不"]))[
        "words"
    ].to_pylist() == [["kalo", "的一", "是", "不"]]


def test_learns_language_with_only_very_long_texts(spark):
    rows = [(i, prose(i, 40, SYLLABLES["aa"]), "aa") for i in range(200)]
    rows += [(i, prose(i, 35_000, SYLLABLES["bb"]), "bb") for i in range(200, 212)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    predictions_df = language_id.identify_languages(docs_df, language_id.train(docs_df))
    assert_rows(predictions_df.drop("score"), [(i, lang) for i, _, lang in rows])


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).where(
        "held_out AND lang_pred != 'und'"
    )
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        predicted == actual
        for predicted, actual in collect_sorted_rows(labelled_df, "lang_pred", "lang")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


def test_labels_words_in_code_switched_text_using_context(spark, model):
    text = "Kalo mika ne ta lomi kami, 42: zuvé rizu ne ta véri zuri дапо ши ne подаши"
    ((words, languages),) = collect_sorted_rows(
        language_id.label_words(make_documents(spark, [(1, text)]), model),
        "words",
        "languages",
    )
    assert words[:3] == ["kalo", "mika", "ne"]
    assert languages == ["aa"] * 6 + ["bb"] * 6 + ["cc"] * 4


def test_edge_case_rows(spark, model):
    long_mixed_text = (
        f"{prose(1, 20_000, SYLLABLES['aa'])} {prose(2, 40_000, SYLLABLES['bb'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € —"),
        (4, "ДАПО"),
        (4, "ДАПО"),
        (None, "kalo"),
        (5, long_mixed_text),
    ]
    predictions = collect_sorted_rows(
        language_id.identify_languages(make_documents(spark, rows), model)
    )
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
        "aa",
    ]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0] and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert predictions[5][2] == pytest.approx(2 / 3, abs=0.01)
    assert language_id.identify_languages(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_training_with_zero_or_one_language(spark, lang, expected):
    rows = [(1, "kalo", lang), (2, "zuvé", None), (3, None, "bb")]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    predictions_df = language_id.identify_languages(docs_df, language_id.train(docs_df))
    assert_rows(predictions_df, [(1, *expected), (2, *expected), (3, "und", 0.0)])
