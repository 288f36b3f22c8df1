"""Test periodic run detection against a brute-force reference implementation."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelsmith.llm.periodic_runs import find_runs, detect_periodic_runs
from panelsmith.llm.queries import summarize_periodic_runs
from tests.llm.corpus import make_documents, prose
from tests.support import collect_sorted_rows


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for stop in range(period, len(words) + 1):
            if stop == len(words) or words[stop] != words[stop - period]:
                span = words[start:stop]
                if len(span) >= max(min_length, 2 * period):
                    if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                        runs.append((start, len(span), period))
                start = stop - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words: list[str]) -> str:
    dropped = {
        i
        for start, length, period in reference_runs(words)
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def find_runs_as_tuples(
    symbols: list[int], min_length: int = 12
) -> list[tuple[int, int, int]]:
    return [
        tuple(run)
        for run in find_runs(np.array(symbols, np.int64), min_length).tolist()
    ]


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda children: st.lists(
        st.tuples(children, st.integers(1, 14)), min_size=1, max_size=3
    ).map(
        lambda repeats: [
            symbol for pattern, count in repeats for symbol in pattern * count
        ][:400]
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(nested_repeats, st.sampled_from([1, 2, 7, 12, 30]))
def test_nested_runs_match_reference(symbols, min_length):
    assert find_runs_as_tuples(symbols, min_length) == reference_runs(
        symbols, min_length
    )


def fibonacci_word(n: int) -> list[int]:
    word, previous = [0, 1], [0]
    while len(word) < n:
        word, previous = word + previous, word
    return word[:n]


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(700),
        ([0, 1] * 90 + [0]) * 2,
        ([0] * 130 + [1]) * 2 + [0] * 40,
        random.Random(1).choices([0, 1], [20, 1], k=800),
    ],
)
def test_runs_in_highly_repetitive_input_match_reference(symbols):
    assert find_runs_as_tuples(symbols) == reference_runs(symbols) != []


def test_very_long_repeats_do_not_take_quadratic_time():
    n = 60_000
    assert find_runs_as_tuples([0] * n + [1] + [0] * n) == [(0, n, 1), (n + 1, n, 1)]
    assert find_runs_as_tuples(list(range(n)) * 2) == [(0, 2 * n, n)]


def test_returns_runs_and_collapsed_text_per_row(spark):
    repeated_text = "ka\tlo\x0bmi\r\n" * 4
    texts = [
        None,
        "",
        " \n",
        "a " * 11,
        "a " * 11,
        "a " * 12,
        repeated_text,
        repeated_text,
    ]
    texts += ["a\xa0b " * 13, "A a " * 6]
    texts += [
        f"{prose(n, 30)} {f'{prose(-n, n)} ' * 3}{prose(n, 5)}" for n in range(1, 40)
    ]
    rows = [(i or None, text) for i, text in enumerate(texts)] + [(6, repeated_text)]
    expected = []
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = reference_runs(words)
        expected.append((doc_id, len(words), runs, reference_collapse(words)))
    result = detect_periodic_runs(make_documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.runs)), r.collapsed) for r in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert detect_periodic_runs(make_documents(spark, [])).isEmpty()


def test_summary_breaks_longest_run_ties_by_earliest_start(spark):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = make_documents(
        spark, [(1, "x " + "a b c " * 4 + "a " + "z " * 13), (2, None)]
    )
    assert collect_sorted_rows(summarize_periodic_runs(docs)) == [
        (
            1,
            2,
            1,
            13,
            3,
            4333,
            sha256_hex("1,13,3\n14,13,1\n"),
            sha256_hex("x a b c z"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
