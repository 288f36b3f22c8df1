import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelsmith.llm import queries
from panelsmith.llm.induced_sort import build_plcp_array, build_suffix_array
from panelsmith.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import make_documents, prose
from tests.support import assert_rows, collect_sorted_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[offset : offset + window], doc_id)
    results = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[offset : offset + window]] < doc_id
            ):
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, remaining))
    return results


@settings(deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"\0", b"\xff"])).map(b"".join))
@example(b"a" * 700)
@example(prose(0, 2500).encode() + prose(0, 40).encode())
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    order = suffix_array.tolist()
    assert sorted(order) == list(range(len(text)))
    adjacent_suffixes = (
        (text[a:], text[b:]) for a, b in zip([len(text), *order], order)
    )
    lcp_array = build_plcp_array(data, suffix_array)[order]
    for (previous, suffix), lcp in zip(adjacent_suffixes, lcp_array):
        assert previous < suffix and lcp == len(commonprefix([previous, suffix]))


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(rows, 50)
    ]
    assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    passage = prose(1, 30)
    long_text = prose(2, 40_000)
    window_text = "".join(map(chr, range(65, 115)))
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, passage),
            (3, passage * 2),
            (3, passage * 2),
            (3, passage),
        ],
        *[
            (4, f"x{passage}y"),
            (-5, window_text),
            (6, window_text),
            (7, window_text[:49]),
            (8, window_text * 2),
        ],
        *[
            (9, long_text),
            (10, long_text[60_000:200_000]),
            (11, "a" * 3000),
            (12, "b" + "a" * 50),
        ],
        *[(13, prose(3, 20)[:30]), (14, prose(3, 20)[30:60]), (15, prose(3, 20)[:60])],
    ]
    assert_rows(find_repeated_spans(make_documents(spark, rows)), brute_force(rows, 50))
    assert find_repeated_spans(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("window", [5, 50])
def test_frequent_passage_is_detected_across_shards(spark, window):
    rng, passage = random.Random(window), prose(4, 25)
    texts = [
        prose(i, 3) + passage[rng.randrange(20) :] + prose(-i, 2) for i in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), 200), texts + [passage] * 50))
    spans = find_repeated_spans(make_documents(spark, rows), window, shard_bytes=4000)
    assert_rows(spans, brute_force(rows, window))


def test_span_removal_preserves_valid_utf8_and_schema(spark):
    passage = "0123456789" * 6
    rows = [
        (1, f"é{passage}é"),
        (2, f"<©{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = make_documents(spark, rows)
    deduplicated = remove_repeated_spans(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"), [rows[0], (2, "<>"), (4, None), (5, "")]
    )
    assert (
        deduplicated._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
