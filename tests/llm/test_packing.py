import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelsmith.llm import packing, queries, tokens
from panelsmith.llm.packing_plan import N_GROUPS, _plan_with_threshold, plan_packing
from tests.llm.corpus import make_documents, prose
from tests.support import assert_rows, collect_sorted_rows

FRAGMENTS = [
    *"aZßÿÀ×.,'1 \n\x1c\xa0\x00ΣİJ̌́語😀",
    "'s",
    "word",
    "<|endoftext|>",
    "</w>",
]


def n_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count the sequences used by (sequence, offset, length) placements, asserting there are no gaps."""
    filled = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == filled[sequence] <= capacity - length
        filled[sequence] += length
    assert sorted(filled) == list(range(len(filled)))
    return len(filled)


def count_planned_sequences(lengths: list[int], capacity: int, n_groups: int) -> int:
    placements, ranks = [], Counter()
    for p in plan_packing(Counter(lengths), capacity, n_groups).placements:
        assert p.first_rank == ranks[p.length]
        ranks[p.length] += p.n_pieces
        for sequence, slot in (divmod(i, p.per_sequence) for i in range(p.n_pieces)):
            placements.append(
                (
                    p.first_sequence + sequence,
                    p.first_offset + slot * p.length,
                    p.length,
                )
            )
    assert ranks == Counter(lengths)
    return n_sequences(placements, capacity)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_pieces(rows: list[tuple], tokenizer_path, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_dir, name):
    encoder = tokens.CachingEncoder((tokenizer_dir / name).read_text())
    assert encoder.by_word == name.startswith("word")

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_encoding(texts):
        ((ids, offsets),) = encoder.encode(pa.array(texts))
        expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]

    check_encoding()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)), st.integers(1, 12))
def test_plan_places_every_piece_once(histogram, n_groups):
    count_planned_sequences(list(Counter(histogram).elements()), 40, n_groups)


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert best_fit_decreasing(lengths, 100) == 1100
    assert count_planned_sequences(lengths, 100, n_groups=10) == 900


def test_plan_for_large_corpus_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    plan = plan_packing(
        {k: n * 10**6 for k, n in Counter(lengths.tolist()).items()}, 4096
    )
    assert len(plan.placements) < 100_000
    assert plan.n_sequences < 1.003 * lengths.sum() * 10**6 / 4096


def test_finer_groups_remove_most_rounding_overhead():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    histogram = Counter(lengths.tolist())
    lower_bound = lengths.sum() / 4096
    coarse_plan = _plan_with_threshold(histogram, 4096, 4096 // 3, N_GROUPS)
    assert (
        plan_packing(histogram, 4096).n_sequences - lower_bound
        < (coarse_plan.n_sequences - lower_bound) / 2
    )


def test_query_packs_all_pieces_within_one_sequence_of_best_fit(
    spark, data_root, tokenizer_dir
):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    pieces = reference_pieces(rows, tokenizer_dir / "word_bpe_49k.json", 4096)
    packed = queries.best_fit_packing(spark, data_dir)
    assert_rows(
        packed.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    sequence_count = n_sequences(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"), 4096
    )
    assert (
        sequence_count <= best_fit_decreasing([piece[3] for piece in pieces], 4096) + 1
    )


def test_handles_edge_case_rows_and_skewed_lengths(spark, as_if_large, tokenizer_dir):
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    rng = random.Random(0)
    rows = [(1, None), (2, ""), (2, ""), (None, "a b"), (3, "a " * 63), (4, "a " * 64)]
    rows += [(5, prose(0, 20_000)), *((i, "the same length") for i in range(10, 150))]
    rows += [(i, prose(i, rng.randint(1, 30))) for i in range(200, 300)]
    pieces = tokens.tokenize_into_pieces(
        make_documents(spark, rows), str(tokenizer_path), 64, end_id=1
    )
    packed = packing.pack_pieces(
        pieces.withColumns({"offset": pieces.piece, "share": pieces.piece}), 64
    )
    assert_rows(
        packed.select(pieces.columns), reference_pieces(rows, tokenizer_path, 64)
    )
    n_sequences(collect_sorted_rows(packed, "sequence_id", "offset", "length"), 64)
    assembled = dict(
        collect_sorted_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence, offset, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert assembled[sequence][4 * offset :].startswith(ids)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(
        queries.tokenize_documents(make_documents(spark, [])), 4096
    ).isEmpty()
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame(rows, "doc_id long, piece int, length long"), 8
        )
