import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelsmith.llm import queries
from panelsmith.llm.piece_sampling import (
    SegmentationSampler,
    Vocabulary,
    decode_pieces,
    sample_pieces,
)
from tests.llm.corpus import make_documents, prose
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / queries.PIECE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.read(model_file)


def test_samples_match_exact_segmentation_distribution(vocabulary):
    surfaces = vocabulary.surfaces.to_pylist()
    piece_ids = {surfaces[i]: i for i in vocabulary.text_ids}

    def enumerate_segmentations(data: bytes) -> list[tuple]:
        prefix_lengths = [
            size for size in range(1, len(data) + 1) if data[:size] in piece_ids
        ]
        results = [
            (piece_ids[data[:n]], *rest)
            for n in prefix_lengths
            for rest in enumerate_segmentations(data[n:])
        ]
        return results if data else [()]

    alpha, n_samples = 0.15, 100_000
    segmentations = enumerate_segmentations(" thé, then".encode())
    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segmentations
    }
    samples = SegmentationSampler(vocabulary, alpha).sample(
        pa.array(["thé, then"] * n_samples), np.arange(n_samples)
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert len(counts) > 30 and counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * math.sqrt(expected) + 1


def test_text_round_trips_through_vocabulary_and_sentencepiece(vocabulary, model_file):
    sampler = SegmentationSampler(vocabulary, 0.2)
    processor = SentencePieceProcessor(model_file=model_file)

    @settings(deadline=None)
    @given(st.lists(st.text(), min_size=1))
    @example(["a▁b ▁", "  two  spaces ", "<s>\x00\r\n<0x41>", "語😀𠀀", ""])
    def check_round_trip(texts):
        ids = sampler.sample(pa.array(texts), np.arange(len(texts)))
        assert [data.decode() for data in vocabulary.decode(ids).to_pylist()] == texts
        assert [processor.decode(row) for row in ids.to_pylist()] == texts

    check_round_trip()


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    docs = make_documents(spark, [(i, prose(0, 80)) for i in range(12)])
    baseline = collect_sorted_rows(sample_pieces(docs, vocabulary))
    assert baseline == collect_sorted_rows(
        sample_pieces(docs.repartition(5), vocabulary)
    )
    reseeded = collect_sorted_rows(sample_pieces(docs, vocabulary, seed=1))
    assert len({tuple(ids) for _, ids, _ in baseline + reseeded}) == 24


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, " "), (4, "twice"), (4, "twice"), (None, "no id")]
    rows += [(5, prose(1, 250_000)), (6, "a" * 20_000)]
    sampled = sample_pieces(make_documents(spark, rows), vocabulary)
    decoded = decode_pieces(sampled, vocabulary).select("doc_id", "text", "lossless")
    assert_rows(decoded, [(*row, True) for row in rows])
    assert sample_pieces(make_documents(spark, []), vocabulary).isEmpty()
    assert vocabulary.decode(pa.array([[1, None, -1, 10**6, 68]])).to_pylist() == [b"A"]


def test_query_is_lossless(spark, data_root, model_file):
    data_dir = str(data_root / "sf0.001")
    processor = SentencePieceProcessor(model_file=model_file)
    sampled = collect_sorted_rows(
        queries.sampled_pieces(spark, data_dir).where("lossless"), "doc_id", "ids"
    )
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert [(doc_id, processor.decode(ids)) for doc_id, ids in sampled] == texts
