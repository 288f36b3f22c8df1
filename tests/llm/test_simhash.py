import random
import re
from itertools import combinations

import pytest
import xxhash

from panelsmith.llm import queries, simhash
from panelsmith.llm.components import with_component_ids
from tests.llm.corpus import make_documents, prose, min_component_ids
from tests.support import assert_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)]
    return int("".join(bits) or "0", 2)


def brute_force(
    ids: list[int], fingerprints: list[int], max_distance: int = 4
) -> list[tuple]:
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(zip(ids, map(signed, fingerprints), min_component_ids(ids, edges)))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    expected = brute_force(ids, [reference_fingerprint(text) for text in texts])
    expected_hex = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_rows(queries.simhash_near_copies(spark, data_dir), expected_hex)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 70_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É b",
        "é\x0bb",
        "é b",
        "a\xa0b",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (3, "One"), (4, "same id and another text")]
    expected = brute_force(
        [i for i, _ in rows], [reference_fingerprint(text) for _, text in rows]
    )
    groups = simhash.near_copy_groups(make_documents(spark, [*rows, (None, "")]))
    assert_rows(groups, [*expected, (None, 0, 0)])
    assert simhash.near_copy_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_clustering_matches_brute_force_with_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = []
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for n_flips in (max_distance, max_distance, max_distance + 1, max_distance):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    fingerprints += [rng.getrandbits(22) for _ in range(200)]
    ids = rng.sample(range(10_000), len(fingerprints))
    df = spark.createDataFrame(
        zip(ids, map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    groups = simhash.cluster_fingerprints(df, max_distance, tile_rows=4)
    assert_rows(groups, brute_force(ids, fingerprints, max_distance))


@pytest.mark.parametrize("n_nodes", [0, 10**3, 10**6, 10**11])
@pytest.mark.parametrize("max_distance", range(9))
def test_segments_cover_all_bits_and_max_distance(n_nodes, max_distance):
    segments = simhash._plan_segments(n_nodes, max_distance, simhash.TILE_ROWS)
    assert sum(segment.key_bits + segment.cell_bits for segment in segments) == 64
    assert sum(segment.radius + 1 for segment in segments) > max_distance


def test_dedup_keeps_one_row_per_group_and_shuffles_full_rows_once(
    spark, as_if_large, capsys
):
    text = prose(2, 3000)
    rows = [
        (5, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs = make_documents(spark, [*rows, (None, "alone"), (5, "same id")])
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(row#|first#)", capsys.readouterr().out))
        == 1
    )
    expected = [(2, text + " end"), (7, None), (None, "alone"), (5, "same id")]
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_distributed_connected_components_on_chains_and_stars(spark, as_if_large):
    order = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(order[:90], order[1:91]),
        *((order[100], leaf) for leaf in order[100:160]),
    ]
    edges += [*zip(order[170:190:2], order[171:190:2]), (order[1], order[0])]
    ids = [1000 - node for node in range(200)]
    nodes = spark.createDataFrame(enumerate(ids), "node long, first_id long")
    actual = with_component_ids(
        nodes, spark.createDataFrame(edges, "node long, other long")
    )
    assert_rows(actual, list(zip(range(200), ids, min_component_ids(ids, edges))))
