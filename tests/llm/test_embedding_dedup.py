import math
from itertools import combinations

import duckdb
import numpy as np

from panelsmith.llm import embedding_dedup, queries
from tests.llm.corpus import min_component_ids, table
from tests.support import assert_rows, assert_same_table, collect_sorted_rows


def run_reference_sql(vectors_df):
    connection = duckdb.connect()
    connection.register(
        "embeddings", vectors_df.select("vec_id", "embedding").toArrow()
    )
    return connection.sql(embedding_dedup.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_reference_sql(queries.read_table(spark, data_dir, "embeddings"))
    assert_same_table(queries.embedding_near_copies(spark, data_dir), expected)


def test_join_finds_all_similar_pairs_within_and_across_blocks(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=6) + 0.2 * rng.normal(size=(60, 6))
    embeddings = [*rng.normal(size=(1100, 6)), *cluster, *[cluster[0]] * 20]
    rows = [
        (int(i), vector.tolist())
        for i, vector in zip(rng.permutation(len(embeddings)), embeddings)
    ]
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>")
    expected = run_reference_sql(vectors_df)
    assert 100 < sum(expected["kept"].to_pylist()) < 1000
    for block_values in (6 * 60, embedding_dedup.BLOCK_VALUES):
        assert_same_table(
            embedding_dedup.find_near_duplicate_groups(vectors_df, 0.95, block_values),
            expected,
        )


def test_mixed_dimensions_use_one_join_and_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    join_calls = []
    original_join = embedding_dedup._join
    monkeypatch.setattr(
        embedding_dedup,
        "_join",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    dims = rng.choice([1, 2, 3, 4, 4, 4, 5, 7, 8, 9, 40], 300)
    embeddings = [1 + 0.25 * rng.normal(size=dim) for dim in dims]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(embeddings), 2)
        if len(a) == len(b) and a @ b >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b)
    ]
    components = min_component_ids(list(range(len(embeddings))), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(embeddings)).tolist()
    rows = [(i, vector.tolist()) for i, vector in enumerate(embeddings)]
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    assert_rows(
        embedding_dedup.find_near_duplicate_groups(vectors_df, block_values=200),
        [(i, degrees[i], root, root == i) for i, root in enumerate(components)],
    )
    assert join_calls == [1]


def test_principal_axis_prefilter_keeps_pairs_at_threshold(spark):
    rng = np.random.default_rng(1)
    embeddings = []
    for pair_index in range(400):
        # Half of the pairs differ only on the highest-variance axes, where the prefilter bound is tight.
        scale = np.where(np.arange(96) < 16, 1.0, 0.3 * (pair_index % 2))
        base, orthogonal = np.linalg.qr((scale * rng.normal(size=(2, 96))).T)[0].T
        cosine = 0.95 + (1e-9 if pair_index % 4 < 2 else -1e-9)
        embeddings += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    rows = [(i, vector.tolist()) for i, vector in enumerate(embeddings)]
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    axes = embedding_dedup._compute_principal_axes(
        vectors_df.selectExpr("embedding AS vector"), 96, 0.4
    )
    expected = run_reference_sql(vectors_df)
    assert axes.shape[1] < 16 and sum(expected["n_links"].to_pylist()) == 400
    assert_same_table(embedding_dedup.find_near_duplicate_groups(vectors_df), expected)


def test_distant_block_pairs_are_pruned(spark):
    points_df = spark.range(400).selectExpr(
        "id div 10 AS block", "array(id / 10) AS place"
    )
    pairs_df = embedding_dedup._find_candidate_block_pairs(
        points_df, last_block=39, n_axes=1, epsilon=0.3
    )
    assert set(collect_sorted_rows(pairs_df)) == {
        (a, b) for a in range(40) for b in (a, a + 1) if b < 40
    }


def test_edge_case_vectors_and_threshold_boundary(spark):
    unit_vector = [1.0, 0.0, 0.0, 0.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [*unit_vector[:4], None],
        [*unit_vector[:4], math.nan],
        [math.inf] * 5,
    ] * 2
    rows = [
        *[
            (1, unit_vector),
            (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
            (3, [19.0, -6.0, -1.0, -1.0, -1.000001]),
        ],
        *[
            (4, [1e300, 1e299]),
            (5, [1e-300, 0.0]),
            (None, [2.0, 0.0]),
            (6, [3.0]),
            (6, [3.0]),
        ],
        *enumerate(invalid_vectors, 10),
    ]
    schema = "vec_id long, embedding array<double>"
    assert_rows(
        embedding_dedup.find_near_duplicate_groups(table(spark, rows, schema)),
        [
            *[(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 2, 4, True)],
            *[(5, 2, 4, False), (None, 2, 4, False), (6, 1, 6, True), (6, 1, 6, True)],
            *((i, 0, i, True) for i in range(10, 22)),
        ],
    )
    assert embedding_dedup.find_near_duplicate_groups(
        table(spark, [], schema)
    ).isEmpty()
