"""Test fill-in-the-middle outputs against a string-slicing reference and verify the round trip."""

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelsmith.llm import fill_in_middle as fim
from panelsmith.llm import queries
from tests.llm.corpus import make_documents, prose, run_duckdb_query
from tests.support import (
    assert_rows,
    assert_same_table,
    collect_sorted_rows,
    session_conf,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "é",
    "has <M> inside",
    "<P>",
    "<<S<M<s>M>",
    "🦩 삼성\0\r\n@[`{",
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 6 + [prose(seed, seed) for seed in range(60)]),
    *[(7, "the same row, five times over")] * 5,
    (7, "another text under the same id"),
    (None, "a text without an id"),
    (-3, prose(1, 30_000)),
]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    id_hash = digest("1:" if doc_id is None else f"1:{doc_id}")
    h1, h2, h3, h4 = (
        int(id_hash[offset : offset + 8], 16) for offset in (0, 8, 16, 24)
    )
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form, context = "psm", f"<P>{prefix}<S>{suffix}"
    if h4 % 100 < 20:
        form, context = "spm", f"<S>{suffix}<P>{prefix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.mark.parametrize("piece_units", [3, 2048])
def test_outputs_and_digests_match_reference(spark, piece_units):
    expected = [reference_fill_in_middle(doc_id, text or "") for doc_id, text in ROWS]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    expected_digests = [
        (*row[:5], digest(row[5]), digest(text or ""))
        for row, (_, text) in zip(expected, ROWS)
    ]
    pieces_df = fim.build_fim_pieces(
        make_documents(spark, ROWS), fim.FimConfig(piece_units=piece_units)
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows(fim.assemble_pieces(pieces_df), expected)
        assert_rows(fim.compute_round_trip_digests(pieces_df), expected_digests)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(
        queries.read_table(spark, data_dir, "documents"), fim.ROUND_TRIP_DIGESTS_SQL
    )
    assert_same_table(queries.fill_in_middle_digests(spark, data_dir), expected)


def test_assembled_texts_round_trip_with_custom_config(spark):
    config = fim.FimConfig(seed=2, percent_cut=100, percent_spm=50)
    assembled_df = fim.assemble_pieces(
        fim.build_fim_pieces(make_documents(spark, ROWS), config)
    )
    restored_df = assembled_df.select(
        "doc_id", fim.restore_text(col("text"), col("form"))
    )
    assert_rows(restored_df, [(doc_id, text or "") for doc_id, text in ROWS])


def test_duplicate_rows_spread_across_partitions_in_one_shuffle(spark, capsys):
    pieces_df = fim.build_fim_pieces(
        make_documents(spark, [(1, "one and the same")] * 400)
    )
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            n
            for (n,) in collect_sorted_rows(
                pieces_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    fim.compute_round_trip_digests(pieces_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_empty_results(spark):
    pieces_df = fim.build_fim_pieces(make_documents(spark, []))
    assert (
        fim.assemble_pieces(pieces_df).isEmpty()
        and fim.compute_round_trip_digests(pieces_df).isEmpty()
    )
