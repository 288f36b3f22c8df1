import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelsmith.llm import queries
from panelsmith.sources.releases import Output
from tests.llm.corpus import make_documents, prose
from tests.support import collect_sorted_rows

LONG, PASSAGE = prose(500, 5000), prose(501, 60)
CLEAN_DOCS = {i: prose(i, 20 + i % 50) for i in range(200)}
# "grubwort" is a made-up placeholder for an insult.
TOXIC_DOCS = {
    i: f"{prose(i, i % 30)} grubwort {prose(i + 900, 20)}" for i in range(200, 280)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[150],
    301: LONG,
    302: f"{LONG} and more",
    303: f"first[{PASSAGE}]",
    304: f"second({PASSAGE})",
    305: None,
    306: "",
}


@pytest.fixture
def folder(spark, tmp_path):
    label_rows = [(i, int(i in TOXIC_DOCS)) for i in [*range(140), *range(200, 260)]]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    expected = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    docs = make_documents(spark, [*expected.items(), (7, CLEAN_DOCS[7])])
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [TOXIC_DOCS, [150, 305], [302], []], strict=True
    ):
        docs = stage(spark, docs, folder).checkpoint()
        expected = {i: text for i, text in expected.items() if i not in dropped_ids}
        if name == "suffix_array_dedup":
            expected[304] = "second()"
        assert docs.dtypes == input_dtypes
        assert dict(collect_sorted_rows(docs, "doc_id", "text")) == expected, name
    assert (
        docs.count() == len(expected)
        and docs.where("n_chars != length(text)").isEmpty()
    )
    assert {
        i for (i,) in collect_sorted_rows(pack(spark, docs, folder), "doc_id")
    } == expected.keys()


def test_published_sequences_match_tokenized_cleaned_documents(
    spark, folder, tokenizer_dir
):
    make_documents(
        spark, list((CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items())
    ).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out")
    release = Output(spark, f"{folder}/out").latest()
    actual = {}
    for ids, placements in collect_sorted_rows(
        release.read("sequences"), "ids", "pieces"
    ):
        token_ids = np.frombuffer(ids, "<u4").tolist()
        assert (
            len(token_ids)
            == sum(placement["length"] for placement in placements)
            <= queries.SEQUENCE_TOKENS
        )
        for placement in placements:
            actual[placement["doc_id"], placement["piece"]] = token_ids[
                placement["offset"] :
            ][: placement["length"]]

    tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / queries.PACKING_VOCABULARY_FILE)
    )
    cleaned = dict(collect_sorted_rows(release.read("documents"), "doc_id", "text"))
    expected = {}
    for doc_id, text in cleaned.items():
        ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT_ID,
        ]
        for piece_index, start in enumerate(
            range(0, len(ids), queries.SEQUENCE_TOKENS)
        ):
            expected[doc_id, piece_index] = ids[start : start + queries.SEQUENCE_TOKENS]
    assert cleaned[304] == "second()" and cleaned.keys().isdisjoint(TOXIC_DOCS)
    assert actual == expected and pieces.count() == len(expected)


def test_empty_corpus(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
