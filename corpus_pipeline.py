"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from panelsmith.llm import exact_dedup, packing, simhash, substring_dedup, toxicity
from panelsmith.llm.queries import SEQUENCE_TOKENS, tokenize_documents, read_table
from panelsmith.llm.tables import shuffles_freed
from panelsmith.scratch import materialized
from panelsmith.sources.releases import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop the documents it flags as toxic.

    Null and empty texts are kept. A very long text is dropped if any part of it is toxic. Duplicate
    rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts of any length, keeping the document with the largest id.

    Null and empty texts are treated as equal. A null id sorts lowest, and duplicate rows are
    collapsed into one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster of SimHash fingerprints.

    Fingerprints are computed over the full text. Null texts and texts without words all hash to
    zero, so only one of them is kept. Duplicate rows are collapsed into one.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that become empty.

    Texts are searched in full regardless of length. Null and empty texts pass through unchanged,
    and rows that share an id are not deduplicated against each other. If ``n_chars`` is present, it
    is updated to the length of the remaining text.
    """
    deduplicated = substring_dedup.remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ``ids``, a position in a sequence.

    A null or empty text yields only the end token. A text longer than one sequence is split into
    multiple chunks. Duplicate rows and rows with null ids are all packed; extra columns are dropped.
    """
    return packing.pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    The cleaned ``documents``, their ``pieces`` and the training ``sequences`` are published as one
    release in ``out_dir``, which defaults to the shared scratch directory. Each intermediate result
    is materialized in the scratch directory and deleted as soon as the next one is complete.
    """
    *cleaning_stages, last_cleaning_stage, packing_stage = (
        stage for _, stage in STAGES
    )
    docs = read_table(spark, sf_dir, "documents")
    with shuffles_freed(spark), Output(spark, out_dir).new_release() as release:
        with ExitStack() as stack:
            for stage in cleaning_stages:
                with stack.pop_all():
                    docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
            docs = release.write("documents", last_cleaning_stage(spark, docs, sf_dir))
        pieces = release.write("pieces", packing_stage(spark, docs, sf_dir))
        release.write("sequences", packing.assemble_sequences(pieces))
    return pieces
