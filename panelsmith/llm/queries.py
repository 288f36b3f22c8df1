"""Queries that run each operator on a full table in a data directory, with production parameters.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
Vocabulary files are read from ``tokenizer_dir``, or the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from panelsmith.llm import (
    embedding_dedup,
    exact_dedup,
    fill_in_middle,
    html_extraction,
    language_id,
    lm_scoring,
    packing,
    periodic_runs,
    piece_sampling,
    simhash,
    substring_dedup,
    tokens,
    toxicity,
    url_filter,
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
LIKELIHOOD_FOLDS = 7
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(n_folds: int = 4) -> Column:
    """Flag documents in the holdout fold, the one of ``n_folds`` excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, with their ``ids`` and a checksum."""
    vocabulary_path = _resolve_vocabulary_path(PACKING_VOCABULARY_FILE, tokenizer_dir)
    pieces_df = tokens.tokenize_into_pieces(
        docs_df, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    return substring_dedup.find_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids."""
    pieces_df = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scores_df = toxicity.score_documents(
        docs_df, toxicity.train(docs_df, labels_df.where(~held_out()))
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scores_df.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow each page, along with the matching rule."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rule_index = url_filter.build_index(
        spark.tvf.inline(rules).toDF("host", "path", "verdict")
    )
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(urls_df, rule_index).drop("url")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and verify it with a decode round trip."""
    vocabulary = piece_sampling.Vocabulary.read(
        _resolve_vocabulary_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    )
    sampled_df = piece_sampling.sample_pieces(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return sampled_df.withColumn("n_pieces", array_size("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = language_id.identify_languages(
        docs_df, language_id.train(docs_df.where(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    texts_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and whether the embedding is retained."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def text_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and a word baseline."""
    vocabulary = piece_sampling.Vocabulary.read(
        _resolve_vocabulary_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    )
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = held_out(LIKELIHOOD_FOLDS)
    scores_df = lm_scoring.score_documents(docs_df, vocabulary, ~is_held_out)
    return scores_df.select("doc_id", is_held_out, *scores_df.columns[1:])


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with output and round-trip digests."""
    pieces_df = fill_in_middle.build_fim_pieces(
        read_table(spark, data_dir, "documents")
    )
    return fill_in_middle.compute_round_trip_digests(pieces_df).withColumnRenamed(
        "n_units", "n"
    )


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transformation to each document."""
    docs_df = read_table(spark, data_dir, "documents")
    return fill_in_middle.assemble_pieces(fill_in_middle.build_fim_pieces(docs_df))


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repeats removed."""
    return periodic_runs.detect_periodic_runs(read_table(spark, data_dir, "documents"))


def summarize_periodic_runs(docs_df: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """

    def sort_key(run: Column) -> Column:
        return struct(-run["length"], run["start"], run["period"], run.alias("run"))

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    runs_df = periodic_runs.detect_periodic_runs(docs_df)
    return runs_df.withColumn(
        "longest", array_min(transform("runs", sort_key))["run"]
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(concat_ws("", transform("runs", format_run)), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


QUERIES = [
    url_verdicts,
    page_main_texts,
    document_languages,
    toxicity_scores,
    text_likelihoods,
    collapsed_texts,
    exact_copies,
    simhash_near_copies,
    embedding_near_copies,
    suffix_array_dedup,
    fill_in_middle_texts,
    fill_in_middle_digests,
    sampled_pieces,
    best_fit_packing,
]


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
