"""URL allowlist and blocklist filtering with a sorted, memory-mapped index of rule digests.

Spark hashes and sorts the rules into files that each executor fetches once and memory-maps, so its
tasks share one copy regardless of the number of rules. A URL's candidate rules are hashed and looked
up by binary search, and each match is verified against the stored rule text. URLs are never shuffled.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    shiftright,
    translate,
    xxhash64,
)

from panelsmith import files
from panelsmith.llm.tables import store, sanitize_utf8
from panelsmith.scratch import new_scratch_path

VERDICTS = ("allow", "block")
MAX_RULES = 200_000_000
RULES_PER_FILE = 500_000

_HASH_SEED = 42
_URLS_PER_BATCH = 4096
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class RuleIndex(NamedTuple):
    """Index file names keyed by a digest's ``top_bits``, plus the rules' host and path lengths."""

    file_names: dict[int, str]
    top_bits: int
    longest_host: int
    path_lengths: list[int]


def build_index(rules: DataFrame, rules_per_file: int = RULES_PER_FILE) -> RuleIndex:
    """Index rules with ``host``, ``path`` and ``verdict`` columns and distribute them to executors.

    A null path is treated as empty and matches every path. Rules that cannot match any URL, such as
    those without a host, are dropped. If a rule has both verdicts, ``block`` takes precedence.
    Raises ``ValueError`` for any other verdict or for more than ``MAX_RULES`` rules.
    """
    spark = rules.sparkSession
    host = _lower_ascii(sanitize_utf8("host"))
    path = sanitize_utf8("path")
    normalized = store(
        rules.where(host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            F.max("verdict").alias("verdict"),
            bool_and(sanitize_utf8("verdict").isin(*VERDICTS)).alias("understood"),
        )
    )
    n_rules, n_valid, max_host_length, path_lengths = normalized.agg(
        count("*"),
        count_if("understood"),
        F.max(F.length("host")),
        collect_set(F.length("path")),
    ).first()
    if n_valid < n_rules or n_rules > MAX_RULES:
        raise ValueError(
            f"Give at most {MAX_RULES} rules, each with a verdict out of {VERDICTS}"
        )

    top_bits = max(1, (n_rules // rules_per_file).bit_length())
    rule = concat("host", "path")
    hashed = normalized.select(
        xxhash64(rule).alias("digest"), rule.alias("rule"), "verdict"
    )
    partitions = (
        hashed.withColumn("part", shiftright("digest", 64 - top_bits))
        .repartition(2**top_bits, "part")
        .groupBy("part")
        .applyInArrow(_serialize_sorted_rules, "part long, content binary")
    )
    index_dir = new_scratch_path(spark)
    file_names = {}
    for partition_id, content in store(partitions).toLocalIterator():
        file_names[partition_id] = f"url-rules-{uuid.uuid4().hex}.arrow"
        path = files.write_bytes(
            spark, f"{index_dir}/{file_names[partition_id]}", content
        )
        spark.sparkContext.addFile(path)
    return RuleIndex(file_names, top_bits, max_host_length or 0, sorted(path_lengths))


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. A URL that is null or has no
    ``://`` gets an empty host and path. Unmatched URLs get the ``default`` verdict. All rows are
    returned, and existing columns are preserved unless a new column has the same name. Empty input
    gives an empty result.
    """

    @arrow_udf("rule string, verdict string")
    def match_rule_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        partitions = {
            partition_id: pa.ipc.open_file(
                pa.memory_map(SparkFiles.get(name))
            ).get_batch(0)
            for partition_id, name in index.file_names.items()
        }
        for hosts, paths in batches:
            for start in range(0, len(hosts), _URLS_PER_BATCH):
                chunk = slice(start, start + _URLS_PER_BATCH)
                yield _match_best_rules(
                    index,
                    partitions,
                    hosts[chunk].to_pylist(),
                    paths[chunk].to_pylist(),
                )

    with_rules = pages.withColumns(url_parts()).withColumn(
        "rule", match_rule_udf("host", "path")
    )
    verdict = coalesce("rule.verdict", lit(default))
    return with_rules.withColumns({"rule": col("rule.rule"), "verdict": verdict})


def url_parts() -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` from the ``url`` column."""
    host, path = (
        regexp_extract(sanitize_utf8("url"), "://([^/?#]*)([^?#]*)", i) for i in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def find_rules(
    rules: pa.RecordBatch, digests: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the row index of each text in ``rules`` (sorted by ``digest``), or -1 if not found.

    Hash collisions are resolved by comparing the text with every rule that has the same digest.
    """
    rule_digests = rules["digest"].to_numpy()
    positions = np.searchsorted(rule_digests, digests)
    ends = np.searchsorted(rule_digests, digests, "right")
    rows = np.full(len(digests), -1)
    while len(pending := np.flatnonzero(positions < ends)):
        is_match = pc.equal(rules["rule"].take(positions[pending]), texts.take(pending))
        matched = pending[is_match.to_numpy(zero_copy_only=False)]
        rows[matched] = positions[matched]
        positions += 1
    return rows


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _serialize_sorted_rules(rules: pa.Table) -> pa.Table:
    sorted_rules = rules.drop_columns("part").sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_rules.schema) as writer:
        writer.write(sorted_rules.combine_chunks())
    return pa.table(
        {"part": rules["part"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _generate_candidate_rules(index: RuleIndex, host: str, path: str) -> list[str]:
    """Return the rule strings that could match this URL, in ascending order of precedence."""
    labels = host[-index.longest_host - 1 :].split(".")
    domains = [".".join(labels[i:]) for i in reversed(range(len(labels)))]
    prefixes = [path[:length] for length in index.path_lengths if length <= len(path)]
    return sorted(
        (domain + prefix for domain in domains for prefix in prefixes), key=len
    )


def _match_best_rules(
    index: RuleIndex,
    partitions: dict[int, pa.RecordBatch],
    hosts: list[str],
    paths: list[str],
) -> pa.Array:
    candidates = [
        _generate_candidate_rules(index, host, path) for host, path in zip(hosts, paths)
    ]
    url_indices = np.repeat(
        np.arange(len(candidates)), [len(texts) for texts in candidates]
    )
    flat_candidates = [text.encode() for texts in candidates for text in texts]
    digests = np.array(
        [xxhash.xxh64_intdigest(text, _HASH_SEED) for text in flat_candidates],
        np.uint64,
    )
    digests = digests.view(np.int64)
    texts = pa.array(flat_candidates, pa.string())

    partition_ids = digests >> 64 - index.top_bits
    verdicts = np.full(len(flat_candidates), None)
    for partition_id, rules in partitions.items():
        lookup_indices = np.flatnonzero(partition_ids == partition_id)
        rows = find_rules(rules, digests[lookup_indices], texts.take(lookup_indices))
        verdicts[lookup_indices[rows >= 0]] = (
            rules["verdict"].take(rows[rows >= 0]).to_pylist()
        )
    matches = np.flatnonzero(verdicts)
    best_matches = np.full(len(candidates), -1)
    np.maximum.at(best_matches, url_indices[matches], matches)
    best_matches = pa.array(best_matches, mask=best_matches < 0)
    columns = [
        texts.take(best_matches),
        pa.array(verdicts, pa.string()).take(best_matches),
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])
