import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.llm import queries
from panelsmith.llm.url_filter import build_index, find_rules, classify_urls
from tests.llm.corpus import table
from tests.support import assert_rows, collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def brute_force(pages: list[tuple], rules: list[tuple]) -> list[tuple]:
    results = []
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        results.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "allow"))[2:],
            )
        )
    return results


def test_query_matches_brute_force_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = collect_sorted_rows(
        queries.read_table(spark, data_dir, "pages"), "page_id", "url"
    )
    verdicts = queries.url_verdicts(spark, data_dir)
    assert verdicts.columns == RESULT_COLUMNS
    assert_rows(verdicts, brute_force(pages, queries.URL_RULES))
    assert "Exchange" not in verdicts._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://net/",
        "x://EXAMPLE.Net/en/x",
        "x://example.net/EN/",
    ]
    urls += [
        "http://example.net",
        "http://example.net?/en/",
        "http://a.net#/",
        "http://É.net/é\n",
    ]
    urls += [
        "http://notexample.net/en/",
        "http://example.net:80/",
        "http://a.com/?u=http://b.net/",
    ]
    urls += [
        "http://" + "a." * 100_000 + "example.com/de/" + "b" * 100_000,
        "http://internet/",
    ]
    pages = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    index = build_index(spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA))
    classified = classify_urls(table(spark, pages, PAGE_SCHEMA), index)
    assert_rows(
        classified.select(RESULT_COLUMNS), brute_force(pages, queries.URL_RULES)
    )
    assert classify_urls(table(spark, [], PAGE_SCHEMA), index).isEmpty()


def test_multi_file_index_matches_brute_force(spark):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return ("/" + "".join(rng.choices("xy/.", k=4)))[: rng.randint(0, 5)]

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [(i, f"https://{random_host()}{random_path()}") for i in range(1000)]
    invalid_rules = [(None, "/", "block"), ("a", "x", "block")]
    index = build_index(
        spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA), rules_per_file=50
    )
    assert len(index.file_names) > 2
    classified = classify_urls(spark.createDataFrame(pages, PAGE_SCHEMA), index)
    assert_rows(classified.select(RESULT_COLUMNS), brute_force(pages, rules))


def test_empty_rules_use_default_and_invalid_verdict_raises(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], PAGE_SCHEMA)
    classified = classify_urls(
        pages, build_index(spark.createDataFrame([], RULE_SCHEMA)), default="block"
    )
    assert_rows(classified.select(RESULT_COLUMNS), [(1, "a", "/b", None, "block")])
    with pytest.raises(ValueError, match="verdict"):
        build_index(spark.createDataFrame([("a", "/", None)], RULE_SCHEMA))


def test_hash_collisions_are_resolved_by_rule_text():
    rules = pa.record_batch({"digest": [-3, 7, 7, 7], "rule": ["a/", "b/", "c/", "d/"]})
    rule_indices = find_rules(
        rules, np.array([7, 7, -3, 9]), pa.array(["d/", "a/", "a/", "d/"])
    )
    assert rule_indices.tolist() == [3, -1, 0, -1]
