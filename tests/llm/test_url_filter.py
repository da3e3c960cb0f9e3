from urllib.parse import SplitResult, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fretscope import scratch
from fretscope.llm import queries
from fretscope.llm.url_filter import RuleTrie, apply_url_rules
from tests.llm.corpus import frame, get_executed_plan, stored, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"

hosts = st.text("ab.", min_size=1, max_size=5)
paths = st.text("ab/", max_size=5)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(hosts, paths, st.booleans()), max_size=30), hosts, paths)
def test_trie_matches_brute_force(rules, host, path):
    host_rules = [
        (domain, prefix, blocks)
        for domain, prefix, blocks in rules
        if f".{host}".endswith(f".{domain}")
    ]
    matches = [
        (len(domain + prefix), blocks, domain + prefix)
        for domain, prefix, blocks in host_rules
        if path.startswith(prefix)
    ]
    assert max(RuleTrie(rules).matches(host, path), default=None) == max(
        matches, default=None
    )


@pytest.mark.parametrize("trie_chars", [30, 1000])
def test_rule_precedence_and_edge_cases_with_single_or_multiple_tries(
    spark, trie_chars
):
    rules = [
        ("block", "Example.org", "/a"),
        ("allow", "example.org", "/a/b/"),
        ("allow", "example.net", None),
    ]
    rules += [
        ("allow", "example.org", "/a"),
        ("block", None, "/"),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    expected = {
        "https://WWW.example.org/about?x=/a/b/": (
            "www.example.org",
            "/about",
            "example.org/a",
            "block",
        ),
        "http://example.org/a/b/c#top": (
            "example.org",
            "/a/b/c",
            "example.org/a/b/",
            "allow",
        ),
        "http://example.org/a/b": ("example.org", "/a/b", "example.org/a", "block"),
        "http://example.org/A": ("example.org", "/A", None, "block"),
        "http://notexample.net/": ("notexample.net", "/", None, "block"),
        "x://É.example.net?u=http://example.org/a": (
            "É.example.net",
            "",
            "example.net",
            "allow",
        ),
        "http://example.net"
        + "/x" * 100_000: ("example.net", "/x" * 100_000, "example.net", "allow"),
        "example.net/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        frame(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA),
        "host",
        "rule",
        "verdict",
    )
    rows = apply_url_rules(
        pages_df, frame(spark, rules, RULES_SCHEMA), "block", trie_chars
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url] for row in rows
    )


def test_handles_empty_input(spark):
    assert (
        apply_url_rules(
            frame(spark, [], PAGES_SCHEMA),
            frame(spark, [("block", "org", "/")], RULES_SCHEMA),
        ).collect()
        == []
    )
    pages_df = frame(spark, [(1, "http://example.org/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(pages_df, frame(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )


def test_avoids_shuffle_and_prunes_html_column(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    plan = get_executed_plan(
        apply_url_rules(
            pages_df, frame(spark, [("block", "org", "/")], RULES_SCHEMA)
        ).select("page_id", "verdict")
    )
    assert "Exchange" not in plan and "html" not in plan


def test_large_rule_list_avoids_checkpointing_pages_and_hot_url_skew(
    spark, as_on_a_cluster, monkeypatch
):
    url_expr = "if(id % 2 = 0, 'http://h1.org/1', 'http://www.h' || id % 53 || '.org/' || id % 7) AS url"
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id",
        url_expr,
        "'<p>' AS html",
        "map('id', id) AS headers",
        "1 AS row",
    )
    rules = [("block", f"h{n}.org", "/") for n in range(40)] + [
        ("allow", f"h{n}.org", f"/{n % 7}") for n in range(50)
    ]
    expected = {
        row.page_id: row
        for row in apply_url_rules(
            pages_df, frame(spark, rules, RULES_SCHEMA)
        ).collect()
    }

    original_save = scratch._saved
    saved_columns = set()
    monkeypatch.setattr(
        scratch,
        "_saved",
        lambda df, directory: saved_columns.update(df.columns)
        or original_save(df, directory),
    )
    result_df = apply_url_rules(
        pages_df, frame(spark, rules, RULES_SCHEMA), trie_chars=200
    )
    assert saved_columns == {"host", "path", "blocks", "rule"}
    assert {row.page_id: row for row in result_df.collect()} == expected
    assert (
        max(
            row["count"]
            for row in result_df.groupBy("verdict", F.spark_partition_id())
            .count()
            .collect()
        )
        < 1000
    )


def test_stored_page_verdicts_match_brute_force(spark, data_dir):
    rules = [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
    ]
    rules += [("block", "net", "/es/"), ("block", "net", "/fr/")]

    def find_longest_match(url: SplitResult) -> tuple:
        matches = [
            rule for rule in rules if f".{url.netloc.lower()}".endswith(f".{rule[1]}")
        ]
        matches = [
            (host + path, verdict)
            for verdict, host, path in matches
            if url.path.startswith(path)
        ]
        return max(matches, key=lambda match: len(match[0]), default=(None, "allow"))

    expected = {
        page_id: find_longest_match(urlsplit(url))
        for page_id, url in stored(data_dir, "pages", "page_id", "url")
    }
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert {row.page_id: (row.rule, row.verdict) for row in rows} == expected
