import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import collect_by_id, get_executed_plan, run_expected_sql, table
from tickloom.llm.jobs import URL_RULES, url_verdicts
from tickloom.llm.urls import apply_url_rules


def make_rules_df(spark, rules):
    return table(spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string())


def make_urls_df(spark, urls):
    return table(spark, [[url] for url in urls], url=pa.string())


def test_url_verdicts_job_matches_sql_without_shuffle(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    assert_same_rows(verdicts_df, run_expected_sql(corpus, "url_verdicts"))
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_classifies_typical_and_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.ORG/en/17?to=http://x.com/de/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21#1": ("example.org", "/en/21", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/"
        + "a/" * 100_000: ("É.com", "/de/" + "a/" * 100_000, "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = make_urls_df(spark, [*expected, ""]).withColumns(
        {"host": F.lit(1), "verdict": F.lit(None), "result": F.lit(2)}
    )
    verdicts = apply_url_rules(urls_df, make_rules_df(spark, URL_RULES)).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in verdicts
    } == expected
    assert [row.result for row in verdicts] == [2] * 11
    assert (
        apply_url_rules(urls_df.limit(0), make_rules_df(spark, URL_RULES)).collect()
        == []
    )


def test_handles_edge_case_rules(spark):
    urls_df = make_urls_df(spark, ["x://a.net", "x://b.net/", "x://c.net/"])
    rules = [
        ("allow", "A.net", None),
        ("allow", "b.net", "/"),
        ("block", "b.net", "/"),
        ("allow", None, "/"),
    ]
    verdicts = (
        apply_url_rules(urls_df, make_rules_df(spark, rules * 2), default="block")
        .orderBy("url")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in verdicts] == [
        ("a.net", "allow"),
        ("b.net/", "block"),
        (None, "block"),
    ]
    assert (
        apply_url_rules(urls_df, make_rules_df(spark, []))
        .filter("verdict = 'allow'")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(urls_df, make_rules_df(spark, [("maybe", "a.net", "/")]))


@pytest.mark.parametrize("max_rule_bytes", [1_000, 1_000_000])
def test_trie_lookup_matches_brute_force(spark, max_rule_bytes):
    rng = random.Random(3)

    def make_host_and_path(length):
        return ".".join(rng.choices("ab", k=rng.randint(1, 3))), "/" + "".join(
            rng.choices("xy/", k=length)
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(rng.randint(1, 4)))
        for _ in range(60)
    ]
    parts_by_url = {
        f"http://{host}{path}": (host, path)
        for host, path in (make_host_and_path(5) for _ in range(500))
    }
    verdicts = collect_by_id(
        apply_url_rules(
            make_urls_df(spark, parts_by_url),
            make_rules_df(spark, rules),
            max_rule_bytes=max_rule_bytes,
        ),
        "url",
    )
    for url, (host, path) in parts_by_url.items():
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (verdicts[url].verdict, verdicts[url].rule) == max(
            matches, default=(0, "allow", None)
        )[1:]
