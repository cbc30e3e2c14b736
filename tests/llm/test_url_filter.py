"""Tests for URL filtering against a brute-force reference that checks every rule on every URL."""

import random
import re

import pytest

from metricworks.llm.url_filter import RULES_DDL, filter_urls
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import with_conflicting_columns

PAGES_DDL = "page_id bigint, url string"


def reference_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.usefixtures("either_size")
def test_verdicts_match_reference_despite_hash_prefix_collisions(spark):
    rng = random.Random(3)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "test", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/x", "/y", "/", "/1", "/12"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    suffixes = ["", "?q=/x", "#/y", "?u=http://a.test/"]
    urls = [
        f"http://{generate_host().upper()}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(600)
    ]
    urls += ["http://a.test/x"] * 300
    urls += [
        None,
        "",
        "a.test/x",
        "://",
        "x://a.test:80/x",
        "x://" + "a." * 9000 + "test/x" * 9000,
    ]
    rows = [*enumerate(urls), (None, urls[0]), (1, urls[1]), (1, urls[2])]

    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_DDL, rows), "host", "rule", "best", "prefix"
    )
    verdicts_df = filter_urls(
        pages_df, make_df(spark, RULES_DDL, rules), prefix_bytes=1
    )
    assert_same_rows(
        verdicts_df.select(
            "page_id", "host", "path", "rule", "verdict", "best"
        ).collect(),
        [
            (page_id, *reference_url_verdict(url, rules), "extra")
            for page_id, url in rows
        ],
    )


def test_handles_null_rule_fields_and_empty_inputs(spark):
    pages_df = make_df(spark, PAGES_DDL, [(1, "http://a.test"), (2, "http://atest/")])
    rules_df = make_df(
        spark, RULES_DDL, [("TEST", None, "allow"), (None, "/", "allow")]
    )

    def collect_verdicts(input_pages_df, input_rules_df):
        verdicts_df = filter_urls(input_pages_df, input_rules_df, default="block")
        return dict(verdicts_df.select("page_id", "verdict").collect())

    assert collect_verdicts(pages_df, rules_df) == {1: "allow", 2: "block"}
    assert collect_verdicts(pages_df, rules_df.limit(0)) == {1: "block", 2: "block"}
    assert collect_verdicts(pages_df.limit(0), rules_df) == {}


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(
            make_df(spark, PAGES_DDL, []),
            make_df(spark, RULES_DDL, [("test", "/", "deny")]),
        )
