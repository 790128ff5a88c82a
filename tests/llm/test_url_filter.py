from __future__ import annotations

import random

import pytest

from plantilla.llm.url_filter import PAGE_RULES, url_verdicts

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, rule string, verdict string, host int, key string"


def expected(url, rules):
    """Every rule tried on the URL in turn."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(rest.find(c) % (len(rest) + 1) for c in "/?#")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [
        (len(h + p), h.count("."), v == "block", h + p, v)
        for h, p, v in rules
        if None not in (h, p) and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    *_, rule, verdict = max(fitting, default=(None, "allow"))
    return host, path, rule, verdict


def compare(spark, urls, rules, **options):
    pages = spark.createDataFrame([(i, u, "x", "y", 3, "z") for i, u in enumerate(urls)], PAGES).repartition(3)
    found = url_verdicts(pages, spark.createDataFrame(rules, RULES), **options)
    rows = found.select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(tuple(r) for r in rows) == [(i, *expected(u, rules)) for i, u in enumerate(urls)]


ODD = [None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z", "a://b://net/es/"]
ODD += ["http://example.com?/en/", "http://notexample.com/en/", "http://x.net/es", "http://x.net/es/#/fr/", "x\n://É.net/fr/é"]
ODD += ["http://" + "a." * 3000 + "com/" + "en/" * 9000, "http://example.com./en/", "http://..net/es/", "http://example.com/en/"]


def test_odd_urls(spark):
    compare(spark, ODD, list(PAGE_RULES))


@pytest.mark.parametrize("most_bytes", [1 << 20, 300])
def test_against_every_rule_tried(spark, most_bytes):
    """Also with so little room that the rules need several passes."""
    draw = random.Random(3)
    names = ["a", "b", "c", "ab", "com"]

    def host():
        return ".".join(draw.choices(names, k=draw.randint(1, 4)))

    def path():
        return "".join("/" + draw.choice(names) for _ in range(draw.randint(0, 3)))

    rules = [(host(), path(), draw.choice(["block", "allow"])) for _ in range(300)]
    rules += [(None, "/", "block"), ("a", None, "block"), ("a/b", "/", "block"), ("a", "b", "allow")]
    compare(spark, [f"http://{host()}{path()}" for _ in range(3000)], rules, most_bytes=most_bytes)


def test_no_rules_and_no_pages(spark):
    compare(spark, ["http://a.com/"], [])
    compare(spark, [], list(PAGE_RULES))
