"""Rules are followed to the letter, and templates extend them to similar pages."""

from __future__ import annotations

import random

from tripmart.llm import url_filter


def test_rules_and_parts(spark):
    cases = [
        ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("x://net/", "net", "/", "net/", "block"),
        ("x://net", "net", "", None, "allow"),
        ("https://subnet/en/", "subnet", "/en/", None, "allow"),
        ("http://example.com/de/a#b", "example.com", "/de/a", "example.com/de/", "block"),
        ("http://myexample.com/de/a", "myexample.com", "/de/a", None, "allow"),
        ("http://w.org/FR/", "w.org", "/FR/", None, "allow"),
        ("http://w.org/fr/http://q.net/", "w.org", "/fr/http://q.net/", "org/fr/", "allow"),
        ("É://ÉX.org?q", "Éx.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)] * 2, "page_id long, url string, n string")
    out = url_filter.judge_urls(spark, pages).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in out] == [c[1:] for c in cases for _ in range(2)]


def test_templates_generalise(spark):
    """Rules name half the pages of a bad section by slug; its other pages are rejected, clean ones stay."""
    rng = random.Random(3)
    rules = {f"shop.test/offers/{c}": "block" for c in "abcdefghijklmnopqrstu"}
    slug = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    urls = [f"http://shop.test/offers/{slug()}/{i}" for i in range(600)] + [
        f"http://shop.test/news/{slug()}/{i}/a/b/c" for i in range(900)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = url_filter.judge_urls(spark, pages, rules).where("rule IS NULL").collect()
    learned = {v: sum("offers" in r.path for r in out if r.verdict == v) for v in ("allow", "block")}
    assert learned["block"] == sum("offers" in r.path for r in out) > 50
    assert all(r.verdict == "allow" for r in out if "news" in r.path)
    assert len({r.template for r in out}) < 8


def test_no_pages(spark):
    assert url_filter.judge_urls(spark, spark.createDataFrame([], "page_id long, url string")).count() == 0
