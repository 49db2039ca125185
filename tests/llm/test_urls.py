"""URL parsing, rules and path templates on made-up addresses."""

from __future__ import annotations

import re

import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import jobs, url_templates

#: Made-up addresses: no scheme, null, upper case, ports, query before path, two schemes, line breaks.
URLS = [
    None, "", "no-scheme/a/b", "http://A.Example.NET/en/1?x=/fr/", "https://example.com/de/", "https://xexample.com/de/7",
    "http://b.example.com/de/9#top", "http://q.org/fr/x", "http://org/fr/", "http://a.net", "http://a.net?u=http://b.org/fr/",
    "x://É.org:80/fr/\n2?", "http://example.net/enx/1", "http://example.net/en/1", "http://example.net/en/1",
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for r in jobs.SITE_RULES:
        name, start = r.site.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(r.site), r.site, r.verdict))
    return host, path, max(fits, default=(0, None, None))[1:]


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, jobs.SITE_RULES).collect()}
    assert len(got) == len(URLS)
    for i, u in enumerate(URLS):
        host, path, (rule, verdict) = expected(u)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict or "allow")


def test_templates_separate_bad_branches(spark):
    rows = [(i, f"http://s.test/{kind}/{i}", kind == "casino") for i in range(300) for kind in ("news", "blog", "casino")]
    pages = spark.createDataFrame([(i, u, bad if i % 2 else None) for i, u, bad in rows], "page_id long, url string, bad boolean")
    got = {(r.template, r.verdict) for r in url_templates.judge_urls(pages, []).collect()}
    assert got == {("/casino/*", "block"), ("/blog|news/*", "allow")}


def test_bad_section_among_many_and_below_many_levels(spark):
    sections = [f"s{k}" for k in range(60)]
    urls = [(f"http://big.test/{s}/{i}", s == "s7") for i in range(30) for s in sections]
    urls += [(f"http://deep.test/a/b/c/d/e/{kind}/{i}", kind == "casino") for i in range(100) for kind in ("news", "casino")]
    urls += [(f"http://big.test/rare{i}/x", False) for i in range(200)]
    pages = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    got = {r.page_id: r.verdict for r in url_templates.judge_urls(pages, []).collect()}
    assert got == {i: "block" if bad else "allow" for i, (_, bad) in enumerate(urls)}


def test_sections_with_evenly_spread_rates_are_not_chained(spark):
    urls = [(f"http://even.test/s{k}/{i}", i < 2 * k) for k in range(51) for i in range(100)]
    pages = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    got = {(r.path.split("/")[1], r.verdict) for r in url_templates.judge_urls(pages, []).collect()}
    assert {(f"s{k}", "allow") for k in range(18)} | {(f"s{k}", "block") for k in range(33, 51)} <= got
    assert len(got) == 51


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, bad boolean")
    assert url_templates.judge_urls(none, jobs.SITE_RULES).count() == 0
