"""Rules on made-up addresses, and a plain prefix search over the page table."""

from __future__ import annotations

from sensorlake.llm.url_rules import RULES, judge_urls, rules_table


def plain(url):
    rest = (url or "").partition("://")[2]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_matches_plain_search(spark, sf001):
    urls = [r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("url").collect()]
    urls += [None, "", "no-scheme.net/", "http://", "http://net", "http://net/", "x://A.NET/en/?q", "http://example.net/en",
             "http://EXAMPLE.net/en/a/b", "http://notexample.com/de/", "http://example.com/de/x#y/", "http://a.org/fr//",
             "http://a.org?x=/fr/", "http://u://v.net/", "http://x.net" + "/a" * 5000, "http://é.NET/É", "a\n://b.net/\n?x"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "clash"), (None, urls[1], None)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules_table(spark)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *plain(u))) for i, u, _ in rows)


def test_empty_tables(spark):
    page = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(page, rules_table(spark).limit(0)).first().verdict == "allow"
    assert judge_urls(page.limit(0), rules_table(spark)).count() == 0
