"""URL rules and their spread over aliases; all addresses are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm import url_filter
from ledgerline.llm.components import connected_components
from ledgerline.llm.url_filter import url_verdicts


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (8, 9)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_verdicts(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "https://A.com/de/x?q=1", None),
        (2, "http://mirror.net/p", link("https://a.com/de/x")),
        (3, "http://www.mirror.net/p/", ""),
        (4, "http://b.org/good", link("http://c.net/both")),
        (5, "http://c.net/both", link("http://a.com/de/y")),
        (6, "http://www.example.org/es/1", ""),
        (7, None, None),
        (8, "no address", link("/x")),
        (9, "http://free.net/", ""),
    ]
    frame = spark.createDataFrame([*pages, pages[1]], "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_verdicts(frame).collect()}
    assert found[1] == ("a.com", "/de/x", "com/de/", "block")
    assert found[2] == ("mirror.net", "/p", None, "block")
    assert found[3] == ("www.mirror.net", "/p/", None, "block")
    assert found[4][3] == "allow" and found[5] == ("c.net", "/both", None, "allow")
    assert found[6][2:] == ("example.org/es/", "block")
    assert found[7] == found[8] == ("", "", None, "allow") and found[9][3] == "allow"
    assert url_verdicts(frame.limit(0)).count() == 0


def test_table_of_rules_decides_like_a_list(spark):
    """Also among very many rules that fit nothing."""
    hosts = ["example.org", "www.example.org", "a.example.org", "shop.com", "badexample.org", "org", ""]
    urls = [f"https://{h}{p}" for h in hosts for p in ("/", "/es/x", "/en/12", "/fr/", "/de/index.html", "")] + [None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit(None).cast("string"))
    listed = spark.createDataFrame(list(url_filter.RULES), "verdict string, host string, path string")
    many = spark.range(200_000).select(F.lit("block").alias("verdict"), F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"), F.lit("/").alias("path"))
    for usual in (True, False):
        expected, found = (
            sorted(map(tuple, url_filter.url_verdicts(pages, rules, usual_redirects=usual).collect()))
            for rules in (url_filter.RULES, listed.unionByName(many))
        )
        assert found == expected
    assert {row[-1] for row in found} == {"allow", "block"}
