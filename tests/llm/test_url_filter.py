"""Rules against a plain reading of them, and held-out accuracy; the odd URLs are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerbook.llm.url_filter import RULES, judge_urls


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def check(pages):
    urls = {(r.page_id, r.url) for r in pages.collect()}
    got = judge_urls(pages).collect()
    assert len(got) == pages.count()
    want = {(i, *expected(u)[:3]) for i, u in urls}
    assert {(r.page_id, r.host, r.path, r.rule) for r in got} == want
    fixed = {(i, *expected(u)) for i, u in urls}
    assert all(r.verdict in ("allow", "block") for r in got)
    assert all((r.page_id, r.host, r.path, r.rule, r.verdict) in fixed for r in got if r.rule)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_pages(spark, name):
    check(spark.read.parquet(f"{data_dir(name)}/pages.parquet").select("page_id", "url"))


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://A.NET", "http://a.net/", "x://y://b.NET/q", "http://notexample.com/de/", "HTTP://Example.COM/de/?a#b",
            "http://É.org/fr/x\ny#", "http://example.net/en/", "http://example.net/en", "http://example.net?/en/", "http://a.org/" + "long/" * 9000]
    pages = spark.createDataFrame([*enumerate(urls), (None, urls[5]), (1, "")], "page_id long, url string")
    check(pages)
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("page_id < 3")).collect()} == {"allow"}


def test_held_out_accuracy(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet").where("url is not null").select("page_id", "url")
    labelled = pages.withColumn("verdict", F.when(F.col("url").contains("/de/"), "block").otherwise("allow"))
    held_out = labelled.where("page_id % 4 = 2")
    got = judge_urls(held_out, labelled.where("page_id % 4 <> 2"), ()).join(held_out.select("page_id", F.col("verdict").alias("expected")), "page_id")
    assert got.where("verdict = expected").count() >= 0.95 * held_out.count()
