"""URL verdicts: fixed rules first, then logistic regression on hashed character n-grams of host and path.

All work is done by Spark's own column expressions and its logistic regression; no row passes
through Python.  The model is trained from a small table of labelled URLs (`TRAINED` at most, by
a hash of the URL).

Defined results: a null URL, or one without `://`, has an empty host and path, fits no rule and is
judged by the model; without labels of both verdicts the model gives the one it knows, or allow.
Repeated rows each return; extra columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED = 5000
BUCKETS = 1 << 14
SIZES = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with `path`."""

    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """Adds `features` from host and path: every run of 3 to 5 characters, present or absent."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in SIZES]  # a look-ahead, so that runs overlap
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", F.concat(*runs)))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of `pages` (page_id, url).

    `labelled` has columns url and verdict; by default it is made of the pages that a rule fits.
    """
    urls = parsed(pages.select("page_id", "url"), rules)
    known = parsed(labelled.select("url", F.col("verdict").alias("label")), ()) if labelled is not None else urls.select(
        "url", "host", "path", F.col("found.verdict").alias("label"))
    known = known.where("label in ('allow', 'block')").groupBy("host", "path").agg(F.max("label").alias("verdict")).orderBy(
        F.xxhash64("host", "path"), "host", "path").limit(TRAINED)
    known = known.withColumn("label", F.when(F.col("verdict") == "block", 1.0).otherwise(0.0))
    verdicts = [r[0] for r in known.select("verdict").distinct().collect()]
    if len(verdicts) == 2:
        model = LogisticRegression(maxIter=30, regParam=0.01).fit(with_grams(known).select("features", "label"))
        urls = model.transform(with_grams(urls)).withColumn("judged", F.when(F.col("prediction") == 1.0, "block").otherwise("allow"))
    else:
        urls = urls.withColumn("judged", F.lit(verdicts[0] if verdicts else "allow"))
    return urls.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "judged").alias("verdict"))


def parsed(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    host, path = url_parts("url")
    urls = urls.withColumn("host", host).withColumn("path", path)
    return urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
