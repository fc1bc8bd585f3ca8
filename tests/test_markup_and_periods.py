"""Element lookups in page markup, and headers that name a period; all texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from tickerbook.functions.periods import month_year_end
from tickerbook.sources.html import Element, parse


def _below(el):
    for child in el.children:
        if isinstance(child, Element):
            yield child
            yield from _below(child)


def test_descendants_are_a_slice_of_the_page():
    # Unclosed rows, void and self-closed tags, a stray end tag and an element left open at the end.
    root = parse("<div id=a><table><tr><td>1<td>2<br><tr><td/>3</table></b><p>x<p>y</div><div id=b><img><span>z")
    for el in [root, *_below(root)]:
        assert list(el.iter()) == list(_below(el)) == root.page[el.begin:el.end]
    assert [e.tag for e in root.find(id="b").iter()] == ["img", "span"]


def test_month_headers_resolve_without_patterns(spark, capsys):
    ends = {"Mar 2024": dt.date(2024, 3, 31), " feb-24 ": dt.date(2024, 2, 29), "DEC-1999": dt.date(1999, 12, 31), "Sep-69": dt.date(1969, 9, 30),
            "Sep-68": dt.date(2068, 9, 30), "Mar 24": None, "Dec 2019 9m": None, "Mar-+1": None, "Mar- 24": None, "Foo 2024": None, "TTM": None, "": None}
    rows = spark.createDataFrame([(h,) for h in ends], "header string").select("header", month_year_end("header").alias("ends"))
    assert {r.header: r.ends for r in rows.collect()} == ends
    rows.explain()
    assert "regexp" not in (plan := capsys.readouterr().out.lower()) and "rlike" not in plan
