"""Statement tables checked against a plain-Python recomputation from the same pages."""

from __future__ import annotations

import calendar
import math
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from tickerbook import queries as q
from tickerbook.plans import statements as st
from tickerbook.sources.pages import facts_of_page

from .compare import assert_same

AS_OF = dt.date(2024, 12, 31)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def canon(sym):
    s = (sym or "").strip().upper()
    return re.sub(r"(\.NS|\.BO|:NS|:BO)$", "", s) if s else None


def month_end(y, m):
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def period(header, section):
    h = header.strip()
    if h.upper() == "TTM":
        return (AS_OF, "ttm") if section in ("profit-loss", "cash-flow") else None
    kind = "annual" if section in ("profit-loss", "balance-sheet", "cash-flow") else None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", h)
    if m:
        try:
            d = dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None
        return (d if section == "cash-flow" else month_end(d.year, d.month)), kind
    m = re.fullmatch(r"([A-Za-z]{3})[ -](\d{4})", h) or re.fullmatch(r"([A-Za-z]{3})-(\d{2})", h)
    if m and m[1].lower() in MONTHS:
        y = int(m[2])
        if len(m[2]) == 2:
            y += 1900 if y >= 69 else 2000
        return month_end(y, MONTHS.index(m[1].lower()) + 1), kind
    return None


def number(raw, mode, places, digits):
    t = (raw or "").strip().replace(",", "")
    if mode == "percent":
        t = t.replace("%", "")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t.strip()):
        return None
    try:
        v = Decimal(t.strip()).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(v) >= Decimal(10) ** (digits - places) else float(v)


def chosen_pages(pages):
    pages = pages.assign(sym=pages.symbol.map(canon))
    out = []
    for _, c in pages[pages.is_consolidated].iterrows():
        if c.status == 200:
            out.append((c.page_id, c.sym, True))
        elif c.status == 404:
            alone = pages[(pages.sym == c.sym) & (~pages.is_consolidated) & (pages.fetched_at >= c.fetched_at)]
            if len(alone):
                nxt = alone.sort_values(["fetched_at", "page_id"]).iloc[0]
                if nxt.status == 200:
                    out.append((nxt.page_id, c.sym, False))
    return out


def brute_statement(root, section, measures, keyed, first=True, drop_label=None):
    """Wide statement rows recomputed in Python: `keyed(sym, pend, ptype, cons)` gives the key."""
    pages = pd.read_parquet(f"{root}/company_pages.parquet")
    by_id = pages.set_index("page_id")
    rows = {}
    for pid, sym, cons in set(chosen_pages(pages)):
        html = by_id.loc[pid, "html"]
        if html is None:
            continue
        cells = [f for f in facts_of_page(html, ("cell",)) if f["section"] == section
                 and not (drop_label and drop_label in f["label"])]
        labels = {f["label"] for f in cells}
        grid = {}
        for f in cells:
            p = period(f["header"], section)
            if p:
                grid.setdefault(p, {}).setdefault(f["label"], []).append((f["col_idx"], f["raw"]))
        for (pend, ptype), by_label in grid.items():
            rec = {}
            for col, aliases, mode, dtype in measures:
                present = [a for a in aliases if a in labels]
                if not first:
                    present = present[::-1]
                places, digits = (2, 18) if dtype == st.AMOUNT else (4, 12 if dtype == st.EPS else 8)
                if mode == "count":
                    places, digits = 0, 10
                raw = sorted(by_label.get(present[0], []))[0][1] if present and by_label.get(present[0]) else None
                rec[col] = number(raw, mode, places, digits)
            key = keyed(sym, pend, ptype, cons)
            fetched = (by_id.loc[pid, "fetched_at"], pid)
            if key not in rows or rows[key][0] < fetched:
                rows[key] = (fetched, rec)
    return rows


def brute_profit_loss(root):
    rows = brute_statement(root, "profit-loss", st.PROFIT_LOSS_MEASURES, lambda s, p, t, c: (s, p, t, c))
    return pd.DataFrame([dict(symbol=k[0], period_end=k[1], period_type=k[2], is_consolidated=k[3], **v[1])
                         for k, v in rows.items()])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_profit_loss_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cols = st.KEY + [m[0] for m in st.PROFIT_LOSS_MEASURES]
    expected = brute_profit_loss(root)
    assert_same(q.profit_loss(spark, root), expected, cols, st.KEY)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_quarterly_results_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = brute_statement(root, "quarters", st.QUARTERLY_MEASURES, lambda s, p, t, c: (s, p, c),
                           drop_label="Raw PDF")
    key = ["symbol", "period_end", "is_consolidated"]
    expected = pd.DataFrame([dict(symbol=k[0], period_end=k[1], is_consolidated=k[2], **v[1])
                             for k, v in rows.items()])
    cols = key + [m[0] for m in st.QUARTERLY_MEASURES]
    assert_same(q.quarterly_results(spark, root), expected, cols, key)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_shareholding_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = brute_statement(root, "shareholding", st.SHAREHOLDING_MEASURES, lambda s, p, t, c: (s, p))
    expected = pd.DataFrame([dict(symbol=k[0], period_end=k[1], **v[1]) for k, v in rows.items()])
    cols = ["symbol", "period_end"] + [m[0] for m in st.SHAREHOLDING_MEASURES]
    assert_same(q.shareholding(spark, root), expected, cols, ["symbol", "period_end"])


def test_alias_present_even_when_null(spark):
    # Made-up page: `Sales` is present but blank, so `Revenue` must not be used.
    html = ("<section id='profit-loss'><table class='data-table'><thead><tr><th></th><th>Mar 2024</th></tr></thead>"
            "<tbody><tr><td>Sales +</td><td></td></tr><tr><td>Revenue</td><td>1,234</td></tr></tbody></table></section>")
    pages = spark.createDataFrame(
        [(1, "ABC", "https://x/company/ABC/consolidated/", True, 200, dt.datetime(2024, 5, 1), html)],
        "page_id long, symbol string, url string, is_consolidated boolean, status int, fetched_at timestamp, html string")
    row = st.profit_loss(pages, AS_OF).collect()[0]
    assert row.sales is None and row.period_end == dt.date(2024, 3, 31)


def test_balance_sheet_last_cash_alias_and_net_debt(spark):
    # Made-up page with both cash aliases and no Net Debt row.
    html = ("<section id='balance-sheet'><table class='data-table'><thead><tr><th></th><th>Mar-24</th></tr></thead>"
            "<tbody><tr><td>Borrowings</td><td>100</td></tr><tr><td>Cash Equivalents</td><td>10</td></tr>"
            "<tr><td>Cash &amp; Equivalents</td><td>30</td></tr></tbody></table></section>")
    pages = spark.createDataFrame(
        [(1, "abc.ns", "https://x/company/ABC/consolidated/", True, 200, dt.datetime(2024, 5, 1), html)],
        "page_id long, symbol string, url string, is_consolidated boolean, status int, fetched_at timestamp, html string")
    row = st.derive_net_debt(st.balance_sheet_reported(pages)).collect()[0]
    assert row.symbol == "ABC" and float(row.cash_equivalents) == 30 and float(row.net_debt) == 70 and row.derived


def brute_items(root):
    """Breakdown item rows recomputed from the payload JSON in Python."""
    import json
    pay = pd.read_parquet(f"{root}/schedule_payloads.parquet")
    best = {}
    for r in pay.itertuples(index=False):
        parents = st.SCHEDULE_PARENTS.get(r.statement, [])
        if r.parent_label not in parents or r.payload is None:
            continue
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(obj, dict) or "html" in obj:
            continue
        for pos, (item, periods) in enumerate(obj.items()):
            if not isinstance(periods, dict):
                continue
            for key, val in periods.items():
                hdr = key.strip()
                if not (hdr.upper() == "TTM" or re.fullmatch(r"[A-Za-z]{3}([ -]\d{4}|-\d{2})", hdr)):
                    continue
                p = period(hdr, r.statement)
                if p is None:
                    continue
                raw = None if val is None else (val if isinstance(val, str) else json.dumps(val))
                mode = "percent" if r.statement == "quarters" else "amount"
                k = (r.statement, canon(r.symbol), p[0], p[1], r.is_consolidated, r.parent_label, item[:100])
                order = (r.fetched_at, r.payload_id)
                if k not in best or best[k][0] < order:
                    best[k] = (order, number(raw, mode, 2, 18), pos)
    return pd.DataFrame([dict(statement=k[0], symbol=k[1], period_end=k[2], period_type=k[3], is_consolidated=k[4],
                              parent_label=k[5], item_label=k[6], value=v[1], sort_order=v[2])
                         for k, v in best.items()])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_statement_items_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    key = ["statement", "symbol", "period_end", "period_type", "is_consolidated", "parent_label", "item_label"]
    assert_same(q.statement_items(spark, root), brute_items(root), key + ["value", "sort_order"], key)


def brute_growth(root):
    pages = pd.read_parquet(f"{root}/company_pages.parquet")
    ok = pages[(pages.status == 200) & pages.html.notna()].copy()
    ok["sym"] = ok.symbol.map(canon)
    ok = ok[ok.sym.notna()]
    out = []
    for sym, g in ok.groupby("sym"):
        page = g.sort_values(["fetched_at", "page_id"]).iloc[-1]
        slots = {}
        for f in facts_of_page(page.html, ("growth",)):
            prefix = st.GROWTH_HEADINGS.get(f["label"])
            h = f["header"].strip().lower()
            m = re.fullmatch(r"(10|5|3) years", h)
            if prefix is None:
                continue
            if m:
                slot = f"{prefix}_{m[1]}y" if prefix == "roe" else f"{prefix}_cagr_{m[1]}y"
            elif h in ("ttm", "last year"):
                slot = "roe_last" if prefix == "roe" else f"{prefix}_ttm"
            else:
                continue
            if slot not in slots or slots[slot][0] < f["row_idx"]:
                slots[slot] = (f["row_idx"], f["raw"])
        rec = {"symbol": sym}
        for c in st.GROWTH_COLUMNS:
            places, digits = (2, 18) if st.GROWTH_TYPES[c] == st.AMOUNT else (4, 8)
            rec[c] = number(slots[c][1], "percent", places, digits) if c in slots else None
        out.append(rec)
    return pd.DataFrame(out)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_growth_metrics_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cols = ["symbol"] + st.GROWTH_COLUMNS
    assert_same(q.growth_metrics(spark, root), brute_growth(root), cols, ["symbol"])


def brute_balance_sheet(root):
    rows = brute_statement(root, "balance-sheet", st.BALANCE_SHEET_MEASURES, lambda s, p, t, c: (s, p, t, c),
                           first=False)
    out = []
    for k, v in rows.items():
        rec = dict(v[1])
        if rec["net_debt"] is None and rec["borrowings"] is not None and rec["cash_equivalents"] is not None:
            rec["net_debt"] = float(Decimal(str(rec["borrowings"])) - Decimal(str(rec["cash_equivalents"])))
        out.append(dict(symbol=k[0], period_end=k[1], period_type=k[2], is_consolidated=k[3], **rec))
    return pd.DataFrame(out)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_balance_sheet_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cols = st.KEY + [m[0] for m in st.BALANCE_SHEET_MEASURES]
    assert_same(q.balance_sheet(spark, root), brute_balance_sheet(root), cols, st.KEY)


def brute_company_master(root):
    import re as _re
    pages = pd.read_parquet(f"{root}/company_pages.parquet")
    hits = pd.read_parquet(f"{root}/search_hits.parquet")
    pages["sym"] = pages.symbol.map(canon)
    rows = {}
    for sym in sorted(s for s in pages.sym.unique() if s):
        ok = pages[(pages.sym == sym) & (pages.status == 200) & pages.html.notna()].sort_values(["fetched_at", "page_id"])
        rec = dict(symbol=sym, company_id=None, name=None, sector=None, broad_sector=None, industry=None,
                   broad_industry=None, market_cap_cr=None, created_at=None, updated_at=None)
        for p in ok.itertuples(index=False):
            m = _re.search(r"/api/company/([0-9]+)/", p.html) or _re.search(r'data-company-id="([0-9]+)"', p.html)
            vals = {"company_id": int(m[1]) if m else None}
            for f in facts_of_page(p.html, ("profile",)):
                vals[f["label"]] = f["raw"]
            cap = (vals.pop("market_cap", None) or "").strip().replace(",", "")
            vals["market_cap_cr"] = float(Decimal(cap).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) \
                if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", cap) else None
            for k, v in vals.items():
                if v is not None:
                    rec[k] = v
            rec["created_at"] = rec["created_at"] or p.fetched_at
            rec["updated_at"] = p.fetched_at
        h = hits[(hits.service == "company") & (hits["query"].str.strip().str.upper() == sym)].copy()
        slug = None
        if len(h):
            h["slug"] = h.target.map(lambda t: _re.sub(r"^/+|/+$", "", _re.sub(r"/consolidated$", "", _re.sub(
                "/consolidated/", "/", _re.sub(r"^/?company/", "", t)))))
            h["miss"] = h.slug.str.upper() != sym
            slug = h.sort_values(["miss", "rank", "slug"]).iloc[0].slug
        rec["slug"] = slug
        rows[sym] = rec
    return pd.DataFrame(list(rows.values()))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_company_master_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cols = ["symbol", "company_id", "slug", "name", "sector", "broad_sector", "industry", "broad_industry",
            "market_cap_cr", "created_at", "updated_at"]
    assert_same(q.company_master(spark, root), brute_company_master(root), cols, ["symbol"])


def brute_extra_metrics(root):
    import json
    pages = pd.read_parquet(f"{root}/company_pages.parquet")
    by_id = pages.set_index("page_id")
    pay = pd.read_parquet(f"{root}/schedule_payloads.parquet")
    pay = pay[pay.statement == "quarters"].assign(sym=lambda d: d.symbol.map(canon))
    aliases = {a for m in st.QUARTERLY_MEASURES for a in m[1]}
    best = {}

    def put(key, order, value, sort_order):
        if key not in best or best[key][0] < order:
            best[key] = (order, value, sort_order)

    for pid, sym, cons in set(chosen_pages(pages)):
        html = by_id.loc[pid, "html"]
        if html is None:
            continue
        fetched = by_id.loc[pid, "fetched_at"]
        for f in facts_of_page(html, ("cell",)):
            if f["section"] != "quarters" or "Raw PDF" in f["label"] or f["label"] in aliases or f["label"] == "":
                continue
            p = period(f["header"], "quarters")
            if p is None:
                continue
            landed = pay[(pay.sym == sym) & (pay.is_consolidated == cons) & (pay.parent_label == f["label"])]
            parent = "Extra Metrics – " + f["label"]
            if len(landed) == 0:
                put((sym, p[0], cons, parent, f["label"]), (fetched, pid), number(f["raw"], "percent", 2, 18), 0)
                continue
            for r in landed.itertuples(index=False):
                try:
                    obj = json.loads(r.payload) if r.payload else None
                except ValueError:
                    obj = None
                if not isinstance(obj, dict) or "html" in obj:
                    continue
                for pos, (item, periods) in enumerate(obj.items()):
                    if not isinstance(periods, dict):
                        continue
                    for key, val in periods.items():
                        if not re.fullmatch(r"[A-Za-z]{3}([ -]\d{4}|-\d{2})", key.strip()):
                            continue
                        pe = period(key, "quarters")
                        if pe is None:
                            continue
                        raw = None if val is None else (val if isinstance(val, str) else json.dumps(val))
                        put((sym, pe[0], cons, parent, item[:100]), (r.fetched_at, r.payload_id),
                            number(raw, "percent", 2, 18), pos)
    return pd.DataFrame([dict(symbol=k[0], period_end=k[1], is_consolidated=k[2], parent_label=k[3], item_label=k[4],
                              value=v[1], sort_order=v[2]) for k, v in best.items()])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_extra_metrics_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    key = ["symbol", "period_end", "is_consolidated", "parent_label", "item_label"]
    want = brute_extra_metrics(root)
    got = q.route_extra_metrics(spark, root)
    if len(want) == 0:
        assert got.count() == 0
    else:
        assert_same(got, want, key + ["value", "sort_order"], key)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_backfill_capex_from_items(spark, request, which):
    root = request.getfixturevalue(which)
    items = q.statement_items(spark, root).toPandas()
    cand = items[(items.statement == "cash-flow") & (items.parent_label == st.CAPEX_PARENT)
                 & items.item_label.isin(st.CAPEX_ITEM_LABELS) & items.value.notna()]
    first = {}
    for r in cand.sort_values(["sort_order", "item_label"]).itertuples(index=False):
        k = (r.symbol, r.period_end, r.period_type, r.is_consolidated)
        first.setdefault(k, abs(float(r.value)))
    got = q.backfill_capex(spark, root).toPandas()
    for r in got.itertuples(index=False):
        k = (r.symbol, r.period_end, r.period_type, r.is_consolidated)
        item = first.get(k)
        assert (r.capex_item is None and item is None) or math.isclose(float(r.capex_item), item)
        rep = None if r.capex_reported is None else float(r.capex_reported)
        want = rep if rep is not None else item
        assert (r.capex is None and want is None) or math.isclose(float(r.capex), want)


def test_pivot_stays_dealt_over_tasks_and_knows_blank_aliases(spark):
    # Made-up cells: Sales is blank in March and has no cell in June, Revenue has both.
    cells = spark.createDataFrame(
        [(1, "A", True, 0, "Sales", "Mar 2024", "", 0), (1, "A", True, 0, "Revenue", "Mar 2024", "5", 0),
         (1, "A", True, 0, "Revenue", "Jun 2024", "7", 1), (2, "B", True, 0, "Revenue", "Jun 2024", "9", 0),
         (3, "C", True, 0, "Sales", "no period", "1", 0), (3, "C", True, 0, "Revenue", "Jun 2024", "8", 1)],
        "page_id long, symbol string, is_consolidated boolean, fetched_at long, label string, header string, raw string, col_idx int")
    for rule, want in (("first_present", [None, None, 9, None]), ("last_present", [5, 7, 9, 8])):
        wide = st.pivot_measures(cells, st.PROFIT_LOSS_MEASURES, "quarters", None, rule)
        assert [r.sales for r in wide.orderBy("page_id", "period_end").collect()] == want
        assert wide.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
