"""The company page pass and the jobs that read its facts.

`page_facts` parses each fetched company page once (an Arrow-batched
`mapInArrow` over the `html` column) and emits long, typed fact rows:

- `cell`     statement table cells (section, row_idx, label, col_idx, header, raw)
- `growth`   compounded-growth blocks (label = heading, header = horizon, raw)
- `profile`  name, sector levels and market capitalisation (label = field)
- `anchor`   every link of the documents section (col_idx counts all, row_idx those outside the call list)
- `concall`  call list items (row_idx = item_idx, label = period, href)

Everything after the pass (filtering, numbering, joins, parsing numbers and
dates) is plain DataFrame work.  Company ids are read JVM-side with regular
expressions over the raw text, as they need no tree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol
from tickerbook.sources.html import parse

STATEMENT_SECTIONS = ["quarters", "profit-loss", "balance-sheet", "cash-flow", "shareholding"]
PEER_LEVELS = {"Broad Sector": "broad_sector", "Sector": "sector", "Broad Industry": "broad_industry",
               "Industry": "industry"}
PAGES_AT_ONCE = 32
SITE_BASE = "https://fundamentals.example.com"

_FIELDS = {"page_id": pa.int64(), "kind": pa.string(), "section": pa.string(), "row_idx": pa.int32(), "col_idx": pa.int32(),
           "label": pa.string(), "header": pa.string(), "raw": pa.string(), "title": pa.string(), "href": pa.string(),
           "in_concalls": pa.bool_()}
FACT_SCHEMA = ("page_id long, kind string, section string, row_idx int, col_idx int, label string, header string, raw string, "
               "title string, href string, in_concalls boolean")


# ------------------------------------------------------------ per-page helpers

def _statement_facts(root):
    for section in STATEMENT_SECTIONS:
        sec = root.find(id=section)
        if sec is None:
            continue
        table = sec.find("table", cls="data-table")
        if table is None:
            continue
        headers = []
        thead = table.find("thead")
        if thead is not None:
            for th in thead.find_all("th"):
                h = th.get("data-date-key")
                h = h.strip() if h is not None and h.strip() else th.text().strip()
                if h:
                    headers.append(h)
        bodies = list(table.find_all("tbody")) or [table]
        order: list[str] = []
        last_cells: dict[str, list[str]] = {}
        for body in bodies:
            for tr in body.find_all("tr"):
                if thead is not None and tr.has_ancestor(lambda e: e is thead):
                    continue
                tds = tr.child_elements("td")
                if not tds:
                    continue
                label = tds[0].text().replace("+", "").strip()
                if label not in last_cells:
                    order.append(label)
                last_cells[label] = [td.text().strip() for td in tds[1:]]
        for row_idx, label in enumerate(order):
            for i, raw in enumerate(last_cells[label]):
                if i < len(headers):
                    yield {"kind": "cell", "section": section, "row_idx": row_idx, "col_idx": i,
                           "label": label, "header": headers[i], "raw": raw}


def _growth_facts(root):
    for t_idx, table in enumerate(root.find_all("table", cls="ranges-table")):
        th = table.find("th")
        if th is None:
            continue
        heading = th.text().strip()
        rows = list(table.find_all("tr"))
        head_row = next((i for i, tr in enumerate(rows) if tr.find("th") is th), 0)
        for i, tr in enumerate(rows):
            if i <= head_row:
                continue
            tds = tr.child_elements("td")
            if len(tds) != 2:
                continue
            yield {"kind": "growth", "col_idx": t_idx, "row_idx": i, "label": heading,
                   "header": tds[0].text().strip().replace(":", ""), "raw": tds[1].text().strip()}


def _profile_facts(root):
    h1 = root.find("h1")
    if h1 is not None:
        yield {"kind": "profile", "label": "name",
               "raw": h1.text(skip=lambda e: e.tag == "span").strip()}
    peers = root.find(id="peers")
    if peers is not None:
        seen = set()
        for p in peers.find_all("p", cls="sub"):
            for a in p.find_all("a"):
                field = PEER_LEVELS.get(a.get("title"))
                if field and field not in seen:
                    seen.add(field)
                    yield {"kind": "profile", "label": field, "raw": a.text().strip()}
    ratios = root.find(id="top-ratios")
    if ratios is not None:
        for li in ratios.find_all("li"):
            name = li.find("span", cls="name")
            if name is not None and name.text().strip() == "Market Cap":
                num = li.find("span", cls="number")
                yield {"kind": "profile", "label": "market_cap",
                       "raw": num.text().strip() if num is not None else None}
                break


def _anchor_title(a) -> str:
    return " ".join(p.strip() for p in a.text_pieces() if p.strip())


def _document_facts(root):
    docs = root.find(id="documents")
    if docs is None:
        return
    is_concalls = (lambda e: "concalls" in e.classes)
    link_idx = outside = 0
    for a in docs.find_all("a"):
        if "href" not in a.attrs:
            continue
        inside = ("concalls" in a.classes) or a.has_ancestor(is_concalls, stop=docs.parent)
        yield {"kind": "anchor", "col_idx": link_idx, "row_idx": None if inside else outside, "title": _anchor_title(a),
               "href": a.get("href"), "in_concalls": inside}
        link_idx += 1
        outside += not inside
    item_idx = 0
    for box in docs.find_all(cls="concalls"):
        for li in box.find_all("li"):
            ink = li.find(cls="ink-600")
            if ink is not None:
                period = ink.text().strip()
            else:
                pieces = []
                for node in li.children:
                    if not isinstance(node, str) and (node.tag == "a" or "concall-link" in node.classes):
                        break
                    pieces.append(node if isinstance(node, str) else node.text())
                period = "".join(pieces).strip()
            href = None
            for a in li.find_all("a"):
                if "href" not in a.attrs:
                    continue
                if a.text().strip().lower() == "transcript" or (a.get("title") or "").strip().lower() == "raw transcript":
                    href = a.get("href")
                    break
            yield {"kind": "concall", "row_idx": item_idx, "label": period or None, "href": href}
            item_idx += 1


_KIND_FUNCS = {"cell": _statement_facts, "growth": _growth_facts, "profile": _profile_facts,
               "document": _document_facts}


def facts_of_page(html: str, kinds=("cell", "growth", "profile", "document")) -> list[dict]:
    """All fact rows of one page (plain Python, usable in tests)."""
    root = parse(html)
    out = []
    for k in kinds:
        out.extend(_KIND_FUNCS[k](root))
    return out


def page_facts(pages: DataFrame, kinds=("cell", "growth", "profile", "document")) -> DataFrame:
    """Fact rows of every fetched page with status 200 and a body."""
    kinds = tuple(kinds)

    def run(batches):
        for batch in batches:
            # A few pages at a time, so that a task never holds the facts of a whole batch.
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = [fact | {"page_id": page["page_id"]} for page in batch.slice(at, PAGES_AT_ONCE).to_pylist()
                        for fact in facts_of_page(page["html"], kinds)]
                yield pa.RecordBatch.from_pydict({name: pa.array([r.get(name) for r in rows], kind) for name, kind in _FIELDS.items()})

    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "html")
    return spread(ok).mapInArrow(run, FACT_SCHEMA)


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out evenly over tasks.

    Parsing takes far longer than moving a page, and a landed file can hold very many of them.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")


# ------------------------------------------------------------------ extractors

def statement_cells(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Long label-by-period cells of the first data table of each statement section."""
    f = facts if facts is not None else page_facts(pages, ("cell",))
    return f.filter(F.col("kind") == "cell").select("page_id", "section", "row_idx", "label", "col_idx",
                                                    "header", "raw")


def growth_cells(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    f = facts if facts is not None else page_facts(pages, ("growth",))
    return f.filter(F.col("kind") == "growth").select(
        "page_id", F.col("label").alias("heading"), "row_idx", F.col("header").alias("horizon"), "raw")


def company_profile(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Name, four sector levels and market capitalisation (crore) per page."""
    f = facts if facts is not None else page_facts(pages, ("profile",))
    prof = f.filter(F.col("kind") == "profile")
    fields = ["name", "broad_sector", "sector", "broad_industry", "industry", "market_cap"]
    wide = prof.groupBy("page_id").pivot("label", fields).agg(F.first("raw"))
    base = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id")
    cap = F.regexp_replace(F.trim(F.col("market_cap")), ",", "")
    out = base.join(wide, "page_id", "left")
    return out.select("page_id", "name", "broad_sector", "sector", "broad_industry", "industry",
                      F.when(cap.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cap)
                      .try_cast("decimal(18,2)").alias("market_cap_cr"))


def company_ids(pages: DataFrame) -> DataFrame:
    """Numeric company id and statement id of every page with a body (regex over raw text)."""
    html = F.col("html")
    api = F.regexp_extract(html, r"/api/company/([0-9]+)/", 1)
    data_attr = F.regexp_extract(html, r'data-company-id="([0-9]+)"', 1)
    actions = F.regexp_extract(html, r"/company/actions/([0-9]+)/", 1)
    slug = F.regexp_extract(F.col("url"), r"/company/([^/]+)", 1)
    return pages.filter(html.isNotNull()).select(
        "page_id",
        F.coalesce(F.nullif(api, F.lit("")), F.nullif(data_attr, F.lit(""))).try_cast("bigint").alias("company_id"),
        F.coalesce(F.nullif(actions, F.lit("")), F.nullif(api, F.lit("")), F.nullif(slug, F.lit(""))).alias("statement_id"),
    )


def page_variants(pages: DataFrame) -> DataFrame:
    """Per consolidated fetch: the chosen page, its consolidation flag and fetch time.

    The standalone page chosen after a consolidated 404 is the symbol's first standalone
    fetch not earlier than it, found with a forward-looking window (no pairwise join).
    """
    p = pages.select("page_id", canonical_symbol("symbol").alias("symbol"), "is_consolidated", "status",
                     "fetched_at").filter(F.col("symbol").isNotNull())
    alone = F.when(~F.col("is_consolidated"), F.struct(F.col("page_id").alias("id"), F.col("status").alias("st"),
                                                       F.col("fetched_at").alias("at")))
    w = (Window.partitionBy("symbol").orderBy("fetched_at", F.col("is_consolidated").desc(), "page_id")
         .rowsBetween(0, Window.unboundedFollowing))
    nxt = p.withColumn("next_alone", F.first(alone, ignorenulls=True).over(w)).filter("is_consolidated")
    use_alone = (F.col("status") == 404) & (F.col("next_alone.st") == 200)
    chosen = F.when(F.col("status") == 200, F.col("page_id")).when(use_alone, F.col("next_alone.id"))
    cons = F.when(F.col("status") == 200, F.lit(True)).when(use_alone, F.lit(False))
    at = F.when(F.col("status") == 200, F.col("fetched_at")).when(use_alone, F.col("next_alone.at"))
    return nxt.select("symbol", F.col("page_id").alias("consolidated_page_id"),
                      chosen.alias("chosen_page_id"), cons.alias("is_consolidated"),
                      chosen.isNull().alias("failed"), at.alias("chosen_fetched_at"))


def select_page_variant(pages: DataFrame) -> DataFrame:
    """Per consolidated fetch: the consolidated page, or the next standalone page after a 404."""
    return page_variants(pages).drop("chosen_fetched_at")


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The pages picked by `select_page_variant`, with symbol, consolidation flag and fetch time."""
    sel = page_variants(pages).filter(~F.col("failed"))
    return sel.groupBy(F.col("chosen_page_id").alias("page_id")).agg(
        F.first("symbol").alias("symbol"), F.first("is_consolidated").alias("is_consolidated"),
        F.first("chosen_fetched_at").alias("fetched_at"))


def normalize_href(c, site_base: str = SITE_BASE):
    """Trim; prefix root-relative links with the site base; drop other non-http links."""
    h = F.trim(F.col(c) if isinstance(c, str) else c)
    return (F.when(h.startswith("/"), F.concat(F.lit(site_base), h))
            .when(F.lower(h).startswith("http"), h))


def norm_url(c):
    """Lower-cased URL without trailing slashes (the document identity)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(col), "/+$", "")
