"""Declared schemas of the raw landing tables and a reader for them.

Nothing is inferred: every landed table is read with its `StructType`, so a
drifting file fails loudly instead of silently changing column types.  The same
schemas serve the file-stream readers in `tickerbook.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerbook.functions.symbols import canonical_symbol

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "price_bars": _schema(("fetch_id", L), ("symbol", S), ("bar_time", S), ("open", D), ("high", D),
                          ("low", D), ("close", D), ("adj_close", D), ("volume", D), ("fetched_at", TS)),
    "company_pages": _schema(("page_id", L), ("symbol", S), ("url", S), ("is_consolidated", B),
                             ("status", I), ("fetched_at", TS), ("html", S)),
    "schedule_payloads": _schema(("payload_id", L), ("symbol", S), ("statement", S), ("is_consolidated", B),
                                 ("parent_label", S), ("fetched_at", TS), ("payload", S)),
    "action_feed": _schema(("feed", S), ("symbol", S), ("ex_date", DT), ("value", D), ("fetched_at", TS)),
    "search_hits": _schema(("service", S), ("query", S), ("rank", I), ("name", S), ("target", S),
                           ("quote_type", S)),
    "site_pages": _schema(("url", S), ("status", I), ("content_type", S), ("html", S), ("fetched_on", DT)),
    "fetch_attempts": _schema(("attempt_id", L), ("symbol", S), ("url", S), ("title", S), ("doc_type", S),
                              ("year", I), ("status", I), ("content_type", S), ("n_bytes", L),
                              ("stored", B), ("catalogued", B), ("attempt_epoch", L)),
    "run_outcomes": _schema(("run_id", L), ("symbol", S), ("run_at", TS), ("seq", L), ("section", S),
                            ("ok", B), ("error", S)),
    "eps_snapshots": _schema(("symbol", S), ("snapshot_date", DT), ("period_code", S), ("avg_eps", D),
                             ("low_eps", D), ("high_eps", D), ("year_ago_eps", D), ("analyst_count", D),
                             ("growth_pct", D), ("current_est", D), ("seven_days_ago", D),
                             ("thirty_days_ago", D), ("sixty_days_ago", D), ("ninety_days_ago", D),
                             ("up_last_7d", D), ("up_last_30d", D), ("down_last_7d", D), ("down_last_30d", D)),
    "earnings_reports": _schema(("symbol", S), ("quarter_end", S), ("eps_actual", D), ("eps_estimate", D),
                                ("eps_difference", D), ("surprise_pct", D), ("fetched_at", TS)),
    "market_feed": _schema(("run_at", TS), ("instrument", S), ("feed_ticker", S), ("asset_class", S),
                           ("bar_date", DT), ("close", D)),
    "macro_payloads": _schema(("fetched_on", DT), ("kind", S), ("name", S), ("status", I), ("body", S)),
    "filing_passages": _schema(("passage_id", L), ("symbol", S), ("doc_type", S), ("fiscal_year", I), ("section_name", S),
                               ("page_start", I), ("text", S), ("embedding", T.ArrayType(T.FloatType()))),
    "research_queries": _schema(("query_id", L), ("text", S), ("embedding", T.ArrayType(T.FloatType())), ("symbol", S),
                                ("min_year", I), ("doc_type", S)),
    "call_transcripts": _schema(("transcript_id", L), ("symbol", S), ("quarter_end", DT), ("fetched_at", TS),
                                ("turns", T.ArrayType(_schema(("speaker", S), ("role", S), ("text", S))))),
    "call_extracts": _schema(("extract_id", L), ("transcript_id", L), ("extracted_at", TS),
                             ("items", T.ArrayType(_schema(("kind", S), ("theme", S), ("sentence", S))))),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "benchmark": _schema(("item_id", L), ("text", S)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Landing:
    """Lazy accessor for the landed tables under one root folder.

    With `symbols` (canonical), tables that name companies give only those companies' rows.
    """

    def __init__(self, spark: SparkSession, root: str, symbols: list[str] | None = None):
        self.spark = spark
        self.root = root
        self.symbols = symbols

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        if self.symbols is not None and "symbol" in df.columns:
            df = df.filter(canonical_symbol("symbol").isin(self.symbols))
        return df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
