"""Stored tables: Parquet folders whose rows are dealt by company over a fixed number of partitions.

Layout: `<root>/<table>/part=<number>/part-*.parquet`; rows without a company have a partition of their own.
The number of folders and files thus stays the same however many companies there are.  A keyed merge
(`tickerbook.operators.merges`) reads only the partitions that a batch touches and overwrites exactly
those; all other files stay as they are.  Logs are plain appends.  Raw rows of a stream are partitioned by
company and batch: a replayed batch overwrites its own files and nothing else.

Merges give the same rows when they are repeated, so a job that was lost half-way is simply run again.
Reads take companies: Spark then lists only their partitions.

The root normally lives in the cluster's shared folder: `default_root` uses
`spark.tickerbook.warehouse` when set, else `<spark.checkpoint.dir>/warehouse`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.symbols import EXCHANGE_SUFFIX, cleaned
from tickerbook.operators import merges

WAREHOUSE_CONF = "spark.tickerbook.warehouse"
PART = "part"
# Partitions that companies are dealt over, and the one of rows without a company.
PARTS = 64
NO_COMPANY = -1


def default_root(spark: SparkSession) -> str | None:
    """The warehouse named by the session, or None when neither setting is present."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/warehouse"
    return None


def company_of(c: str | Column) -> Column:
    """What places a row: its ticker without exchange suffixes, the same for raw and canonical ones; null when blank."""
    return F.nullif(F.regexp_replace(cleaned(c), f"{EXCHANGE_SUFFIX[:-1]}+$", ""), F.lit(""))


def part_of(c: str | Column) -> Column:
    """The partition of a ticker's rows."""
    company = company_of(c)
    return F.when(company.isNull(), NO_COMPANY).otherwise(F.pmod(F.xxhash64(company), F.lit(PARTS)).cast("int"))


def partition_of(df: DataFrame) -> Column:
    """The partition of each row; rows of tables without companies share one."""
    return part_of("symbol") if "symbol" in df.columns else F.lit(NO_COMPANY)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ reads

    def _scan(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.table_path(name))
        except AnalysisException as err:
            # A table without rows has no files, and so no columns either.
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, name: str, companies: list[str] | DataFrame | None = None) -> DataFrame | None:
        """A stored table, or None when nothing was stored.

        With `companies`, a list of canonical symbols or a frame with a column `symbol` of them, only their rows,
        from their partitions alone.
        """
        df = self._scan(name)
        if df is None:
            return None
        if isinstance(companies, DataFrame):
            df = _of(df.filter(F.col(PART).isin(_parts(companies))), companies, "left_semi")
        elif companies is not None:
            df = df.filter(F.col(PART).isin([part_of(F.lit(s)) for s in companies]) & company_of("symbol").isin([company_of(F.lit(s)) for s in companies]))
        return _filled(df).drop(PART, "batch")

    # ------------------------------------------------------------ writes

    def _write(self, name: str, df: DataFrame, sort_by=(), by=(PART,)) -> None:
        """Overwrite the partitions that `df` has rows for."""
        # Small partitions share a task and a very large one is split over several.
        out = (df if PART in df.columns else df.withColumn(PART, partition_of(df))).hint("rebalance", F.col(PART))
        (out.sortWithinPartitions(*by, *sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self.table_path(name)))

    def _merge(self, name: str, batch: DataFrame, keys: list[str], merge) -> None:
        stored = self._scan(name)
        if stored is not None:
            stored = _filled(stored.filter(F.col(PART).isin(_parts(batch)))).drop(PART)
        self._write(name, merge(stored), sort_by=keys)

    def overwrite(self, name: str, batch: DataFrame, keys: list[str], order=None) -> None:
        """Rows of the batch replace stored rows with the same keys."""
        cols = [c for c in batch.columns if c not in keys]
        self._merge(name, batch, keys, lambda stored: merges.merge_overwrite(stored, batch, keys, cols, order))

    def insert_new(self, name: str, batch: DataFrame, keys: list[str], order=None) -> None:
        """Rows of the batch are added where no stored row has their keys."""
        self._merge(name, batch, keys, lambda stored: merges.merge_insert_new(stored, batch, keys, order))

    def patch(self, name: str, batch: DataFrame, keys: list[str], order, always=(), keep_first=()) -> None:
        """Values of the batch replace stored ones, but for nulls."""
        self._merge(name, batch, keys, lambda stored: merges.merge_patch(stored, batch, keys, order, always, keep_first))

    def append_on_change(self, name: str, batch: DataFrame, order_col: str, watch: str) -> DataFrame:
        """Rows of the batch are added where `watch` changes; returns the table."""
        self._merge(name, batch, [order_col], lambda stored: merges.append_on_change(stored, batch, order_col, watch))
        return self.read(name)

    def replace(self, name: str, rows: DataFrame, companies: list[str] | DataFrame, sort_by=()) -> None:
        """`rows` are all that is stored from now on of `companies` (as in `read`)."""
        if not isinstance(companies, DataFrame):
            companies = self.spark.createDataFrame([(s,) for s in companies], "symbol string")
        touched = _parts(companies)
        # Spark overwrites only partitions that get a row: each gets an empty one, which reads skip.
        bare = self.spark.createDataFrame([(p,) for p in touched if p != NO_COMPANY], f"{PART} int")
        rows = rows.withColumn(PART, partition_of(rows)).unionByName(bare, allowMissingColumns=True)
        stored = self._scan(name)
        if stored is not None:
            others = _filled(stored.filter(F.col(PART).isin(touched)))
            rows = rows.unionByName(_of(others, companies, "left_anti"), allowMissingColumns=True)
        self._write(name, rows, sort_by=sort_by)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a log."""
        rows.write.mode("append").parquet(self.table_path(name))

    def keep_batch(self, name: str, batch: DataFrame, batch_id: int) -> None:
        """Keep the raw rows of a stream's batch; a replay puts the same rows in the same place."""
        self._write(name, batch.withColumn("batch", F.lit(batch_id)), by=(PART, "batch"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store `df` as the whole table; returns it as stored."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))


def _parts(rows: DataFrame) -> list[int]:
    """The partitions that `rows` belong to."""
    return [r[0] for r in rows.select(partition_of(rows)).distinct().collect()]


def _of(rows: DataFrame, companies: DataFrame, how: str) -> DataFrame:
    """Rows that are (left_semi) or are not (left_anti) of `companies`."""
    return rows.join(companies.select(company_of("symbol").alias("_company")), company_of(rows["symbol"]).eqNullSafe(F.col("_company")), how)


def _filled(rows: DataFrame) -> DataFrame:
    """`rows` without the empty ones that `replace` writes."""
    return rows.filter(F.col("symbol").isNotNull() | (F.col(PART) == NO_COMPANY)) if {"symbol", PART} <= set(rows.columns) else rows


def store_for(spark: SparkSession, root: str | None = None) -> TableStore | None:
    """A store at `root`, else at the session's warehouse, else None (nothing is written)."""
    root = root or default_root(spark)
    return TableStore(spark, root) if root else None
