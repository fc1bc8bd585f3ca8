"""Helpers shared by the operators: written intermediates and connected components."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null id inside joins; it sorts before every other id.
NULL_ID = -(1 << 63)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from spark.checkpoint.dir; a local one only where that is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = _local_folder()
    return folder


_LOCAL: list[str] = []


def _local_folder() -> str:
    if not _LOCAL:
        _LOCAL.append(tempfile.mkdtemp(prefix="tickerbook-"))
    return _LOCAL[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and read only the
    columns they need.
    """
    path = f"{shared_folder(df.sparkSession)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_lowest(column: str | Column) -> Column:
    """An id for joins in which null is a value of its own."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(NULL_ID)).cast("long")


def folded(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, `rest`, where their names clash with nothing."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def unfolded(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The documents behind folded rows, with `text` as their text and n_chars, if there, counted anew."""
    now = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*(now.get(c, F.col("rest").getField(c)).alias(c) for c in columns))


def ddl(df: DataFrame) -> str:
    """The columns of `df` as a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def components(links: DataFrame) -> DataFrame:
    """Connected components of `links` (a long, b long): rows (id, component), component the smallest id reachable.

    Alternates large-star and small-star steps, which halve path lengths, until nothing
    changes.  Minima are aggregated before the shuffle, so an id with very many links
    costs no task more than its share.  Ids without links have no row.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = written(small.where("a <> b").distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(ends.select(F.col("component").alias("id"), "component").distinct())
