"""Spark session helpers.

`build_session` is what tests and command-line runs use; jobs themselves never
create sessions, they take one.  `checkpoint_dir` honours the cluster's shared
`spark.checkpoint.dir` and only falls back to a caller-supplied folder when the
setting is absent (as in local tests).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landed JSON objects keep the last of repeated keys, as JSON readers commonly do.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Files written by checkpoint() are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "tickerbook",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by the cluster, else `fallback`."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df):
    """Cut `df`'s lineage by writing it to the session's checkpoint folder, when one is set.

    Used where several branches of one job read the same expensive intermediate
    (such as the page pass): they then read the written rows instead of
    recomputing them, and a lost executor does not send the job back to the
    raw pages.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            return df
        sc.setCheckpointDir(folder)
    # Persisting first lets the checkpoint write read the computed rows instead of
    # running the plan a second time; the cache is dropped once the files exist.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
