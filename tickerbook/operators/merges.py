"""Keyed merges of a batch into a stored table.

Each merge is a pure function `(current, batch) -> new table`; writers put the
result at a new path and never over the path being read.  Duplicates inside a
batch are settled by an explicit ordering column list (`order`), never by
arrival order, so a result does not depend on partitioning.

- `merge_overwrite`: last write wins on the listed columns, nulls included;
  unlisted columns and keys absent from the batch survive.
- `merge_insert_new`: first write wins; a stored row is never restated.
- `merge_patch`: a null never replaces a stored value; `always` columns
  overwrite; the first value of `keep_first` columns survives.
- `append_on_change`: a row is appended only when the watched column differs
  (null-safe) from the last row before it in `order`.

Every merge is one shuffle on the key (aggregate or join); none gathers a
table on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def latest_per_key(batch: DataFrame, keys: list[str], order, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the largest `order` struct (all columns kept)."""
    cols = cols if cols is not None else [c for c in batch.columns if c not in keys]
    vals = F.struct(*[F.col(c) for c in cols])
    return batch.groupBy(*keys).agg(F.max_by(vals, F.struct(*_cols(order))).alias("_v")) \
                .select(*keys, *[F.col("_v." + c).alias(c) for c in cols])


def earliest_per_key(batch: DataFrame, keys: list[str], order, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the smallest `order` struct (all columns kept)."""
    cols = cols if cols is not None else [c for c in batch.columns if c not in keys]
    vals = F.struct(*[F.col(c) for c in cols])
    return batch.groupBy(*keys).agg(F.min_by(vals, F.struct(*_cols(order))).alias("_v")) \
                .select(*keys, *[F.col("_v." + c).alias(c) for c in cols])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def merge_overwrite(current: DataFrame | None, batch: DataFrame, keys: list[str], cols: list[str],
                    order=None) -> DataFrame:
    """Last write wins on `cols` (nulls included); other columns of stored rows survive."""
    if order is not None:
        batch = latest_per_key(batch, keys, order, [c for c in batch.columns if c not in keys])
    if current is None:
        return batch
    unlisted = [c for c in current.columns if c not in keys and c not in cols]
    kept = _null_safe_join(current, batch.select(*keys), keys, "left_anti")
    if unlisted:
        old = current.select(*keys, *unlisted)
        new = batch.alias("b").join(old.alias("o"), [F.col("b." + k).eqNullSafe(F.col("o." + k)) for k in keys],
                                    "left").select(*[F.col("b." + k).alias(k) for k in keys],
                                                   *[F.col("b." + c).alias(c) for c in cols],
                                                   *[F.col("o." + c).alias(c) for c in unlisted])
    else:
        new = batch
    return kept.unionByName(new.select(*current.columns))


def merge_insert_new(current: DataFrame | None, batch: DataFrame, keys: list[str], order=None) -> DataFrame:
    """First write wins: batch keys already stored are ignored."""
    if order is not None:
        batch = earliest_per_key(batch, keys, order, [c for c in batch.columns if c not in keys])
    if current is None:
        return batch
    fresh = _null_safe_join(batch, current.select(*keys), keys, "left_anti")
    return current.unionByName(fresh.select(*current.columns))


def merge_patch(current: DataFrame | None, batch: DataFrame, keys: list[str], order,
                always: tuple[str, ...] = (), keep_first: tuple[str, ...] = ()) -> DataFrame:
    """Patch: per column the latest non-null batch value, never replacing with null.

    `always` columns take the latest batch value even when null; `keep_first`
    columns keep the stored value (or the earliest batch value).
    """
    cols = [c for c in batch.columns if c not in keys]
    o = F.struct(*_cols(order))
    aggs = []
    for c in cols:
        if c in always:
            aggs.append(F.max_by(F.col(c), o).alias(c))
        elif c in keep_first:
            aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c))
        else:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c))
    folded = batch.groupBy(*keys).agg(*aggs).withColumn("_in_batch", F.lit(True))
    if current is None:
        return folded.drop("_in_batch")
    b, s = folded.alias("b"), current.alias("s")
    cond = [F.col("b." + k).eqNullSafe(F.col("s." + k)) for k in keys]
    out = [F.when(F.col("b._in_batch"), F.col("b." + k)).otherwise(F.col("s." + k)).alias(k) for k in keys]
    names = list(current.columns) + [c for c in cols if c not in current.columns]
    for c in names:
        if c in keys:
            continue
        if c not in cols:
            out.append(F.col("s." + c).alias(c))
        elif c not in current.columns:
            out.append(F.col("b." + c).alias(c))
        elif c in always:
            out.append(F.when(F.col("b._in_batch"), F.col("b." + c)).otherwise(F.col("s." + c)).alias(c))
        elif c in keep_first:
            out.append(F.coalesce(F.col("s." + c), F.col("b." + c)).alias(c))
        else:
            out.append(F.coalesce(F.col("b." + c), F.col("s." + c)).alias(c))
    return b.join(s, cond, "full_outer").select(*out)


def append_on_change(current: DataFrame | None, batch: DataFrame, order_col: str, watch: str) -> DataFrame:
    """Append batch rows whose `watch` value differs from the previous row's (stored or new).

    Rows are ordered by `order_col`; a batch row whose `order_col` value is
    already stored is ignored.  The window runs over the whole series, which
    for a rate history is a few rows per week.
    """
    if current is not None:
        batch = batch.join(current.select(order_col), order_col, "left_anti")
        both = current.withColumn("_stored", F.lit(True)).unionByName(
            batch.select(*current.columns).withColumn("_stored", F.lit(False)))
    else:
        both = batch.withColumn("_stored", F.lit(False))
    # A dropped row equals the row before it, so comparing with the previous row
    # is the same as comparing with the last kept row.  The series is one row
    # per publication date (weekly), so a single ordered window is small.
    w = Window.orderBy(order_col, F.col("_stored").desc())
    marked = both.withColumn("_prev", F.lag(watch).over(w)).withColumn("_n", F.row_number().over(w))
    keep = F.col("_stored") | (F.col("_n") == 1) | ~F.col("_prev").eqNullSafe(F.col(watch))
    return marked.filter(keep).drop("_stored", "_prev", "_n")
