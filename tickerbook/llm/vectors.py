"""Helpers for embedding columns: usable vectors as matrices, and blocks of crowded groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> Column:
    """True for vectors that are not null, empty or zero and have only finite components."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix in double precision) for each length among the column's vectors."""
    bounds = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False).astype(float)
    size = np.diff(bounds)
    for width in np.unique(size):
        rows = np.flatnonzero(size == width)
        yield rows, values[bounds[rows][:, None] + np.arange(width)]


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as little-endian doubles."""
    return pa.array([r.tobytes() for r in matrix.astype("<f8")], pa.binary())


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def with_blocks(rows: DataFrame, sizes: DataFrame, keys: list[str], most: int, column: str, id_column: str) -> DataFrame:
    """`rows` with a block number in `column` and the number of blocks: groups over `most` rows are dealt out by id.

    `sizes` has the keys and n, the size of each group.
    """
    blocks = F.ceil(F.col("n") / most).cast("int")
    return rows.join(sizes, keys).withColumn(f"{column}s", blocks).withColumn(column, F.pmod(F.xxhash64(id_column), blocks).cast("int")).drop("n")
