"""Whitening of embeddings by the covariance of their distinct vectors.

Entries are scaled and rounded down to whole numbers, so equal vectors can be
grouped. Every distinct vector is whitened once and joined back to its rows;
in the covariance it weighs one, or as much as it has rows. Sums come from the
tasks as whole numbers and are exact. Only sums and matrices of the vectors'
dimension, squared at most, reach the Spark driver, whatever the number of rows.

Defined results for odd rows: vectors that are null or hold null, NaN or
infinite entries are left out; vectors shorter than the longest one count as if
filled up with zeros; without any vector there are no rows; components without
variance have no whitened value; repeated rows and null ids each keep a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored

SCALE = 256
# Eigenvalues below this share of the greatest one are rounding errors.
NO_VARIANCE = 1e-12


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    if (lengths == size).all():
        return values.reshape(len(column), size)
    rows = np.zeros((len(column), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def _total(parts: DataFrame, kind: str) -> np.ndarray:
    """The parts' ``values`` added up for every ``line``, as a matrix."""
    def added(table: pa.Table) -> pa.Table:
        values = _matrix(table["values"].combine_chunks(), len(table["values"][0])).sum(axis=0)
        return pa.table({"line": table["line"][:1], "values": pa.array([values], table.schema.field("values").type)})

    lines = parts.groupBy("line").applyInArrow(added, f"line int, values array<{kind}>").collect()
    return np.array([row["values"] for row in sorted(lines, key=lambda row: row["line"])])


def _sums(vectors: DataFrame, column: str, size: int, kind: str) -> tuple[int, np.ndarray]:
    """The total weight and the weighted sum of every dimension."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            weight, rows = batch["weight"].to_numpy(), _matrix(batch[column], size)
            part = np.append(weight @ rows, weight.sum())
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array([0], pa.int32()), "values": [total]})

    total = _total(vectors.select("weight", column).mapInArrow(of_task, f"line int, values array<{kind}>"), kind)[0]
    return int(total[-1]), total[:-1]


def covariance(vectors: DataFrame, column: str, size: int, centre: np.ndarray, n: int) -> np.ndarray:
    """The weighted covariance, with divisor ``n``; vectors are centred before they are multiplied."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch[column], size) - centre
            total += rows.T @ (rows * batch["weight"].to_numpy()[:, None])
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(size), pa.int32()), "values": list(total)})

    parts = vectors.select("weight", column).mapInArrow(of_task, "line int, values array<double>")
    return _total(parts, "double") / n


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - S)^2 over the dimensions."""
    largest = np.abs(rows).max(initial=0) * float(n) + float(np.abs(sums).max(initial=0))
    if largest ** 2 * max(len(sums), 1) < 2.0 ** 62:
        return pa.array(((n * rows - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38))
    whole = ((n * rows.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(v) for v in whole], pa.decimal128(38))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE,
           n_components: int = 4, by_count: bool = False) -> DataFrame:
    """Every vector on the first principal components, each scaled to variance one.

    Returns for every row with a finite vector the id column, ``n`` (the weight
    of all distinct vectors), ``deviation`` (the exact sum of (n * x - S)^2 over
    the dimensions, x being the vector of whole numbers and S the sum of all),
    ``whitened`` and ``explained`` (arrays by component: the value, and the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors lies from the identity matrix).
    ``by_count`` lets a distinct vector weigh as much as it has rows.
    """
    entry = F.col(vector_col)
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * scale))
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = (vectors.where(entry.isNotNull() & finite).select(F.col(id_col).alias("id"), x.alias("x"))
            .select("id", "x", F.xxhash64("x").alias("h1"), F.xxhash64(F.lit(1), "x").alias("h2")))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("h1", "h2", "x").agg(weight.alias("weight")), "whitening")

    size = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    n, sums = _sums(distinct, "x", size, "bigint") if size else (distinct.count(), np.zeros(0, np.int64))
    centre = sums / max(n, 1)
    spread, axes = np.linalg.eigh(covariance(distinct, "x", size, centre, n)) if size else (np.zeros(0), np.zeros((0, 0)))
    first = np.argsort(-spread, kind="stable")[:n_components]
    shares = [float(v / spread.sum()) if spread.sum() > 0 else None for v in spread[first]]
    first = first[spread[first] > NO_VARIANCE * spread.max(initial=0)]
    onto = axes[:, first] / np.sqrt(spread[first])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["x"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["h1"], batch["h2"], batch["weight"], _deviations(whole, n, sums),
                 pa.array(list((whole - centre) @ onto), pa.list_(pa.float64()))],
                ["h1", "h2", "weight", "deviation", "whitened"])

    whitened = stored(distinct.mapInArrow(of_task, "h1 long, h2 long, weight long, deviation decimal(38,0), "
                                                   "whitened array<double>"), "whitening")
    error = None
    if len(first):
        _, middle = _sums(whitened, "whitened", len(first), "double")
        found = covariance(whitened, "whitened", len(first), middle / n, n)
        error = float(np.abs(found - np.eye(len(first))).max())
    return (rows.select("id", "h1", "h2").join(whitened, ["h1", "h2"])
            .select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(shares).cast("array<double>").alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
