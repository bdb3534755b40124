"""Whitening of embeddings: their main directions, scaled to unit variance and no correlation.

The covariance matrix is never formed, as squaring the data would lose half of
its digits.  Each task reduces its centred rows block by block to one triangular
factor (QR); the factors are rows again, so the same step reduces them until one
is left.  Only that small matrix reaches the driver.  There Householder
reflections make it bidiagonal, the qd algorithm with shifts (dqds) finds its
squared singular values to full relative accuracy, and twisted factorisations
give the direction of each.

Entries are first put on a grid, x = floor(1024 * entry) + 100000, so that sums
are whole numbers and don't depend on the order of rows.

Rows are left out if the vector is null or empty, holds an entry that is null,
not finite or larger than 2^40, or differs in length from most of the table.
Repeated rows count as often as they occur.  Directions without any spread are
left out, so an empty table or one of equal rows gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import read

GRID = 1024
OFFSET = 100000
COMPONENTS = 8
TOO_LARGE = 2.0 ** 40
#: Tasks of the second of three QR steps; the third is a single one.
REDUCERS = 16
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Fitted directions; ``vectors`` has one column for each, already divided by the spread along it."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    explained: np.ndarray


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of a batch's vectors (0 for null), where each starts, and all entries in one array."""
    starts = column.offsets.to_numpy()
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(starts), 0)
    entries = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    return lengths, starts[:-1], entries


def _on_grid(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the usable rows of that length, and their whole-number coordinates."""
    lengths, starts, entries = _lists(column)
    rows = np.flatnonzero(lengths == width)
    values = entries[starts[rows][:, None] + np.arange(width)]
    usable = (np.abs(values) <= TOO_LARGE).all(axis=1)
    return rows[usable], np.floor(GRID * values[usable]).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vector: the number of usable rows, followed by the sum of every dimension."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for width in np.unique(_lists(batch.column(0))[0]).tolist():
            if width:
                x = _on_grid(batch.column(0), width)[1]
                totals[width] = totals.get(width, 0) + np.r_[len(x), x.sum(axis=0)]
    yield pa.RecordBatch.from_pydict({"width": list(totals), "sums": [t.tolist() for t in totals.values()]},
                                     schema=pa.schema([("width", pa.int32()), ("sums", pa.list_(pa.int64()))]))


def _triangle(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The triangular QR factor of all rows, folded in block by block."""
    factor = None
    for rows in matrices:
        factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")
    yield pa.RecordBatch.from_pydict({"row": [] if factor is None else factor.tolist()},
                                     schema=pa.schema([("row", pa.list_(pa.float64()))]))


def _factor(vectors: DataFrame, width: int, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows."""

    def centred(batches):
        return _triangle(_on_grid(batch.column(0), width)[1] - mean for batch in batches)

    def merged(batches):
        return _triangle(batch.column(0).flatten().to_numpy().reshape(-1, width) for batch in batches)

    schema = "row array<double>"
    rows = vectors.mapInArrow(centred, schema).repartition(REDUCERS).mapInArrow(merged, schema)
    return np.array([row for (row,) in rows.repartition(1).mapInArrow(merged, schema).collect()]).reshape(-1, width)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U' A V, and V, for a square matrix A, by Householder reflections."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first.

    Each pass turns the matrix into one whose squared singular values are smaller by
    a shift.  A shift beyond the smallest of them shows as a negative pivot; the pass
    is then repeated with a bound that is never too large.
    """
    blocks, found = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)], []

    def one_pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
        new_q, new_e, pivots = [], [], [q[0] - shift]
        for below, off in zip(q[1:], e):
            new_q.append(pivots[-1] + off)
            ratio = below / new_q[-1] if new_q[-1] else 0.0
            new_e.append(off * ratio)
            pivots.append((pivots[-1] * ratio if new_q[-1] else below) - shift)
        return [*new_q, pivots[-1]], new_e, pivots

    while blocks:
        q, e, shifted = blocks.pop()
        guess = bound = 0.0
        while e:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (shifted + q[i + 1])), None)
            if cut is not None:  # the matrix falls into two
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e, guess, bound = q[cut + 1:], e[cut + 1:], 0.0, 0.0
                continue
            for shift in (guess, bound, 0.0):
                new_q, new_e, pivots = one_pass(q, e, shift)
                if min(pivots) >= 0 or not shift:
                    break
            q, e, shifted = new_q, new_e, shifted + shift
            # Two guesses at the smallest value left: from above, less the last coupling, and from below.
            least = max(min(pivots), 0.0)
            bound = (1 - 4 * EPS * len(q)) / sum(1 / p for p in pivots) if least else 0.0
            guess = max(least - (e[-1] * q[-1]) ** 0.5, bound)
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for the given squared singular values, as columns."""
    n, tiny = len(diagonal), EPS * EPS * (squares[0] if len(squares) else 1)
    pivot = np.maximum(diagonal ** 2, tiny)
    ratio = upper * np.where(diagonal < 0, -1, 1)[:-1] / np.sqrt(pivot[:-1])
    columns: list[np.ndarray] = []

    def safe(x: float) -> float:
        return x if abs(x) > tiny * EPS else tiny * EPS  # no pivot is ever zero

    for square in squares:
        down, up, lower, higher = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
        down[0], up[-1] = -square, safe(pivot[-1] - square)
        for i in range(n - 1):  # from the top
            lower[i] = pivot[i] * ratio[i] / safe(down[i] + pivot[i])
            down[i + 1] = lower[i] * ratio[i] * down[i] - square
        for i in range(n - 2, -1, -1):  # from the bottom
            share = pivot[i] / safe(pivot[i] * ratio[i] ** 2 + up[i + 1])
            higher[i], up[i] = ratio[i] * share, safe(up[i + 1] * share - square)
        for twist in np.argsort(np.abs(down + up + square), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -lower[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -higher[i] * z[i]
            z /= np.linalg.norm(z)
            rest = z
            for _ in range(2):
                for other in columns:
                    rest = rest - other * (other @ rest)
            if np.linalg.norm(rest) > 0.1:  # else an equal value has this direction already: twist elsewhere
                break
        columns.append(rest / np.linalg.norm(rest))
    return np.array(columns).reshape(-1, n).T


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Up to ``components`` main directions of a table of vectors, or None if no row is usable."""
    vectors = vectors.select(F.col(vector_col).cast("array<double>").alias("vector"))
    totals = (vectors.mapInArrow(_sums, "width int, sums array<long>")
              .select("width", F.posexplode("sums").alias("place", "part"))
              .groupBy("width", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    most = totals.where("place = 0 and total > 0").orderBy(F.desc("total"), F.desc("width")).first()
    if most is None:
        return None
    rows, *sums = [int(r["total"]) for r in totals.where(F.col("width") == most["width"]).orderBy("place").collect()]
    factor = _factor(vectors, len(sums), np.array([s / rows for s in sums]))
    square = np.zeros((len(sums), len(sums)))
    square[:len(factor)] = factor
    diagonal, upper, right = bidiagonal(square)
    squares = dqds(diagonal, upper)
    top = squares[:components]
    top = top[top > squares[0] * (EPS * len(sums)) ** 2]
    directions = right @ twisted_vectors(diagonal, upper, top)
    return Whitening(rows, sums, directions / np.sqrt(top / rows), top / squares.sum() if len(top) else top)


def transform(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each usable row its id, ``deviation`` and ``whitened``, one value for each direction.

    ``deviation`` is the sum of (rows * x - column sum)^2 over the dimensions,
    exact, or null where that passes 64 bits.
    """
    id_type = vectors.select(id_col).schema[0].dataType.simpleString()
    mean = np.array([s / model.rows for s in model.sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _on_grid(batch.column(1), len(mean))
            far = model.rows * (x - mean)
            if len(x) and (far ** 2).sum(axis=1).max() < 2.0 ** 62 and model.rows * int(np.abs(x).max()) < 2 ** 62:
                deviation = ((model.rows * x - np.array(model.sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = ((model.rows * x.astype(object) - np.array(model.sums, dtype=object)) ** 2).sum(axis=1)
                deviation = [d if d < 2 ** 63 else None for d in deviation]
            whitened = ((x - mean) @ model.vectors).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(deviation, pa.int64()),
                 pa.array(whitened, pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    both = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return both.mapInArrow(run, f"id {id_type}, deviation long, whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute difference between the covariance of ``whitened`` values and the identity."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                values = np.c_[np.ones(len(values)), values]
                total = values.T @ values + (0 if total is None else total)
        yield pa.RecordBatch.from_pydict({"sums": [] if total is None else [total.ravel().tolist()]},
                                         schema=pa.schema([("sums", pa.list_(pa.float64()))]))

    sums = (whitened.select("whitened").mapInArrow(moments, "sums array<double>")
            .select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part").alias("total"))
            .orderBy("place").collect())
    total = np.array([r["total"] for r in sums])
    size = round(len(total) ** 0.5)
    total = total.reshape(size, size) / total[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max(initial=0))


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of a folder along their eight main directions, one row for each vector and direction."""
    vectors = read(spark, data_dir, "embeddings")
    model = fit(vectors)
    if model is None or not len(model.explained):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    done = transform(vectors, model)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return (done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", F.col("value").alias("whitened"), F.get(explained, F.col("place")).alias("explained"),
                    F.lit(identity_error(done)).alias("identity_error")))
