"""Whitening of embeddings: rotation to principal components, each scaled to unit variance.

Spark sums the covariance of all distinct vectors in whole numbers, so it is exact at any
table size.  What then remains is one small symmetric matrix.  Its largest eigenvalues are
found interval by interval: solves with complex shifts around an interval, summed by
quadrature, filter a random block of vectors down to the eigenvectors inside (contour
integration), and a Rayleigh-Ritz step reads them off.  How many eigenvalues an interval
holds is known beforehand from the inertia of the shifted matrix, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.session import stage_table

SCALE, SHIFT = 64, 1_000_000


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """Number of positive eigenvalues, counted from the pivots of a symmetric elimination.

    Pivots are single entries or, where an off-diagonal entry outweighs the diagonal, blocks of
    two with one eigenvalue of either sign; either way rounding errors stay small.
    """
    rest, count = np.array(matrix, float), 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(size.diagonal()))
        i, j = np.unravel_index(np.argmax(size), size.shape)
        if size[i, j] == 0:
            break
        pivot = [one] if size[one, one] >= 0.64 * size[i, j] else [i, j]
        count += 1 if len(pivot) == 2 else int(rest[one, one] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return count


def intervals(matrix: np.ndarray, wanted: int, least: float, most: int = 4) -> list[tuple[float, float, int]]:
    """Disjoint intervals (low, high, eigenvalues inside) that hold the ``wanted`` largest eigenvalues above ``least``.

    Each holds at most ``most``, unless eigenvalues agree to about 11 digits.  No border lies on an eigenvalue.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    above = lambda x: positive_eigenvalues(matrix - x * np.eye(len(matrix)))
    found, total = [], 0
    # From the top down, halve until an interval is sparse enough.
    open_ones = [(least, top, above(least), 0)]
    while open_ones and total < wanted:
        low, high, over_low, over_high = open_ones.pop()
        inside = over_low - over_high
        if not inside:
            continue
        if inside <= most or high - low <= 1e-11 * top:
            found.append((low, high, inside))
            total += inside
            continue
        for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
            middle = low + share * (high - low)
            over = above(middle)
            if above(middle - 1e-12 * top) == above(middle + 1e-12 * top):
                break
        open_ones += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def eigenvectors_in(matrix: np.ndarray, low: float, high: float, inside: int, nodes: int = 12,
                    rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high`` and their unit eigenvectors.

    The block of vectors is wider than that, so that eigenvalues just outside do no harm.
    """
    width = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max()
    angles, weights = np.polynomial.legendre.leggauss(nodes)
    turn = np.exp(1j * np.pi / 2 * (1 - angles))  # the upper half circle; the lower one mirrors it
    centre, radius = (low + high) / 2, (high - low) / 2
    rng = np.random.default_rng(7)
    block = min(width, 2 * inside + 6)
    while True:
        basis = rng.normal(size=(width, block))
        for _ in range(rounds):
            filtered = sum(w / 2 * np.real(radius * t * np.linalg.solve((centre + radius * t) * np.eye(width) - matrix, basis))
                           for t, w in zip(turn, weights))
            basis, _ = np.linalg.qr(filtered)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turned
            at = np.flatnonzero((values > low) & (values <= high))
            error = np.linalg.norm(matrix @ basis[:, at] - basis[:, at] * values[at], axis=0)
            if len(at) == inside and (error <= 1e-13 * scale * np.sqrt(width)).all():
                return values[at], basis[:, at]
        if block == width:
            raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {len(at)} were found")
        block = min(width, 2 * block)


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.  The entry of largest size in each
    vector is positive.
    """
    least = len(covariance) * 1e-14 * np.trace(covariance)
    found = [eigenvectors_in(covariance, *part) for part in intervals(covariance, wanted, least)]
    if not found:
        return np.zeros(0), np.zeros((len(covariance), 0))
    basis, _ = np.linalg.qr(np.hstack([vectors for _, vectors in found]))
    values, turned = np.linalg.eigh(basis.T @ covariance @ basis)
    order = np.argsort(-values)[:wanted]
    vectors = basis @ turned[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of whole numbers into whitened components."""

    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def weights(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def whole_numbers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector holds finite numbers only, with each entry as a whole number in ``x``: floor(64 * c) + 1,000,000.

    All vectors must have the width of the commonest one (of the wider, if tied); others, empty
    ones among them, take no part.
    """
    value = F.col(column)
    usable = (vectors.withColumn(column, value.cast("array<double>"))
              .where(value.isNotNull() & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))))
    widths = usable.groupBy(F.size(value).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    entry = lambda c: F.floor(c * F.lit(float(SCALE))).cast("long") + SHIFT
    return (usable.where((F.size(value) == (widths.width if widths else 0)) & (F.size(value) > 0))
            .withColumn("x", F.transform(value, entry)).drop(column))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers, as Python numbers where doubles could round."""
    if len(a) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def fit(fit_list: DataFrame, wanted: int = 16) -> Whitening | None:
    """Whitening to at most ``wanted`` components from the rows of ``x``; None without rows.

    Entries are centred on the whole number nearest to their mean and multiplied; the sums of
    products are exact, as is what corrects them for the rest of the mean.  Only one number per
    pair of dimensions reaches the driver.
    """
    sums = (fit_list.select(F.posexplode("x").alias("i", "v")).groupBy("i")
            .agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect())
    if not sums:
        return None
    count, totals = sums[0].n, [int(r.s) for r in sums]
    middle = np.array([(2 * s + count) // (2 * count) for s in totals], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column("x")) - middle
                total = total + _exact_product(centred.T, centred)
        if not isinstance(total, int):
            rows = [[Decimal(int(v)) for v in row] for row in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()),
                                              pa.array(rows, pa.list_(pa.decimal128(38, 0)))], ["i", "row"])

    cells = (fit_list.select("x").mapInArrow(products, "i int, row array<decimal(38,0)>")
             .select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
    off = [s - count * int(m) for s, m in zip(totals, middle)]
    covariance = np.zeros((len(off), len(off)))
    for cell in cells:
        # count**2 times the covariance is a whole number; it is rounded once, by this division.
        covariance[cell.i, cell.j] = (count * int(cell.v) - off[cell.i] * off[cell.j]) / count ** 2
    values, vectors = principal_components(covariance, wanted)
    return Whitening(count, totals, vectors, values, float(np.trace(covariance)))


def centred(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """count * x - sums, exactly."""
    if float(np.abs(x).max(initial=0)) * count < 2 ** 61 and max(map(abs, sums)) < 2 ** 61:
        return x * count - np.array(sums, np.int64)
    return x.astype(object) * count - np.array(sums, object)


def identity_error(fit_list: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit list and the identity, measured on its rows."""
    count, sums, weights = model.count, model.sums, model.weights

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                white = (centred(_matrix(batch.column("x")), count, sums) / count).astype(float) @ weights
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

    cells = fit_list.select("x").mapInArrow(products, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    whole = np.array([r.v for r in cells.orderBy("i").collect()]).reshape(weights.shape[1], -1) / count
    return float(np.abs(whole - np.eye(len(whole))).max(initial=0.0))


def whiten(rows: DataFrame, model: Whitening, key: str) -> DataFrame:
    """One row per row of ``rows`` and component: the key, ``component`` from 1, ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared distance from the mean, times the square of the model's count.
    """
    count, sums, weights = model.count, model.sums, model.weights
    width = weights.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            off = centred(_matrix(batch.column("x")), count, sums)
            white = (off / count).astype(float) @ weights
            if float(np.abs(off).max()) ** 2 * off.shape[1] >= 2 ** 62:
                off = off.astype(object)
            squares = pa.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(batch.num_rows), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows)),
                 squares.take(each), pa.array(white.ravel())], [key, "component", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "x").mapInArrow(project, f"`{key}` {kind}, component int, deviation decimal(38,0), whitened double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 largest whitened components of every embedding, fitted on all distinct vectors.

    Repeated rows are whitened each.  Without variance in any direction there are no
    components and no rows.  A deviation beyond the range of a long stops the job.
    """
    rows = stage_table(whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")), "whole-vectors")
    fit_list = stage_table(rows.select("x").distinct(), "fit-list")
    model = fit(fit_list, wanted=16)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues))
    return whiten(rows, model, "vec_id").select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(fit_list, model)).alias("identity_error"))
