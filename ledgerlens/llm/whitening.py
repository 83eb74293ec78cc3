"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Every partition keeps the eigenpairs of its rows' scatter current by rank-one
updates. The partitions' spectra are merged the same way, in a tree of small
groups. One more pass over the rows measures their covariance in the merged basis,
and its eigenvectors turn that basis into the exact components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.spectra import Spectrum

#: Parts left after each level of merging.
LEVELS = (256, 16, 1)
SPECTRA = "dims long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"
PRODUCTS = "dims long, products array<double>"


@dataclass
class Whitening:
    """Rows, exact sum and principal components of the vectors of one length."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float | None = None

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Distance of whole-number rows from the mean, without a rounded mean in between."""
        return (rows * self.n - self.sums) / self.n

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance has no value."""
        with np.errstate(divide="ignore"):
            scale = np.where(self.eigenvalues > 0, 1 / np.sqrt(self.eigenvalues), np.nan)
        return self.centred(rows) @ self.components * scale


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length."""
    lengths = np.diff(column.offsets.to_numpy())
    for dims in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dims)
        yield dims, rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _row(schema: str, *values: object) -> dict[str, list]:
    """One row as columns named by ``schema``."""
    return {field.split()[0]: [value] for field, value in zip(schema.split(", "), values)}


def _merged(parts: DataFrame, merge: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """One row per vector length: the partitions' rows merged level by level, a bounded number at a time."""
    parts = parts.withColumn("part", F.spark_partition_id())
    for width in LEVELS:
        slot = F.col("part") % width
        parts = parts.withColumn("part", slot).groupBy("dims", "part").applyInArrow(merge, parts.schema)
    return parts


def _spectra(vectors: DataFrame) -> dict[int, Spectrum]:
    """Rows, sum and approximate eigenpairs of the scatter of all vectors, by length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Spectrum] = {}
        for batch in batches:
            for dims, _, rows in _by_length(batch.column(0)):
                found.setdefault(dims, Spectrum.empty(dims)).add(rows)
        for dims, s in found.items():
            yield pa.RecordBatch.from_pydict(_row(SPECTRA, dims, s.n, s.sums, s.values, s.vectors.ravel()))

    def merge(table: pa.Table) -> pa.Table:
        first, *others = (_spectrum(r) for r in table.to_pylist())
        for other in others:
            first.merge(other)
        columns = _row(SPECTRA, len(first.sums), first.n, first.sums, first.values, first.vectors.ravel())
        return pa.table(columns | {"part": table["part"][:1]}).cast(table.schema)

    return {r["dims"]: _spectrum(r.asDict()) for r in _merged(vectors.mapInArrow(gather, SPECTRA), merge).collect()}


def _spectrum(row: dict) -> Spectrum:
    vectors = np.array(row["eigenvectors"]).reshape(row["dims"], -1)
    return Spectrum(row["n"], np.array(row["sums"]), np.array(row["eigenvalues"]), vectors)


def _covariances(vectors: DataFrame, project: dict[int, Callable[[np.ndarray], np.ndarray]]) -> dict[int, np.ndarray]:
    """Sum of the outer products of all projected vectors, by length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, _, rows in _by_length(batch.column(0)):
                seen = project[dims](rows)
                sums[dims] = sums.get(dims, 0) + seen.T @ seen
        for dims, products in sums.items():
            yield pa.RecordBatch.from_pydict(_row(PRODUCTS, dims, products.ravel()))

    def merge(table: pa.Table) -> pa.Table:
        products = np.sum(table["products"].to_pylist(), axis=0)
        return pa.table(_row(PRODUCTS, table["dims"][0].as_py(), products) | {"part": table["part"][:1]}).cast(table.schema)

    rows = _merged(vectors.mapInArrow(gather, PRODUCTS), merge).collect()
    return {r.dims: np.array(r.products).reshape(int(len(r.products) ** 0.5), -1) for r in rows}


def fit_whitening(vectors: DataFrame, column: str = "vector", most: int = 32) -> dict[int, Whitening]:
    """The first ``most`` components of all vectors of whole numbers in ``column``, for each length that occurs.

    Null and empty vectors are left out. Components with less than a rounding error of
    the variance count as having none.
    """
    vectors = vectors.where(F.size(column) > 0).select(column)
    fitted = {}
    for dims, s in _spectra(vectors).items():
        basis, _ = np.linalg.qr(s.vectors)
        fitted[dims] = Whitening(s.n, s.sums, np.ones(dims), basis, 0.0)
    measured = _covariances(vectors, {d: (lambda rows, w=w: w.centred(rows) @ w.components) for d, w in fitted.items()})
    for dims, w in fitted.items():
        values, turn = np.linalg.eigh(measured[dims] / w.n)
        values[values <= values[-1] * dims * np.finfo(float).eps] = 0
        w.total, w.eigenvalues, w.components = float(values.sum()), values[::-1][:most], (w.components @ turn)[:, ::-1][:, :most]
    for dims, products in _covariances(vectors, {d: w.scaled for d, w in fitted.items()}).items():
        error = np.abs(products / fitted[dims].n - np.eye(len(products)))
        fitted[dims].identity_error = None if np.isnan(error).all() else float(np.nanmax(error))
    return fitted


def whitened(fitted: dict[int, Whitening], column: str = "vector") -> Column:
    """The whitened components of each vector as an array; null for a null or empty vector."""

    def scale(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        for dims, rows, matrix in _by_length(vectors):
            for i, row in zip(rows, fitted[dims].scaled(matrix)):
                out[i] = row
        return pa.array(out, pa.list_(pa.float64()), from_pandas=True)

    return F.arrow_udf(scale, "array<double>")(column)


def fixed_point(column: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Vectors as whole numbers, whose sums are exact; null where an entry is null or not finite."""
    entry = F.transform(column, lambda c: c.cast("double"))
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entry, lambda c: F.floor(c * scale) + offset))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one row each, with the figures that judge the fit."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = table.select("vec_id", fixed_point("embedding").alias("vector")).where(F.size("vector") > 0)
    fitted = fit_whitening(vectors)
    facts = [(d, w.n, w.sums.tolist(), w.identity_error, [float(e / w.total) if w.total else None for e in w.eigenvalues]) for d, w in fitted.items()]
    facts = spark.createDataFrame(facts, "dims long, n long, sums array<long>, identity_error double, shares array<double>")
    apart = F.zip_with("vector", "sums", lambda x, s: (x * F.col("n") - s) * (x * F.col("n") - s))
    rows = vectors.withColumn("dims", F.size("vector")).join(F.broadcast(facts), "dims")
    rows = rows.select("vec_id", "n", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), "identity_error", "shares",
                       F.posexplode(whitened(fitted)).alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                       F.get("shares", "place").alias("explained"), "identity_error")
