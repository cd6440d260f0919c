"""Whitening embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix. Every task reduces its rows to
the triangular factor X of their QR decomposition, and factors are joined two by
two in the same way. The last one has no more rows than there are dimensions,
and the singular values and directions of all vectors, after one pass over them.

From one direction v, the rows of X give u = Xv, and X'u gives the next
direction. Each new u and v is made orthogonal to all earlier ones, and their
lengths are the two diagonals of a small matrix with the singular values of X.
Its decomposition gives the components and their standard deviations. A u is
kept as the w with u = Xw, so X can also be given in blocks of rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postflow.config import run_dir

#: Vectors are rounded down to whole numbers of 1 / SCALE and moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Bytes of one stored block of rows, and of the rows that one task reads.
BLOCK_BYTES, TASK_BYTES = 1 << 20, 1 << 23
#: Deviations below this part of the whole count as none.
NOTHING = 1e-12


def whole_numbers(vector: Column) -> Column:
    """Entries as whole numbers; null if the vector or an entry is null or not finite."""
    odd = F.exists(vector, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda e: F.floor(e.cast("double") * SCALE) + OFFSET))


def _orthogonal(v: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along the ``earlier`` unit vectors."""
    if earlier:
        basis = np.array(earlier)
        for _ in range(2):
            v = v - basis.T @ (basis @ v)
    return v


def bidiagonalise(total: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray], size: int, squares: float,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors, as columns, and singular values of a matrix of
    ``size`` columns, largest first.

    ``total(f)`` is the sum of ``f(block)`` over its blocks of rows, and
    ``squares`` the sum of its squared entries. Stops before the last column
    only when the ``wanted`` values have settled and what is left of
    ``squares`` can't hold a larger one, so equal values are all found.
    """
    random, tiny = np.random.default_rng(7), NOTHING * math.sqrt(squares)
    directions, made, images, alphas, betas = [], [], [], [], []
    v, beta = random.standard_normal(size), 0.0
    v /= np.linalg.norm(v)
    while True:
        directions.append(v)
        w = v - beta * made[-1] if made else v
        while True:
            earlier = np.array(made).reshape(-1, size).T

            def products(rows: np.ndarray) -> np.ndarray:
                u = rows @ w
                return np.concatenate([[u @ u], rows.T @ u, (rows @ earlier).T @ u])

            sums = total(products)
            before, image, along = sums[0], sums[1:size + 1], sums[size + 1:]
            w = w - earlier @ along
            image = image - np.array(images).reshape(-1, size).T @ along
            left = before - along @ along
            if left >= before / 2 or before <= tiny ** 2:
                break
        alpha = math.sqrt(max(left, 0.0))
        if alpha <= tiny:  # this direction adds nothing new
            alpha, w, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, image = w / alpha, image / alpha
        made.append(w)
        images.append(image)
        alphas.append(alpha)
        following = _orthogonal(image - alpha * v, directions)
        beta = float(np.linalg.norm(following))
        left_vectors, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        if len(directions) == size:
            break
        if len(values) >= wanted:
            settled = beta * np.abs(left_vectors[-1, :wanted]).max() <= 1e-14 * values[0]
            if settled and squares - values @ values < values[wanted - 1] ** 2 * (1 - 1e-6):
                break
        if beta <= tiny:  # all that this start reaches is found: go on from a new one
            beta, following = 0.0, _orthogonal(random.standard_normal(size), directions)
        v = following / np.linalg.norm(following)
        betas.append(beta)
    return np.array(directions).T @ right.T, values


def _triangle(*rows: np.ndarray) -> np.ndarray:
    """The triangular factor of all ``rows``: as few as there are columns at
    most, with the same products of columns."""
    return np.linalg.qr(np.vstack(rows), "r")


def _packed(vectors: DataFrame, size: int, n: int, sums: list[int]) -> DataFrame:
    """Blocks of centred rows as bytes, with their ids and ``deviation``: the
    exact sum of (n * x - sum) squared, null where 63 bits can't hold it."""
    low, rest = np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)
    rows = max(1, BLOCK_BYTES // (8 * size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                b = batch.slice(start, rows)
                x = b.column("x").flatten().to_numpy().reshape(-1, size) - low
                away = x * n - rest
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                deviation = pa.array((away ** 2).sum(axis=1), mask=~fits)
                ids = b.column("vec_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(ids)], ids), pa.ListArray.from_arrays([0, len(ids)], deviation),
                     pa.array([(x - rest / n).tobytes()], pa.binary())], ["vec_id", "deviation", "centred"])

    tasks = max(1, math.ceil(n * size * 8 / TASK_BYTES))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.coalesce(tasks).mapInArrow(pack, f"vec_id array<{kind}>, deviation array<bigint>, centred binary")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along the principal components, each scaled to variance 1.

    Returns a row per vector and component (1, 2, ... by falling variance):
    ``vec_id``, ``component``, ``n`` (vectors), ``deviation``, ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    result's covariance is from the identity at most). Left out are vectors
    that are null, empty or hold null or non-finite entries, those of another
    length than most have, and components without variance; if that leaves
    none, there are no rows. Repeated rows and ids count one by one. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    nothing = spark.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                        "explained double, identity_error double")
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return nothing
    size, n = common["size"], common["count"]
    vectors = vectors.where(F.size("x") == size)
    by_place = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    sums = [r["sum"] for r in by_place.orderBy("place").collect()]
    path = os.path.join(run_dir(spark, "whitening"), "rows")
    _packed(vectors, size, n, sums).write.parquet(path)
    stored = spark.read.parquet(path)
    blocks = stored.select("centred").rdd.map(lambda r: np.frombuffer(r[0]).reshape(-1, size))

    factor = blocks.map(_triangle).treeReduce(_triangle)
    squares = float((factor ** 2).sum())
    if not squares:
        return nothing
    directions, values = bidiagonalise(lambda f: f(factor), size, squares, min(components, size))
    kept = int((values[:components] > NOTHING * math.sqrt(squares)).sum())
    scaled = directions[:, :kept] / values[:kept] * math.sqrt(n)

    def moments(rows: np.ndarray) -> np.ndarray:
        z = rows @ scaled
        return np.vstack([z.sum(axis=0), z.T @ z])

    mean, *products = blocks.map(moments).treeReduce(np.add) / n
    error = float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(kept)).max())
    explained, names = values[:kept] ** 2 / squares, nothing.columns

    def rows_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                ids, deviation = b.column("vec_id")[i].values, b.column("deviation")[i].values
                z = np.frombuffer(b.column("centred")[i].as_py()).reshape(-1, size) @ scaled
                each = np.repeat(np.arange(len(ids)), kept)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(ids))),
                     pa.array(np.full(len(each), n, np.int64)), deviation.take(pa.array(each)), pa.array(z.ravel()),
                     pa.array(np.tile(explained, len(ids))), pa.array(np.full(len(each), error))], names)

    return stored.mapInArrow(rows_out, nothing.schema)
