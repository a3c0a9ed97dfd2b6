"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance matrix, found by the Jacobi-Davidson
method. The matrix is never built: Spark multiplies it with a few vectors at a time, by
centring every embedding and summing up its share. The best approximations within a small
subspace are refined by correction equations, solved roughly by MINRES, and their solutions
extend the subspace, until every component is exact to double precision. The driver holds
only vectors as long as one embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps

COMPONENTS = 8
_INNER_STEPS, _MOST_ROUNDS = 6, 200

Product = Callable[[np.ndarray], np.ndarray]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _span(vectors: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``vectors`` that are orthogonal to those held; dependent ones are left out."""
    new = np.zeros((len(vectors), 0))
    for column in vectors.T:
        length = np.linalg.norm(column)
        for _ in range(3):
            column = column - held @ (held.T @ column)
            column = column - new @ (new.T @ column)
        if np.linalg.norm(column) > 1e-10 * length:
            new = np.column_stack([new, column / np.linalg.norm(column)])
    return new


def _corrections(product: Product, shifts: np.ndarray, held: np.ndarray, right: np.ndarray) -> np.ndarray:
    """MINRES for all columns at once: t orthogonal to ``held`` with (matrix - shift) t near ``right`` on that complement.

    Each step takes one product. The Lanczos vectors of a column turn its equation into
    a small least-squares problem.
    """
    project = lambda x: x - held @ (held.T @ x)
    right = project(right)
    size = np.linalg.norm(right, axis=0)
    path, before = [right / size], np.zeros_like(right)
    small = np.zeros((len(size), _INNER_STEPS + 1, _INNER_STEPS))
    beta = np.zeros(len(size))
    for step in range(_INNER_STEPS):
        now = path[-1]
        following = project(product(now) - now * shifts) - before * beta
        alpha = (now * following).sum(axis=0)
        following -= now * alpha
        small[:, step, step] = alpha
        beta = np.linalg.norm(following, axis=0)
        small[:, step + 1, step] = beta
        if step + 1 < _INNER_STEPS:
            small[:, step, step + 1] = beta
        before = now
        path.append(following / np.where(beta > 0, beta, 1))
    goal = np.eye(_INNER_STEPS + 1)[0]
    weights = np.array([np.linalg.lstsq(s, goal * b, rcond=None)[0] for s, b in zip(small, size)])
    return np.einsum("sdk,ks->dk", np.array(path[:-1]), weights)


def leading_eigenpairs(product: Product, dimensions: int, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with the columns of an array. A pair is locked once
    its residual is rounding error: it gets no more corrections, and those of other pairs
    stay orthogonal to it.
    """
    count = min(count, dimensions)
    basis = _span(np.random.default_rng(dimensions).normal(size=(dimensions, min(dimensions, 2 * count))), np.zeros((dimensions, 0)))
    image = product(basis)
    for _ in range(_MOST_ROUNDS):
        values, inner = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, inner = values[::-1], inner[:, ::-1]
        found, moved = basis @ inner[:, :count], image @ inner[:, :count]
        residual = moved - found * values[:count]
        unlocked = np.linalg.norm(residual, axis=0) > dimensions * np.finfo(float).eps * np.abs(values[0])
        if not unlocked.any() or basis.shape[1] == dimensions:
            return values[:count], found / np.linalg.norm(found, axis=0)
        if basis.shape[1] > 6 * count:
            basis, image = basis @ inner[:, : 3 * count], image @ inner[:, : 3 * count]
        new = _span(_corrections(product, values[:count][unlocked], found, -residual[:, unlocked]), basis)
        if not new.shape[1]:
            new = _span(np.random.default_rng(basis.shape[1]).normal(size=(dimensions, 1)), basis)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
    raise RuntimeError(f"components did not converge in {_MOST_ROUNDS} rounds")


def _squares(apart: np.ndarray) -> list[int | None]:
    """Sums of squares of whole numbers by row, exact; None beyond 64 bits."""
    most = int(np.abs(apart).max(initial=0))
    if most**2 * apart.shape[1] < 1 << 63:
        return (apart**2).sum(axis=1).tolist()
    sums = (apart.astype(object) ** 2).sum(axis=1)
    return [int(s) if s < 1 << 63 else None for s in sums]


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading components, scaled to unit variance.

    ``vector_col`` holds arrays of whole numbers (scale and round other embeddings
    first), so that their sums are exact. One row per vector and component, numbered
    from 1 by falling variance: ``n`` (vectors taken), ``deviation`` (squared distance
    from the mean times n squared, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (how far the
    covariance of the result is from the identity at most). A component's sign is the
    same in all rows, but else open.

    Vectors that are NULL, empty or hold a NULL are left out, as are those of another
    length than most. Components without variance are left out: equal vectors, or a
    single one, give no rows. Repeated rows count again. Other columns are not read.
    """
    steps = Steps(vectors, "whitening")
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector")).where(
        "vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    )
    result = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return steps.spark.createDataFrame([], result)
    dimensions, n = length
    rows = steps.save(usable.where(F.size("vector") == dimensions), "vectors")
    summed = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()
    sums = np.array([total for _, total in sorted(summed)], dtype=np.int64)
    centre = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                centred = _matrix(batch.column("vector")) - centre
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "share"])

        cells = rows.select("vector").mapInArrow(shares, "cell long, share double").groupBy("cell").agg(F.sum("share")).collect()
        out = np.zeros(block.size)
        for cell, total in cells:
            out[cell] = total / n
        return out.reshape(block.shape)

    values, axes = leading_eigenpairs(product, dimensions, components)
    varied = values > 10 * dimensions * np.finfo(float).eps * max(values[0], 0)
    values, axes = values[varied], axes[:, varied] / np.sqrt(values[varied])
    if not len(values):
        return steps.spark.createDataFrame([], result)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(_squares(n * x - sums), pa.int64()),
                    pa.array(((x - centre) ** 2).sum(axis=1)),
                    pa.array(list((x - centre) @ axes), pa.list_(pa.float64())),
                ],
                names=["id", "deviation", "spread", "white"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    white = steps.save(rows.mapInArrow(project, f"id {id_type}, deviation long, spread double, white array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    at = lambda i: F.get("white", F.lit(i))
    trace, *covariances = white.agg(F.avg("spread"), *(F.covar_pop(at(i), at(j)) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    explained = F.array(*(F.lit(float(v / trace)) for v in values))
    return white.select("id", "deviation", F.posexplode("white").alias("i", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("i") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
