"""Links between all similar vectors by a range join over blocks of dimensions.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c.
Cut into blocks of dimensions, they must be within their share of that distance in
at least one block. So each block is joined on its own, by its first coordinate, and
what passes in any block is checked on the whole vectors. No pair is missed. A fixed
random rotation first spreads the distance evenly over the blocks.

Vectors travel once for every part of their label, whatever the number of blocks: two
parts meet in one task, which joins all blocks there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.components import connected_components
from countyscope.llm.tables import Steps
from countyscope.sources.tables import read_table

BLOCKS = 8
# Vectors of a label are dealt to parts of this size, and each pair of parts is compared by a task of its own.
# Parts of vectors with more than 64 dimensions are smaller accordingly.
PART_VECTORS = 65536
_STRIP, _CHUNK = 256, 1024
_PENDING_LINKS = 1 << 21


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _blocks(dimensions: int) -> list[np.ndarray]:
    return np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tile_links(rows: np.ndarray, sides: np.ndarray, among: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every linked pair of a tile once: rows of side 0 with those of side 1 or, with ``among``, with each other."""
    turned = rows @ _rotation(rows.shape[1])
    spaces = [np.ascontiguousarray(turned[:, b]) for b in _blocks(rows.shape[1])]
    budget = [(2 - 2 * least) * space.shape[1] / rows.shape[1] + 1e-9 for space in spaces]
    near = lambda block, a, b: ((spaces[block][a] - spaces[block][b]) ** 2).sum(axis=1) <= budget[block]
    for block, here in enumerate(spaces):
        first, reach = here[:, 0], np.sqrt(budget[block]) + 1e-9
        homes, others = (at[np.argsort(first[at], kind="stable")] for at in (np.flatnonzero(sides == side) for side in (0, 0 if among else 1)))
        # One product gives the squared distances, less the home's own square. Single precision is enough to leave out most pairs.
        squares, ones = (here**2).sum(axis=1, keepdims=True), np.ones((len(here), 1))
        left = np.hstack([-2 * here, ones])[homes].astype(np.float32)
        right = np.hstack([here, squares])[others].astype(np.float32).T
        limits = (budget[block] + 1e-5 - squares[homes]).astype(np.float32)
        for start in range(0, len(homes), _STRIP):
            strip = homes[start : start + _STRIP]
            low, high = np.searchsorted(first[others], [first[strip[0]] - reach, first[strip[-1]] + reach])
            # Among themselves, rows meet those behind them in the order.
            for at in range(max(low, start) if among else low, high, _CHUNK):
                chunk = others[at : min(at + _CHUNK, high)]
                found = np.flatnonzero(left[start : start + _STRIP] @ right[:, at : at + len(chunk)] <= limits[start : start + _STRIP])
                i, j = np.divmod(found, len(chunk))
                if among:
                    behind = j + at > i + start
                    i, j = i[behind], j[behind]
                for earlier in range(block):
                    new = ~near(earlier, strip[i], chunk[j])
                    i, j = i[new], j[new]
                here_too = near(block, strip[i], chunk[j])
                i, j = i[here_too], j[here_too]
                if len(i) > len(strip) * len(chunk) / 16:
                    close = (rows[strip] @ rows[chunk].T)[i, j] >= least
                else:
                    close = np.einsum("ij,ij->i", rows[strip[i]], rows[chunk[j]]) >= least
                if close.any():
                    yield strip[i[close]], chunk[j[close]]


def _join(root: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``root``, the smallest row of every row's group, after the groups that ``links`` connect are put together."""
    a, b = (np.concatenate([pair[i] for pair in links]) for i in (0, 1))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        while (root != root[root]).any():
            root = root[root]
    return root


def _compare(rows: np.ndarray, sides: np.ndarray, among: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each row of a tile, and a row of the tile that its links lead to.

    Equal vectors are compared once and count as often as they occur.
    """
    marked = np.ascontiguousarray(np.column_stack([rows, sides]))
    texts = marked.view(np.dtype((np.void, marked.dtype.itemsize * marked.shape[1]))).ravel()
    _, at, kind, times = np.unique(texts, return_index=True, return_inverse=True, return_counts=True)
    rows, sides = rows[at], sides[at]
    counts, root, pending, waiting = np.zeros(len(at), dtype=np.int64), np.arange(len(at)), [], 0
    if among:
        counts += np.where(np.einsum("ij,ij->i", rows, rows) >= least, times - 1, 0)
    for a, b in _tile_links(rows, sides, among, least):
        np.add.at(counts, a, times[b])
        np.add.at(counts, b, times[a])
        apart = root[a] != root[b]
        pending.append((a[apart], b[apart]))
        waiting += apart.sum()
        if waiting > _PENDING_LINKS:
            root, pending, waiting = _join(root, pending), [], 0
    root = _join(root, pending) if pending else root
    return counts[kind], at[root][kind]


def _tiles(placed: DataFrame) -> DataFrame:
    """A row for every task that a vector takes part in: one for each part of its label."""
    most = PART_VECTORS * F.least(F.lit(1.0), 64 / F.col("size"))
    parts = placed.groupBy("label", "size").agg(F.count("*").alias("n")).select("label", "size", F.ceil(F.col("n") / most).cast("int").alias("parts"))
    own = placed.join(parts, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    tile = lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high"), (F.col("part") > other).cast("int").alias("side")
    )
    tiles = own.withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), tile)))
    # Without a shuffle of its own, all tasks of a label would be one.
    return tiles.select("id", "label", "size", "vector", "tile.*").repartition("label", "size", "low", "high")


def similar_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links of every vector to others of its label with a cosine of at least ``least``.

    One row per id: ``n_links`` (other vectors linked to it), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (it is that id).
    Vectors that are null, empty, all zero or hold a null, NaN or infinite component,
    and those without a label, link with nothing; vectors of different lengths do not
    link. Of rows with one id, one counts. Other columns are not read.

    Pairs are counted where they are found and only the links that tie a group together
    leave a task, so a large group of equal vectors costs no more rows than others.
    """
    steps = Steps(vectors, "similar-vectors")
    # Floats travel as they are, at half the size, and are compared as doubles.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    whole = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(kind).alias("vector")
    ).dropDuplicates(["id"])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))

    placed = steps.save(whole.where(usable).withColumn("size", F.size("vector")), "vectors")
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        rows = _unit(_matrix(table.column("vector").combine_chunks()))
        counts, root = _compare(rows, table.column("side").to_numpy(), table.column("low")[0] == table.column("high")[0], least)
        linked = np.flatnonzero(counts)
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "n": counts[linked]})

    found = steps.save(_tiles(placed).groupBy("label", "size", "low", "high").applyInArrow(compare, "a long, b long, n long"), "links")
    groups = connected_components(found, steps)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    return (
        whole.select("id")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings of the same label."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
