"""Places sorted into types of food environment, so that a place can be compared with its like.

The types are the clusters of k-means over scaled figures. Good starting centres come
from many attempts on a bounded sample, in which far-out places are likelier and weigh
less. All places then move the centres until they stay put.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.plans.places import OBESITY_PREDICTORS, place_figures
from countyscope.sources.workspace import new_run_dir

TYPES = 5
#: Places that the driver looks for starting centres in; up to half as many, it sees them all.
SAMPLE_PLACES = 8_000
STARTS, MOST_MOVES = 20, 200


def _moved(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """The means of the points nearest to each centre, and the weighted squared distance; an idle centre moves to the farthest point."""
    apart = ((points[:, None] - centres) ** 2).sum(axis=2)
    nearest, least = apart.argmin(axis=1), apart.min(axis=1)
    totals = np.bincount(nearest, weights, minlength=len(centres))
    sums = np.stack([np.bincount(nearest, weights * column, minlength=len(centres)) for column in points.T], axis=1)
    means = np.where(totals[:, None] > 0, sums / np.maximum(totals, 1e-300)[:, None], points[least.argmax()])
    return means, float(weights @ least)


def starting_centres(points: np.ndarray, weights: np.ndarray, types: int = TYPES) -> np.ndarray:
    """The best of STARTS seeded attempts, each begun at points drawn by their squared distance from those before."""
    random, best, lowest = np.random.default_rng(0), None, np.inf
    for _ in range(STARTS):
        centres = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < types:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            chance = weights * far
            centres = np.vstack([centres, points[random.choice(len(points), p=chance / chance.sum())]])
        cost = np.inf
        for _ in range(MOST_MOVES):
            centres, now = _moved(points, weights, centres)
            if now >= cost * (1 - 1e-9):
                break
            cost = now
        if now < lowest:
            best, lowest = centres, now
    return best


def _squares(scaled: list[Column], centre: np.ndarray) -> Column:
    return sum(((x - F.lit(float(c))) ** 2 for x, c in zip(scaled, centre)), F.lit(0.0))


def environment_types(values: DataFrame, codes: list[str] = OBESITY_PREDICTORS, order_by: str = "POVRATE15") -> tuple[DataFrame, DataFrame]:
    """(FIPS, type, distance from the type's centre) of places, and the centres: type, places and the mean of every figure.

    Places with a figure for every code count, each once. Figures are scaled to a mean of 0
    and a deviation of 1; a figure that is the same everywhere has no say. Types are numbered
    from 1 by their mean ``order_by``, highest first. Both frames are empty if the places
    have fewer than five different sets of figures.
    """
    spark, folder = values.sparkSession, new_run_dir(values.sparkSession, "environment-types")
    place_figures(values, codes).dropna().write.parquet(f"{folder}/figures")
    figures = spark.read.parquet(f"{folder}/figures")
    centre_schema = "type int, places long, " + ", ".join(f"{c} double" for c in codes)
    different = figures.select(codes).distinct().limit(TYPES).collect()
    if len(different) < TYPES:
        return figures.select("FIPS", F.lit(0).alias("type"), F.lit(0.0).alias("distance")).limit(0), spark.createDataFrame([], centre_schema)

    n, *spread = figures.agg(F.count("*"), *(F.avg(c) for c in codes), *(F.stddev_pop(c) for c in codes)).first()
    means, deviations = np.array(spread[: len(codes)]), np.array(spread[len(codes) :])
    units = np.where(deviations > 0, deviations, np.inf)
    scaled = [(F.col(c) - F.lit(float(m))) / F.lit(float(u)) for c, m, u in zip(codes, means, units)]

    # Half of the sample is drawn evenly, half by squared distance from the mean, whose sum over all places is n a code.
    share = (1 + _squares(scaled, np.zeros(len(codes))) / max(1, int((deviations > 0).sum()))) * SAMPLE_PLACES / (2 * n)
    drawn = figures.select(*scaled, F.least(F.lit(1.0), share).alias("chance"), (F.pmod(F.xxhash64("FIPS"), F.lit(1 << 30)) / (1 << 30)).alias("at"))
    sample = np.array([tuple(r) for r in drawn.where("at < chance").drop("at").collect()], dtype=np.float64).reshape(-1, len(codes) + 1)
    # Five different places are always at hand to start from, however rare they are; they weigh next to nothing.
    known = (np.array([tuple(r) for r in different]) - means) / units
    centres = starting_centres(np.vstack([sample[:, :-1], known]), np.append(1 / sample[:, -1], np.full(TYPES, 1e-9)))

    for _ in range(MOST_MOVES):
        squares = F.array(*(_squares(scaled, c) for c in centres))
        at = figures.select("*", squares.alias("squares")).withColumn("at", F.array_position("squares", F.array_min("squares")).cast("int"))
        rows = at.groupBy("at").agg(
            F.count("*").alias("places"),
            *(F.avg(c).alias(c) for c in codes),
            F.max(F.struct(F.array_min("squares").alias("square"), *codes)).alias("farthest"),
        ).collect()
        moved = centres.copy()
        for row in rows:
            moved[row["at"] - 1] = (np.array([row[c] for c in codes]) - means) / units
        idle = sorted(set(range(1, TYPES + 1)) - {row["at"] for row in rows})
        for centre, row in zip(idle, sorted(rows, key=lambda r: -r["farthest"]["square"])):
            moved[centre - 1] = (np.array([row["farthest"][c] for c in codes]) - means) / units
        still = not idle and np.abs(moved - centres).max() < 0.003
        if still:
            break
        centres = moved

    rows.sort(key=lambda r: (-r[order_by], *(r[c] for c in codes)))
    numbers = {row["at"]: i for i, row in enumerate(rows, 1)}
    number = F.get(F.array(*(F.lit(numbers.get(i)) for i in range(1, TYPES + 1))), F.col("at") - 1)
    distance = F.sqrt(F.get(F.array(*(_squares(scaled, c) for c in moved)), F.col("at") - 1))
    types = [(numbers[r["at"]], r["places"], *(r[c] for c in codes)) for r in rows]
    return at.select("FIPS", number.alias("type"), distance.alias("distance")), spark.createDataFrame(types, centre_schema)
