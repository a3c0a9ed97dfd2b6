"""How certain the largest state gains are, by drawing each state's places anew many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.plans.grocery import GROCERY_2011, GROCERY_2016
from countyscope.plans.places import place_figures_with_state

DRAWS = 4000
#: States of more places are drawn from so many classes of nearly equal gains.
CLASSES = 4096


def gain_classes(places: DataFrame) -> DataFrame:
    """(State, places, low, number, mean, spread): the gains of each state, a row per class of nearly equal ones.

    Up to CLASSES places, a class is one gain. Beyond, classes are equally wide, and
    ``spread`` is the variance within them. So no state has more rows than CLASSES + 1.
    """
    states = places.groupBy("State").agg(F.count("*").alias("places"), F.min("gain").alias("low"), F.max("gain").alias("high"))
    width = (F.col("high") - F.col("low")) / CLASSES
    of = F.when((F.col("places") <= CLASSES) | (width == 0), F.col("gain")).otherwise(F.floor((F.col("gain") - F.col("low")) / width).cast("double"))
    return (
        places.join(states, "State")
        .groupBy("State", "places", of.alias("class"))
        .agg(F.count("*").alias("number"), F.avg("gain").alias("mean"), F.var_pop("gain").alias("spread"))
    )


def redrawn_means(classes: pd.DataFrame) -> np.ndarray:
    """DRAWS means of one state's gains, each over as many places as it has, drawn with replacement.

    The numbers drawn from the classes are exact; what places within a class differ by is
    added as a normal error, which is nothing where a class is one gain.
    """
    classes = classes.sort_values("class")
    number, mean, spread = (classes[c].to_numpy() for c in ("number", "mean", "spread"))
    random, total = np.random.default_rng(zlib.crc32(classes["State"].iloc[0].encode())), int(number.sum())
    means = []
    for _ in range(0, DRAWS, 250):
        drawn = random.multinomial(total, number / total, size=250)
        means.append((drawn @ mean + random.normal(size=250) * np.sqrt(drawn @ spread)) / total)
    return np.concatenate(means)


def change_certainty(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016, top: int = 3) -> DataFrame:
    """Per state: places, mean gain, its 95 % interval and the probability to be among the ``top`` largest gains.

    Places with both figures count. The draws depend on the state's name and gains alone,
    so that another run gives the same result.
    """
    gain = (F.col(after) - F.col(before)).alias("gain")
    places = place_figures_with_state(values, [before, after]).select("State", gain).where("gain IS NOT NULL")

    def draw(classes: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"State": classes["State"].iloc[0], "draw": np.arange(DRAWS), "mean": redrawn_means(classes)})

    draws = gain_classes(places).groupBy("State").applyInPandas(draw, "State string, draw int, mean double")
    rank = F.row_number().over(Window.partitionBy("draw").orderBy(F.desc("mean"), "State"))
    at = lambda share: F.get(F.sort_array(F.collect_list("mean")), F.lit(int(DRAWS * share) - 1))
    drawn = draws.withColumn("rank", rank).groupBy("State").agg(
        at(0.025).alias("low"), at(0.975).alias("high"), (F.count_if(F.col("rank") <= top) / DRAWS).alias("top_share")
    )
    means = places.groupBy("State").agg(F.count("*").alias("places"), F.avg("gain").alias("change"))
    return means.join(drawn, "State").select("State", "places", "change", "low", "high", "top_share")
