"""Types of food environment against every possible division and against plain k-means. All places are made up."""

from __future__ import annotations

import numpy as np
import pytest

from countyscope.plans import environments
from countyscope.plans.places import OBESITY_PREDICTORS
from countyscope.sources.tables import INDICATOR_SCHEMA


def _values(spark, figures):
    rows = [(f"{i:05}", "KS", "x", code, repr(float(x))) for i, row in enumerate(figures) for code, x in zip(OBESITY_PREDICTORS, row)]
    rows += [("99999", "KS", "x", code, "1") for code in OBESITY_PREDICTORS[:4]] + [("99999", "KS", "x", OBESITY_PREDICTORS[4], "n/a")]
    return spark.createDataFrame(rows + rows[:7], INDICATOR_SCHEMA)


def _scaled(figures):
    spread = figures.std(axis=0)
    return (figures - figures.mean(axis=0)) / np.where(spread > 1e-12, spread, np.inf)


def _cost(points, types):
    return sum(((points[types == t] - points[types == t].mean(axis=0)) ** 2).sum() for t in np.unique(types))


def _divisions(n, groups, start=()):
    """All ways to put n things into so many groups."""
    used = max(start, default=-1) + 1
    if len(start) == n:
        if used == groups:
            yield np.array(start)
        return
    for group in range(min(used + 1, groups)):
        yield from _divisions(n, groups, (*start, group))


def _run(spark, figures):
    places, centres = environments.environment_types(_values(spark, figures))
    rows = sorted(places.collect())
    assert [int(r["FIPS"]) for r in rows] == list(range(len(figures)))
    types, points = np.array([r["type"] for r in rows]), _scaled(figures)
    means = np.stack([points[types == t].mean(axis=0) for t in range(1, 6)])
    apart = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    assert np.allclose([r["distance"] for r in rows], apart[np.arange(len(rows)), types - 1], atol=1e-9)
    assert (apart.argmin(axis=1) + 1 == types).mean() >= 0.99
    centres = sorted(centres.collect())
    assert [r["places"] for r in centres] == [(types == t).sum() for t in range(1, 6)]
    assert np.allclose([tuple(r)[2:] for r in centres], [figures[types == t].mean(axis=0) for t in range(1, 6)])
    poverty = [r["POVRATE15"] for r in centres]
    assert poverty == sorted(poverty, reverse=True)
    return types, points


def test_few_places_get_the_best_of_all_divisions(spark):
    figures = np.random.default_rng(3).normal(size=(9, 5)) * [1, 2, 3, 4, 5000]
    figures[:, 1], figures[8] = 7, figures[0]
    types, points = _run(spark, figures)
    assert types[0] == types[8]
    assert _cost(points, types) <= 1.0001 * min(_cost(points, d) for d in _divisions(9, 5))


@pytest.mark.parametrize("sample", [8_000, 400])
def test_types_match_plain_k_means(spark, monkeypatch, sample):
    monkeypatch.setattr(environments, "SAMPLE_PLACES", sample)
    random = np.random.default_rng(1)
    figures = random.normal(size=(3000, 5)) + random.integers(0, 4, size=(3000, 1)) * random.normal(size=5) * 3
    figures[:3] += 60  # a few places far from all others are a type of their own
    types, points = _run(spark, figures)
    assert (types[:3] == types[0]).all() and (types == types[0]).sum() == 3
    plain = environments.starting_centres(points, np.ones(len(points)))
    assert _cost(points, types) <= 1.05 * ((points[:, None] - plain) ** 2).sum(axis=2).min(axis=1).sum()


def test_fewer_than_five_sets_of_figures_give_no_types(spark):
    places, centres = environments.environment_types(_values(spark, np.repeat(np.eye(5)[:4], 3, axis=0)))
    assert places.count() == 0 and centres.count() == 0
    assert places.columns == ["FIPS", "type", "distance"]
