"""Population behind the indicators, on small made-up tables worked out by hand."""

from __future__ import annotations

import pytest

from countyscope.plans import exposure, indicators
from countyscope.sources.tables import INDICATOR_SCHEMA

# Made-up places: AA has two places with shares 10% and 30%; BB has one place whose share is
# unparsable; CC's population is written with a decimal point and does not count.
VALUES = [
    ("01001", "AA", "Ash", "PCT_LACCESS_POP15", "10"),
    ("01003", "AA", "Birch", "PCT_LACCESS_POP15", " 30 "),
    ("01003", "AA", "Birch", "PCT_LACCESS_POP15", " 30 "),
    ("02001", "BB", "Cedar", "PCT_LACCESS_POP15", "N/A"),
    ("03001", "CC", "Elm", "PCT_LACCESS_POP15", "50"),
    ("04001", "DD", "Fir", "GROCPTH11", "1.5"),
    ("04001", "DD", "Fir", "GROCPTH11", "2.5"),
    ("05001", "EE", "Gum", "GROCPTH11", "1.0"),
]
SUPPLEMENT = [
    ("01001", "AA", "Ash", "2010_Census_Population", "1000"),
    ("01003", " AA", "Birch", "2010_Census_Population", "3000"),
    ("01001", "AA", "Ash", "Land_Area_SqMi", "20.0"),
    ("01003", "AA", "Birch", "Land_Area_SqMi", "30"),
    ("02001", "BB", "Cedar", "2010_Census_Population", "500"),
    ("03001", "CC", "Elm", "2010_Census_Population", "700.0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(VALUES, INDICATOR_SCHEMA), spark.createDataFrame(SUPPLEMENT, INDICATOR_SCHEMA)


def test_population_density(tables):
    _, supplement = tables
    got = {r["State"]: tuple(r)[1:] for r in exposure.state_population_density(supplement).collect()}
    assert got == {"AA": (4000, 50.0, 80.0), "BB": (500, None, None)}


def test_low_access_population_weights_shares_by_people(tables):
    values, supplement = tables
    got = {r["State"]: tuple(r)[1:] for r in exposure.low_access_population(values, supplement).collect()}
    # AA: 1000 people at 10% and 3000 at 30% -> 1000 low-access people of 4000, a 25% weighted share
    # (the plain mean of the two shares would be 20%). BB has no share, CC no counted population.
    assert got == {"AA": (4000, 1000.0, 25.0)}


def test_states_ranked_within_each_code(tables):
    values, _ = tables
    got = sorted(tuple(r) for r in indicators.state_indicator_rank(values).collect())
    assert got == [
        ("GROCPTH11", "DD", 2.0, 1), ("GROCPTH11", "EE", 1.0, 2),
        ("PCT_LACCESS_POP15", "AA", 70.0 / 3, 2), ("PCT_LACCESS_POP15", "CC", 50.0, 1),
    ]
