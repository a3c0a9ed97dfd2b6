"""Small hand-written indicator tables whose answers are worked out by hand.

All places, states and values are made up for the tests.
"""

from __future__ import annotations

import csv
import io

from countyscope.sources.tables import INDICATOR_SCHEMA, LINES_SCHEMA

# Period comparison: blank value, repeated county name, padded state, one year
# only, negative change, unparsable value, quoted comma, a header copy and a
# truncated line.
PERIOD_CSV = """FIPS,State,County,Variable_Code,Value
01001,AA,Ash,GROCPTH11,0.25
01003,AA,Birch,GROCPTH11,0.75
01001,AA,Ash,GROCPTH16,1.0
01003,AA,Birch,GROCPTH16,
02001,BB,Cedar,GROCPTH11,0.5
02003,BB,Cedar,GROCPTH11,0.5
02001,BB,Cedar,GROCPTH16,0.75
02003,BB,Cedar,GROCPTH16,0.75
03001, CC,Elm,GROCPTH11,0.25
03001,CC,Elm,GROCPTH16,1.25
04001,DD,Fir,GROCPTH16,9.0
05001,EE,Gum,GROCPTH11,1.0
05001,EE,Gum,GROCPTH16,0.5
06001,FF,Hazel,GROCPTH11,N/A
06001,FF,Hazel,GROCPTH16,0.5
07001,GG,"Ivy, North",GROCPTH11,0.5
07001,GG,"Ivy, North",GROCPTH16,0.5
FIPS,State,County,Variable_Code,Value
08001,HH"""

# Population: plus sign, padded value, decimal, blank, other code, 32-bit edge, text.
POPULATION_CSV = """FIPS,State,County,Variable_Code,Value
01001,AA,Ash,2010_Census_Population,100
01003, AA,Birch,2010_Census_Population,+50
01005,AA,Cedar,2010_Census_Population, 7
01007,AA,Elm,2010_Census_Population,12.0
01009,AA,Fir,2010_Census_Population,
01001,AA,Ash,OTHER_CODE,999
02001,BB,Gum,2010_Census_Population,2147483647
02003,BB,Hazel,2010_Census_Population,1
03001,CC,Ivy,2010_Census_Population,N/A"""


def text_lines(text: str) -> list[str]:
    return text.split("\n")


def values_frame(spark, text: str):
    """The five-string table a CSV reader with a header returns (header copies stay as data)."""
    rows = []
    for fields in list(csv.reader(io.StringIO(text)))[1:]:
        fields = (fields + [None] * 5)[:5]
        rows.append(tuple(f if f != "" else None for f in fields))
    return spark.createDataFrame(rows, INDICATOR_SCHEMA)


def lines_frame(spark, files: dict, landed=None):
    """A raw-lines table from {file name: text}; files land one day apart in name order."""
    import datetime

    rows = []
    for i, (name, text) in enumerate(sorted(files.items())):
        at = (landed or {}).get(name, datetime.datetime(2026, 1, 5 + i, 12, 0, 0))
        for n, line in enumerate(text_lines(text), start=1):
            rows.append((name, at, n, line))
    return spark.createDataFrame(rows, LINES_SCHEMA)
