"""Golden fixture: four small CSV exports with hand-derived dimensions and fact.

All rows are made up for the test.  Each case pins one rule: A02 an exact
duplicate, A03 a NULL charge class and a district without station, A04 two
arrests, A05 a leap day and three victims, A06 the first calendar day with two
reports, A07 a date past the calendar, A08 unparseable text, A09 the last
calendar day and a real -1 minute delay, A10 a daylight-saving night, the
blank case a NULL case number, Z98/Z99 orphan victims and arrests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.functions import minutes_between, parse_timestamp
from starmart.plans.warehouse.dimensions import build_dimensions
from starmart.plans.warehouse.fact import FACT_COLUMNS, fact_incident, staged_fact
from starmart.plans.warehouse.exports import read_exports

CRIMES = """Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Beat,District,Ward,X Coordinate,Y Coordinate,Latitude,Longitude
A01,03/20/2023 07:05:40 AM,001XX N OAK ST,0110,HOMICIDE,FIRST DEGREE,STREET,true,211,2,4,1100,2100,41.5,-87.5
A02,06/21/2023 12:00:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,false,211,2,4,1100,2100,41.5,-87.5
A02,06/21/2023 12:00:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,false,211,2,4,1100,2100,41.5,-87.5
A03,09/22/2023 12:30:00 PM,003XX S ASH RD,0820,THEFT,"PETTY, RETAIL",ALLEY,true,3111,31,9,,,,
A04,12/21/2023 11:59:00 PM,002XX W ELM AVE,031A,ROBBERY,ARMED,STORE,true,1011,10,7,1200,2200,41.25,-87.25
A05,02/29/2024 06:00:00 PM,002XX W ELM AVE,0110,HOMICIDE,FIRST DEGREE,STORE,false,1011,10,7,1200,2200,41.25,-87.25
A06,01/01/1991 01:00:00 AM,001XX N OAK ST,0110,HOMICIDE,FIRST DEGREE,STREET,false,211,2,4,1100,2100,41.5,-87.5
A06,01/01/1991 02:00:00 AM,001XX N OAK ST,031A,ROBBERY,ARMED,STREET,false,211,2,4,1100,2100,41.5,-87.5
A07,01/01/2025 10:00:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,true,211,2,4,1100,2100,41.5,-87.5
A08,not a date,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,false,211,2,4,1100,2100,41.5,-87.5
A09,12/31/2024 10:00:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,true,211,2,4,1100,2100,41.5,-87.5
A10,03/12/2023 01:30:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,true,211,2,4,1100,2100,41.5,-87.5
,06/20/2023 08:00:00 AM,001XX N OAK ST,0820,THEFT,"PETTY, RETAIL",STREET,false,211,2,4,1100,2100,41.5,-87.5
"""

ARRESTS = """CASE NUMBER,ARREST DATE,RACE,CHARGE 1 DESCRIPTION,CHARGE 1 TYPE,CHARGE 1 CLASS
A01,03/20/2023 08:35:30 AM,R1,MURDER,F,X
A03,09/22/2023 01:00:00 PM,R2,THEFT,M,
A04,12/22/2023 12:09:00 AM,R1,ROBBERY,F,1
A04,12/22/2023 11:59:00 PM,R2,ROBBERY,F,1
A07,01/01/2025 11:00:00 AM,R1,THEFT,M,A
A09,12/31/2024 09:59:00 AM,R1,THEFT,M,A
A10,03/12/2023 03:30:00 AM,R1,THEFT,M,A
Z99,01/01/2020 01:00:00 AM,R3,FRAUD,F,2
"""

VICTIMS = """CASE_NUMBER,AGE,SEX,RACE,GUNSHOT_INJURY_I
A01,30-39,F,R1,NO
A05,20-29,M,R2,YES
A05,20-29,M,R2,YES
A05,,M,R2,YES
Z98,40-49,F,R3,YES
"""

STATIONS = """DISTRICT,DISTRICT NAME,ZIP,X COORDINATE,Y COORDINATE,LATITUDE,LONGITUDE
Headquarters,Headquarters,10001,1000.5,2000.5,41.0,-87.0
2,North,10002,1100.5,2100.5,41.5,-87.5
10,South,10003,1200.5,2200.5,41.25,-87.25
"""

EXPECTED_FACT = """,480,11858,-1,-1,-1,-1,-1,-1.0,0,0,0
A01,425,11766,0,0,1,0,2,90.5,1,1,1
A02,0,11859,0,-1,1,2,-1,-1.0,0,0,2
A03,750,11952,-1,-1,-1,2,-1,30.0,0,0,3
A04,1439,12042,1,3,2,1,-1,10.0,2,0,4
A04,1439,12042,1,3,2,1,-1,1440.0,2,0,5
A04,1439,12042,1,4,2,1,-1,10.0,2,0,6
A04,1439,12042,1,4,2,1,-1,1440.0,2,0,7
A05,1080,12112,1,-1,2,0,-1,-1.0,0,0,8
A05,1080,12112,1,-1,2,0,1,-1.0,0,2,9
A06,60,0,0,-1,1,0,-1,-1.0,0,0,10
A06,60,0,0,-1,1,1,-1,-1.0,0,0,11
A06,120,0,0,-1,1,0,-1,-1.0,0,0,12
A06,120,0,0,-1,1,1,-1,-1.0,0,0,13
A07,600,-1,0,5,1,2,-1,-1.0,1,0,14
A08,-1,-1,0,-1,1,2,-1,-1.0,0,0,15
A09,600,12418,0,5,1,2,-1,-1.0,1,0,16
A10,90,11758,0,5,1,2,-1,120.0,1,0,17
"""


def _expected_rows():
    rows = []
    for line in EXPECTED_FACT.strip().splitlines():
        p = line.split(",")
        rows.append((p[0] or None, *[int(v) for v in p[1:8]], float(p[8]), int(p[9]), int(p[10]), int(p[11])))
    return rows


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in (("crimes", CRIMES), ("arrests", ARRESTS), ("victims", VICTIMS), ("stations", STATIONS)):
        os.makedirs(root / name)
        (root / name / "part-0.csv").write_text(text)
    src = read_exports(spark, str(root))
    return src, build_dimensions(spark, src)


def test_dimensions(golden):
    src, dims = golden
    assert dims.date.count() == 12419
    seasons = dict(dims.date.groupBy("season").count().collect())
    assert seasons == {"primavera": 3162, "verano": 3162, "otoño": 3060, "invierno": 3035}
    labels = dict(dims.date.where(F.col("date_key").isin(0, 12418)).select("date_key", "label").collect())
    assert labels == {0: "01/01/1991", 12418: "31/12/2024"}
    assert dict(dims.time.where(F.col("time_key").isin(0, 425, 1439)).select("time_key", "label").collect()) == {
        0: "00:00",
        425: "07:05",
        1439: "23:59",
    }
    assert [tuple(r) for r in dims.station.orderBy("station_key").select("district", "station_key").collect()] == [
        (0, 0),
        (2, 1),
        (10, 2),
    ]
    assert [r.street for r in dims.location.orderBy("location_key").collect()] == [" N OAK ST", " W ELM AVE", " S ASH RD"]
    assert [r.offense_code for r in dims.offense.orderBy("offense_key").collect()] == ["0110", "031A", "0820"]
    arrests = [(r.arrested, r.race, r.charge, r.charge_class) for r in dims.arrest.orderBy("arrest_key").collect()]
    assert arrests == [
        (True, "R1", "MURDER", "X"),
        (False, None, None, None),
        (True, "R2", "THEFT", None),
        (True, "R1", "ROBBERY", "1"),
        (True, "R2", "ROBBERY", "1"),
        (True, "R1", "THEFT", "A"),
    ]
    assert [r.age_range for r in dims.victim.orderBy("victim_key").collect()] == [None, "20-29", "30-39", "40-49"]


def test_fact_incident(golden):
    src, dims = golden
    got = [tuple(r) for r in fact_incident(src, dims).orderBy("incident_key").collect()]
    assert got == _expected_rows()


def _ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_staged_chain_equals_one_plan(golden):
    src, dims = golden
    staged = [tuple(r) for r in staged_fact(src, dims).select(*FACT_COLUMNS).collect()]
    assert _ordered(staged) == _ordered([r[:-1] for r in _expected_rows()])


def test_daylight_saving_elapsed_time(spark):
    df = spark.createDataFrame([("03/12/2023 01:30:00 AM", "03/12/2023 03:30:00 AM")], "a string, b string")
    row = df.select(
        minutes_between(parse_timestamp("a"), parse_timestamp("b")).alias("wall"),
        minutes_between(parse_timestamp("a"), parse_timestamp("b"), tz="America/Chicago").alias("elapsed"),
    ).first()
    assert (row.wall, row.elapsed) == (120.0, 60.0)


def test_salted_hot_cases_give_same_rows(golden):
    from starmart.plans.warehouse.fact import fact_rows

    src, dims = golden
    plain = [tuple(r) for r in fact_rows(src, dims).collect()]
    salted = [tuple(r) for r in fact_rows(src, dims, rows_per_task=1).collect()]
    assert _ordered(salted) == _ordered(plain)
