"""Column expressions at their boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    date_to_key,
    format_clock,
    minutes_between,
    normalize_text,
    parse_timestamp,
    season,
    split_block,
    zero_pad,
)


def test_parse_timestamp_boundaries(spark):
    texts = [
        ("12/31/2024 12:00:00 AM", dt.datetime(2024, 12, 31, 0, 0)),
        ("12/31/2024 12:30:00 PM", dt.datetime(2024, 12, 31, 12, 30)),
        ("02/29/2024 06:00:00 PM", dt.datetime(2024, 2, 29, 18, 0)),
        ("03/12/2023 02:30:00 AM", dt.datetime(2023, 3, 12, 2, 30)),
        ("02/30/2023 01:00:00 PM", None),
        ("02/29/2023 01:00:00 PM", None),
        ("1/5/2023 01:00:00 AM", None),
        ("01/05/2023 00:30:00 AM", None),
        ("01/05/2023 13:00:00 PM", None),
        ("2023-01-05T01:00:00", None),
        ("not a date", None),
        ("", None),
        (None, None),
        (" 01/05/2023 01:00:00 AM", None),
        ("00/00/0000 12:00:00 AM", None),
        ("07/04/2015 25:61:00 PM", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [e for _, e in texts]
    assert dict(df.select(parse_timestamp(F.col("t"))).dtypes)  # Column input works too


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/12/2023 02:30:00 AM",)], "t string")
        assert df.select(parse_timestamp("t")).first()[0] == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_season_boundaries(spark):
    days = {
        "2023-03-19": "invierno",
        "2023-03-20": "primavera",
        "2023-06-20": "primavera",
        "2023-06-21": "verano",
        "2023-09-21": "verano",
        "2023-09-22": "otoño",
        "2023-12-20": "otoño",
        "2023-12-21": "invierno",
        "2024-02-29": "invierno",
    }
    df = spark.createDataFrame([(k,) for k in days], "d string").select(F.col("d").cast("date").alias("d"))
    assert [r[0] for r in df.select(season("d")).collect()] == list(days.values())


def test_split_block(spark):
    df = spark.createDataFrame([("001XX N OAK ST",), ("0XX",), ("UNKN",), ("X",), ("011XX",), (None,)], "a string")
    block, street = split_block("a")
    got = [tuple(r) for r in df.select(block, street).collect()]
    assert got == [("001XX", " N OAK ST"), ("0XX", ""), ("UNKN", ""), ("X", ""), ("011XX", ""), (None, None)]
    long = "0" * 5 + "S" * 300
    one = spark.createDataFrame([(long,)], "a string").select(*split_block("a")).first()
    assert len(one[1]) == 200


def test_small_helpers(spark):
    df = spark.createDataFrame([("5", 7, 5), ("12", 23, 59)], "v string, h int, m int")
    assert [r[0] for r in df.select(zero_pad("v")).collect()] == ["05", "12"]
    assert [r[0] for r in df.select(format_clock("h", "m")).collect()] == ["07:05", "23:59"]
    texts = spark.createDataFrame([(" Street ",), ("STREET",), ("street\t  corner",)], "t string")
    assert [r[0] for r in texts.select(normalize_text("t")).collect()] == ["STREET", "STREET", "STREET CORNER"]


def test_date_keys_and_minutes(spark):
    df = spark.createDataFrame(
        [("1991-01-01",), ("2024-12-31",), ("1990-12-31",), ("2025-01-01",)], "d string"
    ).select(F.col("d").cast("date").alias("d"))
    assert [r[0] for r in df.select(date_to_key("d")).collect()] == [0, 12418, None, None]
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 9, 59, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert ts.select(minutes_between("a", "b")).first()[0] == -0.5
