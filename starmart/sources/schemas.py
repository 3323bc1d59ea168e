"""Declared schemas of the four feeds and the headers of their CSV exports.

Types are declared, never inferred: codes keep their leading zeros, and a
column that happens to be empty in one delivery keeps its type.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "crimes": _schema(
        ("crime_id", LongType()),
        ("case_number", StringType()),
        ("occurred_text", StringType()),
        ("block_address", StringType()),
        ("offense_code", StringType()),
        ("primary_type", StringType()),
        ("secondary_type", StringType()),
        ("location_type", StringType()),
        ("arrested", BooleanType()),
        ("domestic", BooleanType()),
        ("beat", IntegerType()),
        ("district", IntegerType()),
        ("ward", IntegerType()),
        ("community_area", IntegerType()),
        ("x", IntegerType()),
        ("y", IntegerType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("location_text", StringType()),
        ("year", IntegerType()),
        ("fbi_code", StringType()),
        ("updated_text", StringType()),
        ("ingested_at", TimestampType()),
    ),
    "arrests": _schema(
        ("arrest_id", LongType()),
        ("case_number", StringType()),
        ("arrested_text", StringType()),
        ("race", StringType()),
        ("charge", StringType()),
        ("charge_type", StringType()),
        ("charge_class", StringType()),
        ("charge_2", StringType()),
        ("charge_2_class", StringType()),
    ),
    "victims": _schema(
        ("victim_id", LongType()),
        ("case_number", StringType()),
        ("age_range", StringType()),
        ("sex", StringType()),
        ("race", StringType()),
        ("gunshot", StringType()),
        ("victimization", StringType()),
        ("injury_text", StringType()),
    ),
    "stations": _schema(
        ("district_text", StringType()),
        ("name", StringType()),
        ("address", StringType()),
        ("zip", StringType()),
        ("x", DoubleType()),
        ("y", DoubleType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
    ),
}

# Header of each column in the city's CSV exports, per feed (column -> header).
# Headers bind case-insensitively; columns not listed here are ignored.
CSV_HEADERS: dict[str, dict[str, str]] = {
    "crimes": {
        "crime_id": "ID",
        "case_number": "Case Number",
        "occurred_text": "Date",
        "block_address": "Block",
        "offense_code": "IUCR",
        "primary_type": "Primary Type",
        "secondary_type": "Description",
        "location_type": "Location Description",
        "arrested": "Arrest",
        "domestic": "Domestic",
        "beat": "Beat",
        "district": "District",
        "ward": "Ward",
        "community_area": "Community Area",
        "x": "X Coordinate",
        "y": "Y Coordinate",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "location_text": "Location",
        "year": "Year",
        "fbi_code": "FBI Code",
        "updated_text": "Updated On",
        "ingested_at": "Ingested At",
    },
    "arrests": {
        "arrest_id": "ARREST ID",
        "case_number": "CASE NUMBER",
        "arrested_text": "ARREST DATE",
        "race": "RACE",
        "charge": "CHARGE 1 DESCRIPTION",
        "charge_type": "CHARGE 1 TYPE",
        "charge_class": "CHARGE 1 CLASS",
        "charge_2": "CHARGE 2 DESCRIPTION",
        "charge_2_class": "CHARGE 2 CLASS",
    },
    "victims": {
        "victim_id": "VICTIM ID",
        "case_number": "CASE_NUMBER",
        "age_range": "AGE",
        "sex": "SEX",
        "race": "RACE",
        "gunshot": "GUNSHOT_INJURY_I",
        "victimization": "VICTIMIZATION",
        "injury_text": "INJURY DATE",
    },
    "stations": {
        "district_text": "DISTRICT",
        "name": "DISTRICT NAME",
        "address": "ADDRESS",
        "zip": "ZIP",
        "x": "X COORDINATE",
        "y": "Y COORDINATE",
        "latitude": "LATITUDE",
        "longitude": "LONGITUDE",
    },
}
