"""The fact of current records keeps only what the latest version of each record says."""

from __future__ import annotations

import os

from starmart.plans.oracle import reference_sql
from starmart.plans.warehouse import loads
from tests.conftest import data_root
from tests.oracle_check import assert_matches


def test_matches_reference_sql_over_current_records(spark):
    # The same statement as for the whole fact, with current records in place of
    # all crime rows wherever a case gets its keys; dimensions keep all rows.
    dims, mark, fact = reference_sql("fact_incident").partition("fact_date_time AS (")
    fact = (
        fact.replace("FROM parsed_crimes", "FROM (SELECT p.* FROM parsed_crimes p SEMI JOIN current_crimes c USING (crime_id, updated_text, ingested_at))")
        .replace("FROM location_rows", "FROM current_location_rows")
        .replace("FROM arrest_pairs", "FROM current_arrest_pairs")
        .replace("FROM crimes", "FROM current_crimes")
    )
    location_rows = dims.partition("location_rows AS (")[2].partition("\n),")[0].replace("FROM crimes", "FROM current_crimes")
    arrest_pairs = dims.partition("arrest_pairs AS (")[2].partition("\n),")[0].replace("FROM crimes", "FROM current_crimes")
    sql = f"{dims}current_location_rows AS ({location_rows}\n),\ncurrent_arrest_pairs AS ({arrest_pairs}\n),\n{mark}{fact}"
    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root(), folder)
        assert_matches(loads.fact_incident_current(spark, source), sql, source)
