"""Exact medians, with few values, many, ties and a group without a name."""

from __future__ import annotations

import random
from statistics import median

from pyspark.sql import functions as F

from starmart.operators.medians import exact_median
from starmart.plans.records.revisions import monthly_count_restatements
from tests.conftest import sf_dir


def test_medians_of_groups_of_any_size(spark):
    rng = random.Random(3)
    groups = {None: [2.5], "two": [1.0, 4.0], "ties": [7.0] * 9 + [8.0] * 9, "large": [rng.gauss(0, 9) for _ in range(60_000)], "odd": [float(i) for i in range(1251)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {r.g: (r._total, r._median) for r in exact_median(rows, "g", "v").collect()}
    assert found == {g: (len(values), median(values)) for g, values in groups.items()}
    assert exact_median(rows.where(F.lit(False)), "g", "v").count() == 0


def test_restatements_do_not_depend_on_the_time_zone(spark):
    found = []
    for zone in ("UTC", "America/Chicago"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(tuple, monthly_count_restatements(spark, sf_dir("0.001")).collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]
