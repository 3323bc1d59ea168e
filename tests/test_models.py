"""Learned jobs meet their quality bars on held-out data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans.models import arrest_model, forecast, zones
from starmart.plans.records.current import current_crimes
from starmart.sources import read_source
from tests.conftest import sf_dir


def test_arrest_model_auc(spark):
    d = sf_dir("0.01")
    scored = arrest_model.arrest_likelihood_model(spark, d)
    labels = current_crimes(read_source(spark, d, "crimes")).select("crime_id", F.col("arrested").cast("double").alias("label"))
    joined = scored.join(labels, "crime_id")
    assert scored.count() == scored.select("crime_id").distinct().count() == joined.count()
    assert joined.where("arrest_probability < 0 OR arrest_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="arrest_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_weekly_forecast_beats_bound(spark):
    d = sf_dir("0.01")
    crimes = read_source(spark, d, "crimes")
    got = forecast.weekly_case_forecast(spark, d).toPandas()
    weekly = forecast.weekly_counts(crimes).toPandas()
    start = date(2024, 11, 4)
    held = [start + timedelta(weeks=i) for i in range(8)]
    before = [start - timedelta(weeks=8 - i) for i in range(8)]
    actual = weekly[weekly.week_start.isin(held)].set_index(["district", "week_start"]).reports
    naive = weekly[weekly.week_start.isin(before)].groupby("district").reports.sum() / 8.0
    trained = set(weekly[weekly.week_start < start].district)
    assert set(got.district) == trained and len(got) == 8 * len(trained)
    assert (got.forecast >= 0).all()
    err = sum(abs(r.forecast - actual.get((r.district, r.week_start), 0)) for r in got.itertuples())
    base = sum(abs(naive.get(r.district, 0.0) - actual.get((r.district, r.week_start), 0)) for r in got.itertuples())
    assert err <= 1.1 * base


def test_kmeans_zones_cover_located_records(spark):
    d = sf_dir("0.001")
    z = zones.kmeans_crime_zones(spark, d)
    located = current_crimes(read_source(spark, d, "crimes")).where("x IS NOT NULL AND y IS NOT NULL")
    assert z.count() == located.count()
    assert z.select("zone").distinct().count() == 25
    # Every record sits in the zone of its nearest centre.
    far = z.withColumn("d", F.hypot(F.col("x") - F.col("center_x"), F.col("y") - F.col("center_y")))
    centres = z.select("zone", "center_x", "center_y").distinct().collect()
    sample = far.collect()
    for r in sample:
        best = min(((r.x - c.center_x) ** 2 + (r.y - c.center_y) ** 2) for c in centres)
        assert (r.x - r.center_x) ** 2 + (r.y - r.center_y) ** 2 <= best + 1e-6
