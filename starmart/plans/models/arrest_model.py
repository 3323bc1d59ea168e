"""Arrest likelihood: a logistic model trained on older reports, scored on newer.

Inputs are what is known when a crime is reported: offense types, kind of
place, domestic flag, district, beat, hour and weekday.  The arrest flag is
the label only; arrest records are never used.  The fitted pipeline is saved
and reloaded before scoring, as a scheduled scorer would.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.plans.records.current import current_crimes
from starmart.sources import read_source, scratch_path

CATEGORICAL = ["primary_type", "secondary_type", "location_type", "domestic", "district", "beat", "hour", "weekday"]


def arrest_features(crimes: DataFrame) -> DataFrame:
    """Current records with a parsable occurrence, their year and model inputs."""
    occurred = parse_timestamp("occurred_text")
    rows = current_crimes(crimes, "occurred_text", "arrested", *CATEGORICAL[:-2]).withColumn("_occ", occurred).where(F.col("_occ").isNotNull())
    return rows.select(
        "crime_id",
        F.year("_occ").alias("occurred_year"),
        F.col("arrested").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("<none>")).alias(c) for c in CATEGORICAL[:-2]],
        F.hour("_occ").cast("string").alias("hour"),
        (F.weekday("_occ") + 1).cast("string").alias("weekday"),
    )


def arrest_pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    onehot = [f"{c}_oh" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=onehot, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100),
        ]
    )


def train_and_score(crimes: DataFrame, model_path: str, last_train_year: int = 2020) -> DataFrame:
    """Fit on years up to ``last_train_year``, save, reload and score later years."""
    rows = arrest_features(crimes)
    model = arrest_pipeline().fit(rows.where(F.col("occurred_year") <= last_train_year))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows.where(F.col("occurred_year") > last_train_year))
    return scored.select("crime_id", vector_to_array("probability")[1].alias("arrest_probability"))


def arrest_likelihood_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrest probability of every current report from 2021 on."""
    return train_and_score(read_source(spark, source_dir, "crimes"), scratch_path(spark, "models", "arrest_likelihood"))
