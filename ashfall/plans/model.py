"""A model of mean NO2 air quality after a fire's start.

Each paired fire is one example: its size, cause, place, start month and the
mean AQI of each pollutant over its own pairs before the start predict the
mean NO2 AQI over its pairs after the start.  Training and scoring are Spark
ML stages, so the examples never leave the cluster.  Fires are split into
training and held-out sets by a hash of their id, which is stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.operators.materialize import materialized
from ashfall.plans.common import DEFAULT, tables
from ashfall.plans.pair_reports import FIRE_FACTS
from ashfall.plans.study import exposure_pairs, window_means

PRE_MEANS = ("avg_NO2_pre", "avg_CO_pre", "avg_O3_pre", "avg_SO2_pre")
LABEL = "avg_NO2_post"


def fire_examples(pairs: DataFrame, cfg: StudyConfig = DEFAULT, holdout_share: int = 5) -> DataFrame:
    """One row per paired fire with a known after-mean: features, label and split.

    About one fire in ``holdout_share`` is held out for evaluation.
    """
    per_fire = window_means(pairs, ["Fire_ID", *FIRE_FACTS, "LATITUDE", "LONGITUDE"], cfg)
    split = F.when(F.pmod(F.xxhash64("Fire_ID"), F.lit(holdout_share)) == 0, F.lit("test")).otherwise(F.lit("train"))
    return (per_fire.where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
            .withColumn("log_size", F.log1p("FIRE_SIZE"))
            .withColumn("start_month", F.month("start_date").cast("double"))
            .withColumn("cause", F.coalesce(F.col("STAT_CAUSE_DESCR"), F.lit("unknown")))
            .withColumn("split", split))


def model_pipeline(reg: float = 2.0) -> Pipeline:
    """Imputed pre-fire means, one-hot cause and numeric facts into an elastic-net
    linear regression; the penalty pulls the fit towards the mean when the
    inputs carry little signal, so held-out error stays near the mean's."""
    imputed = [f"{c}_filled" for c in PRE_MEANS]
    return Pipeline(stages=[
        Imputer(inputCols=list(PRE_MEANS), outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol="cause", outputCol="cause_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["cause_index"], outputCols=["cause_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_size", "LATITUDE", "LONGITUDE", "start_month", *imputed, "cause_vector"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=0.5),
    ])


def train(examples: DataFrame) -> PipelineModel:
    return model_pipeline().fit(examples.where(F.col("split") == "train"))


def post_fire_aqi_model(pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every example fire with its split, actual after-mean and the model's prediction."""
    # Every step of the fit reads the examples again, so they are stored first.
    examples = materialized(fire_examples(pairs, cfg))
    scored = train(examples).transform(examples)
    return scored.select("Fire_ID", "split", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))


def post_fire_aqi_model_job(spark, folder):
    fires, readings = tables(spark, folder, "fires", "readings")
    return post_fire_aqi_model(exposure_pairs(fires, readings))
