"""Trip durations predicted from distance, time, vendor and zones.

Boosted trees learn how distance, hour, weekday and vendor act together on the
logarithm of the duration, so that a few trips of many hours don't spoil the
fit.  What is left over between two zones, a bridge or a slow road, becomes one
factor per zone pair, drawn towards 1 the fewer trips the pair has.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import fresh_path
from cabflow.sources.tables import read_table

FEATURES = ["distance", "hour", "weekday", "vendor"]
PAIR = ["from_zone", "to_zone"]
# A zone pair's factor counts as much as that of all zones once it has so many trips.
PRIOR_TRIPS = 20
COLUMNS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
           "trip_distance", "duration_minutes"]


def timed_trips(green: DataFrame) -> DataFrame:
    """Trips with a known distance and a positive duration, in minutes."""
    micros = F.unix_micros("lpep_dropoff_datetime") - F.unix_micros("lpep_pickup_datetime")
    return (green.filter(F.col("trip_distance").isNotNull() & (micros > 0))
            .withColumn("duration_minutes", micros / F.lit(60_000_000.0)).select(*COLUMNS))


def with_features(trips: DataFrame) -> DataFrame:
    """What the model sees of a trip; -1 stands for an unknown vendor or zone."""
    return trips.withColumns({
        "distance": F.col("trip_distance"), "hour": F.hour("lpep_pickup_datetime"), "weekday": F.weekday("lpep_pickup_datetime"),
        "vendor": F.coalesce("VendorID", F.lit(-1)), "from_zone": F.coalesce("PULocationID", F.lit(-1)),
        "to_zone": F.coalesce("DOLocationID", F.lit(-1))})


@dataclass
class DurationModel:
    trees: PipelineModel  # the logarithm of the duration, without zones
    pairs: DataFrame  # from_zone, to_zone and what to add to it

    def save(self, path: str) -> None:
        self.trees.save(f"{path}/trees")
        self.pairs.write.parquet(f"{path}/pairs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        return cls(PipelineModel.load(f"{path}/trees"), spark.read.parquet(f"{path}/pairs"))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add predicted_duration in minutes; trips between zones never seen together get none of their factors."""
        found = self.trees.transform(with_features(trips)).join(self.pairs, PAIR, "left")
        duration = F.exp(F.col("log_duration") + F.coalesce("shift", F.lit(0.0)))
        return found.select(*trips.columns, duration.alias("predicted_duration"))


def fit(trips: DataFrame, trees: int = 20, depth: int = 5) -> DurationModel:
    """Fit the model to trips with durations."""
    known = with_features(trips).withColumn("target", F.log("duration_minutes"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="target", predictionCol="log_duration", maxIter=trees, maxDepth=depth, stepSize=0.2,
                     minInstancesPerNode=10, seed=1)]).fit(known)
    left_over = model.transform(known).select(*PAIR, (F.col("target") - F.col("log_duration")).alias("left_over"))
    pairs = left_over.groupBy(*PAIR).agg((F.sum("left_over") / (F.count(F.lit(1)) + PRIOR_TRIPS)).alias("shift"))
    return DurationModel(model, pairs)


def fit_and_predict(green: DataFrame, start: dt.datetime, split: dt.datetime, end: dt.datetime, path: str) -> DataFrame:
    """Fit on pickups from ``start`` up to ``split``, save the model at
    ``path``, and predict pickups up to ``end`` with the saved model."""
    trips, pickup = timed_trips(green), F.col("lpep_pickup_datetime")
    fit(trips.filter((pickup >= F.lit(start)) & (pickup < F.lit(split)))).save(path)
    later = trips.filter((pickup >= F.lit(split)) & (pickup < F.lit(end)))
    return DurationModel.load(green.sparkSession, path).predict(later)


def duration_model_fit(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Durations of green trips of late 2021, predicted by a model of the trips before."""
    return fit_and_predict(read_table(spark, base_dir, "green_trips"), dt.datetime(2019, 1, 1), dt.datetime(2021, 7, 1),
                           dt.datetime(2022, 1, 1), path or fresh_path(spark, "duration-model"))
