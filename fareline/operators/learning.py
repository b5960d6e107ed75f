"""Models fitted on trips: a fare regression, a tip classifier, demand-profile
clusters of pickup zones and a next-week demand forecast.

All fitting is distributed: the regression is one aggregation of second moments, the
classifier and the clustering use Spark ML estimators, and the forecast is a
seasonal average computed with grouped aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import pickup_date, row_count, trip_duration_minutes
from fareline.operators.lookup import join_lookup, zone_columns
from fareline.session import checkpoint_root

# ---------------------------------------------------------------- fare regression

MAX_DISTANCE_MILES = 100.0
MAX_DURATION_MINUTES = 180.0


def plausible_for_regression(enriched: DataFrame) -> DataFrame:
    d, t = F.col("trip_distance"), F.col("trip_duration_minutes")
    return enriched.where(F.col("fare_amount").isNotNull() & t.isNotNull()
                          & (d > 0) & (d <= MAX_DISTANCE_MILES)
                          & (t > 0) & (t <= MAX_DURATION_MINUTES))


def fare_regression(enriched: DataFrame) -> DataFrame:
    """Ordinary least squares ``fare = intercept + per_mile*distance + per_minute*minutes``.

    One aggregation computes the means and (co)variances of the plausible trips; the
    two-regressor normal equations are then solved in closed form on that single row.
    Returns ``rows_used, intercept, per_mile, per_minute, r2``."""
    x1, x2, y = F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("fare_amount")
    m = plausible_for_regression(enriched).agg(
        row_count().alias("rows_used"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.var_pop(y).alias("syy"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"))
    s11, s22, s12 = F.col("s11"), F.col("s22"), F.col("s12")
    s1y, s2y, syy = F.col("s1y"), F.col("s2y"), F.col("syy")
    det = s11 * s22 - s12 * s12
    b1 = F.when(det != 0, (s22 * s1y - s12 * s2y) / det)
    b2 = F.when(det != 0, (s11 * s2y - s12 * s1y) / det)
    return m.select(
        "rows_used",
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("per_mile"), b2.alias("per_minute"),
        F.when(syy != 0, (b1 * s1y + b2 * s2y) / syy).alias("r2"))


def score_fares(trips: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predicted fare of each trip from stored coefficients (one row, read as literals)."""
    c = coefficients.select("intercept", "per_mile", "per_minute").first()
    minutes = trip_duration_minutes("pickup_datetime", "dropoff_datetime")
    return trips.withColumn("predicted_fare", F.lit(c["intercept"])
                            + F.lit(c["per_mile"]) * F.col("trip_distance")
                            + F.lit(c["per_minute"]) * minutes)


# ---------------------------------------------------------------- tip classifier

CARD_PAYMENT = 1
TRAIN_PERCENT = 80
SPLIT_SEED = 17


def tip_training_rows(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips with a recorded tip and known pickup time, with the label ``tipped``,
    the pickup borough and a deterministic train/test split (a hash of the row's
    values, so every rerun and every retried task splits identically)."""
    card = enriched.where((F.col("payment_type") == CARD_PAYMENT)
                          & F.col("tip_amount").isNotNull()
                          & F.col("pickup_datetime").isNotNull()
                          & F.col("pickup_location_id").isNotNull())
    rows = join_lookup(card, zone_columns(zones, "z_", "borough"),
                       "pickup_location_id", "z_location_id")
    bucket = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "pickup_datetime", "dropoff_datetime",
                               "pickup_location_id", "dropoff_location_id", "fare_amount",
                               "trip_distance"), F.lit(100))
    return rows.select(
        F.col("tipped_amount").cast("double").alias("label"),
        F.col("pickup_location_id").cast("double").alias("pickup_location"),
        F.coalesce(F.col("z_borough"), F.lit("(none)")).alias("pickup_borough"),
        F.col("pickup_hour").cast("double").alias("hour"),
        F.col("pickup_day_of_week").cast("double").alias("weekday"),
        "trip_distance", "fare_amount",
        F.when(bucket < TRAIN_PERCENT, "train").otherwise("test").alias("split"))


# Fitting stops by its tolerance; reaching this many iterations is an error.
MAX_ITERATIONS = 500


def require_converged(iterations: int, what: str) -> None:
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"{what}: not converged after {iterations} iterations")


def tip_pipeline() -> Pipeline:
    """One-hot location, borough, hour and weekday plus distance and fare, into a
    logistic regression."""
    borough = StringIndexer(inputCol="pickup_borough", outputCol="borough_idx",
                            handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["pickup_location", "borough_idx", "hour", "weekday"],
                           outputCols=["location_vec", "borough_vec", "hour_vec", "weekday_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["location_vec", "borough_vec", "hour_vec",
                                          "weekday_vec", "trip_distance", "fare_amount"],
                               outputCol="features", handleInvalid="skip")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS,
                               regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[borough, onehot, assemble, model])


def tip_model_metrics(spark: SparkSession, rows: DataFrame, model_path: str) -> DataFrame:
    """Fit on the train split, store the model, and report per split: rows, tipped
    share, area under ROC, accuracy, and the accuracy of always guessing the
    majority class of the train split."""
    train = rows.where(F.col("split") == "train")
    fitted = tip_pipeline().fit(train)
    require_converged(fitted.stages[-1].summary.totalIterations, "tip model")
    fitted.write().overwrite().save(model_path)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    majority = 1.0 if (train.agg(F.avg("label")).first()[0] or 0.0) >= 0.5 else 0.0
    out = []
    for split in ("train", "test"):
        scored = fitted.transform(rows.where(F.col("split") == split))
        stats = scored.agg(
            row_count().alias("rows"), F.avg("label").alias("tipped_share"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("baseline")).first()
        out.append((split, int(stats["rows"]), stats["tipped_share"],
                    evaluator.evaluate(scored), stats["accuracy"], stats["baseline"]))
    return spark.createDataFrame(out, "split string, rows bigint, tipped_share double, "
                                      "auc double, accuracy double, baseline_accuracy double")


# ---------------------------------------------------------------- zone clusters

WEEK_SLOTS = 7 * 24
CLUSTERS = 6
CLUSTER_SEED = 11


def weekly_profiles(enriched: DataFrame) -> DataFrame:
    """Per pickup location: trips and ``features``, the share of its trips in each of
    the 168 weekday-hour slots (Sunday 0h first).

    Trips are counted per (location, slot) first; each location then gathers at most
    168 slot counts, so no group grows with the number of trips."""
    slot = F.col("pickup_day_of_week") * 24 + F.col("pickup_hour")
    counts = (enriched.where(F.col("pickup_location_id").isNotNull() & slot.isNotNull())
              .groupBy("pickup_location_id", slot.alias("slot")).agg(row_count().alias("n")))
    per_location = counts.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("slots"),
        F.sum("n").alias("trips"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(WEEK_SLOTS - 1)),
                         lambda s: F.coalesce(F.col("slots")[s], F.lit(0)) / F.col("trips"))
    return per_location.select("pickup_location_id", F.col("trips").cast("bigint").alias("trips"),
                               array_to_vector(shares).alias("features"))


def zone_clusters(enriched: DataFrame, zones: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """K-means clusters of pickup locations by weekly demand profile, with zone names.

    The profiles (one small row per location) are checkpointed before fitting, so the
    iterations of k-means do not recompute them from the trips."""
    checkpoint_root(enriched.sparkSession)
    features = weekly_profiles(enriched).checkpoint()
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=CLUSTER_SEED, featuresCol="features",
                   predictionCol="cluster", maxIter=MAX_ITERATIONS).fit(features)
    require_converged(model.summary.numIter, "zone clusters")
    clustered = model.transform(features).select("pickup_location_id", "trips", "cluster")
    named = join_lookup(clustered, zone_columns(zones, "z_", "zone", "borough"),
                        "pickup_location_id", "z_location_id")
    return named.select("pickup_location_id", F.col("z_zone").alias("zone"),
                        F.col("z_borough").alias("borough"),
                        F.col("cluster").cast("int").alias("cluster"), "trips")


# ---------------------------------------------------------------- demand forecast

HALF_LIFE_WEEKS = 4
HORIZON_DAYS = 7


def demand_forecast(staged: DataFrame, first_day: dt.date, last_day: dt.date,
                    half_life_weeks: float = HALF_LIFE_WEEKS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Trips per pickup location for each of the ``horizon`` days after ``last_day``.

    The forecast for a day is the weighted mean of that weekday's trips over the whole
    history ``[first_day, last_day]``: a week counts half as much as one that is
    ``half_life_weeks`` later, and days without trips count as zero.  Every location with
    a trip in the history gets a forecast.  Stray far-off pickup dates are left out."""
    checkpoint_root(staged.sparkSession)
    day = pickup_date("pickup_datetime")
    recent = (staged.where(F.col("pickup_location_id").isNotNull()
                           & (day >= F.lit(first_day)) & (day <= F.lit(last_day)))
              .groupBy("pickup_location_id", F.dayofweek(day).alias("dow"))
              .agg(F.sum(F.pow(F.lit(0.5), F.floor(F.date_diff(F.lit(last_day), day) / 7) / half_life_weeks))
                   .alias("trips"))
              .checkpoint())  # at most 7 rows per location, used twice below
    # Total weight of each weekday (Spark numbering, Sunday 1) in the history.
    occurrences: dict[int, float] = {}
    for i in range((last_day - first_day).days + 1):
        w = (last_day - dt.timedelta(days=i)).isoweekday() % 7 + 1
        occurrences[w] = occurrences.get(w, 0.0) + 0.5 ** (i // 7 / half_life_weeks)
    days_of = F.create_map(*[F.lit(x) for kv in sorted(occurrences.items()) for x in kv])
    targets = F.array(*[F.lit(last_day + dt.timedelta(days=i + 1)) for i in range(horizon)])
    grid = (recent.select("pickup_location_id").distinct()
            .select("pickup_location_id", F.explode(targets).alias("forecast_date"))
            .withColumn("dow", F.dayofweek("forecast_date")))
    return (grid.join(recent, ["pickup_location_id", "dow"], "left")
            .select("pickup_location_id", "forecast_date",
                    (F.coalesce(F.col("trips"), F.lit(0.0)) / days_of[F.col("dow")])
                    .cast("double").alias("forecast_trips")))
