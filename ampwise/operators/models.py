"""Learned views of the fleet: usage clusters, state-of-health forecasts,
temperature anomalies and a low-battery early warning.

Features are built with DataFrame aggregates and the skew-safe ordered
scan; the models are Spark MLlib estimators, so training runs distributed
over the same partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.functions.columns import MS_PER_DAY, charge_state, power_w
from ampwise.operators import alerts as al
from ampwise.operators import energy as en
from ampwise.operators.sequence import ordered_scan, resolve_hot
from ampwise.sources.tables import clean_metrics

USAGE_FEATURES = [
    "total_energy_charged_kwh", "total_energy_discharge_kwh", "charge_time_h",
    "discharge_time_h", "idle_time_h", "avg_charge_pow_w", "avg_discharge_pow_w",
    "low_battery", "overcharging", "overheating", "voltage_out_of_range", "sensor_offline",
]


def usage_features(telemetry: DataFrame, distance: DataFrame) -> DataFrame:
    """Per vehicle: energy, state-time and alert-count figures, NULL as 0."""
    summary = en.energy_summary(telemetry, distance)
    counts = al.alerts_log(telemetry).groupBy("vehicle_id").pivot(
        "alert_type", ["LOW_BATTERY", "OVERCHARGING", "OVERHEATING", "VOLTAGE_OUT_OF_RANGE", "SENSOR_OFFLINE"]
    ).count()
    counts = counts.toDF("vehicle_id", "low_battery", "overcharging", "overheating",
                         "voltage_out_of_range", "sensor_offline")
    f = summary.join(counts, "vehicle_id", "left")
    return f.select("vehicle_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in USAGE_FEATURES])


def usage_clusters(telemetry: DataFrame, distance: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means over standardised usage features; one row per vehicle with its
    cluster and its distance to the cluster centre."""
    f = usage_features(telemetry, distance)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=USAGE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    model = pipe.fit(f)
    out = model.transform(f)
    centers = model.stages[-1].clusterCenters()
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(arr.alias("a"), F.element_at(centre, F.col("cluster") + 1).alias("c")),
        F.lit(0.0), lambda acc, z: acc + (z["a"] - z["c"]) * (z["a"] - z["c"]),
    ))
    return out.select("vehicle_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance_to_centre"),
                      *USAGE_FEATURES)


MAX_DELAY_DAYS = 60


def soh_forecast(telemetry: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Linear state-of-health trajectory per vehicle and the time it is
    forecast to cross ``threshold``: NULL when health is not falling. A fall so slow
    that the time lies beyond the range of milliseconds has ``days_to_threshold`` only."""
    # A clock far behind the storage time is wrong, and one such reading would swamp the slope.
    stale = F.col("timestamp_ms") < F.unix_millis("created_at") - F.lit(MAX_DELAY_DAYS * MS_PER_DAY)
    t = clean_metrics(telemetry, ["soh"]).where(F.col("soh").isNotNull() & ~F.coalesce(stale, F.lit(False)))
    x = F.col("timestamp_ms") / F.lit(float(MS_PER_DAY))
    g = t.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop(x, F.col("soh")).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg("soh").alias("_my"),
        F.max("timestamp_ms").alias("last_ms"),
        (F.min("soh") == F.max("soh")).alias("_steady"),
    )
    # Steady health has no slope, whatever rounding leaves of the covariance.
    slope = F.when(F.col("_vx") > 0, F.when(F.col("_steady"), 0.0).otherwise(F.col("_cxy") / F.col("_vx")))
    g = g.withColumn("slope_per_day", slope)
    fitted_now = F.col("_my") + F.col("slope_per_day") * (F.col("last_ms") / F.lit(float(MS_PER_DAY)) - F.col("_mx"))
    g = g.withColumn("soh_fitted_now", fitted_now)
    days_left = F.when(F.col("slope_per_day") < 0, (F.lit(threshold) - F.col("soh_fitted_now")) / F.col("slope_per_day"))
    ms_left = (F.greatest(days_left, F.lit(0.0)) * F.lit(float(MS_PER_DAY))).try_cast("bigint")
    cross = F.when(days_left.isNotNull(), F.try_add("last_ms", ms_left))
    return g.select("vehicle_id", "points", "slope_per_day", "soh_fitted_now", "last_ms",
                    days_left.alias("days_to_threshold"), cross.alias("forecast_cross_ms"))


def temp_anomalies(telemetry: DataFrame, z_limit: float = 3.0, min_points: int = 30) -> DataFrame:
    """Per vehicle, temperature ~ a + b * |current| by least squares from
    partial sums; samples whose residual exceeds ``z_limit`` standard
    deviations are flagged. Vehicles with fewer than ``min_points`` samples are
    judged by the fit over the whole fleet."""
    t = clean_metrics(telemetry, ["battery_temp", "current"]).where(
        F.col("battery_temp").isNotNull() & F.col("current").isNotNull()
    ).withColumn("_x", F.abs("current"))
    sums = [
        F.count(F.lit(1)).alias("_n"), F.covar_pop("_x", "battery_temp").alias("_cxy"),
        F.var_pop("_x").alias("_vx"), F.avg("_x").alias("_mx"), F.avg("battery_temp").alias("_my"),
        F.var_pop("battery_temp").alias("_vy"),
    ]
    m, fleet = t.groupBy("vehicle_id").agg(*sums), t.agg(*sums).first()
    few = F.col("_n") < min_points
    m = m.withColumns({c: F.when(few, F.lit(fleet[c])).otherwise(F.col(c)) for c in ("_cxy", "_vx", "_mx", "_my", "_vy")})
    m = m.withColumn("_b", F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(F.lit(0.0)))
    m = m.withColumn("_a", F.col("_my") - F.col("_b") * F.col("_mx"))
    # Residual variance of the fit: var(y) - b^2 var(x).
    m = m.withColumn("_sd", F.sqrt(F.greatest(F.col("_vy") - F.col("_b") * F.col("_b") * F.col("_vx"), F.lit(0.0))))
    m = m.select("vehicle_id", "_a", "_b", "_sd")
    s = t.join(m, "vehicle_id")
    expected = F.col("_a") + F.col("_b") * F.col("_x")
    resid = F.col("battery_temp") - expected
    z = F.when(F.col("_sd") > 0, resid / F.col("_sd"))
    s = s.select("id", "vehicle_id", "timestamp_ms", "current", "battery_temp",
                 expected.alias("expected_temp"), resid.alias("residual"), z.alias("z"))
    return s.where(F.abs("z") > z_limit)


def low_battery_training_set(telemetry: DataFrame, horizon_ms: int = 3_600_000, low_soc: float = 10.0, **kw) -> DataFrame:
    """One row per sample that is not itself low: features from the sample
    and the one before it, and whether a low-battery alert follows within
    ``horizon_ms``. The next alert time comes from a running maximum over
    the reversed series (the ordered scan), so no window sorts a whole
    vehicle in one task."""
    hot = resolve_hot(telemetry, kw.pop("hot", None), kw)
    t = clean_metrics(telemetry).withColumns({
        "state": charge_state("current"), "power_w": power_w("battery_voltage", "current"),
        "is_low": F.col("soc") < low_soc,
    })
    fwd = ordered_scan(t, "vehicle_id", ("timestamp_ms", "id"), lags=("soc", "timestamp_ms"), hot=hot)
    rev = fwd.withColumns({"neg_ts": -F.col("timestamp_ms"), "neg_id": -F.col("id")})
    rev = ordered_scan(rev, "vehicle_id", ("neg_ts", "neg_id"),
                       maxes={"next_low_neg": F.when(F.col("is_low"), F.col("neg_ts"))}, hot=hot)
    next_low = -F.col("next_low_neg")
    rows = rev.where(F.col("soc").isNotNull() & ~F.col("is_low"))
    dt_h = (F.col("timestamp_ms") - F.col("prev_timestamp_ms")) / F.lit(3_600_000.0)
    soc_rate = F.when(dt_h > 0, (F.col("soc") - F.col("prev_soc")) / dt_h)
    return rows.select(
        "id", "vehicle_id", "timestamp_ms",
        F.col("soc"),
        F.coalesce(soc_rate, F.lit(0.0)).alias("soc_rate_per_h"),
        F.coalesce(F.col("current"), F.lit(0.0)).alias("current"),
        F.coalesce(F.col("power_w"), F.lit(0.0)).alias("power_w"),
        (F.col("state") == "DISCHARGING").cast("double").alias("discharging"),
        F.coalesce((next_low - F.col("timestamp_ms")) <= F.lit(horizon_ms), F.lit(False)).cast("double").alias("label"),
    )


LOW_BATTERY_FEATURES = ["soc", "soc_rate_per_h", "current", "power_w", "discharging"]


def low_battery_forecast(telemetry: DataFrame, test_share: float = 0.3, seed: int = 5) -> tuple[DataFrame, float]:
    """Logistic regression on a vehicle-held-out split; returns the
    predictions for every sample, marked whether their vehicle was held out, and
    the held-out ones' area under the ROC curve."""
    from ampwise.plans.workspace import materialize

    data = materialize(low_battery_training_set(telemetry))
    held_out = F.pmod(F.xxhash64("vehicle_id", F.lit(seed)), F.lit(1000)) < F.lit(int(test_share * 1000))
    data = data.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=LOW_BATTERY_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])
    model = pipe.fit(data.where(~F.col("held_out")))
    pred = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(pred.where("held_out"))
    out = pred.select("id", "vehicle_id", "timestamp_ms", "soc", "label",
                      vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").alias("prediction"), "held_out")
    return out, auc
