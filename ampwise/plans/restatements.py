"""Daily energy figures as they were published night by night.

Every midnight (UTC) a run publishes the energy of each vehicle's days that are new to it,
and restates earlier days that late samples changed: a late sample belongs to its own
day, and as the last one before a later day it opens that day's first interval.
Published versions are never altered.

A run needs one row per vehicle, day and night of arrival to tell what to publish, and
reads the samples of just those days. Nights that were missed are made up
for in one go, each with what was known then. Samples are known by the time they were stored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from decimal import Decimal
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise.functions.columns import MS_PER_DAY
from ampwise.operators.energy import ORDER, SALTS, energy_aggregates, interval_sums
from ampwise.plans.workspace import materialize
from ampwise.sources.store import Change, Store, newest

ARRIVALS, VERSIONS = "arrivals", "versions"
KEY = ("vehicle_id", "day")
SAMPLE = [*ORDER, "battery_voltage", "current"]
DUE = ("vehicle_id string, day bigint, run bigint, version bigint, "
       "timestamp_ms bigint, id bigint, battery_voltage double, current double")


def day_number(ms) -> Column:
    return F.floor(ms / F.lit(MS_PER_DAY))


def arrivals(telemetry: DataFrame) -> DataFrame:
    """The last of each vehicle's samples of a day that became known to a run (days and runs as days since 1970)."""
    run = day_number(F.unix_millis("created_at")) + 1
    # Time of the day and id in one number: Spark finds the largest by hash, while structs would have all samples sorted.
    # Samples without a time have a day of their own, where only the id counts.
    time = F.coalesce(F.pmod("timestamp_ms", F.lit(MS_PER_DAY)), F.lit(0)).cast("decimal(9,0)")
    number = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(Decimal(-(1 << 63) - 1)))
    order = time * F.lit(Decimal(1 << 64)) + number
    return telemetry.groupBy("vehicle_id", day_number(F.col("timestamp_ms")).alias("day"), run.alias("run")).agg(
        *[F.max_by(c, order).alias(c) for c in SAMPLE])


def due(arrived: pd.DataFrame) -> pd.DataFrame:
    """All versions of one vehicle's days, from its arrivals. Each comes with the sample before
    the day, unless the same run publishes the day which that belongs to."""
    days: list[int] = []
    last: dict[int, tuple] = {}
    versions, out = Counter(), []
    for run, new in arrived.sort_values("run").groupby("run"):
        publish, moved = set(new["day"].tolist()), []
        for day, *sample in new[["day", *SAMPLE]].itertuples(index=False, name=None):
            if day not in last:
                insort(days, day)
            if day not in last or tuple(sample[:2]) > tuple(last[day][:2]):
                last[day] = sample
                moved.append(day)
        for day in moved:
            publish.update(days[bisect_right(days, day):][:1])
        for day in sorted(publish):
            versions[day] += 1
            before = days[:bisect_left(days, day)][-1:]
            opener = last[before[0]] if before and before[0] not in publish else [None] * len(SAMPLE)
            out.append((arrived["vehicle_id"].iloc[0], day, run, versions[day], *opener))
    return pd.DataFrame(out, columns=["vehicle_id", "day", "run", "version", *SAMPLE], dtype=object)


def _on_days(days: list[int]) -> Column:
    """Samples of these days, as few ranges of time, which the scan can skip files by."""
    ranges: list[list[int]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += 1
        else:
            ranges.append([day, day + 1])
    ts = F.col("timestamp_ms")
    return reduce(or_, [(ts >= a * MS_PER_DAY) & (ts < b * MS_PER_DAY) for a, b in ranges], F.lit(False))


def figures(telemetry: DataFrame, published: DataFrame) -> DataFrame:
    """The energy of each published day from the samples that its run knew."""
    what = ["vehicle_id", "day", "run", "version"]
    days = [r[0] for r in published.select("day").distinct().collect()]
    t = telemetry.where(_on_days(days)).select("vehicle_id", *SAMPLE, day_number(F.col("timestamp_ms")).alias("day"),
                                               (day_number(F.unix_millis("created_at")) + 1).alias("known"))
    # Deals a busy vehicle's day to many tasks.
    t = t.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    salted = published.select(*what, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    own = t.join(salted, [*KEY, "salt"]).where("known <= run").select(*what, *SAMPLE, F.lit(True).alias("own"))
    openers = published.where("id IS NOT NULL").select(*what, *SAMPLE, F.lit(False).alias("own"))
    # What a run publishes of a vehicle is a series of its own.
    series = own.unionByName(openers).withColumn("vehicle", F.col("vehicle_id"))
    series = series.withColumn("vehicle_id", F.concat_ws(" ", "run", "vehicle_id"))
    sums = interval_sums(series, {c: F.col(c) for c in ("vehicle", "day", "run", "version", "own")}).where("own")
    charged, discharged = energy_aggregates()[:2]
    g = sums.groupBy("vehicle", "day", "run", "version").agg(
        F.sum("samples").alias("samples"), charged.alias("energy_charged_kwh"), discharged.alias("energy_discharged_kwh"))
    day, run = (F.date_from_unix_date(F.col(c).cast("int")) for c in ("day", "run"))
    return g.select(F.col("vehicle").alias("vehicle_id"), day.alias("day"), "version", run.alias("run_date"),
                    "samples", "energy_charged_kwh", "energy_discharged_kwh")


def publish(telemetry: DataFrame, path: str, until: int | None = None) -> DataFrame:
    """Makes up for all runs since the last one, up to that at the start of day ``until`` (days since
    1970; by default until every sample is known), and returns all versions published so far."""
    spark = telemetry.sparkSession
    store = Store(spark, path)
    if until is not None:
        telemetry = telemetry.where(F.col("created_at") < F.timestamp_millis(F.lit(until * MS_PER_DAY)))
    new, since = telemetry, None
    if ARRIVALS in store:
        since = store.read(ARRIVALS).agg(F.max("run")).first()[0]
    if since is not None:
        new = telemetry.where(F.col("created_at") >= F.timestamp_millis(F.lit(since * MS_PER_DAY)))
    fresh = materialize(arrivals(new))
    if ARRIVALS in store and fresh.isEmpty():
        return versions(spark, path)
    known = store.read(ARRIVALS).unionByName(fresh) if ARRIVALS in store else fresh
    # One row per vehicle, day and night of arrival: few for any vehicle.
    published = known.groupBy("vehicle_id").applyInPandas(due, DUE)
    published = materialize(published if since is None else published.where(F.col("run") > since))
    store.commit(Change(ARRIVALS, fresh), Change(VERSIONS, figures(telemetry, published)))
    return versions(spark, path)


def versions(spark: SparkSession, path: str) -> DataFrame:
    """All published versions."""
    return Store(spark, path).read(VERSIONS)


def latest(spark: SparkSession, path: str) -> DataFrame:
    """The version of each vehicle's day that holds now."""
    return newest(versions(spark, path), KEY, "version")
