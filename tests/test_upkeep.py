"""Stores kept over months: retention, restated days, merged spellings."""

import datetime as dt
import math
import random

import pytest
from helpers import BASE_MS, telemetry_rows
from pyspark.sql import functions as F

from ampwise.operators import energy as en
from ampwise.plans import jobs, restatements, retention, stores
from ampwise.sources.store import Change, Store

DAY_MS = 86_400_000


def random_samples(spark, rng, n=300, vehicles="AB", days=4, spread=2):
    """Samples over some days, each stored up to ``spread`` days after its time; some share a time."""
    rows, stored = [], []
    for k in range(n):
        t = rng.randrange(0, days * 86_400, 1800)
        rows.append({"id": k, "vehicle_id": rng.choice(vehicles), "t_s": t, "current": rng.choice([-10.0, 0.0, 10.0, None]),
                     "battery_voltage": rng.choice([50.0, 52.0, float("nan")])})
        stored.append((k, BASE_MS // 1000 + t + rng.choice([0, 0, 0, rng.randrange(spread * 86_400)])))
    at = spark.createDataFrame(stored, "id bigint, s bigint")
    return telemetry_rows(spark, rows).drop("created_at").join(at.select("id", F.timestamp_seconds("s").alias("created_at")), "id").select(
        "id", "timestamp_ms", "vehicle_id", "soc", "soh", "battery_voltage", "current", "battery_temp", "charge_cycle", "created_at").persist()


def rounded(df, *cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def content(spark, path, table):
    return rounded(Store(spark, path).read(table).select("id", "vehicle_id", "timestamp_ms"), "*")


def test_retention_keeps_energy_of_all_time(spark, tmp_path):
    samples, path = random_samples(spark, random.Random(1)), f"{tmp_path}/telemetry"
    late = F.col("id") % 7 == 0
    stores.init_store(samples.where(~late), path, "telemetry")
    retention.retire(spark, path, BASE_MS + DAY_MS + 5000)
    # Late samples come in for hours already archived, and the cutoff moves on.
    Store(spark, path).commit(Change(stores.ROWS, stores.with_event_date(samples.where(late))))
    cutoff = BASE_MS + 2 * DAY_MS + 7_200_000
    totals = retention.retire(spark, path, cutoff)
    old = F.col("timestamp_ms") < cutoff
    assert content(spark, path, retention.ARCHIVE) == rounded(samples.where(old), "id", "vehicle_id", "timestamp_ms")
    opening = samples.where(old).groupBy("vehicle_id").agg(F.max_by("id", F.struct("timestamp_ms", "id")).alias("id"))
    live = samples.where(~old).unionByName(samples.join(opening.select("id"), "id", "left_semi"))
    assert content(spark, path, stores.ROWS) == rounded(live, "id", "vehicle_id", "timestamp_ms")
    sums = ["energy_charged_kwh", "energy_discharged_kwh", "charge_time_h", "discharge_time_h", "idle_time_h"]
    figures = ["total_energy_charged_kwh", "total_energy_discharge_kwh", *sums[2:]]
    kept = en.vehicle_energy(stores.read_store(spark, path, "telemetry")).select("vehicle_id", *[F.col(f).alias(s) for f, s in zip(figures, sums)])
    both = totals.select("vehicle_id", *sums).unionByName(kept).groupBy("vehicle_id").agg(*[F.sum(s).alias(s) for s in sums])
    assert rounded(both, "*") == rounded(en.vehicle_energy(samples), "vehicle_id", *figures)
    version = Store(spark, path).state["version"]
    again = retention.retire(spark, path, cutoff)
    assert Store(spark, path).state["version"] == version
    assert rounded(again, "*") == rounded(totals, "*")


def plain_versions(samples):
    """Every night recomputes all days from what it knows, and compares with the rows each version knew."""
    rows = [r.asDict() for r in samples.collect()]
    for r in rows:
        r["known"] = r["created_at"].replace(tzinfo=None).date() + dt.timedelta(1)
        r["day"] = dt.date(1970, 1, 1) + dt.timedelta(r["timestamp_ms"] // DAY_MS)
    out, seen = [], {}
    for night in sorted({r["known"] for r in rows}):
        known = sorted((r for r in rows if r["known"] <= night), key=lambda r: (r["vehicle_id"], r["timestamp_ms"], r["id"]))
        for v, day in sorted({(r["vehicle_id"], r["day"]) for r in known}):
            own = [r for r in known if r["vehicle_id"] == v and r["day"] == day]
            before = [r for r in known if r["vehicle_id"] == v and r["day"] < day][-1:]
            versions = seen.setdefault((v, day), [])
            if versions and {r["id"] for r in own + before} <= versions[-1]:
                continue
            versions.append({r["id"] for r in known})
            kwh = {-1: 0.0, 1: 0.0}
            for a, b in zip((before + own), (before + own)[1:]):
                power = [abs(r["current"]) * r["battery_voltage"] if r["current"] is not None else math.nan for r in (a, b)]
                if b["current"] and not math.isnan(sum(power)):
                    kwh[1 if b["current"] > 0 else -1] += sum(power) * (b["timestamp_ms"] - a["timestamp_ms"]) / 7.2e9
            out.append((v, day, len(versions), night, len(own), round(kwh[-1], 9), round(kwh[1], 9)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_restated_days(spark, tmp_path, seed):
    samples = random_samples(spark, random.Random(seed), n=60, days=6, spread=5)
    want = plain_versions(samples)
    assert max(w[2] for w in want) > 2
    assert rounded(restatements.publish(samples, f"{tmp_path}/once"), "*") == want
    # Two catch-up runs publish the same as one, and one more adds nothing.
    first = restatements.publish(samples, f"{tmp_path}/steps", until=BASE_MS // DAY_MS + 3)
    assert rounded(first, "*") == [w for w in want if w[3] <= dt.date(2024, 1, 4)]
    restatements.publish(samples, f"{tmp_path}/steps")
    assert rounded(restatements.publish(samples, f"{tmp_path}/steps"), "*") == want
    now = restatements.latest(spark, f"{tmp_path}/steps")
    cols = ["vehicle_id", "day", "samples", "energy_charged_kwh", "energy_discharged_kwh"]
    assert rounded(now, *cols) == rounded(en.daily_energy_by_vehicle(samples), *cols)


def test_merged_spellings_stay_merged(spark, data_root, tmp_path):
    changed = jobs.merge_vehicle_spellings(spark, f"{data_root}/sf0.001", f"{tmp_path}/once")
    assert changed.where("renamed_rows > 0").count() == changed.count() > 0
    again = jobs.merge_vehicle_spellings(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert again.isEmpty()
    for table in ("telemetry", "alerts"):
        old, new = (spark.read.parquet(f"{tmp_path}/{d}/{table}.parquet") for d in ("once", "twice"))
        assert old.exceptAll(new).isEmpty() and old.count() == new.count()
