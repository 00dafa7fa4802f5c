"""Stored tables after merges, late calls and repeated reports. All rows are made up."""

import datetime as dt

from helpers import BASE_MS, response_rows, telemetry_rows
from pyspark.sql import functions as F

from ampwise.functions import payloads as pl
from ampwise.operators import energy as en
from ampwise.operators import ingest as ig
from ampwise.plans import stores

DAY = 86_400


def test_merge_moves_the_only_row_of_a_date(spark, tmp_path):
    path = str(tmp_path / "store")
    stores.init_store(telemetry_rows(spark, [{"id": 1, "vehicle_id": "V", "t_s": 0}, {"id": 2, "vehicle_id": "V", "t_s": DAY}]), path, "telemetry")
    moved = telemetry_rows(spark, [{"id": 1, "vehicle_id": "V", "t_s": 3 * DAY, "soc": 5.0}])
    for _ in range(2):
        got = stores.merge_by_key(path, moved, "telemetry").orderBy("id").collect()
        assert [(r.id, r.timestamp_ms) for r in got] == [(1, BASE_MS + 3000 * DAY), (2, BASE_MS + 1000 * DAY)]


def test_only_decimal_text_is_a_number(spark):
    texts = {"12": 12.0, " 1.5e1 ": 15.0, "-.5": -0.5, "12d": None, "NaN": None, "Infinity": None, "0x1": None, "": None, "1e999": None}
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    v = F.parse_json(F.to_json(F.struct("t")))
    got = {r.t: r.x for r in df.select("t", pl.number(v, "$.t").alias("x")).collect()}
    assert got == texts


def test_streaks_of_calls_without_a_vehicle(spark):
    calls = response_rows(spark, [{"request_seq": i, "fetched_at_ms": i, "vehicle_id": None, "http_status": 200} for i in range(3)])
    got = ig.vehicle_failure_streaks(calls).collect()
    assert [(r.vehicle_id, r.first_seq, r.last_seq, r.calls, r.ongoing) for r in got] == [(None, 0, 2, 3, True)]


def test_positions_are_distinct_with_columns_outside_the_order(spark):
    df = spark.range(200_000).select((F.xxhash64("id") % 100_000).alias("k"), "id", F.rand(3).alias("other"))
    got = en.with_position(df, ["k", "id"], 16)
    assert got.agg(F.countDistinct("position"), F.max("position")).first() == (200_000, 200_000)
