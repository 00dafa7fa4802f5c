"""Ordered scans over per-vehicle series that stay balanced under key skew.

Most battery figures need the previous sample of the same vehicle, a row
number, or a running count, all in (timestamp_ms, id) order. A plain
``Window.partitionBy("vehicle_id")`` sorts each vehicle in one task, and one
shared vehicle may hold a third of all rows. So each series is cut into
buckets that are contiguous in that order; the window runs per (vehicle,
bucket), and what crosses a bucket boundary (the previous row, counts and
maxima so far) comes from a small per-bucket summary.

Vehicles get one bucket per UTC day. Busy vehicles, with a day of at least
``HOT_MIN_ROWS`` rows, are instead range-partitioned on (vehicle, time, id) into
equal-count buckets: a parked vehicle that keeps returning the same stale snapshot
stores many rows with one timestamp, which no time bucket could split, while the
range partitioner breaks such ties by id. So no bucket is larger than a fixed number
of rows, whatever the size of the table. The list of busy vehicles is collected to
the driver: at most one for each ``HOT_MIN_ROWS`` rows, where a vehicle polled every
30 seconds has 2880 rows a day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bkt"
COARSE_BUCKET_MS = 86_400_000
# Share of all rows that a day needs besides; none by default.
HOT_FRACTION = 0.0
HOT_MIN_ROWS = 2_000_000
# Rows per range bucket of a busy key: a few hundred MB of scanned columns per task.
HOT_ROWS_PER_BUCKET = 5_000_000


def heavy_keys(df: DataFrame, key: str, fraction: float = HOT_FRACTION,
               min_rows: int = HOT_MIN_ROWS, bucket: Column | None = None) -> list:
    """Keys holding at least max(min_rows, fraction * all rows) rows, in one ``bucket`` if given.

    The row count comes first: when the whole table is smaller than the
    threshold no key can qualify and the per-key count is skipped."""
    total = df.count()
    threshold = max(int(min_rows), int(total * fraction), 1)
    if total < threshold:
        return []
    by = [F.col(key)] if bucket is None else [F.col(key), bucket.alias(BUCKET)]
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.where(F.col("n") >= threshold).select(key).distinct().collect()
    return [r[0] for r in rows]


def resolve_hot(df: DataFrame, hot: Sequence | None, kw: dict, key: str = "vehicle_id", ts: str = "timestamp_ms") -> list:
    """The busy keys to use for several scans of the same data, found once.
    Removes the detection settings from ``kw``."""
    fraction = kw.pop("hot_fraction", HOT_FRACTION)
    min_rows = kw.pop("hot_min_rows", HOT_MIN_ROWS)
    return list(hot) if hot is not None else heavy_keys(df, key, fraction, min_rows, time_bucket(ts))


def time_bucket(ts: str, coarse_ms: int = COARSE_BUCKET_MS) -> Column:
    return F.floor(F.col(ts) / F.lit(coarse_ms))


def with_bucket(df: DataFrame, key: str, order: Sequence[str], hot: Sequence | None = None,
                hot_buckets: int | None = None, coarse_ms: int = COARSE_BUCKET_MS, **kw) -> DataFrame:
    """Adds the bucket column (ordered like ``order`` within a key); finds
    the busy keys itself when not given. Busy keys' rows are cut into
    ``hot_buckets`` range buckets, by default enough for HOT_ROWS_PER_BUCKET
    rows each and no fewer than the shuffle partitions.

    Range bounds come from a sample that differs between executions, and
    the scan reads the bucketed rows more than once, so the busy rows with
    their buckets are checkpointed to the shared folder first."""
    from ampwise.plans.workspace import materialize

    if BUCKET in df.columns:
        return df
    if hot is None:
        hot = heavy_keys(df, key, kw.pop("hot_fraction", HOT_FRACTION), kw.pop("hot_min_rows", HOT_MIN_ROWS),
                         time_bucket(order[0], coarse_ms))
    kw.pop("hot_fraction", None)
    kw.pop("hot_min_rows", None)
    coarse = df.withColumn(BUCKET, F.coalesce(time_bucket(order[0], coarse_ms), F.lit(0)))
    if not hot:
        return coarse
    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    n = hot_buckets
    if not n:
        hot_rows = df.where(is_hot).count()
        n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-hot_rows // HOT_ROWS_PER_BUCKET))
    ranged = materialize(
        df.where(is_hot)
        .repartitionByRange(n, key, *order)
        .withColumn(BUCKET, F.spark_partition_id().cast("bigint"))
    )
    return coarse.where(~is_hot).unionByName(ranged)


def ordered_scan(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    lags: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    maxes_before: Mapping[str, Column] | None = None,
    seq: str | None = None,
    seq_of_last: Mapping[str, Column] | None = None,
    hot: Sequence | None = None,
    keep_bucket: bool = False,
    share_shuffle: bool = False,
    **bucket_kw,
) -> DataFrame:
    """Adds, per ``key`` in ``order`` (a total order):

    * ``prev_<c>`` for each c in ``lags``: the value on the previous row, NULL on the first;
    * ``counts[name]``: running number of rows so far (inclusive) where the condition holds;
    * ``maxes[name]``: running maximum of the expression so far (inclusive);
    * ``maxes_before[name]``: its maximum over the rows before this one;
    * ``seq``: 1-based row number within the key;
    * ``seq_of_last[name]``: row number of the latest row so far (inclusive) where
      the condition holds, NULL if none.

    With ``share_shuffle`` the rows are read and shuffled once, for the scan and for what
    crosses bucket boundaries; it pays if the result's user needs all columns of ``df``.
    """
    counts = dict(counts or {})
    maxes = dict(maxes or {})
    maxes_before = dict(maxes_before or {})
    seq_of_last = dict(seq_of_last or {})
    b = with_bucket(df, key, order, hot, **bucket_kw)

    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {"_rn": F.row_number().over(w)}
    for c in lags:
        local[f"_lag_{c}"] = F.lag(c).over(w)
    for name, cond in counts.items():
        local[f"_cnt_{name}"] = F.sum(F.when(cond, 1).otherwise(0)).over(upto)
    for name, expr in maxes.items():
        local[f"_max_{name}"] = F.max(expr).over(upto)
    for name, expr in maxes_before.items():
        local[f"_bef_{name}"] = F.max(expr).over(w.rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumns(local)
    # Needs the row number first, so it is a second window on the same sort.
    b = b.withColumns({f"_sol_{name}": F.max(F.when(cond, F.col("_rn"))).over(upto)
                       for name, cond in seq_of_last.items()})

    aggs = [F.count(F.lit(1)).alias("_n")]
    if lags:
        # Spark shares a shuffle between two uses with the same columns; otherwise less is shuffled if this one is summed up before.
        last = F.max_by(F.struct(*df.columns), "_rn") if share_shuffle else F.max_by(F.struct(*lags), F.struct(*order))
        aggs.append(last.alias("_last"))
    aggs += [F.max(f"_cnt_{n}").alias(f"_bc_{n}") for n in counts]
    aggs += [F.max(f"_max_{n}").alias(f"_bm_{n}") for n in maxes]
    aggs += [F.max(expr).alias(f"_bb_{n}") for n, expr in maxes_before.items()]
    aggs += [F.max(f"_sol_{n}").alias(f"_bs_{n}") for n in seq_of_last]
    summary = b.groupBy(key, BUCKET).agg(*aggs)

    wb = Window.partitionBy(key).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = {"_off": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    if lags:
        carry["_carry_last"] = F.lag("_last").over(wb)
    for n in counts:
        carry[f"_cc_{n}"] = F.coalesce(F.sum(f"_bc_{n}").over(before), F.lit(0))
    for n in maxes:
        carry[f"_cm_{n}"] = F.max(f"_bm_{n}").over(before)
    for n in maxes_before:
        carry[f"_cb_{n}"] = F.max(f"_bb_{n}").over(before)
    summary = summary.withColumns(carry)
    if seq_of_last:
        summary = summary.withColumns(
            {f"_cs_{n}": F.max(F.col("_off") + F.col(f"_bs_{n}")).over(before) for n in seq_of_last}
        )
    keep = ["_off"] + [c for c in summary.columns if c.startswith(("_carry", "_cc_", "_cm_", "_cb_", "_cs_"))]
    # Never NULL, so that the join puts no filter on this side's scan that the other side's lacks.
    places = [F.coalesce(F.col(c), F.lit("" if t == "string" else 0).cast(t)).alias(c) for c, t in summary.select(key, BUCKET).dtypes]
    out = b.join(summary.select(*places, *keep), [key, BUCKET], "left")

    first = F.col("_rn") == 1
    final = {}
    for c in lags:
        final[f"prev_{c}"] = F.when(first, F.col("_carry_last")[c]).otherwise(F.col(f"_lag_{c}"))
    for n in counts:
        final[n] = F.col(f"_cnt_{n}") + F.col(f"_cc_{n}")
    for n in maxes:
        final[n] = F.greatest(F.col(f"_max_{n}"), F.col(f"_cm_{n}"))
    for n in maxes_before:
        final[n] = F.greatest(F.col(f"_bef_{n}"), F.col(f"_cb_{n}"))
    for n in seq_of_last:
        final[n] = F.coalesce(F.col("_off") + F.col(f"_sol_{n}"), F.col(f"_cs_{n}"))
    if seq is not None:
        final[seq] = F.col("_off") + F.col("_rn")
    out = out.withColumns(final)
    drop = [c for c in out.columns if c.startswith("_") and c != BUCKET and c not in final]
    out = out.drop(*drop)
    if not keep_bucket:
        out = out.drop(BUCKET)
    return out


def runs(df: DataFrame, key: str, order: Sequence[str], conditions: Mapping[str, Column],
         hot: Sequence | None = None, **kw) -> DataFrame:
    """Marks maximal runs of consecutive rows meeting each condition.

    For every name, adds ``<name>_run``: for rows meeting the condition, the
    number of earlier rows of the key that did not (constant along a run and
    distinct between runs); NULL for other rows. Group by (key, <name>_run)
    to aggregate a run; the aggregation combines partially, so a long run of
    a busy vehicle does not land in one task."""
    scanned = ordered_scan(
        df, key, order,
        counts={f"_miss_{n}": ~F.coalesce(c, F.lit(False)) for n, c in conditions.items()},
        hot=hot, **kw,
    )
    return scanned.withColumns(
        {f"{n}_run": F.when(F.coalesce(c, F.lit(False)), F.col(f"_miss_{n}")) for n, c in conditions.items()}
    ).drop(*[f"_miss_{n}" for n in conditions])
