"""Readers of the stored tables and of the landed responses.

Each reader applies an explicit schema and selects only the named columns,
so Catalyst prunes the Parquet scan to what the caller uses and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampwise import schemas
from ampwise.functions.columns import epoch_ms_to_timestamp, nan_to_null


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Stored telemetry exactly as held: all ten columns, NaN kept."""
    return read_parquet(spark, path, schemas.TELEMETRY)


def read_distance(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.DISTANCE)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.RESPONSES)


def clean_metrics(df: DataFrame, metrics=schemas.METRICS) -> DataFrame:
    """NaN readings become NULL, so that comparisons never fire on them."""
    present = [m for m in metrics if m in df.columns]
    return df.withColumns({m: nan_to_null(m) for m in present})


def typed_telemetry(telemetry: DataFrame) -> DataFrame:
    """The cleaned read every analysis starts from: NaN as NULL and a UTC
    timestamp next to the epoch milliseconds. Sentinels and case are kept."""
    return clean_metrics(telemetry).select(
        "id",
        "timestamp_ms",
        epoch_ms_to_timestamp("timestamp_ms").alias("timestamp"),
        "vehicle_id",
        *schemas.METRICS,
        "created_at",
    )


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per API call: a landed line may be stored more than once, and
    all copies of a request_seq are identical, so any copy will do.

    Calls are dealt out first: dropping copies sorts the bodies, and so it sorts
    what one task is dealt, once, instead of all that a task reads and then again."""
    return responses.repartition("request_seq").dropDuplicates(["request_seq"])


def landed_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed API calls from a folder of Parquet or JSON-lines files."""
    if fmt == "json":
        return spark.read.schema(schemas.RESPONSES).json(path)
    return read_responses(spark, path)
