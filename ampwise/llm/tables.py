"""Tables that the operators keep between steps, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ampwise.plans.workspace import run_folder


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Writes ``df`` once to a new folder and reads it back: later steps neither
    compute it again nor depend on the executors that made it, and the
    optimizer knows its size.

    Parquet holds a row group in memory while it is written, and its readers take in
    thousands of rows at once. ``large_rows``, of some megabytes each, are therefore
    row groups of their own."""
    path = run_folder(df.sparkSession, name)
    writer = df.write.option("parquet.block.row.count.limit", 1) if large_rows else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
