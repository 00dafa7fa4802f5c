"""Stored tables that change in one step.

A store is a folder of tables. Every write adds Parquet files in a sub-folder of its own,
partitioned by one column, and no file is changed afterwards. Which of these
pieces make up each partition of each table stands in one small file,
``current``, which a writer replaces by renaming a new one over it. So readers
see all of a change, to several tables at once, or nothing of it, and a
writer that dies halfway leaves the tables as they were.

Streams commit the number of the micro-batch with its rows: a batch that is
replayed after a failure finds its number there and adds nothing.

Small pieces are merged as they pile up: ``MERGE`` pieces of a partition that are
alike in age become one. However long a stream has run, a partition has a few
pieces, and every row was rewritten a few times. A table may have a key: then
the row with the largest ``order`` column counts for each key, and merging drops the others.

One writer at a time may change a store; a second one that began before the
first was done fails and can start again. Pieces that are no longer in use stay
on disk for readers that still use them; ``unused`` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE = 8
NULL = "__HIVE_DEFAULT_PARTITION__"
CURRENT, PIECE = "current", "piece"


class ChangedMeanwhile(RuntimeError):
    """Another writer changed the store since it was opened."""


@dataclass
class Change:
    """Rows to add to ``table``; ``replace`` names partitions that they replace (all of them: None in a list)."""
    table: str
    rows: DataFrame
    by: str | None = None
    replace: Collection = ()
    key: tuple[str, ...] = ()
    order: str | None = None


def partition_name(value) -> str:
    return NULL if value is None else str(value)


def newest(rows: DataFrame, key: Iterable[str], order: str) -> DataFrame:
    """For each key the row with the largest ``order``."""
    rest = [c for c in rows.columns if c not in key]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("r"))
    return last.select(*[c if c in key else F.col(f"r.{c}").alias(c) for c in rows.columns])


class Store:
    """The tables of the folder ``path`` as they stand when it is opened or committed to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._load()

    # -- the list of pieces

    def _hadoop(self, name: str):
        fs = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        place = fs.Path(f"{self.path}/{name}" if name else self.path)
        system = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, system, system.makeQualified(place)

    def _stored(self) -> dict:
        _, system, place = self._hadoop(CURRENT)
        if not system.exists(place):
            return {"version": 0, "batch": -1, "tables": {}}
        stream = system.open(place)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _load(self) -> None:
        self.state = self._stored()

    def _switch(self, state: dict) -> None:
        fs, system, place = self._hadoop(CURRENT)
        fresh = self._hadoop(f"{CURRENT}-{uuid.uuid4().hex}")[2]
        stream = system.create(fresh)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if self._stored()["version"] != self.state["version"]:
            raise ChangedMeanwhile(self.path)
        overwrite = self.spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
        overwrite[0] = fs.Options.Rename.OVERWRITE
        fs.FileContext.getFileContext(place.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()).rename(fresh, place, overwrite)
        self.state = state

    @property
    def batch(self) -> int:
        """The last micro-batch whose rows are in the store; -1 before the first."""
        return self.state["batch"]

    def pieces(self, table: str, partitions: Collection | None = None) -> list[str]:
        """Folders that hold the table's rows, or those of some partitions."""
        parts = self.state["tables"].get(table, {}).get("parts", {})
        names = None if partitions is None else {partition_name(p) for p in partitions}
        return [folder for name, held in parts.items() if names is None or name in names for folder, _ in held]

    # -- reading and writing

    def __contains__(self, table: str) -> bool:
        return table in self.state["tables"]

    def read(self, table: str, partitions: Collection | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The table, or the rows of some of its partitions only. A table that was never
        written is empty and needs a ``schema``."""
        held = self.state["tables"].get(table)
        if held is None:
            return self.spark.createDataFrame([], schema)
        rows = self._rows(held, self.pieces(table, partitions))
        return newest(rows, held["key"], held["order"]) if held["key"] else rows

    def _rows(self, held: dict, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(held["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[f"{self.path}/{f}" for f in folders])
        return found.select(*schema.names)

    def _write(self, rows: DataFrame, by: str | None) -> dict[str, str]:
        """Writes a piece; returns its folder for each partition."""
        piece = f"{PIECE}={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(f"{self.path}/{piece}")
        if not by:
            return {"": piece}
        _, system, place = self._hadoop(piece)
        names = [f.getPath().getName() for f in system.listStatus(place) if f.isDirectory()]
        return {n.split("=", 1)[1]: f"{piece}/{n}" for n in names if n.startswith(f"{by}=")}

    def commit(self, *changes: Change, batch: int | None = None) -> None:
        """Makes all changes at once. The rows may come from this store: its files stay as they are."""
        state = json.loads(json.dumps(self.state))
        state["version"] += 1
        if batch is not None:
            state["batch"] = batch
        for c in changes:
            held = state["tables"].setdefault(c.table, {
                "schema": c.rows.schema.jsonValue(), "by": c.by, "key": list(c.key), "order": c.order, "parts": {}})
            rows = c.rows.select(*[f["name"] for f in held["schema"]["fields"]])
            for name in list(held["parts"]) if None in c.replace and not c.by else map(partition_name, c.replace):
                held["parts"].pop(name, None)
            for name, folder in self._write(rows, held["by"]).items():
                held["parts"].setdefault(name, []).append([folder, 0])
            self._merge(held)
        self._switch(state)

    def _merge(self, held: dict) -> None:
        """Merges pieces of partitions that have ``MERGE`` of one level into one of the next."""
        level = 0
        while any(at >= level for pieces in held["parts"].values() for _, at in pieces):
            crowded = {name: old for name, pieces in held["parts"].items() if len(old := [f for f, at in pieces if at == level]) >= MERGE}
            if crowded:
                rows = self._rows(held, [f for folders in crowded.values() for f in folders])
                if held["key"]:
                    rows = newest(rows, held["key"], held["order"])
                made = self._write(rows.hint("rebalance", *[held["by"]] * bool(held["by"])), held["by"])
                for name, old in crowded.items():
                    held["parts"][name] = [p for p in held["parts"][name] if p[0] not in old] + [[made[name], level + 1]]
            level += 1

    def unused(self) -> list[str]:
        """Pieces in the folder of which no table has any part now."""
        _, system, place = self._hadoop("")
        used = {folder.split("/")[0] for table in self.state["tables"] for folder in self.pieces(table)}
        found = [f.getPath().getName() for f in system.listStatus(place)]
        return sorted(f for f in found if f.startswith(f"{PIECE}=") and f not in used)
