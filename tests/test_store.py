"""Stored tables: changes in one step, replayed batches, merging of small pieces."""

import pytest

from ampwise.sources import store as st
from ampwise.sources.store import Change, ChangedMeanwhile, Store


def rows(spark, *values):
    return spark.createDataFrame(list(values), "day string, id int, n int")


def content(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_a_change_shows_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "s")
    store = Store(spark, path)
    store.commit(Change("a", rows(spark, ("x", 1, 1), ("y", 2, 1), (None, 3, 1)), by="day"), Change("b", rows(spark, ("x", 1, 1))), batch=0)
    before = content(Store(spark, path).read("a"))
    assert before == [("x", 1, 1), ("y", 2, 1), (None, 3, 1)]

    # The writer dies after writing one table's rows and before the other's.
    write, calls = Store._write, []

    def failing(self, *args):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("the disk is gone")
        return write(self, *args)

    monkeypatch.setattr(Store, "_write", failing)
    with pytest.raises(OSError):
        store.commit(Change("a", rows(spark, ("x", 1, 2)), by="day", replace=["x"]), Change("b", rows(spark, ("x", 9, 9))), batch=1)
    monkeypatch.setattr(Store, "_write", write)
    held = Store(spark, path)
    assert content(held.read("a")) == before and held.batch == 0 and held.read("b").count() == 1 and len(held.unused()) == 1

    # The new content may be made from the old; emptied partitions are gone.
    held.commit(Change("a", held.read("a").where("day = 'x'").selectExpr("day", "id", "n + 1 n"), by="day", replace=["x", None]), batch=1)
    assert content(Store(spark, path).read("a")) == [("x", 1, 2), ("y", 2, 1)]
    assert content(Store(spark, path).read("a", ["y", "z"])) == [("y", 2, 1)]
    with pytest.raises(ChangedMeanwhile):
        store.commit(Change("b", rows(spark)))


def test_small_pieces_are_merged_and_the_newest_row_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "MERGE", 3)
    store = Store(spark, str(tmp_path / "s"))
    for n in range(10):
        store.commit(Change("all", rows(spark, ("x", n, n)), by="day"),
                     Change("last", rows(spark, ("x", n % 2, n), ("y" if n == 4 else "x", 7, n)), by="day", key=("id",), order="n"), batch=n)
    assert len(store.pieces("all")) <= 4 and len(store.pieces("last", ["x"])) <= 4
    again = Store(spark, store.path)
    assert content(again.read("all")) == [("x", n, n) for n in range(10)]
    assert content(again.read("last")) == [("x", 0, 8), ("x", 1, 9), ("x", 7, 9)]
    assert again.read("none", schema=again.read("all").schema).count() == 0
