"""Packing of tokenised documents into sequences of fixed capacity.

A document's tokens end with a separator. Only documents longer than the
capacity are cut, into full pieces with a shorter first one.

Packing is best fit, in rounds: pieces are taken by descending length, all
pieces of a length are matched at once with the smallest gaps that hold them,
the gaps shrink, and the next sweep deals with what is left; new sequences
open when no gap is large enough. Pieces of equal length are interchangeable, and
so are equal gaps, so the sweeps run over counts by length: at most
``capacity`` rows, however many documents there are. Which piece goes where
follows from its rank among those of its length. Ranks are found in parallel:
within salted parts of a length, plus the sizes of the parts before. Full pieces
need no rank: each is a sequence of its own, with a negative number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampwise.llm.bpe import BatchEncoder
from ampwise.llm.tables import stored

CAPACITY = 2048
SEPARATOR = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Parts of one length that are ranked by tasks of their own: at least this many, and more for many pieces.
SALTS, ROWS_PER_SALT = 64, 1_000_000


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, separator: int = SEPARATOR, with_ids: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) -> a row for each piece: doc_id, piece, start, length and
    the CRC-32 of its ids as 32-bit numbers; ``with_ids`` adds these bytes as ``ids``.
    A NULL text is empty: its only token is the separator."""
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        # The task's own, so that a worker that goes on to other work doesn't keep its tables and known words.
        own_encoder = BatchEncoder(spec.value)
        for batch in batches:
            texts, at = batch["text"].fillna("").tolist(), 0
            for counts, ids in own_encoder.batches(texts):
                rows = []
                ends = np.cumsum(counts)
                doc_ids = batch["doc_id"].iloc[at : at + len(counts)]
                at += len(counts)
                for doc_id, end, n in zip(doc_ids, ends.tolist(), counts.tolist()):
                    own = np.append(ids[end - n : end], separator).astype("<u4")
                    n += 1
                    stops = range(n % capacity or capacity, n + 1, capacity) if n > capacity else (n,)
                    start = 0
                    for piece, stop in enumerate(stops):
                        data = own[start:stop].tobytes()
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(data), *[data] * with_ids))
                        start = stop
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids binary" * with_ids)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places ``counts`` pieces of each length. Rows (length, rank, n, sequence, offset): the n
    pieces from that rank on go to consecutive sequences, each at that offset."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, how many)
    sizes: list[int] = []
    plan, opened = [], 0

    def add(gap: int, first: int, n: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            used = min(n, left)
            plan.append((length, rank, used, first, capacity - gap))
            if n > used:
                add(gap, first + used, n - used)
            if gap > length:
                add(gap - length, first, used)
            rank, left = rank + used, left - used
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others; a stored table, as it is
    read twice) with sequence_id and offset."""
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    shorter = pieces.where(F.col("length") < capacity)
    salts = max(SALTS, shorter.count() // ROWS_PER_SALT)
    salted = shorter.withColumn("salt_", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    parts = stored(salted.groupBy("length", "salt_").agg(F.count("*").alias("n_")), "packing-parts")
    # A row for each length: at most ``capacity``.
    plan = best_fit({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n_").alias("n")).collect()}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    sent = pieces.sparkSession.sparkContext.broadcast(plan)

    before = Window.partitionBy("length").orderBy("salt_").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "salt_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"))
    within = Window.partitionBy("length", "salt_").orderBy("doc_id", "piece")
    ranked = salted.withColumn("rank_", F.row_number().over(within) - 1).join(parts, ["length", "salt_"])

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = sent.value
        key = (plan[:, 0] << 48) + plan[:, 1]
        at = np.searchsorted(key, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    placed = ranked.withColumn("place_", place("length", F.col("rank_") + F.col("before_")))
    return placed.select(*pieces.columns, "place_.sequence_id", "place_.offset").union(full)


def packed_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place."""
    return pack(stored(token_pieces(docs, path, capacity, with_ids=with_ids), "token-pieces"), capacity)
