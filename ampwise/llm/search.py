"""Exact search for the vectors with the largest inner products.

Vectors are integers here (``quantised``). They are dealt into blocks, and each
block is an inverted index: a posting list for each dimension, cut into segments by
the magnitude of the component. A block of queries goes through the segments in
descending order of that impact and adds up partial scores. What the rest can
still add is at most the query's length times the length of the vector's
unread part, so after each impact level some vectors are proven out. Reading
stops once few pairs remain possible, and only these are scored exactly; without such a
proof it goes on to the end. Ties go to the smaller id, and all of them are kept
until ids decide.

Queries are repeated for each group of blocks, never sent whole to all tasks.
Vectors that are NULL, or hold NULL or non-finite components, take no part;
shorter vectors count as filled up with zeros. Rows with a query's own id are not its
candidates. If several rows have one query id, the least vector is the query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampwise.llm.tables import stored

BLOCK_ROWS, QUERY_ROWS, GROUP_BLOCKS = 8192, 512, 8
LEVELS = 8
#: Reading stops when no more than this share of the pairs is still possible.
POSSIBLE = 1 / 64


def quantised(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) for each component; NULL if the vector takes no part."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        impact = np.abs(vectors)
        self.levels: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]] = []
        edges = np.linspace(0, impact.max(initial=0) + 1, LEVELS + 1)[::-1]
        for high, low in zip(edges, edges[1:]):
            here = (impact < high) & (impact >= low) & (impact > 0)
            segments = [(d, rows, vectors[rows, d]) for d in range(vectors.shape[1]) if len(rows := np.flatnonzero(here[:, d]))]
            unread = np.sqrt((np.where(impact < low, vectors, 0) ** 2).sum(1))
            self.levels.append((segments, unread))

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, row, score) of every pair that may be among the query's k best here, ties included."""
        width = self.vectors.shape[1]
        sums = np.zeros((len(self.ids), len(queries)))
        own = self.ids[:, None] == query_ids
        sums[own] = -np.inf
        length = np.sqrt((queries**2).sum(1))
        by_dim = np.ascontiguousarray(queries.T)
        for segments, unread in self.levels:
            for d, rows, values in segments:
                sums[rows] += values[:, None] * by_dim[d]
            # A little slack for the rounding of the square roots.
            slack = unread[:, None] * length * (1 + 1e-9) + 1e-6 * (unread[:, None] > 0)
            low = sums - slack
            least = np.partition(low, len(low) - k, axis=0)[len(low) - k] if len(low) > k else np.full(len(queries), -np.inf)
            possible = (sums + slack >= least) & ~own
            if possible.sum() <= POSSIBLE * possible.size:
                break
        rows, which = np.nonzero(possible)
        scores = np.zeros(len(rows), np.int64)
        for i in range(0, len(rows), 1 << 16):
            part = slice(i, i + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", self.vectors[rows[part], :width].astype(np.int64), queries[which[part]].astype(np.int64))
        return which, rows, scores


def _padded(data: bytes, n: int, width: int) -> np.ndarray:
    own = np.frombuffer(data, np.float64).reshape(n, -1)
    return np.pad(own, ((0, 0), (0, width - own.shape[1])))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors (id, v), each a row of two byte arrays."""

    def pack(batches):
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= rows:
                joined = pd.concat(held, ignore_index=True)
                yield block(joined[:rows])
                held = [joined[rows:]]
        if sum(map(len, held)):
            yield block(pd.concat(held, ignore_index=True))

    def block(part: pd.DataFrame) -> pd.DataFrame:
        width = max(1, part["v"].map(len).max())
        matrix = np.zeros((len(part), width))
        for row, v in zip(matrix, part["v"]):
            row[: len(v)] = v
        return pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()], "data": [matrix.tobytes()]})

    return vectors.mapInPandas(pack, "ids binary, data binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``vectors`` and ``queries`` (id, v: whole numbers) -> (query_id, rank, id, score)."""
    vectors = vectors.where("v IS NOT NULL AND id IS NOT NULL")
    queries = queries.where("v IS NOT NULL AND id IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))
    number = F.monotonically_increasing_id()
    blocks = stored(_packed(vectors, BLOCK_ROWS).withColumn("block", number), "search-blocks")
    asked = stored(_packed(queries, QUERY_ROWS), "search-queries")
    groups = max(1, -(-blocks.count() // GROUP_BLOCKS))
    blocks = blocks.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("group"))

    def search(batches):
        last, index = None, None
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                width = max(len(row.data) // len(ids), len(row.query_data) // len(query_ids)) // 8
                if last != (row.block, width):
                    last, index = (row.block, width), ImpactIndex(ids, _padded(row.data, len(ids), width))
                which, rows, scores = index.top(query_ids, _padded(row.query_data, len(query_ids), width), k)
                order = np.lexsort((ids[rows], -scores, which))
                which = which[order]
                first = np.searchsorted(which, which)
                order = order[np.arange(len(order)) - first < k]
                yield pd.DataFrame({"query_id": query_ids[which[np.arange(len(which)) - first < k]], "id": ids[rows[order]], "score": scores[order]})

    found = blocks.join(asked, "group").select("block", "ids", "data", "query_ids", "query_data")
    found = found.mapInPandas(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
