"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two documents are linked if their fingerprints differ
in at most ``max_bits`` = 3 bits; groups are the connected components.

Candidates come from an inverted index over the eight byte positions. Three
differing bits touch at most three bytes, so a linked pair shares at least five
positional bytes; of any five positions, three lie in one half of the
fingerprint. The index is therefore kept by triples of positional bytes within
a half (8 keys for each distinct fingerprint), which only meets pairs that can
still reach the guaranteed count. Within a posting list shared bytes are
tallied, pairs that reach the minimum are verified bit by bit, and only a
spanning forest of the links leaves the task: as many groups as all pairs would
give, with fewer links than documents. Copies share a fingerprint and enter
the index once.

NULL, empty and word-free texts have fingerprint 0 and link like any other.
Rows that repeat a doc_id are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.llm.components import connected_components
from ampwise.llm.tables import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_SEED = 42
#: Stands for a NULL doc_id in a join.
NO_ID = -(1 << 63)
#: Bytes of one text that are cut into words at a time.
BLOCK_BYTES = 1 << 22


def _word_blocks(data: bytes, width: int):
    """Lists of words that together hold every run of ``width`` words once."""
    kept: list[bytes] = []
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        words = kept + data[at:end].split()
        at = end
        if at >= len(data) or len(words) >= width:
            yield words
            kept = words[len(words) - width + 1 :]
        else:
            kept = words


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text over its shingles of ``width`` words, as a signed 64-bit number."""
    ones, total = np.zeros(64, np.int64), 0
    for words in _word_blocks((text or "").encode().translate(LOWER), width):
        if not words or len(words) < width and total:
            continue
        n = max(1, len(words) - width + 1)
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes)
        starts = (ends - sizes)[:n].tolist()
        stops = (ends[-n:] - 1).tolist()
        digests = map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(HASH_SEED))
        hashes = np.fromiter(digests, np.uint64, n).astype(">u8")
        for i in range(0, n, 1 << 16):
            part = hashes[i : i + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
        total += n
    return int(np.packbits(2 * ones > total).view(">u8")[0].astype(np.int64)) if total else 0


def with_fingerprint(docs: DataFrame, width: int = 3, text: str = "text", out: str = "simhash") -> DataFrame:
    """``docs`` with the SimHash of each whole text."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn(out, simhash(F.col(text)))


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (parent, child) that connect whatever links within ``max_bits`` connect.
    Found members leave the list at once, so that dense groups take few passes."""
    links: list[tuple[int, int]] = []
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            apart = one ^ rest
            # Count filter on shared positional bytes, then the bits themselves.
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(apart[near]) <= max_bits
            if near.any():
                found = rest[near]
                links += zip(repeat(int(one)), found.tolist())
                queue += list(found)
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``prints`` (simhash, distinct) -> links (u, v) that connect all fingerprints
    within ``max_bits`` <= 3 bits of each other, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees pairs of at most 3 differing bits")
    masks = [sum(0xFF << 8 * p for p in c) for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)])
    index = prints.select("simhash", F.explode(keys).alias("k")).select("simhash", "k.*")
    index = index.repartition("i", "bytes").sortWithinPartitions("i", "bytes")

    def match(batches):
        held: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["i"].to_numpy() == rows["i"].iloc[-1]) & (rows["bytes"].to_numpy() == rows["bytes"].iloc[-1])
            held = rows[last]
            yield lists(rows[~last])
        if held is not None:
            yield lists(held)

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["simhash"].to_numpy(np.int64)
        i, key = rows["i"].to_numpy(), rows["bytes"].to_numpy()
        starts = np.flatnonzero(np.append(True, (i[1:] != i[:-1]) | (key[1:] != key[:-1]))) if len(rows) else np.zeros(0, int)
        sizes = np.diff(starts, append=len(rows))
        links: list[tuple[int, int]] = []
        for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            links += _forest(prints[at : at + n].view(np.uint64), max_bits)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["u", "v"])

    return index.mapInPandas(match, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, simhash, text_key, component_id, root) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach from the document,
    itself included; text_key is xxhash64 of the text and tells apart rows that
    repeat a doc_id. root, the group's least fingerprint, tells groups apart
    even where ids are NULL or repeated."""
    prints = with_fingerprint(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), width).drop("text")
    prints = stored(prints, "simhash")
    groups = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-groups")
    roots = connected_components(fingerprint_links(groups.select("simhash"), max_bits))
    groups = groups.join(roots, groups.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(least, "root").select("simhash", "component_id", "root")
    return prints.join(groups, "simhash").select("doc_id", "simhash", "text_key", "component_id", "root")


def one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the
    smallest doc_id, and one of the rows if several share that doc_id."""
    found = near_duplicates(docs, width, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key_"))
    kept = kept.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_key_"), "text_key_")
    keys = [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_key_"), F.xxhash64("text").alias("text_key_")]
    # The second step finds the rows where the join has put them: no further shuffle.
    rows = docs.select(F.struct(*docs.columns).alias("row"), *keys).join(kept, ["doc_key_", "text_key_"], "left_semi")
    return rows.dropDuplicates(["doc_key_", "text_key_"]).select("row.*")
