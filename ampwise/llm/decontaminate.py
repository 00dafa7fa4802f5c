"""Removal of benchmark text from training documents, in Spark's own functions.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lowered. Every ``n`` = 13 consecutive words of a benchmark item are a window;
a shorter item is one window.

Each document word starts one window for each window length in use. Documents are
scanned in blocks of ``BLOCK`` window starts: four words of each window are
hashed, the hash is looked up in the broadcast set of benchmark windows, and all
words are compared only where it is known. Texts are neither shuffled nor read
again. A benchmark of more than ``broadcast_windows`` windows is sent in parts of
that size, with a scan for each.

Words inside a confirmed window are hit; a document is contaminated if at least
one word in ``share`` = 20 is.

NULL texts and ids are allowed: a NULL text has no words, rows that repeat a
doc_id are told apart by their text, and equal rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampwise.llm.tables import stored

WINDOW = 13
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows of some 100 bytes each that are sent to every executor at once.
BROADCAST_WINDOWS = 500_000
#: Window starts of a document that share a row, whose words are copied for each of them.
BLOCK = 32


def words(text: str = "text") -> Column:
    return F.filter(F.split(F.translate(F.col(text), UPPER, LOWER), GAPS + "+"), lambda w: w != "")


def window_keys(texts: DataFrame) -> DataFrame:
    """``texts`` (words, n and any others) with the place (from 0) and hash of each
    window of n words. The first, last and two inner words are hashed."""
    thirds = texts.where(F.size("words") >= F.col("n")).withColumn("third", (F.col("n") / 3).cast("int"))

    def key(i: Column) -> Column:
        at = (i, i + F.col("third"), i + 2 * F.col("third"), i + F.col("n") - 1)
        return F.xxhash64("n", *[F.get("words", place) for place in at])

    keys = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("n")), key)
    return thirds.select(*texts.columns, F.posexplode(keys).alias("place", "key"))


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """(window, n, key, items) for each distinct window of the items (item_id, text)."""
    items = benchmark.select("item_id", words().alias("words")).where(F.size("words") > 0)
    found = window_keys(items.withColumn("n", F.least(F.size("words"), F.lit(n))))
    window = F.slice("words", F.col("place") + 1, F.col("n")).alias("window")
    return found.groupBy(window, "n", "key").agg(F.collect_set("item_id").alias("items"))


def hits(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """(doc_id, text_key, hit_words, items) for each document with a benchmark window:
    the places (from 1) of its hit words and the ids of the items they belong to."""
    windows = stored(benchmark_windows(benchmark, n), "benchmark-windows")
    # At most n rows.
    lengths = {r["n"]: r["size"] for r in windows.groupBy("n").agg(F.sum(F.size("items") + 1).alias("size")).collect()}
    parts = max(1, -(-sum(lengths.values()) // (2 * broadcast_windows)))

    each = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words().alias("words"))
    each = each.select("*", F.explode(F.array(*[F.lit(k) for k in sorted(lengths) or [n]])).alias("n")).where(F.size("words") >= F.col("n"))
    blocks = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("n"), F.lit(BLOCK)), lambda first: F.struct(
        first.alias("first"), F.slice("words", first + 1, F.col("n") + BLOCK - 1).alias("words")))
    starts = window_keys(each.select("doc_id", "text_key", "n", F.inline(blocks)))

    found = None
    for part in range(parts):
        known = windows.select("key", "window", "items").where(F.pmod("key", F.lit(parts)) == part)
        # Not written as an equality, which would become a join key and be computed for every window.
        same = F.array_contains(F.array(F.slice("words", F.col("place") + 1, F.col("n"))), F.col("window"))
        hit = starts.join(F.broadcast(known), "key").where(same)
        hit = hit.select("doc_id", "text_key", F.struct((F.col("first") + F.col("place") + 1).alias("start"), "n").alias("at"), "items")
        found = hit if found is None else found.union(hit)
    places = F.transform(F.collect_set("at"), lambda at: F.sequence(at["start"], at["start"] + at["n"] - 1))
    return found.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(places))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, share: int = 20,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, items, contaminated) for every row of ``docs``."""
    found = hits(docs, benchmark, n, broadcast_windows).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD + "+")), F.lit(0)).cast("bigint").alias("n_words"))
    on = counted["doc_id"].eqNullSafe(found["hit_id"]) & (counted["text_key"] == found["hit_key"])
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("bigint")
    out = counted.join(found, on, "left").select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), "items")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs`` without the contaminated documents; all others as they are."""
    bad = contamination(docs, benchmark, n, share).where("contaminated")
    bad = stored(bad.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")), "contaminated").distinct()
    on = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_key"])
    return docs.join(bad, on, "left_anti")


def without_spans(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words, and the gaps that follow them, cut out of their texts."""
    found = stored(hits(docs, benchmark, n).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "hit_words"), "hits")
    on = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_key"])
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    pieces = F.when(found["hit_words"].isNotNull(), F.regexp_extract_all(docs["text"], F.lit(f"({WORD}+{GAPS}*)")))
    rows = docs.join(found, on, "left").select(row, found["hit_words"], pieces.alias("pieces"))
    left = F.array_except(F.sequence(F.lit(1), F.size("pieces")), F.col("hit_words"))
    cut = F.concat(F.regexp_extract("row.text", f"^{GAPS}*", 0), F.array_join(F.transform(left, lambda i: F.get("pieces", i - 1)), ""))
    text = F.when(F.col("hit_words").isNull(), F.col("row.text")).otherwise(cut)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
