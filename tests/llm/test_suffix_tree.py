"""Text probabilities against plain counts. All texts are made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ampwise.llm import suffix_tree
from ampwise.llm.suffix_tree import DEPTH, SYMBOLS
from ampwise.llm.tables import stored


def texts(n=300, seed=2):
    """Two invented languages, whose words follow each other only within a text."""
    r = random.Random(seed)
    words = [["the", "Of", "cat", "sat", "on", *[f"{r.randrange(900)}ing" for _ in range(200)]], ["der", "und", "Hund", *[f"{r.randrange(900)}ung" for _ in range(200)]]]
    return [" ".join(r.choices(words[i % 2], [40] * 3 + [1] * (len(words[i % 2]) - 3), k=r.randint(1, 60))) for i in range(n)]


def tokens(text):
    return [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in (text or "").encode().split()] + [None]


def test_scores_and_counts(spark):
    made = texts()
    rows = [(i, t) for i, t in enumerate([*made, None, "", " \t\n", "É É é x", "a\0 a", "x" * 3000])] + [(None, made[1]), (None, "new words"), (3, made[5]), (3, made[5])]
    # A text beyond the block size, which is counted and scored in parts.
    rows.append((1000, " ".join(made[:120]) * 130))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, score string")
    learned = F.col("doc_id") % 5 != 1
    counts = Counter(w for i, t in rows if i is not None and i % 5 != 1 for w in tokens(t))
    n, distinct = sum(counts.values()), len(counts)
    want = sorted((i is None, i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                   sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in tokens(t))) for i, t in rows if i is not None)
    found = suffix_tree.text_scores(docs, learned).collect()
    got = sorted((False, *r[:5]) for r in found if r.doc_id is not None)
    assert len(found) == len(rows) and [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-9)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 1 and r.doc_id < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    same = [r.score for r in found if r.doc_id == 3]
    assert len(same) == 3 and len({round(s, 6) for s in same}) == 2


def test_parts_of_a_text_begin_with_the_words_before(monkeypatch):
    text = " ".join(texts(50))
    parts = []
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 100)
    for data, lead, last in suffix_tree._parts(text):
        parts += data.split()[lead:]
        assert lead in (0, DEPTH)
    assert parts == text.lower().encode().split() and last


def test_chunks_are_stored_one_by_one(spark):
    """A reader that takes in many chunks at once would need memory for all of them."""
    docs = spark.createDataFrame([(i, "a b") for i in range(6)], "doc_id bigint, text string").repartition(1)
    rows = stored(docs, "large-rows", large_rows=True)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in rows.inputFiles()]
    assert sum(g.num_rows for g in groups) == 6 and all(g.row_group(k).num_rows == 1 for g in groups for k in range(g.num_row_groups))


def test_slices_hold_every_piece_once(monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 10)
    pieces = pa.array([b"x" * n for n in (3, 3, 3, 3, 40, 0, 1, 9, 9)])
    parts = list(suffix_tree._slices(pieces))
    assert [v for p in parts for v in p.to_pylist()] == pieces.to_pylist() and len(parts) > 3
    assert max(sum(map(len, p.to_pylist()[1:])) for p in parts) <= 40


def test_distributions_add_up_to_one(spark):
    r = np.random.default_rng(5)
    rows = []
    for _ in range(50):
        first = r.integers(1, 4)
        rows.append((True, bytes([0] * DEPTH) + bytes(((first + np.arange(200) * r.integers(1, 3)) % 5 + 1).astype(np.uint8)) + b"\0"))
    pieces = spark.createDataFrame(rows, "learned boolean, symbols binary")
    seen = np.bincount(np.frombuffer(b"".join(x[1][DEPTH:] for x in rows), np.uint8), minlength=SYMBOLS)
    tree = suffix_tree.grow(pieces, seen + 0.5)
    for log_p in tree.log_p:
        assert np.allclose((10 ** log_p[1:]).sum(1), 1)
    # After two symbols the step, and so the next symbol, is certain.
    assert tree.score(np.frombuffer(rows[0][1], np.uint8))[DEPTH + 3 : -1].min() > -0.1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert suffix_tree.text_scores(docs, F.lit(True)).count() == 0


def test_rare_words_are_contexts_of_their_own(spark):
    """Each of many rare words, all of one class, has its own follower; so has each pair of them."""
    rare = [f"{k}xing" for k in range(400)]
    rows = [(k, f"{w} {k}yed") for k, w in enumerate(rare)] * 4
    rows += [(1000 + k, f"{w} {k}yed") for k, w in enumerate(rare[:50])] + [(2000 + k, f"{w} {k + 1}yed") for k, w in enumerate(rare[:50])]
    pairs = [(a, b, (3 * a + b) % 9) for a in range(9) for b in range(9)]
    rows += [(3000, f"{a}aing {b}bing {c}cing") for a, b, c in pairs] * 6
    rows += [(4000, f"{a}aing {b}bing {c}cing") for a, b, c in pairs] + [(5000, f"{a}aing {b}bing {(c + 1) % 9}cing") for a, b, c in pairs]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = suffix_tree.text_scores(docs, ~F.col("doc_id").between(1000, 2999) & (F.col("doc_id") < 4000)).collect()
    known, swapped, known_pairs, swapped_pairs = ([r.score for r in found if r.doc_id // 1000 == k] for k in (1, 2, 4, 5))
    assert min(known) > max(swapped) + 1 and min(known_pairs) > max(swapped_pairs) + 0.5
