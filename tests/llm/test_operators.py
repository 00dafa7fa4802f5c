"""Operators for training data against plain Python versions. All texts are made up for the tests."""

import functools
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ampwise.llm import chat, decontaminate, language, packing, repeats, search, simhash, tokens, toxicity, warc
from ampwise.llm.bpe import BatchEncoder
from ampwise.plans.workspace import materialize

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " ", "'", "it's  we'll\n\n x ", "<|endoftext|> a <|endoftext|>", "ΑΣ İ é ½²Ⅷ 123", "aaaaaaaaaaa", "\U0010ffff b", "日本 한국 🙂", "x" * 5000]


def corpus(spark, n=60, seed=1):
    r = random.Random(seed)
    words = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa", "w1", "w2"]
    texts = [" ".join(r.choices(words, k=r.randint(1, 80))) for _ in range(n)]
    texts += [texts[3], texts[4] + " end", texts[5][:60] + " between " + texts[6], *ODD]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, texts[8], None, None, None)], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    path = tokens.tokenizer_file(name)
    texts = [t or "" for t in ODD] + [" 's't x'll", "a\n b", "  a  ", "\n a\n\nb  \n"]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as f:
        got = [list(x) for n, ids in BatchEncoder(f.read()).batches(texts) for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == want


def test_fingerprints_and_groups(spark):
    rows = {r.text_key: r for r in simhash.near_duplicates(corpus(spark)).collect()}
    texts = {r.k: (r.doc_id, r.text) for r in corpus(spark).select(F.xxhash64("text").alias("k"), "doc_id", "text").collect()}
    for key, (_, text) in texts.items():
        words = (text or "").encode().translate(simhash.LOWER).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[key].simhash % 2**64 == want
    kept = simhash.one_of_each(corpus(spark))
    assert kept.count() == len({r.root for r in rows.values()})


def test_groups_without_an_id_of_their_own_keep_a_document(spark):
    r = random.Random(6)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(40)) for _ in range(7)]
    rows = [(None, t) for t in texts[:3]] + [(5, t) for t in texts[3:6]] + [(None, texts[6]), (8, texts[6]), (None, texts[0]), (5, texts[3]), (9, texts[3])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*rows[:6], (8, texts[6])], key=str)


def test_dense_and_chained_fingerprints(spark):
    chain = [sum(1 << b for b in range(i)) for i in range(0, 60, 3)]
    far = [0xF0F0F0F0F0F0F0F0 - 2**64, 0x0F0F0F0F0F0F0F0F]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in chain + far], "simhash bigint"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {found[c] for c in chain} == {0} and not set(far) & set(found)


def separate_passages(spark):
    """Documents in partitions of their own that hold a passage once, or several times."""
    r = random.Random(4)
    one, two = ("".join(r.choices("abcdefghij klmnop", k=600)) for _ in range(2))
    parts = [[(10, f"{one} between {one} and {two}{two} end"), (11, f"{one}{one}")], [(3, f"start {one}")], [(7, f"{two} {one[:200]}")],
             [(12, f"{two} here {two}")], [(12, f"{two} there {two}")]]
    tables = [spark.createDataFrame(p, "doc_id bigint, text string").coalesce(1) for p in parts]
    return functools.reduce(DataFrame.union, tables)


@pytest.mark.parametrize("made", [corpus, separate_passages])
def test_repeated_strings_are_cut(spark, made):
    docs = made(spark)
    got = sorted((r.doc_id is None, r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeated(docs).collect() if r.doc_id is not None)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None]
    want = []
    for i, text in rows:
        before = {t[k : k + 50] for j, t in rows if j < i for k in range(len(t) - 49)}
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if text[k : k + 50] in before:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not p for p, g in zip([0, *gone], gone))
        want.append((False, i, sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(want) and sum(w[2] for w in want) > 100


def test_benchmark_text_is_found(spark):
    text = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    bench = spark.createDataFrame([(1, text), (2, "short ITEM"), (3, None), (4, "...")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "x, " + text.upper() + "! y"), (2, "a short-item b"), (3, "one two three"), (4, None), (4, "short item")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in decontaminate.contamination(docs, bench).collect())
    assert got == [(1, 16, 14, True), (2, 4, 2, True), (3, 3, 0, False), (4, 0, 0, False), (4, 2, 2, True)]
    assert sorted(r.text or "" for r in decontaminate.without_spans(docs, bench).collect()) == ["", "", "a b", "one two three", "x, y"]
    assert decontaminate.without_contaminated(docs, bench).count() == 2
    assert decontaminate.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("broadcast_windows", [40, 1000])
def test_benchmark_hits_equal_brute_force(spark, broadcast_windows):
    docs = corpus(spark)
    texts = [r.text for r in docs.collect() if r.text]
    # Long items, short ones of several lengths, one that is repeated, and one word that many documents have.
    items = [*texts[:4], texts[5][:90], "Alpha beta", "w1, W2; gamma", "zeta", "zeta", "it s we ll", "nowhere", None, "-"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = {}
    for i, item in enumerate(items):
        own = split(item)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(i)
    want = []
    for r in docs.collect():
        own, hit, found = split(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(own[k : k + n])]
        want.append((str(r.doc_id), len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    got = decontaminate.contamination(docs, bench, broadcast_windows=broadcast_windows).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"] or []), r.contaminated) for r in got) == sorted(want)


def test_chat_windows_keep_budget_and_train_each_answer_once(spark):
    # Invented turns; some hold strings that chat templates use as marks.
    rows = [(1, 0, "system", "be <|im_start|> kind")] + [(1, i, ("assistant", "user")[i % 2], f"{i} <\\s> </s>[INST] " + "word " * 40) for i in range(1, 40)]
    rows += [(None, 0, None, None), (2, 0, "user", ""), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.chat_windows(turns, budget=512, system=64, history=96, longest=96)
    assert windows.agg(F.max("n_tokens")).first()[0] <= 512 and windows.where("conv_id = 1").count() > 3
    back = chat.read_windows(windows).where("conv_id = 1").orderBy("window").collect()
    assert [(t.role, t.text) for r in back for t in r.turns] == [r[2:] for r in rows[:40]]
    assert [t for r in back for t in r.trained] == [r[3] for r in rows[:40] if r[2] == "assistant"]
    assert all("be <\\|im_start|> kind" in r.formatted for r in windows.where("conv_id = 1").collect())


def test_chat_windows_keep_budget_in_real_tokens(spark):
    # Invented turns in a script with more than a token for four bytes.
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} 日本語の文章 7391 " * 3) for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    counter = Tokenizer.from_file(path)
    count = F.udf(lambda t: len(counter.encode(t, add_special_tokens=False).ids), "bigint")
    counted = materialize(turns.withColumn("count", count(chat.written(F.col("role"), F.col("text")))))
    sizes = {name: [len(counter.encode(r.formatted, add_special_tokens=False).ids) for r in chat.chat_windows(counted, 1024, 128, 192, 192, **how).collect()]
             for name, how in {"estimated": {}, "counted": {"tokens": "count"}}.items()}
    assert max(sizes["counted"]) <= 1024 < max(sizes["estimated"])


def test_packing_is_gapless_and_tight(spark):
    got = packing.packed_documents(corpus(spark), tokens.tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    places = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64 and len(places) <= 1.1 * sum(places.values()) / 64 + 1


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(0, 0.3, (300, 8))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 8), (951, [None, 1.0])]
    table = spark.createDataFrame(rows, "id bigint, e array<double>").select("id", search.quantised("e").alias("v"))
    got = {(x.query_id, x.rank): (x.id, x.score) for x in search.top_k(table, table.where("id % 50 = 0")).collect()}
    whole = np.floor(256 * vectors).astype(int)
    for q in range(0, 300, 50):
        s = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, s[i]) for i in best]


@pytest.mark.parametrize("range_bytes", [997, 1 << 20])
def test_archives_by_ranges(spark, tmp_path, range_bytes):
    # The third payload is a stored gzip magic number among noise.
    pages = [(1, "http://a/ b", "p" * 200), (2, None, "p" * 200), (3, "u\r\n", "\x1f\x08 noise" * 30), (4, "u", None), (5, "u", "tiny"), (6, "u", "tiny")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    files = warc.write_archives(warc.with_revisits(df), f"file://{tmp_path}/archives")
    got = {r.record_id: r for r in warc.read_archives(files, range_bytes).collect()}
    assert len(got) == 6 and {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_length, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert i == 2 or bytes(got[i].payload) == data


def test_models_on_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language.with_language(docs, language.train(docs.where(~language.held_out())))
    right, n = found.where(language.held_out()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100
    assert found.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != "und")).isEmpty()
    texts = [f"plain words number {i} " + ("such a rotten fool " if i % 2 else "such a pleasant day ") * 3 for i in range(300)]
    model = toxicity.fit(texts[:200], [i % 2 for i in range(200)], 0.5)
    scores = model.predict([*texts[200:], "", "?"])
    assert scores[1:100:2].min() > 0.5 > scores[0:100:2].max()


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, "alpha beta")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Names that the operators use for results or on the way.
    clashing = {c: F.lit("own") for c in ("lang_", "lang_pred", "lang_accepted", "n_removed", "n_bytes", "doc_key_", "row", "words", "near")}
    for docs in (corpus(spark).withColumns(clashing), corpus(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
            if name != "packing":
                assert docs.columns == columns
                assert "row" not in columns or {tuple(r) for r in docs.select(*clashing).distinct().collect()} == {("own",) * len(clashing)}


def test_samples_for_training_are_bounded_when_ids_repeat(spark, monkeypatch):
    rows = [(i % 3, f"some words {i}", ("en", "de")[i % 2], i % 3 % 2) for i in range(500)] + [(9, "long " * 100, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    seen = {}
    monkeypatch.setattr(language, "fit", lambda found: seen.update(language=len(found)))
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, share: seen.update(toxicity=len(texts)))
    language.train(docs)
    toxicity.train(docs, docs.select("doc_id", "toxic"), longest=100)
    assert seen == {"language": 7, "toxicity": 3}
