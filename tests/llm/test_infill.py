"""Fill-in-the-middle texts against a plain version. All texts are made up for the test."""

import hashlib
import re

import pyarrow as pa

from ampwise.llm import infill

TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb", "a\nb\n", "é\n日本\n🙂\nx", "\r\nb\r\n", "has <P> mark\nx", "a <M\n>\n<\nP>", "tail <", "x\n" * 300 + "end", "long " * 9000 + "\nb", "<S>"]


def expected(doc_id, text, percent=100):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, n, "plain", text, None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    return doc_id, n, form, f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}", len(p), len(m), text


def test_reordered_texts_and_their_restoration(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(120)] + [(None, "a\nb\nc", None), (None, "a\nb\nc", None), (3, TEXTS[7], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    for percent in (100, 40):
        made = infill.fill_in_middle(docs, percent=percent)
        got = made.select("doc_id", "n_lines", "form", "output", "prefix_chars", "middle_chars", infill.restored().alias("restored")).collect()
        assert sorted(map(tuple, got), key=repr) == sorted((expected(*r[:2], percent) for r in rows), key=repr)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_batches_are_cut_in_slices(monkeypatch):
    monkeypatch.setattr(infill, "SLICE_BYTES", 10)
    texts = ["a\nb\nc\n", "x" * 25 + "\ny", "", "1\n2"]
    made = infill.reordered(pa.array(texts), pa.array([1, 0, 0, 1]), pa.array([2, 1, 0, 2]), pa.array(["psm", "spm", "psm", "psm"])).to_pylist()
    assert [r["output"] for r in made] == ["<P>a\n<S>c\n<M>b\n", "<S>y<P><M>" + "x" * 25 + "\n", "<P><S><M>", "<P>1\n<S><M>2"]
