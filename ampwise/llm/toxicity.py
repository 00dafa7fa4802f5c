"""Toxicity of whole texts by a small recurrent network.

Words enter as the sum of a hashed word embedding and the mean of hashed
embeddings of their character runs, so inflected and unseen forms of a stem
still tell. A bidirectional gated recurrent network reads windows of ``SPAN``
words that overlap by half and cover the whole text; attention pools the states
of a window to one logit, and the strongest window speaks for the document.

Training is plain numpy on a bounded sample: at most ``per_class`` = 800 labelled
documents of each class, chosen by the hash of their id, one text for each id and
none of more than ``longest`` = 100,000 bytes. In each epoch a
document teaches through its currently strongest windows. A fifth of the
sample sets the scale of the final probability, weighted to the share of toxic
labels in the whole table.

NULL, empty and word-free texts get the score of a window without words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.llm.bpe import BYTE_KEYS, MIX, ragged, scramble
from ampwise.llm.language import BLOCK_CHARS, WORDS_ONLY

SPAN, STRIDE = 16, 8
WIDTH, HIDDEN = 12, 8
WORD_BUCKETS, CHAR_BUCKETS, RUN = 1 << 15, 1 << 14, 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a batch and where they stand: their word buckets, the
    buckets of their character runs with the word each belongs to, then for every
    word of the batch its distinct word and its text."""
    joined = b"\n".join(t.lower().encode().translate(WORDS_ONLY) for t in texts) + b"\n"
    data = np.frombuffer(b" " * RUN + joined + b" " * RUN, np.uint8)
    gap = (data == 32) | (data == 10)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    text = np.searchsorted(np.flatnonzero(data == 10), starts)
    sizes = ends - starts
    place = ragged(np.zeros(len(sizes), np.int64), sizes)
    factors = scramble(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    key = scramble(np.add.reduceat(BYTE_KEYS[data[ragged(starts, sizes)]] * factors[place], np.cumsum(sizes) - sizes))
    distinct, first, which = np.unique(key, return_index=True, return_inverse=True)
    # Character runs begin one place before the word, so its first letters are told from inner ones.
    at, n = starts[first] - 1, np.maximum(1, sizes[first] + 2 - RUN)
    runs = ragged(at, n)
    code = sum(data[runs + i].astype(np.uint32) << np.uint32(8 * i) for i in range(RUN))
    chars = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
    return (distinct >> np.uint64(64 - 15)).astype(np.int64), chars.astype(np.int64), np.repeat(np.arange(len(n)), n), which, text


def windows(which: np.ndarray, text: np.ndarray, n_texts: int, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window (``blank`` past a text's end), and its text. Each text has a window."""
    n = np.bincount(text, minlength=n_texts)
    many = np.maximum(1, -(-(n - SPAN) // STRIDE) + 1)
    owner = np.repeat(np.arange(n_texts), many)
    offset = ragged(np.zeros(n_texts, np.int64), many) * STRIDE
    place = offset[:, None] + np.arange(SPAN)
    at = (np.cumsum(n) - n)[owner][:, None] + place
    padded = np.append(which, blank)
    return padded[np.where(place < n[owner][:, None], at, len(which))], owner


@dataclass
class ToxicityModel:
    p: dict[str, np.ndarray] = field(default_factory=dict)
    scale: float = 1.0
    shift: float = 0.0

    @staticmethod
    def new(seed: int = 5) -> ToxicityModel:
        r = np.random.default_rng(seed)
        f = lambda *s, by=0.3: r.normal(0, by, s).astype(np.float32)
        p = {"word": f(WORD_BUCKETS, WIDTH, by=0.1), "char": f(CHAR_BUCKETS, WIDTH, by=0.1)}
        for d in "fb":  # forwards, backwards; columns: update, reset, candidate
            p |= {f"W{d}": f(WIDTH, 3 * HIDDEN), f"U{d}": f(HIDDEN, 3 * HIDDEN), f"b{d}": np.zeros(3 * HIDDEN, np.float32)}
        p |= {"att": f(2 * HIDDEN), "out": f(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        return ToxicityModel(p)

    def inputs(self, words, chars, owner) -> np.ndarray:
        """A row for each distinct word, and a last one of zeros for no word."""
        x = np.zeros((len(words) + 1, WIDTH), np.float32)
        if len(words):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            runs = np.add.reduceat(self.p["char"][chars], starts)
            x[:-1] = self.p["word"][words] + runs / np.diff(starts, append=len(owner))[:, None]
        return x

    def forward(self, x: np.ndarray, grid: np.ndarray, keep: bool = False):
        """Logit of each window; with ``keep`` also what the backward pass needs."""
        p, states, saved = self.p, {}, {}
        for d in "fb":
            drive = x @ p[f"W{d}"] + p[f"b{d}"]
            h, u = np.zeros((len(grid), HIDDEN), np.float32), p[f"U{d}"]
            seq = np.empty((SPAN, len(grid), HIDDEN), np.float32)
            for t in range(SPAN) if d == "f" else reversed(range(SPAN)):
                a = drive[grid[:, t]]
                gates = sigmoid(a[:, : 2 * HIDDEN] + h @ u[:, : 2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                c = np.tanh(a[:, 2 * HIDDEN :] + (r * h) @ u[:, 2 * HIDDEN :])
                if keep:
                    saved[d, t] = (h, z, r, c)
                h = h + z * (c - h)
                seq[t] = h
            states[d] = seq
        seq = np.concatenate([states["f"], states["b"]], 2)
        score = seq @ p["att"]
        score[grid.T == len(x) - 1] = -1e4
        e = np.exp(score - score.max(0))
        att = e / e.sum(0)
        pooled = (att[..., None] * seq).sum(0)
        logit = pooled @ p["out"] + p["bias"]
        return (logit, seq, att, pooled, saved) if keep else logit

    def logits(self, x: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """Logits of any number of windows, some at a time."""
        return np.concatenate([self.forward(x, grid[i : i + 4096]) for i in range(0, len(grid), 4096)])

    def backward(self, x, grid, back, seq, att, pooled, saved) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the parameters and of ``x`` for ``back``, the loss's slope at each logit."""
        p, g, dx = self.p, {}, np.zeros_like(x)
        g["bias"], g["out"] = back.sum(keepdims=True), back @ pooled
        dpool = back[:, None] * p["out"]
        datt = (seq * dpool).sum(2)
        dscore = att * (datt - (att * datt).sum(0))
        g["att"] = np.einsum("tn,tnh->h", dscore, seq)
        dseq = att[..., None] * dpool + dscore[..., None] * p["att"]
        for d, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            u, w = p[f"U{d}"], p[f"W{d}"]
            du, dw, db, dh = np.zeros_like(u), np.zeros_like(w), np.zeros(3 * HIDDEN, np.float32), 0
            for t in reversed(range(SPAN)) if d == "f" else range(SPAN):
                h, z, r, c = saved[d, t]
                dh = dh + dseq[t][:, part]
                dc = dh * z * (1 - c * c)
                drh = dc @ u[:, 2 * HIDDEN :].T
                da = np.concatenate([dh * (c - h) * z * (1 - z), drh * h * r * (1 - r), dc], 1)
                du[:, : 2 * HIDDEN] += h.T @ da[:, : 2 * HIDDEN]
                du[:, 2 * HIDDEN :] += (r * h).T @ dc
                words = grid[:, t]
                dw += x[words].T @ da
                db += da.sum(0)
                np.add.at(dx, words, da @ w.T)
                dh = dh * (1 - z) + drh * r + da[:, : 2 * HIDDEN] @ u[:, : 2 * HIDDEN].T
            g |= {f"U{d}": du, f"W{d}": dw, f"b{d}": db}
        return g, dx

    def raw(self, texts: list[str]) -> np.ndarray:
        """Logit of each text's strongest window."""
        best = np.full(len(texts), -np.inf)
        pieces = [(k, t[at : at + BLOCK_CHARS]) for k, t in enumerate(texts) for at in range(0, max(1, len(t)), BLOCK_CHARS - 256)]
        at = 0
        while at < len(pieces):
            end, size = at, 0
            while end < len(pieces) and (end == at or size + len(pieces[end][1]) <= BLOCK_CHARS):
                size += len(pieces[end][1])
                end += 1
            words, chars, owner, which, text = read_words([t for _, t in pieces[at:end]])
            grid, of = windows(which, text, end - at, len(words))
            x = self.inputs(words, chars, owner)
            np.maximum.at(best, np.array([k for k, _ in pieces[at:end]])[of], self.logits(x, grid))
            at = end
        return best

    def predict(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.scale * self.raw(texts) + self.shift)


def by_bucket(at: np.ndarray, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets in ``at``, with the sums of their gradients and of the squares."""
    order = np.argsort(at)
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    if not len(first):
        return at, grad, grad
    grad = grad[order]
    return at[order[first]], np.add.reduceat(grad, first), np.add.reduceat(grad * grad, first)


def fit(texts: list[str], labels: list[int], share: float, steps: int = 160, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ToxicityModel:
    """Trains on texts with labels 0 and 1 for whole epochs of at least ``steps`` batches together; ``share``: of label 1 among all labelled documents."""
    model, rng = ToxicityModel.new(seed), np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(model.p, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    learn, held = np.flatnonzero(np.arange(len(y)) % 5), np.arange(0, len(y), 5)
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    step = 0
    for epoch in range(-(-steps // max(1, len(learn) // batch))):
        for ids in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
            words, chars, owner, which, text = read_words([texts[k] for k in ids])
            grid, of = windows(which, text, len(ids), len(words))
            x = model.inputs(words, chars, owner)
            # At first a quarter of a text's windows teaches, later the strongest alone.
            many = np.maximum(1, np.bincount(of) // 4 >> epoch)
            order = np.lexsort((-model.logits(x, grid), of))
            taught = order[np.arange(len(of)) - np.searchsorted(of, of) < many[of]]
            grid, of = grid[taught], of[taught]
            logit, *rest = model.forward(x, grid, keep=True)
            g, dx = model.backward(x, grid, ((sigmoid(logit) - y[ids][of]) / many[of] / len(ids)).astype(np.float32), *rest)
            step += 1
            for name, grad in g.items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                model.p[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
            # Embeddings: only the rows in use, each with a step size of its own.
            used = np.zeros(len(words) + 1, bool)
            used[grid] = True
            used = used[:-1]
            runs = np.flatnonzero(used[owner])
            spread = dx[owner[runs]] / np.bincount(owner)[owner[runs]][:, None]
            for name, at, grad in (("word", words[used], dx[:-1][used]), ("char", chars[runs], spread)):
                at, total, squares = by_bucket(at, grad)
                second[name][at] += squares
                model.p[name][at] -= 5 * rate * total / (np.sqrt(second[name][at]) + 1e-7)
    # Logistic scale on documents that the network has not seen, with the table's share of toxic labels.
    z, goal = model.raw([texts[k] for k in held]), y[held]
    weight = np.where(goal == 1, share / max(goal.mean(), 1e-6), (1 - share) / max(1 - goal.mean(), 1e-6))
    a, b = 1.0, 0.0
    for _ in range(500):
        error = weight * (sigmoid(a * z + b) - goal)
        a, b = a - 0.1 * float((error * z).mean()) - 1e-4 * a, b - 0.3 * float(error.mean())
    return ToxicityModel(model.p, max(a, 1e-3), b)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 800, longest: int = 100_000) -> ToxicityModel:
    """Fits a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic); NULL labels and texts are passed over."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class rows of at most ``longest`` bytes.
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], float(share))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: pd.Series(sent.value.predict(texts.fillna("").tolist()), dtype="float64"), "double")
    return docs.withColumn(out, score(F.col(text)))
