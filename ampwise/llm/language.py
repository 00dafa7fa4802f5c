"""Language identification of whole texts.

A text is the average of hashed embeddings of its subwords (runs of 2 to 4
UTF-8 bytes within a word, the spaces around it included), followed by a linear
softmax. The model is trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents: at most ``per_language`` = 400 for each
language, chosen by the hash of their id; rows that repeat an id and a language
count as one document. Executors turn the sampled texts into subword counts; no
text reaches the driver.

Every fifth sampled document only serves calibration: it sets the softmax
temperature, and the confidence below which a prediction is rejected, such that
``keep`` of the rightly identified ones stay. Rejection never asks for more than
even odds.

Texts without a letter, and NULL, are ``und`` with confidence 0, and rejected.
``with_language`` replaces existing columns with its results' names;
``identified`` gives the same results as one column and touches no other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


BUCKETS, WIDTH = 1 << 16, 16
UNKNOWN = "und"
#: Everything in ASCII but letters parts words; letters are lowered before.
WORDS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
BLOCK_CHARS = 1 << 19


def _blocks(texts: list[str]):
    """(first text, bytes, start of each text) for groups of texts; long texts come in several blocks."""
    group: list[bytes] = []
    first = size = 0
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text)), BLOCK_CHARS):
            part = b" " + text[at : at + BLOCK_CHARS].lower().encode().translate(WORDS_ONLY) + b" "
            if group and (size + len(part) > 2 * BLOCK_CHARS or at):
                yield first, group
                group, first, size = [], k, 0
            group.append(part)
            size += len(part)
    if group:
        yield first, group


def _subwords(data: np.ndarray):
    """For each length the bucket of the subword that starts at each byte; 0 where a word ends inside."""
    code = data.astype(np.uint32)
    space = data == 32
    inside = np.zeros(len(data), bool)
    for n in (1, 2, 3):
        code[:-n] |= data[n:].astype(np.uint32) << np.uint32(8 * n)
        if n > 1:
            inside[: -n + 1] |= space[n - 1 :]
        bucket = ((code * np.uint32(2654435761)) >> np.uint32(16)) | np.uint32(1)
        bucket[inside] = 0
        bucket[-n:] = 0
        yield bucket


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # embeddings times softmax weights, a row per bucket
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        sums, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first, group in _blocks(texts):
            sizes = np.fromiter(map(len, group), np.int64, len(group))
            starts, here = np.cumsum(sizes) - sizes, slice(first, first + len(group))
            for bucket in _subwords(np.frombuffer(b"".join(group), np.uint8)):
                sums[here] += np.add.reduceat(self.weights[bucket], starts)
                n[here] += np.add.reduceat(bucket > 0, starts, dtype=np.int64)
        return sums / np.maximum(n, 1)[:, None] + self.bias

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        p = softmax(self.logits(texts) / self.temperature)
        return p.argmax(1), p.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _counts(text: str) -> bytes:
    """The text's buckets and how often each occurs, as 32-bit numbers."""
    total = np.zeros(BUCKETS, np.int64)
    for _, group in _blocks([text]):
        for bucket in _subwords(np.frombuffer(b"".join(group), np.uint8)):
            total += np.bincount(bucket, minlength=BUCKETS)
    total[0] = 0
    used = np.flatnonzero(total)
    return np.stack([used, total[used]]).astype(np.uint32).tobytes()


def fit(rows: list[tuple[str, bytes]], epochs: int = 6, rate: float = 0.3, keep: float = 0.999, seed: int = 7) -> LanguageModel:
    """Trains on (language, subword counts)."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    parts = [np.frombuffer(r[1], np.uint32).reshape(2, -1) for r in rows]
    data = [(p[0], p[1] / max(1, p[1].sum()), languages.index(r[0])) for p, r in zip(parts, rows)]
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    out, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    train = [d for k, d in enumerate(data) if k % 5] or data
    held = data[::5]
    steps, total = 0, epochs * len(train)
    for _ in range(epochs):
        for k in rng.permutation(len(train)):
            used, share, label = train[k]
            step = rate * (1 - steps / total)
            steps += 1
            hidden = share @ embed[used]
            error = softmax(hidden @ out + bias)
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # As if each subword were a step of its own: long texts move as many embeddings as far as short ones.
            embed[used] -= step * np.outer(np.minimum(share * len(used), 4), back)
    scores = np.array([share @ embed[used] @ out + bias for used, share, _ in held])
    labels = np.array([label for *_, label in held])
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = min(loss, key=loss.get)
    p = softmax(scores / temperature)
    right = p.max(1)[p.argmax(1) == labels]
    threshold = min(0.5, float(np.quantile(right, 1 - keep))) if len(right) else 0.0
    return LanguageModel(languages, (embed @ out).astype(np.float32), bias, float(temperature), threshold)


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fits a model to ``labelled`` (doc_id, text, lang); rows without a language or text are passed over."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("k", F.row_number().over(by_hash)).where(F.col("k") <= per_language)
    counts = F.pandas_udf(lambda texts: texts.map(_counts), "binary")
    # At most per_language ids for each language, and one text for each.
    sample = known.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id").groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    sample = sample.select("doc_id", "lang", counts("text").alias("counts"))
    return fit([(r["lang"], bytes(r["counts"])) for r in sample.orderBy("doc_id", "lang").collect()])


def identified(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of lang_pred, lang_score and lang_accepted for column ``text``."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_accepted boolean")
    def identify(texts: pd.Series, letters: pd.Series) -> pd.DataFrame:
        which, score = sent.value.predict(texts.fillna("").tolist())
        letters = letters.to_numpy(bool)
        names = np.where(letters, np.array(sent.value.languages, object)[which], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "lang_score": np.where(letters, score, 0.0), "lang_accepted": letters & (score >= sent.value.threshold)})

    return identify(F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_accepted."""
    results = ("lang_pred", "lang_score", "lang_accepted")
    rows = docs.select(F.struct(*docs.columns).alias("row"), identified(docs.sparkSession, model, text).alias("found"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return rows.select(*kept, *[F.col("found")[c].alias(c) for c in results])


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
