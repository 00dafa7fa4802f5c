"""Token counts of whole texts.

Pre-tokens of a batch of texts lie in ragged numpy arrays; each round merges the
lowest-ranked pair of every sequence at once, and the symbols that survive are
the tokens (see ``bpe``). The tokenizer's file is read where the job starts and
travels to the tasks, so executors need no copy of it.

NULL texts have 0 tokens. An existing column of the result's name is replaced.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise.llm.bpe import BatchEncoder


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(spec: str) -> BatchEncoder:
    """One encoder for each tokenizer and Python worker."""
    return BatchEncoder(spec)


def token_count(spark: SparkSession, path: str, text: str = "text") -> Column:
    """Number of tokens of column ``text`` by the tokenizer in the JSON file ``path``."""
    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        found = [n for n, _ in encoder(spec.value).batches(texts.fillna("").tolist(), want_ids=False)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    return count(F.col(text))


def with_token_count(docs: DataFrame, path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text."""
    return docs.withColumn(out, F.coalesce(token_count(docs.sparkSession, path, text), F.lit(0).cast("bigint")))
