"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next:

* language: documents whose language can't be told with confidence go;
* near_duplicates: one document of each group of near copies stays;
* repeated_passages: 50-byte strings that an earlier document has are cut out;
* benchmarks: documents with too much benchmark text go;
* packing: the tokens of what is left are placed in sequences of 2048.

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise.llm import decontaminate, language, packing, repeats, simhash, tokens
from ampwise.llm.queries import read
from ampwise.llm.tables import stored


def small_batches(spark: SparkSession) -> None:
    """Texts are long: fewer of them at once keep Arrow's buffers and the Python workers small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    model = language.train(docs.select("doc_id", "text", "lang"))
    return docs.where(language.identified(spark, model)["lang_accepted"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return simhash.one_of_each(docs, width=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    # The other columns travel as one, so that none is taken for a result.
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    left = repeats.repeated(docs.select("doc_id", "text", row))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each piece of a document, with its token ids (32-bit, little-endian) and its place."""
    small_batches(spark)
    return packing.packed_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
