"""Named jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise.llm import chat, decontaminate, infill, language, packing, repeats, search, simhash, suffix_tree, tokens, toxicity, warc
from ampwise.plans.workspace import run_folder
from ampwise.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the lower-casing tokenizer, and which exceed a context of 2048."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = tokens.with_token_count(docs, tokens.tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 differing bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), width=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and which documents they contaminate."""
    found = decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.coalesce(F.array_sort(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the result back and sums it up by conversation."""
    back = chat.read_windows(chat.chat_windows(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    back = back.select("conv_id", "formatted_chars", F.struct(
        "window", F.size("turns").alias("n"), F.array_join(lines, "").alias("turns"), F.array_join("trained", "").alias("trained")).alias("w"))
    whole = back.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("formatted_chars").alias("formatted_chars"))
    trained = F.array_join("w.trained", "")
    return whole.select(
        "conv_id", F.aggregate("w.n", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n_turns"),
        F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(~language.held_out()).select("doc_id", "text", "lang"))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, folder, "labels").where(~language.held_out()))
    found = toxicity.with_toxicity(docs, model, out="score")
    return found.select("doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return packing.packed_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, reads the archives and lists their records."""
    records = warc.with_revisits(read(spark, folder, "pages").select("page_id", "url", "html"))
    found = warc.read_archives(warc.write_archives(records, run_folder(spark, "archives")))
    held = F.col("record_type") == "response"
    return found.select(
        F.col("record_id").alias("page_id"),
        F.when(held, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("bigint").alias("payload_bytes"),
        F.when(held, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), search.quantised("embedding").alias("v"))
    return search.top_k(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return repeats.repeated(docs, with_text=False)


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with the hash of the text rebuilt from it."""
    made = infill.fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that has not seen a fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = suffix_tree.text_scores(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
