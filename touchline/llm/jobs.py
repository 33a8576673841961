"""The operators of this package applied to a folder of tables.

Every job takes (spark, data_dir), reads the whole table it names and returns
one row per input row or found relation, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (language_id, mixing, near_vectors, pages, passages, quality, secret_scan, sharding,
                           shingle_join, tokens, top_k)
from touchline.session import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled
    ones: doc_id, held_out, lang_pred, score."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out), language_id.read_pieces())
    return language_id.predict_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document:
    doc_id, size, source_size, target, taken."""
    sizes = _documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count("text").alias("size")).checkpoint()
    return mixing.mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-pair tokens and back: doc_id, n_tokens, and
    digests of the ids and of the decoded text."""
    codec = tokens.BytePairColumns(spark)
    ids = _documents(spark, data_dir).select("doc_id", codec.encode("text").alias("ids"))
    both = ids.select("doc_id", "ids", codec.decode("ids").alias("decoded"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier:
    doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cut = passages.repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most five-word shingles:
    doc_id, n_shingles, component_id."""
    return shingle_join.similar_documents(_documents(spark, data_dir).select("doc_id", "text"))


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible credential in the documents and the verdict on it:
    doc_id, nth, value_sha256, score, is_secret."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    found = secret_scan.scan(docs, secret_scan.fit_on_documents(docs))
    return found.select("doc_id", F.explode("secrets").alias("s")).select(
        "doc_id", "s.nth", F.sha2(F.col("s.value").cast("binary"), 256).alias("value_sha256"), "s.score", "s.is_secret")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    found = pages.main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like the trusted ones of their language:
    doc_id, lang, perplexity, threshold, kept."""
    return quality.judge_quality(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way:
    vec_id, n_links, component_id, kept."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_vectors.near_duplicates(rows.select("vec_id", F.col("embedding").alias("vector")))


def search_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of components in 1/256 steps,
    of every fiftieth embedding: query_id, rank, vec_id, score."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(top_k.usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k.top_k(rows, rows.where("vec_id % 50 = 0"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Write all documents in shuffled shards; their places, and the shards they
    would have if there were one more: doc_id, size, text_crc32, law, shard, slot,
    grown_shard."""
    docs = _documents(spark, data_dir)
    dealt = sharding.write_shards(docs, new_run_dir(spark, "shards"), shards)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("key").alias("law"), "shard", "slot",
                        sharding.shard_by_key("doc_id", shards + 1).alias("grown_shard"))
