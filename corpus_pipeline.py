"""A documents table on its way to training data: language, near duplicates,
secrets, mix and tokens.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns their tokens.  Every stage
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import language_id, mixing, quality, secret_scan, shingle_join, tokens
from touchline.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; lang becomes the language found, and stays
    as it is where none can be told, such as in a collection without labels."""
    model = language_id.fit_language_model(docs, language_id.read_pieces())
    found = language_id.predict_language(docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}")), model)
    told = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce(told, "lang")).select(*COLUMNS)


def with_free_ids(docs: DataFrame) -> DataFrame:
    """The rows without doc_id, each under one that no row has."""
    nameless = docs.where("doc_id is null").withColumn("_n", F.monotonically_increasing_id()).checkpoint()
    for turn in count():
        named = nameless.withColumn("doc_id", F.xxhash64(F.col("_n") + turn)).drop("_n")    # one to one
        if named.join(docs.select("doc_id"), "doc_id", "left_semi").isEmpty():
            return named


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents: that of the smallest
    doc_id, or any where none has a doc_id."""
    docs = docs.select(*COLUMNS)
    nameless = with_free_ids(docs).withColumn("_free", F.lit(True))
    rows = docs.where("doc_id is not null").withColumn("_free", F.lit(False)).unionByName(nameless)
    groups = shingle_join.similar_documents(rows.select("doc_id", "text")).join(
        nameless.select("doc_id", "_free"), "doc_id", "left").checkpoint()
    first = F.min(F.struct(F.col("_free").isNotNull(), "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("k")).select("k.doc_id")
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    gone = ids.join(kept, "doc_id", "left_anti").select("doc_id")
    repeated = ids.where("n > 1").join(kept, "doc_id", "left_semi").select("doc_id").checkpoint()
    single = quality.rows_not_named(rows, gone.union(repeated).checkpoint())
    rest = [c for c in rows.columns if c != "doc_id"]
    once = quality.rows_named(rows, repeated).groupBy("doc_id").agg(F.min(F.struct(*rest)).alias("r"))
    return (single.unionByName(once.select("doc_id", "r.*"))
            .withColumn("doc_id", F.when(~F.col("_free"), F.col("doc_id"))).select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced."""
    model = secret_scan.fit_on_documents(docs)
    return (secret_scan.scan(docs.select(*COLUMNS), model).withColumn("text", F.col("redacted"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target shares."""
    sized = docs.select(*COLUMNS, mixing.word_count("text").alias("size"))
    copies = mixing.mix_sources(sized.select("doc_id", "source", "size").distinct().checkpoint())
    copies = copies.select("doc_id", "source", "size", "copies").where("copies > 0")
    return (sized.alias("d").join(copies.alias("c"), F.expr(
        "d.doc_id <=> c.doc_id and d.source <=> c.source and d.size = c.size"))
        .select("d.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of each document as packed 32-bit ids."""
    codec = tokens.BytePairColumns(spark)
    return (docs.select("doc_id", "lang", "source", codec.encode("text").alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
