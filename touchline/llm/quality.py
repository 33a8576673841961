"""Text quality as perplexity under a modified Kneser-Ney model of word pairs.

Words, punctuation marks and capitals of the trusted texts are counted in Spark.
The log-likelihood of a text is a sum of one number for each of its words and
pairs, its gain, so a document is scored by joining its words and pairs with the
table of gains.  Very frequent ones, of which there can only be so many, are
looked up on the spot; the others are shuffled to their part of the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.batches import short_batches

WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
FREQUENT = 300_000     # a word or pair is frequent if it makes up one in so many
CACHED = 1_000_000     # words whose keys a task remembers
TUNING = 5             # one trusted document in so many sets thresholds instead of counts
MARKS = 1 << 26        # bits that ids and keys are hashed to: 8 MB in all


class WordKeys(dict):
    """64-bit keys of words without regard to case, numbers all alike.  The
    lowest bit tells whether the word is capitalised."""

    def __missing__(self, word: str) -> int:
        folded = "0" if word.isdecimal() else word.lower()
        key = int.from_bytes(blake2b(folded.encode(), digest_size=8).digest(), "little") & ~1 | word[0].isupper()
        if len(self) >= CACHED:
            self.clear()
        self[word] = key
        return key


KEYS = WordKeys()
EDGE, CAPITAL = (np.uint64(KEYS[mark]) for mark in ("\n", "\t"))   # neither is a word


def word_keys(text: str) -> np.ndarray:
    """The keys of a text's words between two edges, with a mark before each capitalised word."""
    found = np.fromiter(map(KEYS.__getitem__, WORD.findall(text)), dtype=np.uint64)
    capitals = np.flatnonzero(found & np.uint64(1))
    found = np.insert(found & ~np.uint64(1), capitals, CAPITAL)
    return np.concatenate([[EDGE], found, [EDGE]]).astype(np.uint64)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Odd keys of neighbouring words; those of single words are even."""
    first, second = words[:-1], words[1:]
    return (first << np.uint64(21) | first >> np.uint64(43)) ^ second | np.uint64(1)


def _pair_key(first: str, second: str) -> Column:
    """The same in Spark."""
    turned = F.shiftleft(first, 21).bitwiseOR(F.shiftrightunsigned(first, 43))
    return turned.bitwiseXOR(F.col(second)).bitwiseOR(F.lit(1))


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each word follows each other: before, word, n."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [word_keys(text) for text in pdf["text"].dropna()]
            if rows:
                keys = np.concatenate([pair_keys(r) for r in rows])
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                before, word = (np.concatenate([r[cut] for r in rows])[at].view(np.int64)
                                for cut in (slice(-1), slice(1, None)))
                yield pd.DataFrame({"before": before, "word": word, "n": n})

    return (texts.select("text").mapInPandas(run, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def _discount(counts: DataFrame, name: str) -> Column:
    """What is taken off a count of 1, 2 and more, from how many counts are 1 to 4."""
    t = [max(x, 1) for x in counts.agg(*[F.count_if(F.col(name) == k) for k in (1, 2, 3, 4)]).first()]
    y = t[0] / (t[0] + 2 * t[1])
    one, two, more = (float(np.clip(k - (k + 1) * y * t[k] / t[k - 1], 0.1, 0.9 * k)) for k in (1, 2, 3))
    return F.when(F.col(name) == 1, one).when(F.col(name) == 2, two).otherwise(more)


def _with_word(pairs: DataFrame, known: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Pairs with what is known of their word ``name``.  Frequent words, at most
    FREQUENT of them, are looked up without a shuffle, so that none fills a task."""
    common, other = (known.where(F.col("often") == often).select(F.col("word").alias(name), *columns)
                     for often in (True, False))
    left = pairs.join(F.broadcast(common.select(name)), name, "left_anti")
    return pairs.join(F.broadcast(common), name).unionByName(left.join(other, name))


def word_model(trusted: DataFrame) -> tuple[DataFrame, float]:
    """Gains of the words and pairs of the trusted texts (key, gain, n), and the
    log-probability of an unknown word.

    The log-likelihood of a text is that of as many unknown words, its closing edge
    included, plus the gains of its words, its pairs and one edge.
    """
    pairs = pair_counts(trusted).checkpoint()
    words = pairs.groupBy("word").agg(F.count("*").alias("contexts")).checkpoint()
    of_pair, of_word = _discount(pairs, "n"), _discount(words, "contexts")
    size, total, cut = words.agg(F.count("*"), F.sum("contexts"), F.sum(of_word)).first()
    unknown = (cut / total if total else 1.0) / (size + 1)
    # A word is as likely as the number of words it follows; what is cut off goes to all alike.
    likely = words.select("word", ((F.col("contexts") - of_word) / F.lit(float(total or 1)) + unknown).alias("p"))
    left = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("n").alias("total"), (F.sum(of_pair) / F.sum("n")).alias("rest"))
    n_words = pairs.agg(F.sum("n")).first()[0] or 0
    # Every word also stands before another or the edge.
    known = likely.join(left, "word").withColumn("often", F.col("total") >= n_words / FREQUENT).checkpoint()
    both = _with_word(_with_word(pairs, known, "before", ["total", "rest"]), known, "word", ["p"])
    lower = F.col("rest") * F.col("p")
    gains = both.select(_pair_key("before", "word").alias("key"),
                        F.log1p((F.col("n") - of_pair) / F.col("total") / lower).cast("float").alias("gain"), "n")
    single = known.select(F.col("word").alias("key"), F.log(lower / unknown).cast("float").alias("gain"),
                          F.col("total").alias("n"))
    return gains.unionByName(single).checkpoint(), float(np.log(unknown))


def _marks(gains: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every key has left a mark."""
    bit = F.pmod(F.shiftright("key", 1), F.lit(MARKS)) + 1
    rows = (gains.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).toPandas())
    bits = np.zeros((MARKS // 32768, 4096), dtype=np.uint8)
    for bucket, own in zip(rows["bucket"], rows["bits"]):
        bits[bucket - 1] = np.frombuffer(own, dtype=np.uint8)
    return bits.ravel()


def with_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The columns doc_id and lang of ``docs`` with perplexity, per word, under a
    model of the trusted texts.  Null for texts that are null or have no words;
    1 for all others if there are no trusted texts."""
    spark = docs.sparkSession
    short_batches(spark)
    gains, unknown = word_model(trusted)
    total = gains.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= total / FREQUENT
    top = gains.where(often).select("key", "gain").orderBy("key").toPandas()
    rare = gains.where(~often).select("key", "gain")
    sent = spark.sparkContext.broadcast((top["key"].to_numpy(np.int64), top["gain"].to_numpy(float), _marks(rare)))

    def look_up(text: str | None) -> tuple[int, float, np.ndarray]:
        keys, gain, bits = sent.value
        words = word_keys(text or "")
        if len(words) == 2:
            return 0, 0.0, words[:0].view(np.int64)
        asked = np.concatenate([words[1:], pair_keys(words)]).view(np.int64)
        at = np.searchsorted(keys, asked)
        hit = np.append(keys, 0)[at] == asked if len(keys) else np.zeros(len(asked), dtype=bool)
        hit &= at < len(keys)
        other = asked[~hit]
        bit = (other >> 1) % MARKS
        return len(words) - 1, float(gain[at[hit]].sum()), other[bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [look_up(text) for text in pdf.pop("text")]
            yield pdf.assign(**{name: [f[i] for f in found] for i, name in enumerate(("words", "gain", "keys"))})

    kept = docs.select("doc_id", "lang", "text")
    fields = [*kept.schema.fields[:2], T.StructField("words", T.LongType()), T.StructField("gain", T.DoubleType()),
              T.StructField("keys", T.ArrayType(T.LongType()))]
    # Row numbers are written with the rows, so a repeated task cannot change them.
    asked = kept.mapInPandas(run, T.StructType(fields)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    joined = (asked.select("row", F.explode("keys").alias("key")).join(rare, "key")
              .groupBy("row").agg(F.sum("gain").alias("more")))
    mean = (F.col("gain") + F.coalesce("more", F.lit(0.0))) / F.col("words") + unknown
    return (asked.drop("keys").join(joined, "row", "left")
            .select("doc_id", "lang", F.when(F.col("words") > 0, F.exp(-mean)).alias("perplexity")))


def _by_marks(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id may be in ``ids``, and those whose doc_id is
    not.  Ids leave marks in a bitmap of fixed size, which every executor gets."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    at = F.bitmap_bit_position(bit)
    marks = (ids.select(F.bitmap_bucket_number(bit).alias("_bucket"), at.alias("_at")).repartition("_bucket")
             .groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(bit) == F.col("_bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return tuple(docs.join(F.broadcast(marks), marked, how) for how in ("left_semi", "left_anti"))


def rows_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, however many those are.
    Only rows that meet a mark are shuffled to the join that decides."""
    return _by_marks(docs, ids)[0].join(ids.hint("merge"), "doc_id", "left_semi")


def rows_not_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The other rows of ``docs``; few of them are shuffled if ``ids`` names few."""
    maybe, other = _by_marks(docs, ids)
    return other.unionByName(maybe.join(ids.hint("merge"), "doc_id", "left_anti"))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.99,
                  slack: float = 1.25) -> DataFrame:
    """Per document: doc_id, lang, perplexity, threshold, kept.

    ``labels`` (doc_id, quality) names the trusted documents with quality 1.
    One in TUNING of them is not counted in the model.  The threshold is
    ``slack`` times the given quantile of perplexity among those of a language;
    among all of them where a language has none.  Documents without words are not
    kept.  Without documents to set a threshold, every other one is kept.  An
    empty table gives an empty result.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(TUNING)) == 0
    counted = rows_named(docs.select("doc_id", "text"), trusted.where(~tuning))
    scored = with_perplexity(docs, counted).checkpoint()
    good = scored.join(trusted.where(tuning), "doc_id", "left_semi")
    limit = (F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * slack).alias("own")
    by_lang = good.groupBy(F.col("lang").alias("_lang")).agg(limit)
    overall = good.agg(limit).first()[0]
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
            .select("doc_id", "lang", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
                    .alias("kept")))
