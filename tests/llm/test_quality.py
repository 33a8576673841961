"""Quality scores against a plain statement of the model, and on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import quality


def tokens(text):
    out = ["<edge>"]
    for word in re.findall(r"[^\W\d_]+|\d+|[^\w\s]|_", text):
        out += ["<capital>"] * word[0].isupper() + ["0" if word.isdecimal() else word.lower()]
    return [*out, "<edge>"]


def discounts(counts):
    n = [max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    cuts = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]
    return lambda c: cuts[min(c, 3) - 1]


def chances(trusted):
    """P(word | word before) from the definition of the interpolated model."""
    pairs = Counter(p for text in trusted for t in [tokens(text)] for p in zip(t, t[1:]))
    follows = Counter(word for _, word in pairs)
    cut, cut_low = discounts(pairs.values()), discounts(follows.values())
    spare = sum(map(cut_low, follows.values())) / len(pairs) / (len(follows) + 1)

    def low(word):
        return spare + ((follows[word] - cut_low(follows[word])) / len(pairs) if word in follows else 0)

    def chance(before, word):
        own = {w: n for (b, w), n in pairs.items() if b == before}
        if not own:
            return low(word)
        seen = own[word] - cut(own[word]) if word in own else 0
        return (seen + sum(map(cut, own.values())) * low(word)) / sum(own.values())

    return chance, [*follows, "<unknown>"]


@pytest.mark.parametrize("frequent", [1, 20, 10 ** 6])
def test_perplexity_follows_the_definition(spark, monkeypatch, frequent):
    # All, some or none of the gains are looked up in the shuffled table.
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    rng = random.Random(3)
    trusted = [" ".join(rng.choice(["The", "cat", "sat,", "on", "été", "12", "a_b", "mat."]) for _ in range(30))
               for _ in range(6)]
    chance, words = chances(trusted)
    for before in ("the", "<edge>", "never"):
        assert sum(chance(before, w) for w in words) == pytest.approx(1)
    texts = [*trusted[:2], trusted[0], "The dog sat on 7 mats.", "?", "the " * 20_000, "", " \n", None]
    docs = spark.createDataFrame([(i if i != 2 else 0, None, t, 5) for i, t in enumerate(texts)],
                                 "doc_id long, lang string, text string, gain int")
    got = quality.with_perplexity(docs, spark.createDataFrame([(t,) for t in [*trusted, None]], "text string"))
    want = []
    for i, text in enumerate(texts):
        t = tokens(text or "")
        logs = [math.log(chance(*p)) for p in zip(t, t[1:])]
        want.append((i if i != 2 else 0, math.exp(-sum(logs) / len(logs)) if len(t) > 2 else None))
    rows = sorted(((r.doc_id, r.perplexity) for r in got.collect()), key=lambda r: r[0])
    for (i, have), (k, expected) in zip(rows, sorted(want, key=lambda r: r[0]), strict=True):
        assert i == k and have == (None if expected is None else pytest.approx(expected, rel=1e-5))


def test_held_out_texts_stay_and_shuffled_ones_go(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = docs.join(labels.where("doc_id % 4 = 1 and quality = 1"), "doc_id", "left_semi")
    shuffled = held_out.withColumn("text", F.array_join(F.shuffle(F.split("text", r"\s+"), F.lit(5)), " "))
    docs = docs.unionByName(shuffled.withColumn("doc_id", -F.col("doc_id")))
    got = quality.judge_quality(docs, labels.where("doc_id % 4 <> 1"))
    kept = {r.doc_id: r.kept for r in got.where("abs(doc_id) % 4 = 1").collect()}
    quality_of = dict(labels.where("doc_id % 4 = 1").select("doc_id", "quality").collect())
    good, bad = ([kept[i] for i, q in quality_of.items() if q == own] for own in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2
    assert np.mean([k for i, k in kept.items() if i < 0]) < 0.4


def test_quality_separates_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.where("doc_id % 2 = 0 and quality = 1")
    got = quality.judge_quality(docs, train).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good, bad = ([r.kept for r in got if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.9 and np.mean(bad) < 0.2


def test_without_documents_or_trusted_ones(spark):
    docs = spark.createDataFrame([(1, "en", "some words"), (None, None, "more"), (2, "en", None)],
                                 "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(1, 0), (9, 1), (None, 1)], "doc_id long, quality int")
    got = quality.judge_quality(docs, labels).collect()
    assert sorted((str(r.doc_id), r.kept) for r in got) == [("1", True), ("2", False), ("None", True)]
    assert quality.judge_quality(docs.limit(0), labels).isEmpty()
