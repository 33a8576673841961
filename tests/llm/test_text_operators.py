"""Operators on texts against brute force, exact round trips and held-out
accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from touchline.llm import (language_id, mixing, pages, passages, quality, secret_scan, shingle_join, suffixes,
                           tokens)


def test_suffixes_match_sorting():
    v = np.random.default_rng(0).integers(0, 3, 500)
    order = suffixes.sort_suffixes(v, 1, len(v))
    assert order.tolist() == sorted(range(500), key=lambda i: tuple(v[i:]))
    shared = suffixes.common_prefixes(v, order, 20, lanes=7)
    for a, b in zip(order, order[1:]):
        k = next((k for k in range(20) if max(a, b) + k >= 500 or v[a + k] != v[b + k]), 20)
        assert shared[b] == k


def removed_by_hand(rows):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0], (r[1] or "").encode())):
        b, gone = (text or "").encode(), set()
        for p in range(len(b) - passages.LENGTH + 1):
            s = b[p:p + passages.LENGTH]
            if s in seen:
                gone.update(range(p, p + passages.LENGTH))
            seen.add(s)
        out.append((i, len(b), bytes(c for k, c in enumerate(b) if k not in gone)))
    return sorted(out)


def test_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(passages, "BLOCK", 1_700)
    rnd = random.Random(3)
    base = "".join(rnd.choice("abcé ") for _ in range(1_500))
    rows = [(1, None), (2, ""), (3, "a" * 300), (3, "a" * 300), (4, base[:900]), (5, base[300:] + "x" + base[:200]),
            (6, "ab" * 200), (7, "x" * 99), (8, "x" * 99)]
    rows += [(i, base[i * 9:i * 9 + rnd.randint(50, 600)] + str(i)) for i in range(20, 60)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == removed_by_hand(rows)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.repeated_passages(empty).count() == 0


def components_by_hand(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in w]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[a] < low[b] and sets[a] and sets[b] and \
                        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low[b], changed = low[a], True
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize("many", [0, 16])
def test_shingle_join_matches_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(shingle_join, "MANY_QUERIES", many)
    rnd = random.Random(1)

    def edited(n):
        words = [f"w{k}" for k in range(n)]
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(n)] = f"x{rnd.randrange(9999)}"
        return " ".join(words)

    rows = [(1, None), (2, ""), (3, " \n"), (4, "one Two"), (5, "ONE two"), (6, "Één two"), (7, "één two")]
    rows += [(i, edited(rnd.randint(40, 60))) for i in range(10, 90)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(rows)


def test_mix_reaches_targets(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 300)) for i in range(3_000)] + [(1, "a", 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", mixing.F.lit("x"))
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs).collect()))
    assert all(r.taken == r.size * r.copies and r.copies <= 2 for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 300
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_of_equal_rows_reaches_its_target(spark):
    docs = spark.range(1_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "IF(id < 900, 'a', 'b') AS source", "200L AS size", "id AS n")
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.n for r in got) == list(range(1_000)) and all(r.copies <= 2 for r in got)
    for source, target in {(r.source, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 200


def test_tokens_match_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        codec = tokens.BytePairCodec(f.read())
    rnd = random.Random(4)
    texts = ["", "a" * 3_000, " " * 500] + ["".join(rnd.choices(["th", "e ", "'s", "  \n", "é漢", "🎉", "12", "<|endoftext|>"],
                                                                k=rnd.randint(1, 40))) for _ in range(300)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = language_id.fit_language_model(docs.where("doc_id % 3 <> 1"), language_id.read_pieces())
    got = language_id.predict_language(docs.where("doc_id % 3 = 1"), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ ₂.",), ("x" * 100,), ("H₂O CO₂",)], "text string")
    assert [r.lang_pred == "und" for r in language_id.predict_language(odd, model).collect()] == [True] * 3 + [False] * 2
    nothing = language_id.fit_language_model(docs.limit(0), ["a"])
    assert language_id.predict_language(odd, nothing).where("lang_pred = 'und'").count() == 5


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials and card numbers.
    rows = [(i, f'say token = "{i:040x}" now' if i % 2 else f"card {4_000_000_000_000_000 + i} ok", "web") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    model = secret_scan.fit_on_documents(docs)
    got = secret_scan.scan(docs, model).collect()
    for r in got:
        assert r.redacted == ('say token = "[SECRET]" now' if r.doc_id % 2 else r.text)
    odd = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [(r.secrets, r.redacted) for r in secret_scan.scan(odd, model).orderBy("doc_id").collect()] == [([], None), ([], "")]
    assert secret_scan.fit_on_documents(docs.limit(0)).forest is None


def test_rare_secrets_are_learned_and_clean_tables_stay(spark):
    # Made-up phone numbers and credentials.
    rows = [(i, f"call 030-5550-{i:06d} or see 2020-{i:04d}-{i:04d} today", "web") for i in range(600)]
    clean = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secret_scan.scan(clean, secret_scan.fit_on_documents(clean, most_rows=50)).collect()
    assert all(r.redacted == r.text and len(r.secrets) == 2 for r in got)
    rare = clean.union(spark.createDataFrame(
        [(1000 + i, f'my token = "{i + 5:040x}" here', "web") for i in range(2)], clean.schema))
    for most in (50, 20_000):
        got = secret_scan.scan(rare, secret_scan.fit_on_documents(rare, most_rows=most)).collect()
        assert all(r.redacted == ('my token = "[SECRET]" here' if r.doc_id >= 1000 else r.text) for r in got)


def test_secrets_of_any_length_and_characters(spark):
    # Made-up credentials.
    hidden = [('password = "{}"', "correct-horse-battery"), ("pwd={} and on", "Hunter2!x"), ("key {} ok", "AKIA" + "QWERTYUIOPASDFGH"),
              ("say {}.", "ghp_" + "abcdefghi" * 4), ("'api_key': '{}', 'a': 1", "a b\\'c"), ("(secret: {})", "x"),
              ("my_token_for_2024={}", "abc"), ("PASSWORD => \"{}\"", "é, ü; ß"), ("Authorization: {}", "Bearer abc.def")]
    plain = ["author: Jane Doe wrote it", "if token == other: go", "the secret: patience and time", 'password = ""',
             "call 030-5550-123456 today", "password, token and secret", None]
    rows = [(i, shape.format(value), "web") for i, (shape, value) in enumerate(hidden)]
    docs = spark.createDataFrame(rows + [(100 + i, t, "web") for i, t in enumerate(plain)], "doc_id long, text string, source string")
    got = {r.doc_id: r.redacted for r in secret_scan.scan(docs, secret_scan.fit_on_documents(docs)).collect()}
    assert got == {i: shape.format("[SECRET]") for i, (shape, _) in enumerate(hidden)} | {100 + i: t for i, t in enumerate(plain)}


def test_dictionary_counts_all_documents(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(250)]
    docs = spark.createDataFrame([(i, words[i] if i < 250 else None, "web") for i in range(2_500)],
                                 "doc_id long, text string, source string")
    assert secret_scan.fit_on_documents(docs).dictionary == words


def test_main_text_of_pages(spark):
    menu = "<div><div>Home page about us contact and more things here</div>"
    rows = [(1, None, None), (2, "http://a/1", ""), (3, "http://a/2", menu + "<p>Only one &amp; first text.</p></div>"),
            (4, "http://a/3", menu + '<div class="ad">buy</div><p>Second\n text</p></div>'),
            (5, "http://b/", "<nav>x</nav><article><h1>T</h1><p><b>one<br>two<p>three<aside>no</aside></article><footer>f")]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        1: "", 2: "", 3: "Only one & first text.", 4: "Second text", 5: "T\none two\nthree"}


def test_named_rows_are_those_of_the_plain_join(spark):
    docs = spark.range(-500, 3000).selectExpr("id as doc_id", "'t' as text").unionByName(
        spark.createDataFrame([(None, "t"), (6, "again")], "doc_id long, text string"))
    ids = spark.range(-600, 4000, 3).selectExpr("id as doc_id").union(spark.createDataFrame([(None,)], "doc_id long"))
    got = quality.rows_named(docs, ids)
    assert got.exceptAll(docs.join(ids, "doc_id", "left_semi")).isEmpty()
    assert got.count() == docs.join(ids, "doc_id", "left_semi").count() > 1000
    assert quality.rows_named(docs, ids.limit(0)).isEmpty()


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, None, None), (4, "12 .", None), (5, "", None)]
    docs = spark.createDataFrame([(*r, "web", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "some words", None), (2, "été", None)]


def test_one_row_is_kept_of_similar_documents(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(7, a), (7, a), (9, a + " end"), (None, a), (None, b), (None, b + " end"), (3, c), (4, None), (4, None), (None, None)]
    docs = spark.createDataFrame([(*r, "en", "web", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, (r.text or "")[:2]) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(got, key=repr) == sorted([(7, "a0"), (None, "b0"), (3, "c0"), (4, ""), (None, "")], key=repr)
