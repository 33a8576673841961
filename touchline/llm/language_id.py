"""Language identification by segmentation-marginalised piece unigrams.

Every language has a unigram distribution over one fixed public piece
vocabulary.  A word's probability under a language is the sum over all ways
of cutting it into pieces, computed with a forward recursion; a text's
log-probability is the sum over its words.  Piece probabilities are fitted by
expectation-maximisation over the same lattices.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.joins import join_small
from touchline.llm.batches import short_batches

UNDETERMINED = "und"
START = "▁"           # marks the first piece of a word in the vocabulary
WORD = re.compile(r"[^\W\d_]+")
MAX_PIECE = 7              # longest piece looked up, word mark included
MAX_WORD = 24              # longer letter runs are scored in stretches of this length
UNKNOWN_LETTER = 1e-7      # probability of a letter the vocabulary lacks, in every language
SMOOTHING = 0.02           # added to every piece's expected count
CACHED_WORDS = 200_000     # word scores a worker keeps before it starts anew
TOGETHER = 500             # texts whose new words are scored together


def read_pieces(model_file: str | None = None) -> list[str]:
    """The lower-case letter pieces of a sentencepiece vocabulary.  The file
    defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = SentencePieceProcessor(model_file=path)
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()))
    return [p for p in pieces
            if len(p) <= MAX_PIECE and p == p.lower() and (p.lstrip(START).isalpha() or p == START)]


def stretches(word: str) -> list[str]:
    """A letter run with its start marked, in parts if it is long."""
    if len(word) <= MAX_WORD:
        return [START + word]
    return [START * (k == 0) + word[k:k + MAX_WORD] for k in range(0, len(word), MAX_WORD)]


class Lattices:
    """Piece numbers of every substring of the given words.  Number 0 stands
    for "no such piece", 1 for an unknown letter.  Words are kept longest
    first, so those that reach position e are a prefix of the array."""

    def __init__(self, words: list[str], piece_ids: dict[str, int]):
        self.n = len(words)
        self.order = np.array(sorted(range(self.n), key=lambda i: -len(words[i])), dtype=np.int64)
        words = [words[i] for i in self.order]
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.cuts = []     # (end, piece length, piece number of each word that long)
        get = piece_ids.get
        for e in range(1, int(self.lengths.max(initial=0)) + 1):
            words = words[:int(np.searchsorted(-self.lengths, -e, side="right"))]
            for k in range(1, min(e, MAX_PIECE) + 1):
                a, missing = e - k, int(k == 1)
                self.cuts.append((e, k, np.array([get(w[a:e], missing) for w in words], dtype=np.int32)))

    def forward(self, probs: np.ndarray) -> list[np.ndarray]:
        """alpha[e]: probability of the first e letters, per word (and language)."""
        alpha = [np.ones((self.n,) + probs.shape[1:])]
        for e, k, ids in self.cuts:
            step = alpha[e - k][:len(ids)] * probs[ids]
            if k == 1:
                alpha.append(step)
            else:
                alpha[e] += step
        return alpha

    def whole(self, alpha: list[np.ndarray]) -> np.ndarray:
        """The probability of each whole word, in kept order."""
        out = np.empty_like(alpha[0])
        for e in range(len(alpha)):
            at = slice(*np.searchsorted(-self.lengths, [-e, -e + 1]))
            out[at] = alpha[e][at]
        return out

    def log_probs(self, probs: np.ndarray) -> np.ndarray:
        out = np.zeros((self.n, probs.shape[1]))
        out[self.order] = np.log(self.whole(self.forward(probs)))
        return out

    def expected_counts(self, freq: np.ndarray, probs: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of all words."""
        alpha, total = self.forward(probs), np.zeros(len(probs))
        beta = [(self.lengths == e).astype(float) for e in range(len(alpha))]
        weight = freq[self.order] / self.whole(alpha)
        for e, k, ids in reversed(self.cuts):
            m = len(ids)
            on = beta[e][:m] * probs[ids]
            total += np.bincount(ids, weight[:m] * alpha[e - k][:m] * on, len(probs))
            beta[e - k][:m] += on
        return total


def fit_pieces(words: Counter, piece_ids: dict[str, int], rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language by expectation-maximisation."""
    n = len(piece_ids) + 2
    lattice = Lattices(list(words), piece_ids)
    freq = np.fromiter(words.values(), dtype=float, count=len(words))
    probs = np.full(n, 1.0 / n)
    for _ in range(rounds):
        probs[0], probs[1] = 0.0, UNKNOWN_LETTER
        counts = lattice.expected_counts(freq, probs) + SMOOTHING
        counts[:2] = 0.0
        probs = counts / counts.sum()
    probs[1] = UNKNOWN_LETTER
    return probs


@dataclass
class LanguageModel:
    """languages in order, the piece list, and probs[piece, language]."""

    languages: list[str]
    pieces: list[str]
    probs: np.ndarray


def fit_language_model(docs: DataFrame, pieces: list[str],
                       docs_per_language: int = 1000) -> LanguageModel:
    """Fit piece probabilities from rows with text and lang.

    Rows without lang or text teach nothing.  At most ``docs_per_language``
    documents of each language are used, chosen by a hash of doc_id, so a
    language's sample fits one task and reruns agree.  With no usable row the
    model knows no language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A common language is thinned first, so that no task orders all its documents.
    sizes = known.groupBy("lang").agg(F.count("*").alias("_n")).checkpoint()
    draw = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    thinned = join_small(known.select("doc_id", "lang"), sizes, "lang").where(draw * F.col("_n") < 4 * docs_per_language)
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (thinned.select("doc_id", "lang").withColumn("_nth", F.row_number().over(pick))
              .where(F.col("_nth") <= docs_per_language)
              .select("doc_id", "lang").distinct())
    sample = known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"], "left_semi")
    numbers = {p: i + 2 for i, p in enumerate(pieces)}

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        words: Counter = Counter()
        for text in pdf["text"]:
            words.update(p for w in WORD.findall(text.lower()) for p in stretches(w))
        if not words:
            return pd.DataFrame({"lang": [], "probs": []})
        return pd.DataFrame({"lang": [key[0]], "probs": [fit_pieces(words, numbers).tobytes()]})

    rows = sample.groupBy("lang").applyInPandas(fit, "lang string, probs binary").collect()
    rows = sorted(rows, key=lambda r: r["lang"])
    probs = [np.frombuffer(r["probs"]) for r in rows]
    return LanguageModel([r["lang"] for r in rows], pieces,
                         np.stack(probs, axis=1) if probs else np.zeros((len(pieces) + 2, 0)))


class Scorer:
    """Scores texts under a model, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.numbers = {p: i + 2 for i, p in enumerate(model.pieces)}
        self.seen: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, posterior) of each text; new words are learned together."""
        words = [WORD.findall(t.lower()) if t else [] for t in texts]
        if len(self.seen) > CACHED_WORDS:
            self.seen, self.table = {}, self.table[:0]
        new = list(set().union(*words).difference(self.seen))
        if new:
            self.learn(new)
        return [self.best(w) for w in words]

    def best(self, words: list[str]) -> tuple[str, float]:
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        at = np.fromiter(map(self.seen.__getitem__, words), dtype=np.int64, count=len(words))
        total = self.table[at].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(total - total[best]).sum())

    def learn(self, new: list[str]) -> None:
        parts = [stretches(w) for w in new]
        logs = Lattices([p for ps in parts for p in ps], self.numbers).log_probs(self.model.probs)
        starts = np.cumsum([0] + [len(ps) for ps in parts[:-1]])
        self.table = np.concatenate([self.table, np.add.reduceat(logs, starts, axis=0)])
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))


_RESULT = T.StructType([T.StructField("lang_pred", T.StringType()),
                        T.StructField("score", T.DoubleType())])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (the language's posterior, 0 to 1) to every row.

    Only the text decides.  A null, empty or letterless text gives 'und' with
    score 0; so does every text under a model without languages.  Columns of
    these names are replaced; all others pass through.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            found = [r for k in range(0, len(texts), TOGETHER)
                     for r in scorer.score(texts.iloc[k:k + TOGETHER].tolist())]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Not deterministic to the optimizer, so that a filter on the result does
    # not score every text again.
    found = docs.withColumn("_found", predict.asNondeterministic()("text"))
    return (found.withColumn("lang_pred", F.col("_found.lang_pred"))
            .withColumn("score", F.col("_found.score")).drop("_found"))
