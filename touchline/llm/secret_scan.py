"""Finding credentials in texts, with a random forest against false positives.

A finding is a value assigned to a name such as password or token, a credential
of a known format, or a long run of token characters that holds a digit.  The
forest judges it by its length, character transitions, cover by dictionary
words, the path it was found under and the words next to it.  Scanning runs in
DataFrame functions only: the trees become one SQL expression, so texts are
read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40                       # characters looked at on either side
REDACTED = "[SECRET]"
KEY_WORD = r"(?i:passw|pwd|secret|token|api.?key|credential|auth(?!or(?!i[sz]))|private)"
# Formats that name themselves: cloud access keys, repository, chat and payment tokens.
KNOWN_FORMAT = (r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}"
                r"|sk_live_[0-9A-Za-z]{24,})(?![A-Za-z0-9])")
# What stands between quotes, or else up to white space without closing marks.
# The short looks behind come first, since they fail at most places.
ASSIGNED = (r"(?<=[=:>\"']|[=:>\"'\s]\s)(?<=[=:]>?\s{0,4}[\"']?)(?<=" + KEY_WORD + r"[\w-]{0,24}[\"'\]]{0,2}\s{0,4}[=:]>?\s{0,4}[\"']?)"
            r"(?:(?<=\")(?:[^\"\\\r\n]++|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')"
            r"|(?![=:>\"'])(?:(?i:bearer|basic) )?+\S*[^\s,;.)\]}\"'])")
RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{12})[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+=*+"
FINDING = f"(?<![A-Za-z0-9])(?:{ASSIGNED}|{KNOWN_FORMAT}|{RUN})"   # no finding starts inside a word
FEATURES = ["length", "transitions", "digits", "capitals", "distinct", "dictionary", "known_format",
            "secret_path", "sample_path", "key_word", "assigned", "quoted", "prose"]


def _share(text: Column, dropped: str, length: Column) -> Column:
    """The share of characters that match a pattern."""
    return (length - F.length(F.regexp_replace(text, dropped, ""))) / length


def findings(text: Column, path: Column, dictionary: list[str]) -> Column:
    """Array of findings in text order: value, before, after and the features.
    ``dictionary``: ordinary words of the texts, at least four letters long."""
    values = F.regexp_extract_all(text, F.lit(FINDING), F.lit(0))
    between = F.split(text, FINDING, -1)
    words = "(?i)(" + "|".join(dictionary) + ")" if dictionary else r"(?!)"
    path = F.coalesce(path, F.lit(""))

    def look(value: Column, i: Column) -> Column:
        # A name may itself be a finding: my_token_for_2024=...
        earlier = F.when(i > 0, F.get(values, i - 1)).otherwise("")
        before = F.right(F.concat(earlier, F.get(between, i)), F.lit(CONTEXT))
        after = F.left(F.get(between, i + 1), F.lit(CONTEXT))
        n = F.length(value)
        kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
        near = {
            "length": n, "transitions": F.length(kinds) / n, "digits": _share(value, "[0-9]", n),
            "capitals": _share(value, "[A-Z]", n), "distinct": F.size(F.array_distinct(F.split(value, ""))) / n,
            "dictionary": _share(value, words, n), "known_format": value.rlike(KNOWN_FORMAT),
            "secret_path": path.rlike(r"(?i)(\.env|\.pem|config|secret|credential)"),
            "sample_path": path.rlike(r"(?i)(test|example|sample|fixture|docs?/)"),
            "key_word": before.rlike(KEY_WORD), "assigned": before.rlike(r"[=:]>?\s*[\"']?$"),
            "quoted": before.rlike(r"[\"']$") & after.rlike(r"^[\"']"),
            "prose": before.rlike(r":\s+$") & value.rlike("^[A-Za-z]+$") & after.rlike("^[,;.]? +[A-Za-z]"),
        }
        return F.struct(value.alias("value"), before.alias("before"), after.alias("after"),
                        *[near[k].cast("double").alias(k) for k in FEATURES])

    return F.transform(F.coalesce(values, F.array().cast("array<string>")), look)


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The most frequent plain words of four letters or more."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0))).alias("w"))
    top = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(most).collect()
    return sorted((r["w"] for r in top), key=lambda w: (-len(w), w))


def assumed_label(found: str = "f") -> Column:
    """A label for findings nobody has judged: a known format, or a value
    assigned to a name such as password or token, is a secret.  A word after a
    colon in running text is not."""
    f = F.col(found)
    return (f["known_format"] + f["key_word"] * f["assigned"] * (1 - f["prose"]) > 0).cast("double")


@dataclass
class SecretFilter:
    """A dictionary and, unless training had one kind of label only, a forest."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | None
    only_label: float = 0.0

    def score(self, found: Column) -> Column:
        """The forest's probability that a finding is a secret.  Without a forest
        the one label that training saw: 1 if all were secrets, else 0."""
        if self.forest is None:
            return F.lit(self.only_label)
        trees = [_branch(t._java_obj.rootNode(), found) for t in self.forest.trees]
        return reduce(Column.__add__, trees) / len(trees)


def _branch(node, found: Column) -> Column:
    """A tree as nested conditions on a finding's features."""
    if node.subtreeDepth() == 0:
        counts = node.impurityStats().stats()
        return F.lit(float(counts[1]) / max(float(sum(counts)), 1e-9))
    split = node.split()
    return F.when(found[FEATURES[split.featureIndex()]] <= split.threshold(),
                  _branch(node.leftChild(), found)).otherwise(_branch(node.rightChild(), found))


def train_filter(labelled: DataFrame, dictionary: list[str], trees: int = 15, depth: int = 4,
                 seed: int = 7) -> SecretFilter:
    """Fit the forest on findings with the columns of FEATURES and a label
    (1 secret, 0 false positive).  Rows without a label are left out.  Both
    labels weigh the same in all, so that a few secrets among many false
    positives still count; every tree sees all rows for the same reason."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled.where("label is not null"))
    rows = rows.select("features", "label").checkpoint()
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        return SecretFilter(dictionary, None, float(max(n, default=0)))
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, n[0] / n[1]).otherwise(1.0))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    weightCol="weight", bootstrap=False)
    return SecretFilter(dictionary, forest.fit(rows))


def fit_on_documents(docs: DataFrame, path: str = "source", most_rows: int = 20_000) -> SecretFilter:
    """A filter for documents without judged findings, which trains on assumed
    labels: of each label at most ``most_rows`` findings of the whole table,
    chosen by hash.  The dictionary counts the words of all documents."""
    words = common_words(docs)
    found = (docs.select("doc_id", F.explode(findings(F.col("text"), F.col(path), words)).alias("f"))
             .withColumn("label", assumed_label())
             .select(*[f"f.{k}" for k in FEATURES], "label", F.xxhash64("doc_id", "f.value").alias("_h")).checkpoint())
    secrets, others = (found.where(F.col("label") == k).orderBy("_h").limit(most_rows) for k in (1, 0))
    return train_filter(secrets.unionByName(others), words)


def scan(docs: DataFrame, model: SecretFilter, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Add secrets (array of nth, value, score, is_secret for every finding in
    text order) and redacted (the text with each secret replaced).

    Null texts have no findings and stay null.  Columns of the added names are
    replaced; all others pass through.
    """
    text = F.col("text")
    judged = F.transform(F.col("_found"), lambda f, i: F.struct(
        i.alias("nth"), f["value"].alias("value"), model.score(f).alias("score")))
    judged = F.transform(judged, lambda s: s.withField("is_secret", s["score"] >= threshold))
    rest = F.split(text, FINDING, -1)
    filled = F.transform(F.col("secrets"), lambda s: F.concat(
        F.when(s["is_secret"], F.lit(REDACTED)).otherwise(s["value"]), F.get(rest, s["nth"] + 1)))
    return (docs.withColumn("_found", findings(text, F.col(path), model.dictionary))
            .withColumn("secrets", judged).drop("_found")
            .withColumn("redacted", F.when(F.exists("secrets", lambda s: s["is_secret"]),
                                           F.concat(F.get(rest, F.lit(0)), F.array_join(filled, ""))).otherwise(text)))
