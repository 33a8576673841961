"""Parse raw lines of comma-separated match files into typed matches.

Files come in three layouts, told apart by the number of fields:

* 16 fields: the sixteen match columns in order;
* 17 fields: the same plus the winner's state at the end (dropped);
* 18 fields: a weekday after the kickoff (dropped) and the winner's state at
  the end (dropped).

Fields are split on commas outside double quotes; a quoted field loses its
enclosing quotes and its doubled inner quotes become single.  Nothing is
trimmed.  Empty lines and header lines (first field ``id``) are skipped.  A
line is accepted when it has 16 to 18 fields, a digits-only match id, a
digits-or-empty round, a real ``day/month/yyyy`` date and digits-only scores;
otherwise it is rejected with the first failing test as its reason.

Everything here is a Spark SQL expression: lines are classified in one
narrow projection with no shuffle, so parsing scales with the input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import MATCH_COLUMNS

# A field of a line that starts with a comma: enclosed in double quotes, which
# may hold commas, or anything up to the next comma.
FIELD = ',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
DIGITS = "^[0-9]+$"
DATE_TEXT = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "d/M/yyyy"

ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"
# Rejection reasons, in the order the tests are applied.
REASONS = ["field_count", "match_id", "round", "date", "score"]


def unquote(f: Column) -> Column:
    """A field without its enclosing double quotes, inner doubled quotes made
    single; other fields unchanged."""
    return F.when((F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
                  F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
                  ).otherwise(f)


def split_fields(line: Column) -> Column:
    """The line's raw fields (quotes still on), split on commas outside quotes.

    Lines without a double quote (nearly all) take the plain one-character
    split; only lines holding a quote pay for the quote-aware pattern."""
    return F.when(F.instr(line, '"') == 0, F.split(line, F.lit(","), -1)) \
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)))


def _field(parts: Column, n: Column, i: int) -> Column:
    """Match column ``i`` (0-based) of a line with ``n`` fields, unquoted."""
    if i < 4:
        return unquote(F.get(parts, F.lit(i)))
    return unquote(F.when(n == 18, F.get(parts, F.lit(i + 1))).otherwise(F.get(parts, F.lit(i))))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (accepted, skipped, rejected), ``reason`` (first failing
    test of a rejected line) and the sixteen typed match columns to every row
    of ``lines``.  Typed values are meaningful for accepted rows only.

    The line is split once, by a one-element ``explode`` generator.  The
    generator is a boundary the optimizer does not push filters through, so a
    later filter on ``status`` cannot copy the split into every test; the
    fields, tests and casts above it are plain projections over the split
    array and stay in generated code."""
    keep = list(lines.columns)
    parts = F.col("_parts")
    n = F.size(parts)
    split = lines.select(*keep, F.explode(F.array(split_fields(F.col(line_col)))).alias("_parts"))
    fields = split.select(
        *keep, n.alias("_n"), unquote(F.get(parts, F.lit(0))).alias("_first"),
        *[_field(parts, n, i).alias(f"_{c}") for i, c in enumerate(MATCH_COLUMNS)])
    raw = {c: F.col(f"_{c}") for c in MATCH_COLUMNS}
    typed = {
        "match_id": raw["match_id"].try_cast("bigint"),
        "round": F.when(raw["round"] != "", raw["round"].try_cast("int")),
        "match_date": F.when(raw["match_date"].rlike(DATE_TEXT),
                             F.call_function("try_to_date", raw["match_date"], F.lit(DATE_FORMAT))),
        "home_score": F.when(raw["home_score"].rlike(DIGITS), raw["home_score"].try_cast("int")),
        "visitor_score": F.when(raw["visitor_score"].rlike(DIGITS), raw["visitor_score"].try_cast("int")),
    }
    values = fields.select(*keep, "_n", "_first", *[typed.get(c, raw[c]).alias(c) for c in MATCH_COLUMNS],
                           raw["match_id"].rlike(DIGITS).alias("_id_digits"),
                           raw["round"].alias("_round_text"))
    nn = F.col("_n")
    skipped = (F.col(line_col) == "") | (F.col("_first") == "id")
    round_ok = (F.col("_round_text") == "") | F.col("round").isNotNull()
    reason = (F.when(skipped, F.lit(None))
              .when(~nn.between(16, 18), "field_count")
              .when(~F.col("_id_digits") | F.col("match_id").isNull(), "match_id")
              .when(~round_ok, "round")
              .when(F.col("match_date").isNull(), "date")
              .when(F.col("home_score").isNull() | F.col("visitor_score").isNull(), "score"))
    with_reason = values.withColumn("reason", reason)
    status = (F.when(skipped, SKIPPED).when(F.col("reason").isNull(), ACCEPTED)
              .otherwise(REJECTED))
    return with_reason.select(*keep, status.alias("status"), "reason", *MATCH_COLUMNS)


def spread_small_input(lines: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the session has cores over all
    cores before the CPU-heavy parse.  Large inputs already have more splits
    than cores and are returned unchanged, so they never pay a shuffle."""
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def rows_with_status(classified: DataFrame, status: str | list[str], columns: list[str]) -> DataFrame:
    """The ``columns`` of classified rows whose status is ``status`` (or one
    of a list of statuses).

    Selected through a generator rather than a filter: a filter on status
    would be pushed below the projections and re-evaluate every validation
    test inside it, while the generator reads the computed columns once."""
    statuses = [status] if isinstance(status, str) else list(status)
    picked = F.when(F.col("status").isin(statuses), F.array(F.struct(*columns))).otherwise(
        F.array().cast(T.ArrayType(classified.select(F.struct(*columns)).schema[0].dataType)))
    return classified.select(F.inline(picked))


def _about(lines: DataFrame) -> list[str]:
    """What tells a line apart: every column but its text."""
    return [c for c in lines.columns if c != "line"]


def load_match_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed matches: the columns beside the text (such as
    file_name and line_no) and the sixteen match columns.  Repeated lines and
    repeated match ids all stay."""
    return rows_with_status(classify_lines(spread_small_input(lines)), ACCEPTED, [*_about(lines), *MATCH_COLUMNS])


def malformed_match_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason each fails: the columns beside the
    text, line and reason."""
    return rows_with_status(classify_lines(spread_small_input(lines)), REJECTED, [*_about(lines), "line", "reason"])
