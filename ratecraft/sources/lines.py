"""Parsers for raw '::'-delimited rating and catalog lines.

Both parsers keep every input line: a line either becomes a typed row or goes
to a quarantine with the original text, so accepted + rejected always equals
the input.  Parsing is pure column expressions (split, regex tests, casts) and
runs inside whole-stage code generation; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field formats.  \A and \z anchor at the very start and end of the field, so a
# stray newline or carriage return never slips through as "end of line".
ID_FORMAT = r"\A[0-9]+\z"
RATING_FORMAT = r"\A-?[0-9]+(\.[0-9]+)?\z"
TS_FORMAT = r"\A-?[0-9]+\z"


def _strip_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _strip_leading_bom(c: Column) -> Column:
    return F.regexp_replace(c, r"\A\x{FEFF}", "")


def _split_once(lines: DataFrame, line: str, fields: Column, name: str) -> DataFrame:
    """``line`` and its split ``fields`` as column ``name``, computed once per line.

    The split goes through a one-element ``inline``: a generator's output is
    read by later expressions instead of being inlined into each of them, so
    the field checks and casts below do not repeat the split per field.
    """
    return lines.select(
        F.inline(F.array(F.struct(F.col(line).alias("line"), fields.alias(name))))
    )


def _as_long(text: Column, pattern: str) -> Column:
    """bigint of ``text`` when it matches ``pattern`` and fits 64 bits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed fields, ``reason`` (null for accepted lines) and ``accepted``.

    ``line`` keeps the text of rejected lines only.

    Accepted: after removing one trailing carriage return the line splits on
    '::' into exactly four fields, ids are digits, the rating is a plain
    decimal and ts an integer (values are not range-checked).  ``reason`` is
    'field_count' or 'bad_value'.
    """
    split_lines = _split_once(lines, line, F.split(_strip_trailing_cr(F.col(line)), "::", -1), "_f")
    fields = F.col("_f")
    user = F.get(fields, 0)
    movie = F.get(fields, 1)
    rating = F.get(fields, 2)
    ts = F.get(fields, 3)
    parsed = split_lines.select(
        "line",
        F.size(fields).alias("_n"),
        _as_long(user, ID_FORMAT).alias("user_id"),
        _as_long(movie, ID_FORMAT).alias("movie_id"),
        F.when(rating.rlike(RATING_FORMAT), rating.try_cast("double")).alias("rating"),
        _as_long(ts, TS_FORMAT).alias("ts"),
    )
    ok_values = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
    )
    reason = (
        F.when(F.col("_n") != 4, "field_count")
        .when(~ok_values, "bad_value")
        .otherwise(F.lit(None).cast("string"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("line", F.when(~F.col("accepted"), F.col("line")))
        .drop("_n")
    )


def rating_lines_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select("user_id", "movie_id", "rating", "ts")


def rating_lines_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("line", "reason")


def parse_movie_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed catalog fields plus ``accepted``; ``line`` keeps the text of rejected lines only.

    One leading byte-order mark and one trailing carriage return are removed;
    the text is split at the first two '::' only, so later '::' stay in
    genres.  A line is accepted when its id is plain digits fitting 64 bits.
    Title and genres are kept exactly as written.
    """
    parts = F.col("_p")
    split_lines = _split_once(
        lines, line, F.split(_strip_trailing_cr(_strip_leading_bom(F.col(line))), "::", 3), "_p"
    )
    movie = F.get(parts, 0)
    parsed = split_lines.select(
        "line",
        _as_long(movie, ID_FORMAT).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
    return parsed.withColumn("line", F.when(F.col("movie_id").isNull(), F.col("line"))).withColumn(
        "accepted", F.col("movie_id").isNotNull()
    )


def movie_lines_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select("movie_id", "title", "genres")


def movie_lines_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("line")


def read_lines(spark, path: str) -> DataFrame:
    """Lines of text files (one row per line) as a ``line`` column.

    ``wholetext`` stays off so large files split across tasks; the text
    reader keeps a trailing carriage return, which the parsers remove.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_rating_text(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and rejected lines from '::'-delimited rating files."""
    parsed = parse_rating_lines(read_lines(spark, path))
    return rating_lines_accepted(parsed), rating_lines_rejected(parsed)


def read_movie_text(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed catalog rows and rejected lines from '::'-delimited catalog files."""
    parsed = parse_movie_lines(read_lines(spark, path))
    return movie_lines_accepted(parsed), movie_lines_rejected(parsed)
