"""I-Match fingerprints: hashes of a document's telling terms.

Only terms within a band of inverse document frequency count, so neither common
words nor misspellings change a fingerprint.  Besides the hash of all such
terms, a fingerprint holds the hashes of those in several random parts of the
lexicon; an edit changes some of them and leaves the others, which makes
fingerprints comparable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_IDF = 4.0
MAX_IDF = 7.0

# Bits of a term's hash that must be zero for it to be in each random part of
# the lexicon: parts hold one term in 64 down to one in 1,024, so that
# short and long documents both find parts of a telling size.
LEXICON_PARTS = (6, 7, 8, 10) * 4
_DIGITS = 8
_NOTHING = "0" * _DIGITS


def _terms(text: Column) -> Column:
    """Distinct runs of letters and digits in lower case, sorted."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.sort_array(F.array_distinct(parts))


def build_lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> DataFrame:
    """Terms (``term``) whose inverse document frequency, ln(documents / df), is in the band.

    The upper end bounds the lexicon however large the table is: each term in it
    occurs in at least documents / e^max_idf documents, so there are at most
    e^max_idf (about 1,100) times as many terms as a document has on average.
    """
    total = docs.count()
    return (
        docs.select(F.explode(_terms(F.col("text"))).alias("term"))
        .where("term <> ''")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
        .where(F.col("df").between(math.ceil(total * math.exp(-max_idf)), math.floor(total * math.exp(-min_idf))))
        .select("term")
    )


def imatch_fingerprints(texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fingerprint every row of ``texts``: its ``keys`` and a ``fingerprint``.

    The ``keys`` columns must tell the rows apart; ``text`` is fingerprinted.
    A fingerprint is a row of 8-digit hexadecimal hashes: first of all terms
    in the lexicon, then of those in each of its random parts (zero: no term).
    Equal texts have equal fingerprints.  A text without a term in the lexicon
    gets the hash of all its terms in the first place; null and empty texts count
    as the same text without terms.  An empty table gives an empty result.

    The lexicon is broadcast; ``build_lexicon`` says why it is small.  Each
    row's terms meet again in the task that split them, before any shuffle.
    """
    # The empty term is in every text and in the lexicon, so every row comes back.
    # The hash of all terms is a column before the terms are spread, so that it is
    # computed once for each text and not for each term.
    words = (
        texts.select(*keys, _terms(F.col("text")).alias("_terms"))
        .withColumn("_all", F.xxhash64("_terms"))
        .select(*keys, "_all", F.explode(F.array_union(F.array(F.lit("")), F.col("_terms"))).alias("term"))
    )
    known = lexicon.select("term").union(lexicon.sparkSession.createDataFrame([("",)], "term string"))

    def chosen(term: Column, place: int, bits: int) -> Column:
        return F.shiftrightunsigned(term, 3 * place).bitwiseAND(F.lit((1 << bits) - 1)) == 0

    # Few terms are in any random part; they are gathered apart from the rest.
    hashed = words.join(F.broadcast(known), "term").withColumn(
        "_term", F.when(F.col("term") != "", F.xxhash64("term"))
    )
    in_a_part = reduce(or_, [chosen(F.col("_term"), i, bits) for i, bits in enumerate(LEXICON_PARTS)])
    found = (
        hashed.groupBy(*keys, "_all")
        .agg(
            F.collect_list("_term").alias("_found"),
            F.collect_list(F.when(in_a_part, F.col("_term"))).alias("_parted"),
        )
        .withColumns({"_found": F.sort_array("_found"), "_parted": F.sort_array("_parted")})
    )

    def digits(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF))), _DIGITS, "0")

    def part(place: int, bits: int) -> Column:
        terms = F.filter("_parted", lambda t: chosen(t, place, bits))
        return F.when(F.size(terms) > 0, digits(F.xxhash64(terms))).otherwise(_NOTHING)

    whole = digits(F.when(F.size("_found") > 0, F.xxhash64("_found")).otherwise(F.col("_all")))
    parts = [part(i, bits) for i, bits in enumerate(LEXICON_PARTS)]
    return found.select(*keys, F.lower(F.concat(whole, *parts)).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share (0 to 1) of equal hashes among those that either fingerprint has."""
    places = F.sequence(F.lit(0), F.lit(len(LEXICON_PARTS)))

    def at(fingerprint: Column, place: Column) -> Column:
        return F.substring(fingerprint, place * _DIGITS + 1, F.lit(_DIGITS))

    filled = F.filter(places, lambda i: (at(one, i) != _NOTHING) | (at(other, i) != _NOTHING))
    equal = F.filter(filled, lambda i: at(one, i) == at(other, i))
    return F.when(one == other, F.lit(1.0)).otherwise(F.size(equal) / F.size(filled))
