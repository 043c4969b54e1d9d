"""Movies whose titles differ by a few characters only.

If at most e edits separate two texts and one is cut into e + 1 pieces, one piece
stands unchanged in the other, moved by a few places at most.  Titles therefore meet
through equal pieces, and only those that meet are compared.  Pieces are cut from the
letters alone, since a year or "(" in every title would bring all of them together;
leaving out characters never adds edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

# White space of any script.
SPACES = r"[\s\x0B\x{85}\p{Z}]+"


def plain_title(title: str) -> Column:
    """Lower case, single spaces, none at either end."""
    return F.trim(F.regexp_replace(F.lower(title), SPACES, " "))


def _keys(max_edits: int) -> tuple[Column, Column]:
    """Keys of a title's own pieces, and of the places where a longer title's pieces may stand in it."""
    pieces = max_edits + 1
    size = F.length("_letters")

    def key(longer: Column, piece: int, moved: int) -> Column:
        start = F.floor(longer * piece / pieces)
        end = F.floor(longer * (piece + 1) / pieces)
        text = F.substring("_letters", (start + moved + 1).cast("int"), (end - start).cast("int"))
        # A place that begins before the title or ends after it holds no piece.
        inside = (start + moved >= 0) & (end + moved <= size)
        return F.when(inside, F.xxhash64("_numbers", longer, F.lit(piece), text))

    own = [key(size, piece, 0) for piece in range(pieces)]
    # With e edits in all, at most `piece` of them lie before the piece or the rest after it.
    places = [
        key(size + longer, piece, moved)
        for longer in range(pieces)
        for piece in range(pieces)
        for moved in range(max(-piece, piece - max_edits - longer), min(piece, max_edits - piece - longer) + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*own))), F.array_distinct(F.array_compact(F.array(*places)))


def near_titles(movies: DataFrame, max_edits: int = 3) -> DataFrame:
    """Pairs of movies whose titles are at most ``max_edits`` characters apart.

    Titles are compared in lower case with single spaces; accents count.  Their numbers
    must be the same in the same order, as other years or sequel numbers mean other
    films.  Returns movie_id (the smaller), other_id, both titles as stored, and edits.

    Titles are compared once however many movies share them.
    """
    texts = movies.where("title IS NOT NULL").select("movie_id", "title", plain_title("title").alias("_text"))
    texts = materialize(texts)
    numbers = F.array_join(F.regexp_extract_all("_text", F.lit("[0-9]+"), F.lit(0)), " ")
    letters = F.regexp_replace("_text", r"[^\p{L}]+", "")
    distinct = texts.select("_text").distinct().select("_text", numbers.alias("_numbers"), letters.alias("_letters"))
    distinct = materialize(distinct)
    own, places = _keys(max_edits)
    cut = distinct.select(F.explode(own).alias("_key"), F.col("_text").alias("a"), F.col("_numbers").alias("_a"))
    met = distinct.select(F.explode(places).alias("_key"), F.col("_text").alias("b"), F.col("_numbers").alias("_b"))
    edits = F.levenshtein("a", "b", max_edits)
    pairs = (
        cut.join(met, "_key")
        .where((F.col("a") != F.col("b")) & (F.col("_a") == F.col("_b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), edits.alias("edits"))
        .where("edits >= 0")
        .distinct()
    )

    def side(name: str) -> DataFrame:
        return texts.select(F.col("_text").alias(name), F.struct("movie_id", "title").alias(f"_{name}"))

    near = pairs.join(side("a"), "a").join(side("b"), "b").select("_a", "_b", "edits")
    equal = side("a").join(side("b"), F.col("a") == F.col("b")).where("_a.movie_id < _b.movie_id")
    both = near.unionByName(equal.select("_a", "_b", F.lit(0).alias("edits")))
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return both.select(
        first["movie_id"].alias("movie_id"),
        second["movie_id"].alias("other_id"),
        first["title"].alias("title"),
        second["title"].alias("other_title"),
        "edits",
    )
