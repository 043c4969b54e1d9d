"""Parsing of raw '::'-delimited lines."""

from ratecraft.sources.lines import (
    movie_lines_accepted,
    movie_lines_rejected,
    parse_movie_lines,
    parse_rating_lines,
    rating_lines_accepted,
    rating_lines_rejected,
)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_catalog_lines_split_at_the_first_two_separators(spark):
    lines = [
        "2::Speed 2: Cruise Control (1997)::Action",
        '1::"Great" Cat, The (2000)::Drama',
        "3::x::y::z",
        "﻿14::With a byte-order mark (2001)::Drama\r",
        "15::Two fields only",
        "16",
        " 17::Leading space (1999)::Comedy",
        "abc::Not an id::Drama",
        "",
        "18::  Kept exactly  ::lower|case ",
    ]
    parsed = parse_movie_lines(_lines(spark, lines))
    got = {r.movie_id: (r.title, r.genres) for r in movie_lines_accepted(parsed).collect()}
    assert got[2] == ("Speed 2: Cruise Control (1997)", "Action")
    assert got[1] == ('"Great" Cat, The (2000)', "Drama")
    assert got[3] == ("x", "y::z")
    assert got[14] == ("With a byte-order mark (2001)", "Drama")
    assert got[15] == ("Two fields only", "")
    assert got[16] == ("", "")
    assert got[18] == ("  Kept exactly  ", "lower|case ")
    rejected = sorted(r.line for r in movie_lines_rejected(parsed).collect())
    assert rejected == sorted([" 17::Leading space (1999)::Comedy", "abc::Not an id::Drama", ""])


def test_rating_lines_keep_well_formed_and_give_reasons(spark):
    # Deliberately malformed lines, made up for the test.
    lines = {
        "1::2::3::100": None,
        "1::2::3.5::-100\r": None,
        "1::2::7::1331868741000": None,
        "": "field_count",
        "userId::movieId::rating::timestamp": "bad_value",
        "1::2::3": "field_count",
        "1::2::3::4::5": "field_count",
        "1::2::3::4::": "field_count",
        "1\t2\t3\t4": "field_count",
        "1::2::four::4": "bad_value",
        "1::2::3,5::4": "bad_value",
        "1::2::½::4": "bad_value",
        "1::2:: 3::4": "bad_value",
        "1::2::NA::4": "bad_value",
        "1::2::::4": "bad_value",
        "99999999999999999999::2::3::4": "bad_value",
    }
    parsed = parse_rating_lines(_lines(spark, list(lines)))
    ok = rating_lines_accepted(parsed).collect()
    assert sorted((r.user_id, r.movie_id, r.rating, r.ts) for r in ok) == sorted(
        [(1, 2, 3.0, 100), (1, 2, 3.5, -100), (1, 2, 7.0, 1331868741000)]
    )
    reasons = {r.line: r.reason for r in rating_lines_rejected(parsed).collect()}
    assert reasons == {k: v for k, v in lines.items() if v is not None}


def test_text_files_parse_like_line_tables(spark):
    import os
    import tempfile

    from ratecraft.sources.lines import read_movie_text, read_rating_text

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "ratings.dat"), "w", encoding="utf-8", newline="") as f:
        f.write("1::122::5::838985046\r\n1::185::4.5::838983525\n\n2::x::3::1\n")
    with open(os.path.join(folder, "movies.dat"), "w", encoding="utf-8", newline="") as f:
        f.write("1::Toy Story (1995)::Adventure|Animation\n2::Title: With Colon (1997)::Drama::Extra\nbad line\n")
    ratings, rejected = read_rating_text(spark, os.path.join(folder, "ratings.dat"))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 122, 5.0, 838985046), (1, 185, 4.5, 838983525)]
    assert sorted(r.reason for r in rejected.collect()) == ["bad_value", "field_count"]
    movies, bad = read_movie_text(spark, os.path.join(folder, "movies.dat"))
    got = {r.movie_id: (r.title, r.genres) for r in movies.collect()}
    assert got == {
        1: ("Toy Story (1995)", "Adventure|Animation"),
        2: ("Title: With Colon (1997)", "Drama::Extra"),
    }
    assert [r.line for r in bad.collect()] == ["bad line"]
