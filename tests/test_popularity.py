"""Release years taken from titles, on a small catalog worked out by hand."""

import pytest

from ratecraft.plans.popularity import title_year_profile


def test_release_years(spark, tmp_path):
    titles = {
        1: "Echo (1998)",
        2: "Echo (1998-2000) ",
        3: "Echo 1998-2000) ",
        4: "2001 Nights",
        5: "Long 12345-2000)",
        6: "Odd 21999)",
    }
    spark.createDataFrame([(i, t, "Drama") for i, t in titles.items()], "movie_id long, title string, genres string").write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    rows = [(1, 1, 4.0), (2, 1, None), (1, 2, 2.0), (1, 3, 3.0), (1, 4, 5.0), (1, 5, None), (1, 6, 1.0), (1, 7, 3.0)]
    spark.createDataFrame([(*r, 0) for r in rows], "user_id long, movie_id long, rating double, ts long").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    found = {r.release_year: tuple(r)[1:] for r in title_year_profile(spark, str(tmp_path)).collect()}
    assert found == {1998: (3, 4, pytest.approx(3.0)), 2000: (1, 1, None), None: (3, 3, pytest.approx(3.0))}
