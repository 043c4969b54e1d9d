"""Principal components of what movie and user effects leave unexplained.

The table of residuals, users by movies, is never built: it is only multiplied with
blocks of vectors, as two joins with grouped sums.  Each pass adds the directions in
which the components found so far still miss, so a few passes are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.effects import global_mean_value, movie_effect, user_effect
from ratecraft.operators.quality import latest_rating_per_pair
from ratecraft.sources.storage import materialize, materialize_by

# Vectors that one pass adds.
BLOCK_VECTORS = 16

_BLOCK = [f"v{i}" for i in range(BLOCK_VECTORS)]


def rating_residuals(ratings: DataFrame) -> DataFrame:
    """Current ratings less the mean, the movie effect and the user effect: user_id, movie_id, residual."""
    current = materialize(latest_rating_per_pair(ratings))
    mu = global_mean_value(current)
    if mu is None:
        return current.select("user_id", "movie_id", F.col("rating").alias("residual"))
    movie = materialize(movie_effect(current, mu))
    user = materialize(user_effect(current, mu, movie))
    residual = F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")
    return (
        current.join(movie.select("movie_id", "b_i"), "movie_id")
        .join(user.select("user_id", "b_u"), "user_id")
        .select("user_id", "movie_id", residual.alias("residual"))
    )


def multiply(residuals: DataFrame, block: DataFrame) -> DataFrame:
    """The residuals' table, transposed and plain, times the vectors of ``block``, by movie_id.

    The sums of users go on to their residuals where they are made, if these are stored by user.
    """

    def weighted_sums() -> list:
        return [F.sum(F.col("residual") * F.col(v)).alias(v) for v in _BLOCK]

    by_user = residuals.join(block, "movie_id").groupBy("user_id").agg(*weighted_sums())
    return residuals.join(by_user, "user_id").groupBy("movie_id").agg(*weighted_sums())


def inner_products(table: DataFrame, size: int) -> np.ndarray:
    """Products of all columns of [basis, image], summed over movies: a matrix of 2 x ``size`` rows."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2 * size, 2 * size))
        for rows in batches:
            if len(rows):
                columns = np.hstack([np.stack(rows["basis"]), np.stack(rows["image"])])
                total += columns.T @ columns
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = table.select("basis", "image").mapInPandas(partial_sums, "cell int, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return found["value"].to_numpy().reshape(2 * size, 2 * size)


def best_combinations(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of squares and coefficients of the best orthogonal combinations of the basis, best first."""
    size = len(products) // 2
    lengths, images = products[:size, :size], products[:size, size:]
    scale = np.sqrt(np.diag(lengths))
    scale = np.divide(1.0, scale, out=np.zeros(size), where=scale > 0)
    values, vectors = np.linalg.eigh(lengths * np.outer(scale, scale))
    # Vectors that almost depend on the others add nothing but rounding errors.
    kept = values > 1e-10 * values[-1]
    basis = scale[:, None] * vectors[:, kept] / np.sqrt(values[kept])
    squares, chosen = np.linalg.eigh(basis.T @ ((images + images.T) / 2) @ basis)
    return squares[::-1], (basis @ chosen)[:, ::-1]


def rating_components(ratings: DataFrame, k: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """The ``k`` main patterns of taste: component, movie_id, loading, share.

    A component gives every movie a loading; their squares add up to 1, and the one of
    greatest size is positive.  Its share is the part of the residuals' sum of squares
    along it.  Components are orthogonal, by falling share; those that explain nothing
    are left out.  Passes end when no share grows by more than ``tolerance`` of itself.

    Only products of the basis vectors with each other reach Spark's driver; their
    number depends on the passes, not on the data.
    """
    residuals = materialize_by(rating_residuals(ratings), "user_id")
    total = residuals.agg(F.sum(F.col("residual") ** 2)).first()[0] or 0.0
    # Random vectors to begin with, the same in every run.
    start = [(F.xxhash64("movie_id", F.lit(i)) / F.lit(2.0**63)).alias(v) for i, v in enumerate(_BLOCK)]
    block = materialize(residuals.select("movie_id").distinct().select("movie_id", *start))
    table, size, before = None, 0, np.zeros(k)
    while True:
        image = multiply(residuals, block).select("movie_id", F.array(*_BLOCK).alias("_image"))
        added = block.select("movie_id", F.array(*_BLOCK).alias("_basis")).join(image, "movie_id")
        if table is None:
            table = added.select("movie_id", F.col("_basis").alias("basis"), F.col("_image").alias("image"))
        else:
            table = table.join(added, "movie_id").select(
                "movie_id", F.concat("basis", "_basis").alias("basis"), F.concat("image", "_image").alias("image")
            )
        table = materialize(table)
        size += BLOCK_VECTORS
        squares, chosen = best_combinations(inner_products(table, size))
        shares = np.zeros(k)
        shares[: min(k, len(squares))] = squares[:k] / max(total, 1e-300)
        if (shares - before <= tolerance * shares + 1e-12).all():
            break
        before = shares
        block = materialize(missed_directions(table, squares[:BLOCK_VECTORS], chosen[:, :BLOCK_VECTORS]))

    found = np.flatnonzero(shares > 1e-12)
    loadings = combine(table, chosen[:, found], None, [f"c{i}" for i in found])
    rows = F.array(
        *[
            F.struct(F.lit(int(i) + 1).alias("component"), F.col(f"c{i}").alias("loading"), F.lit(float(shares[i])).alias("share"))
            for i in found
        ]
    )
    if not len(found):
        return loadings.sparkSession.createDataFrame([], "component int, movie_id long, loading double, share double")
    listed = materialize(loadings.select("movie_id", F.inline(rows)))
    greatest = F.max(F.struct(F.abs("loading").alias("size"), -F.col("movie_id"), "loading"))["loading"]
    signs = listed.groupBy("component").agg(F.signum(greatest).alias("_sign"))
    return listed.join(F.broadcast(signs), "component").select(
        "component", "movie_id", (F.col("loading") * F.col("_sign")).alias("loading"), "share"
    )


def missed_directions(table: DataFrame, squares: np.ndarray, chosen: np.ndarray) -> DataFrame:
    """What multiplying each combination yields beyond a multiple of itself, as the next block."""
    width = chosen.shape[1]
    fill = np.zeros((len(chosen), BLOCK_VECTORS - width))
    return combine(table, np.hstack([-chosen * squares, fill]), np.hstack([chosen, fill]), _BLOCK)


def combine(table: DataFrame, of_basis: np.ndarray, of_image: np.ndarray | None, names: list[str]) -> DataFrame:
    """Combinations of the basis and image vectors: movie_id and one column for each name."""

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                values = np.stack(rows["basis"]) @ of_basis
                if of_image is not None:
                    values += np.stack(rows["image"]) @ of_image
                yield pd.concat([rows[["movie_id"]], pd.DataFrame(values, rows.index, names)], axis=1)

    return table.mapInPandas(combined, ", ".join(["movie_id long", *[f"{name} double" for name in names]]))
