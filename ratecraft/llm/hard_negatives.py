"""Hard negatives for contrastive training: other-label rows that score nearly as well as positives.

Every row stores its angles to a few reference directions.  By the triangle
inequality these bound the angle between an anchor and a whole window of rows, and
with the norms they bound the scores.  Only windows whose bounds reach the wanted
scores are scored, exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize

# Anchors and rows that one task compares, rows in a window, and reference directions.
BLOCK_ANCHORS = 4_096
BLOCK_ROWS = 4_096
WINDOW_ROWS = 256
REFERENCES = 16

# More than the rounding error of two stored angles.
ANGLE_SLACK = 1e-6

_INT64 = np.iinfo(np.int64)


def as_matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    sizes = vectors.str.len().to_numpy(dtype=int)
    matrix = np.zeros((len(vectors), max(sizes, default=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.concatenate([*vectors, np.empty(0, np.int64)])
    return matrix


def exact_products(a: np.ndarray, b: np.ndarray, greatest: float) -> np.ndarray:
    """Inner products of whole-number rows, none above ``greatest`` in size, without rounding."""
    for kind, limit in ((np.float32, 2.0**24), (np.float64, 2.0**53)):
        if greatest < limit:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -_INT64.max, _INT64.max).astype(np.int64)


def angles_to(references: np.ndarray) -> Callable:
    """A function for mapInPandas that adds the norm of each vector and its angles to the references."""
    directions = references / np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)

    def add(batches):
        for rows in batches:
            matrix = as_matrix(rows["vector"]).astype(float)
            width = max(matrix.shape[1], directions.shape[1])
            matrix, sides = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, directions))
            rows["norm"] = np.linalg.norm(matrix, axis=1)
            cosines = matrix @ sides.T / np.maximum(rows["norm"].to_numpy()[:, None], 1.0)
            rows["angles"] = list(np.arccos(np.clip(cosines, -1, 1)))
            yield rows

    return add


def score_bounds(anchors: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor with any of the rows."""
    angles, others = np.stack(anchors["angles"]), np.stack(rows["angles"])
    low, high = others.min(axis=0), others.max(axis=0)
    least = np.maximum(angles - high, low - angles).max(axis=1)
    most = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1)
    nearest, farthest = (
        np.cos(np.clip(angle, 0, np.pi)) for angle in (least - ANGLE_SLACK, most + ANGLE_SLACK)
    )
    short, long = rows["norm"].min(), rows["norm"].max()
    norm = anchors["norm"].to_numpy()
    rounding = 1 + 1e-9 * norm * long
    return (
        norm * farthest * np.where(farthest > 0, short, long) - rounding,
        norm * nearest * np.where(nearest > 0, long, short) + rounding,
    )


def first_in_group(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores of each group; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def best_matches(
    anchors: pd.DataFrame, rows: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool, k: int
) -> pd.DataFrame:
    """For each anchor and each of its score ranges, the ``k`` best rows: anchor_id, part, match_id, score.

    ``low`` and ``high`` hold the ranges, one row per anchor.  Rows have the anchor's
    label or another one, as ``same_label`` says; an anchor never matches itself.
    """
    parts = low.shape[1]
    # The least score that still changes a range's result.
    wanted = low.copy()
    groups, scores, ids = (np.empty(0, np.int64) for _ in range(3))
    windows = []
    if len(anchors) and len(rows):
        nearest = np.stack(rows["angles"])
        rows = rows.iloc[np.lexsort((nearest.min(axis=1), nearest.argmin(axis=1)))]
        a, b = as_matrix(anchors["vector"]), as_matrix(rows["vector"])
        width = min(a.shape[1], b.shape[1])
        a, b = a[:, :width], b[:, :width]
        for start in range(0, len(rows), WINDOW_ROWS):
            part = slice(start, start + WINDOW_ROWS)
            windows.append((rows.iloc[part], b[part], *score_bounds(anchors, rows.iloc[part])))
        # High scores come first, as they rule out later windows.
        windows.sort(key=lambda window: -window[3].sum())
    for window, vectors, least, greatest in windows:
        reached = (wanted <= high) & (greatest[:, None] >= wanted) & (least[:, None] <= high)
        use = np.flatnonzero(reached.any(axis=1))
        if not len(use):
            continue
        top = anchors["norm"].max() * window["norm"].max() * (1 + 1e-9)
        products = exact_products(a[use], vectors, top)
        match_ids = window["vec_id"].to_numpy()
        fits = (anchors["label"].to_numpy()[use, None] == window["label"].to_numpy()) == same_label
        fits &= anchors["vec_id"].to_numpy()[use, None] != match_ids
        for part in range(parts):
            i, j = np.nonzero(fits & (products >= wanted[use, part, None]) & (products <= high[use, part, None]))
            groups = np.concatenate([groups, use[i] * parts + part])
            scores = np.concatenate([scores, products[i, j]])
            ids = np.concatenate([ids, match_ids[j]])
        kept = first_in_group(groups, scores, ids, k)
        groups, scores, ids = groups[kept], scores[kept], ids[kept]
        full, last = np.unique(groups[::-1], return_index=True)
        enough = np.bincount(groups, minlength=wanted.size)[full] == k
        wanted.flat[full[enough]] = scores[::-1][last[enough]]
    return pd.DataFrame(
        {
            "anchor_id": anchors["vec_id"].to_numpy()[groups // parts],
            "part": groups % parts,
            "match_id": ids,
            "score": scores,
        }
    )


def best_rows(anchors: DataFrame, vectors: DataFrame, ranges: Callable, same_label: bool, k: int) -> DataFrame:
    """``best_matches`` over all rows: anchor_id, part, match_id, score and rank.

    Anchors and rows are dealt into blocks, and every block of anchors meets every
    block of rows in a task of its own.
    """
    anchor_blocks = anchors.count() // BLOCK_ANCHORS + 1
    row_blocks = vectors.count() // BLOCK_ROWS + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, copies)

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_matches(anchors, rows, *ranges(anchors), same_label, k)

    found = (
        dealt(anchors, "_anchors", anchor_blocks, "_rows", row_blocks)
        .groupBy("_anchors", "_rows")
        .cogroup(dealt(vectors, "_rows", row_blocks, "_anchors", anchor_blocks).groupBy("_anchors", "_rows"))
        .applyInPandas(compare, "anchor_id long, part int, match_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``rows`` has vec_id, embedding and label; ``is_anchor`` tells from these which
    rows are anchors.  Components are scaled by 256 and rounded down, and two rows
    score their inner product.  An anchor's positives are the ``n_positives`` other
    rows of its label that score highest; the negatives of a positive are the
    ``n_negatives`` best rows of other labels that score from ``low`` to ``high``
    percent of it.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component, or with a
    component that isn't finite, take no part.  If a vec_id repeats, its least row
    counts.  Of vectors of different length, the common beginning is compared.  Scores
    beyond 64 bits are held at the limit.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(whole)
    vectors = usable.select(
        "vec_id",
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    if not vectors.groupBy("vec_id").count().where("count > 1").isEmpty():
        least = F.min(F.struct("label", "vector", "is_anchor")).alias("_row")
        vectors = vectors.groupBy("vec_id").agg(least).select("vec_id", "_row.*")
    # Any directions are right; rows of the table lie where the rows are.
    references = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").toPandas()["vector"]
    schema = "vec_id long, label long, vector array<long>, is_anchor boolean, norm double, angles array<double>"
    vectors = materialize(vectors.mapInPandas(angles_to(as_matrix(references)), schema))
    # Renaming the columns lets the table meet itself.
    anchors = vectors.where("is_anchor").toDF(*vectors.columns)

    def any_score(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.full((len(anchors), 1), limit) for limit in (_INT64.min, _INT64.max))

    def hard_scores(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Score ranges by positive; a missing positive has an empty range."""
        scores = np.full((len(anchors), n_positives), -100)
        for i, known in enumerate(anchors["positives"]):
            scores[i, : len(known)] = known
        hundreds, rest = np.divmod(scores, 100)
        return low * hundreds - (-low * rest // 100), high * hundreds + high * rest // 100

    positives = materialize(best_rows(anchors, vectors, any_score, True, n_positives))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("positives")
    searching = anchors.join(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked), "vec_id")
    negatives = best_rows(searching, vectors, hard_scores, False, n_negatives)
    return negatives.select(
        "anchor_id", (F.col("part") + 1).alias("_place"), "rank", F.col("match_id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    ).join(
        positives.select(
            "anchor_id", F.col("rank").alias("_place"), F.col("match_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        ["anchor_id", "_place"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
