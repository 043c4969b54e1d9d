"""Hard negatives against a plain search over all rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import hard_negatives
from ratecraft.llm.hard_negatives import angles_to, best_matches, exact_products, mine_hard_negatives, score_bounds

ROWS = "vec_id long, embedding array<double>, label int, score int"


def plain_negatives(rows):
    """Search every row for every anchor (ids divisible by 5), as the definition says."""
    usable = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for a, (u, label) in usable.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, other) for i, (v, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting[:3], 1)}
    return found


@pytest.mark.parametrize("block", [4_096, 40])
def test_negatives_match_a_search_over_all_rows(spark, monkeypatch, block):
    for name in ("BLOCK_ANCHORS", "BLOCK_ROWS"):
        monkeypatch.setattr(hard_negatives, name, block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.4).tolist(), i % 3) for i in range(150)]
    # Many copies of one vector, a zero vector, a long one, a short one, and rows that take no part.
    rows += [(200 + i, rows[0][1], i % 2) for i in range(30)]
    rows += [(300, [0.0] * 6, 0), (301, [1e6] * 6, 1), (305, [-1e13] * 6, 1), (306, [1.0], 1), (310, [], 2)]
    rows += [(400, None, 1), (405, rows[0][1], None), (410, [1.0, None], 1), (415, [math.nan] * 6, 1), (420, [math.inf], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + rows[:3]], ROWS)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows)
    assert len(found) == len({tuple(r) for r in found})
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def with_angles(vectors, labels):
    rows = pd.DataFrame({"vec_id": range(len(vectors)), "label": labels, "vector": list(vectors)})
    return next(angles_to(vectors[::150])([rows]))


def test_bounds_hold_and_spare_distant_windows(monkeypatch):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(1, 16)) * [[1.0], [-1.0]]).repeat(600, axis=0) * 300 + rng.normal(size=(1200, 16)) * 20
    vectors = np.floor(vectors).astype(np.int64)
    rows = with_angles(vectors, np.arange(1200) % 2)
    anchors = rows.iloc[:50]
    for window in (rows.iloc[:300], rows.iloc[600:900], rows.iloc[500:700]):
        low, high = score_bounds(anchors, window)
        scores = vectors[:50] @ np.stack(window["vector"]).T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
    scored = []
    monkeypatch.setattr(
        hard_negatives, "exact_products", lambda a, b, top: scored.append(len(a) * len(b)) or exact_products(a, b, top)
    )
    low, high = (np.full((50, 1), limit) for limit in (np.iinfo(np.int64).min, np.iinfo(np.int64).max))
    found = best_matches(anchors, rows, low, high, True, 3)
    assert len(found) == 150
    # Half of the rows point the other way; their windows are never scored.
    assert sum(scored) < 0.7 * 50 * 1200


def test_products_are_exact_at_any_size():
    a = np.array([[3, -5], [2**40 + 1, 1], [2**62, 2**62]])
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in a] for u in a]
    found = exact_products(a, a, 2.0**125)
    assert found.tolist() == [[max(1 - 2**63, min(2**63 - 1, s)) for s in row] for row in exact]
    assert exact_products(a[:1], a[:1], 40.0).tolist() == [[34]]
