"""Hard negatives against a plain search over all pairs. Vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentflow.llm.hard_negatives import hard_negatives


def plain(rows, positives=5, negatives=10, every=10):
    """All results by scoring every pair."""
    whole = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows}
    found = []
    for a in (i for i in whole if i % every == 0):
        scores = sorted((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if i != a)
        for minus, p, _ in [s for s in scores if s[2] == whole[a][1]][:positives]:
            inside = [(i, -s) for s, i, label in scores if label != whole[a][1] and -30 * minus <= -100 * s <= -90 * minus]
            found += [(a, p, n, i, -minus, s) for n, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("first_rows", [20, 4096])
def test_equal_to_plain_search(spark, first_rows):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 9))
    vectors = (centres[random.integers(0, 12, 600)] + random.normal(size=(600, 9)) * 0.2).round(3)
    vectors[100:260] = vectors[100]  # a very common vector
    rows = [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(700, None, 1), (710, [1.0, None], 1), (720, [float("nan")] * 9, 1), (None, [1.0] * 9, 1), (730, [1.0] * 9, None)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int, id int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, first_rows=first_rows)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_few_rows(spark):
    """Fewer rows than wanted, short and empty vectors, repeated ids and labels of text."""
    kind = "vec_id long, embedding array<float>, label string"
    rows = [(0, [1.0, 1.0], "a"), (1, [1.0, 1.0], "a"), (2, [1.0], "b"), (3, [], "b"), (0, [1.0, 1.0], "a")]
    table = spark.createDataFrame(rows, kind)
    found = hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 131072, 65536)]
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
