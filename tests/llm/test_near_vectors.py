"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from viewpulse.llm import near_vectors
from viewpulse.llm.near_vectors import near_duplicate_vectors, passes_needed

SCHEMA = "vec_id long, embedding array<double>, label int, node string, copies int"


def all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and component of every vec_id, by comparing all pairs."""
    good = [r for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links = {r[0]: set() for r in rows}
    for i, a in enumerate(good):
        for b in good[i + 1 :]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = (np.array(v[1]) / np.abs(v[1]).max() for v in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    found = {}
    for start in links:
        group, new = {start}, [start]
        while new:
            new = list({n for g in new for n in links[g]} - group)
            group.update(new)
        found[start] = (len(links[start]), min(group))
    return found


@pytest.mark.parametrize("block", [16, 2048])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = []
    for size in [1] * 150 + [2] * 40 + [5] * 10 + [120]:
        centre = rng.standard_normal(24)
        rows += [((centre + rng.normal(0, 0.09, 24)).tolist(), int(rng.integers(3)) if size < 100 else 1) for _ in range(size)]
    rows += [(rows[-1][0], 1)] * 60
    one = [1.0] + [0.0] * 23
    odd = [(None, 1), ([], 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), ([float("inf"), *one[1:]], 1), ([None, *one[1:]], 1), (one, None), (one, None)]
    odd += [([1e300 * x for x in one], 2), ([1e-300 * x for x in one], 2), (one[:5], 2), (one[:5], 2)]
    table = [(i, v, label, "clash", 7) for i, (v, label) in enumerate(rows + odd)]
    found = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA), window=32).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == all_pairs(table)
    assert len(found) == len(table)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_rows_need_more_passes():
    assert passes_needed(10**4, 0.98, 128, 0.001) < passes_needed(10**9, 0.98, 128, 0.001) < 60
