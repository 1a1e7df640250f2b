"""Nearest vectors against a full search."""

from __future__ import annotations

import numpy as np
import pytest

from racemart.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def full_search(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    found = {}
    for i, v in usable:
        far = sorted((float(np.sqrt(((w - v) ** 2).sum())), j) for j, w in usable if j != i and len(w) == len(v))
        found[i] = [(j, d) for d, j in far[:k]]
    return found


@pytest.mark.parametrize("shard_rows", [16_384, 100])
def test_matches_full_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 12))
    points = np.float32(centres[draw.integers(0, 6, 400)] + 0.3 * draw.standard_normal((400, 12)))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(400, rows[5][1]), (401, rows[5][1])]  # ties
    rows += [(500, None), (501, []), (502, [0.0] * 12), (503, [float("nan")] * 12), (504, [None] * 12), (505, [1.0, 2.0]), (None, rows[7][1])]
    df = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    got: dict[int, list] = {}
    for row in sorted(neighbours.nearest(df, df).collect(), key=lambda row: row["rank"]):
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(got[row["query_id"]])
    want = full_search(rows, 10)
    assert set(got) == {i for i, near in want.items() if near}
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in near}) for q, near in got.items())
    assert hits >= 0.9 * sum(map(len, want.values()))
    for near in got.values():
        assert near == sorted(near, key=lambda pair: (pair[1], pair[0])) and len(near) == 10
    assert [i for i, _ in got[5][:2]] == [400, 401] and got[5][0][1] == 0


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    assert [(r["query_id"], r["vec_id"]) for r in neighbours.nearest(few, few.where("vec_id = 2")).collect()] == [(2, 1)]
    assert neighbours.nearest(few.limit(0), few.limit(0)).collect() == []


def test_a_crowd_of_equal_vectors_and_an_outlier(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(5)
    rows = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(150)]
    rows += [(200 + i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((150, 4)))] + [(900, [-90.0, 70.0, -80.0, 60.0])]
    df = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    got: dict[int, list[int]] = {}
    for row in sorted(neighbours.nearest(df, df, 3).collect(), key=lambda row: row["rank"]):
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    assert [got[q] for q in (0, 2, 149)] == [[1, 2, 3], [0, 1, 3], [0, 1, 2]]
    assert set(got) == {i for i, _ in rows} and all(len(near) == 3 for near in got.values())
    want = full_search([(i, list(np.float32(v))) for i, v in rows], 3)
    assert sum(len({j for j, _ in want[q]} & set(near)) for q, near in got.items()) >= 0.9 * 3 * len(rows)


def test_near_neighbours_need_few_cells():
    draw = np.random.default_rng(9)
    crossing = lambda distance: np.mean([len(neighbours.likely_cells(draw.standard_normal(10) / 8, 64, 1.0, distance)) for _ in range(200)])
    assert neighbours.likely_cells(np.array([0.5, -0.5, 0.1]), 64, 1.0, 0.0).tolist() == [0b101]
    assert crossing(0.2) < 16 < crossing(0.6) < 300 < crossing(1.3) <= 1024
    # Vectors at a fixed distance in random directions lie in the chosen cells as often as asked.
    planes = np.linalg.qr(draw.standard_normal((64, 6)))[0].T
    inside = 0
    for _ in range(400):
        query, other = (v / np.linalg.norm(v) for v in draw.standard_normal((2, 64)))
        other = other - (other @ query) * query
        near = query * 0.875 + other / np.linalg.norm(other) * np.sqrt(1 - 0.875**2)  # half a unit away
        code = int("".join("1" if side > 0 else "0" for side in planes @ near), 2)
        inside += code in neighbours.likely_cells(planes @ query, 64, 1.0, 0.5)
    assert inside >= 0.95 * 400
