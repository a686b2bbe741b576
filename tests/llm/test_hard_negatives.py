"""Hard negatives, against scoring every pair of rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cedolino.llm import hard_negatives
from cedolino.llm.hard_negatives import Windows, mine_negatives, score_bounds
from cedolino.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, key string, low int, anchor string"


def plain(rows, anchors, scale=256):
    """``rows``: distinct (vec_id, vector, label)."""
    usable = {i: ([math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in filter(anchors, usable):
        score = {i: sum(x * y for x, y in zip(v, usable[a][0], strict=False)) for i, (v, _) in usable.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        same = [i for i in order if i != a and usable[i][1] == usable[a][1]][:5]
        for p in same:
            hard = [i for i in order if usable[i][1] != usable[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            found += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(hard, 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*row, "k", 1, "a") for row in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mine_negatives(table, F.col("vec_id") % every == 0).collect())


def test_negatives_match_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.4, (6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.1, 8)).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(i, rows[10][1], i % 3) for i in range(400, 440)]  # ties
    rows += [(500, None, 1), (600, [0.1] * 7 + [None], 1), (700, [math.nan] * 8, 1), (800, [math.inf] * 8, 1), (900, [0.5] * 8, None), (None, [0.5] * 8, 1)]
    rows += [(1000, [0.5] * 5, 2), (1010, [], 2), (1020, [-0.5] * 8, 77)]  # short, empty, the only one of its label
    got = mined(spark, rows + rows[:50], 10)
    assert got == plain(rows, lambda i: i % 10 == 0) and len(got) > 500


def test_empty_and_anchorless_tables(spark):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(1, [0.5], 1), (2, [0.5], 2)], 10) == []


def test_blocks_out_of_reach_are_not_read(monkeypatch):
    """A window near its anchor needs no block whose bounds keep all rows below it."""
    rng, read = np.random.default_rng(1), []
    blocks, rows = [], []
    for at in (0, 500, 1000):
        own = rng.integers(at, at + 50, (30, 2))
        rows.append(own)
        blocks.append({"path": at, "place": 0, "low": own.min(axis=0).tobytes(), "high": own.max(axis=0).tobytes()})
    anchor = np.array([1000, 1000])
    windows = Windows([{"anchor_id": -1, "label": 1, "vector": anchor.tobytes(), "low": 10**6 - 10, "high": 2**62}], False, 5)
    least, most = score_bounds(anchor[None], *(np.stack([f(own, axis=0) for own in rows]) for f in (np.min, np.max)))
    for own, a, b in zip(rows, least[0], most[0], strict=True):
        assert a <= (own @ anchor).min() and (own @ anchor).max() <= b

    class Store:
        def open_input_file(self, path):
            read.append(path)
            raise FileNotFoundError

    with pytest.raises(FileNotFoundError):
        windows.search(blocks, Store())
    windows.low[:] = 3 * 10**6
    windows.search(blocks, Store())
    assert read == [1000]


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = hilbert_keys(cells, bits)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
