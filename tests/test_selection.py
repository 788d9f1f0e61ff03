"""Ratings, thresholds and agreement of scores against NumPy versions, on made-up model outputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from canopy.operators import scoring as S
from canopy.operators.acquisition import rate_images
from canopy.operators.running import mean_ranks, running_totals
from canopy.operators.thresholds import tune_thresholds

CLASSES = ["rust", "scab", "healthy"]


def test_running_totals_over_many_partitions(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), int(v), int(n)) for k, v, n in zip(rng.integers(0, 3, 500), rng.permutation(500), rng.integers(0, 9, 500))]
    df = spark.createDataFrame(rows, "k int, v int, n long").repartition(7)
    for r in running_totals(df, ["k"], [F.desc("v")], {"upto": "n"}).collect():
        assert r.upto == sum(n for k, v, n in rows if k == r.k and v >= r.v)
    whole = running_totals(df, [], ["v"], {"upto": "n"}).collect()
    assert max(r.upto for r in whole) == sum(n for *_, n in rows) and len(whole) == 500


def test_mean_ranks_share_ties(spark):
    values = [3.0, 1.0, 3.0, 3.0, 2.0, 1.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 9.0)], "k string, v double")
    assert sorted((r.k, r.v, r.rank) for r in mean_ranks(df, ["k"], "v", "rank").collect()) == [
        ("a", 1.0, 1.5), ("a", 1.0, 1.5), ("a", 2.0, 3.0), *[("a", 3.0, 5.0)] * 3, ("b", 9.0, 1.0)]


def test_ratings_match_numpy(spark):
    rng = np.random.default_rng(2)
    draw = lambda *shape: rng.normal(size=shape)
    heads = S.Heads(draw(3, 4), draw(3), draw(5, 4), draw(5), draw(6, 5), draw(6), draw(3, 6))
    x = draw(30, 4).astype(np.float32)
    y = rng.integers(0, 2, (30, 3))
    slots = np.where(np.arange(30) % 7 == 3, 0.0, 2.0)
    pooled = spark.createDataFrame([(str(i), float(slots[i]), x[i].tolist()) for i in range(30)], "image string, valid_slots double, pooled array<float>")
    labeled = spark.createDataFrame([(str(i), *map(float, y[i])) for i in range(10)] + [("no features", 1.0, 0.0, 0.0)],
                                    ["image", *(f"y_{c}" for c in CLASSES)])
    found = {int(r.image): r for r in rate_images(pooled, heads, labeled, CLASSES).collect()}
    assert set(found) == set(np.flatnonzero(slots))
    p = 1 / (1 + np.exp(-(x @ heads.classifier_w.T + heads.classifier_b)))
    e = S.project(x.astype(float), heads)
    centre = e[:10][slots[:10] > 0].mean(axis=0)
    share = np.append(y[:10], [[1, 0, 0]], axis=0).mean(axis=0)
    for i, r in found.items():
        parts = [-(p[i] * np.log2(p[i]) + (1 - p[i]) * np.log2(1 - p[i])).mean(), (1 - e[i] @ centre / np.linalg.norm(centre)) / 2,
                 (p[i] * (1 - share)).sum() / p[i].sum()]
        assert [r.uncertainty, r.diversity, r.class_balance, r.query_score] == pytest.approx([*parts, sum(parts)], abs=1e-5)


def best_cut(z, y):
    score = lambda t: 2 * (y & (z >= t)).sum() / ((z >= t).sum() + y.sum()) if (z >= t).sum() + y.sum() else 0.0
    return max((score(t), -abs(t), t) for t in {0.0, *z.tolist()})[2], score


def test_thresholds_equal_trying_them_all(spark):
    rng = np.random.default_rng(3)
    def outputs(n, run):
        z, y = np.round(rng.normal(size=(n, 3)) * 2) / 2, rng.integers(0, 2, (n, 3))
        y[:, 2] = 0
        return z, y.astype(bool), [(run, a.tolist(), b.astype(float).tolist()) for a, b in zip(z, y)]
    schema = "run_id int, logits array<float>, target array<float>"
    val, test = {r: outputs(60, r) for r in (0, 1)}, {r: outputs(40, r) for r in (0, 1)}
    frame = lambda sets: spark.createDataFrame([row for *_, rows in sets.values() for row in rows], schema).repartition(5)
    runs = spark.createDataFrame([(0,), (1,), (2,)], "run_id int")
    found = {(r.run_id, r.class_name): r for r in tune_thresholds(frame(val), frame(test), runs, CLASSES).collect()}
    assert len(found) == 9
    for (run, name), r in found.items():
        if run == 2:
            assert (r.threshold, r.val_f1_before, r.val_f1_after, r.test_f1_before, r.test_f1_after) == (0.5, 0, 0, 0, 0)
            continue
        c = CLASSES.index(name)
        cut, score = best_cut(val[run][0][:, c], val[run][1][:, c])
        _, tested = best_cut(test[run][0][:, c], test[run][1][:, c])
        assert [r.threshold, r.val_f1_before, r.val_f1_after, r.test_f1_before, r.test_f1_after] == pytest.approx(
            [1 / (1 + np.exp(-cut)), score(0.0), score(cut), tested(0.0), tested(cut)])


def test_threshold_worked_case(spark):
    rows = [(0, [z], [y]) for z, y in ((-1.0, 1.0), (-2.0, 0.0), (1.0, 1.0))]
    df = spark.createDataFrame(rows, "run_id int, logits array<float>, target array<float>")
    r = tune_thresholds(df, df.limit(0), df.select("run_id").distinct(), ["rust"]).first()
    assert [r.threshold, r.val_f1_before, r.val_f1_after] == pytest.approx([1 / (1 + np.e), 2 / 3, 1.0])
