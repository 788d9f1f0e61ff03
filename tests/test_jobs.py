"""Jobs without a SQL statement, checked by accuracy, round trips, bounds and reproducibility."""

import os

import duckdb
import numpy as np
import pytest
from canopy.operators import scoring as S
from canopy.operators import training as TR
from canopy.operators import profiles
from canopy.plans import approx_jobs, training_jobs
from canopy.plans.prepare import prepare
from canopy.sources import tables


def test_fit_heads_held_out_accuracy_and_rerun(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.1")
    prep = prepare(spark, root)
    pooled = S.masked_mean_pool(tables.read_table(spark, root, "patch_features"), 16).cache()
    a = training_jobs.fit_on_pooled(spark, prep, pooled, 16, str(tmp_path / "a"))
    best = max(h["val_macro_f1"] for h in a.history)
    assert best >= 0.70
    assert a.history[a.best_epoch - 1]["val_macro_f1"] == best
    b = training_jobs.fit_on_pooled(spark, prep, pooled, 16, str(tmp_path / "b"))
    assert np.array_equal(TR.flatten(a.heads), TR.flatten(b.heads))


def _exact_rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= tol * n for r in ranks)


def test_approximate_jobs_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    comp = os.path.join(root, "leaf_components.parquet")
    areas = {}
    query = f"SELECT frame_w, frame_h, area FROM (SELECT DISTINCT * FROM '{comp}') WHERE area IS NOT NULL"
    for fw, fh, a in con.sql(query).fetchall():
        areas.setdefault((fw, fh), []).append(a)
    for r in approx_jobs.component_area_quantiles(spark, root).collect():
        vals = areas[(r.frame_w, r.frame_h)]
        assert r.n == len(vals) and _exact_rank_ok(vals, r.q, r.area_q, 0.01)
    sc = os.path.join(root, "query_scores.parquet")
    exact = dict(con.sql(f"SELECT round_id, count(DISTINCT image) FROM '{sc}' GROUP BY 1").fetchall())
    for r in approx_jobs.distinct_scored_images(spark, root).collect():
        assert abs(r.images_est - exact[r.round_id]) <= 0.02 * exact[r.round_id]
    combos = {r.label_combo: r.images for r in
              profiles.top_label_combos(prepare(spark, root).rows, 10 ** 6).collect()}
    got = {r.label_combo: r.images_est for r in approx_jobs.frequent_label_combos(spark, root).collect()}
    n = prepare(spark, root).rows.count()
    for combo, est in got.items():
        assert est >= 0.005 * n
    for combo, cnt in combos.items():
        if cnt >= 0.01 * n:
            assert combo in got and abs(got[combo] - cnt) <= 0.001 * n
