import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from canopy.plans import approx_jobs
from canopy.sources import tables


def test_score_deciles_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    path = os.path.join(root, "query_scores.parquet")
    rows = duckdb.sql(f"""
        SELECT round_id, query_score FROM (
          SELECT *, row_number() OVER (PARTITION BY image, round_id ORDER BY scored_at DESC,
            (query_score IS NOT NULL AND NOT isnan(query_score)) DESC,
            CASE WHEN query_score IS NOT NULL AND NOT isnan(query_score) THEN query_score END DESC NULLS LAST) rn
          FROM '{path}') WHERE rn = 1 AND query_score IS NOT NULL AND NOT isnan(query_score)""").fetchall()
    per = {}
    for r, s in rows:
        per.setdefault(r, []).append(s)
    for row in approx_jobs.score_deciles(spark, root).collect():
        vals = sorted(per[row.round_id])
        n = len(vals)
        assert row.n == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.score_q]
        assert any(abs(r - row.q * n) <= 0.01 * n + 1e-9 for r in ranks)
