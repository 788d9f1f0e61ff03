import datetime as dt

import pytest

from canopy.operators.pools import SelectionError
from canopy.plans import labelling as LB
from canopy.plans import pool_jobs
from canopy.sources import tables

CLASSES = ["complex", "frog_eye_leaf_spot", "healthy", "powdery_mildew", "rust", "scab"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small data folder with made-up catalog rows and scores for three rounds."""
    root = tmp_path_factory.mktemp("rounds")
    t0 = dt.datetime(2024, 5, 1)
    cat = []
    for i in range(120):
        labels = [CLASSES[i % 6], f"{CLASSES[i % 6]} {CLASSES[(i + 1) % 6]}", None, "  "][i % 4]
        cat.append((f"{i:016x}.jpg", labels, t0, t0 + dt.timedelta(hours=i)))
    cat.append(cat[0])                                                   # an exact repeat
    cat.append((cat[1][0], "rust", t0, t0 + dt.timedelta(days=30)))     # a later correction
    spark.createDataFrame(cat, tables.CATALOG_SCHEMA).write.parquet(str(root / "leaf_catalog.parquet"))
    spark.createDataFrame([("ffffffffffffffff.jpg", "healthy")], tables.SUBMISSION_SCHEMA) \
        .write.parquet(str(root / "submission_list.parquet"))
    spark.createDataFrame(list(enumerate(CLASSES)), tables.VOCAB_SCHEMA).write.parquet(str(root / "label_vocab.parquet"))
    scores = []
    for r in (1, 2, 3):
        for i in range(0, 120, 2 if r == 2 else 1):
            s = None if i % 17 == 0 else (float("nan") if i % 13 == 0 else round(((i * 37 + r * 11) % 100) / 100, 4))
            scores.append((f"{i:016x}.jpg", r, s, 0.5, 0.5, t0 + dt.timedelta(days=200 + r)))
    scores.append(("not-in-catalog.jpg", 1, 0.99, 0.5, 0.5, t0 + dt.timedelta(days=201)))
    spark.createDataFrame(scores, tables.SCORES_SCHEMA).write.parquet(str(root / "query_scores.parquet"))
    return str(root)


def test_rounds_follow_the_laws(spark, folder, tmp_path):
    k = 7
    out = str(tmp_path / "work")
    sess = LB.multi_round_labelling(spark, folder, k=k, out_dir=out)
    states = {r: {x.image: x.pool for x in sess.state(r).collect()} for r in (0, 1, 2, 3)}
    images = set(states[0])
    moved_at = {}
    for r in (1, 2, 3):
        assert set(states[r]) == images
        before = {i for i, p in states[r - 1].items() if p == "unlabeled"}
        after = {i for i, p in states[r].items() if p == "unlabeled"}
        moved = before - after
        assert len(moved) == min(k, len(before)) and after <= before
        for i in moved:
            assert i not in moved_at
            moved_at[i] = r
    final = {x.image: x.query_round for x in LB.pool_rows(sess.state()).collect()}
    assert {i: r for i, r in final.items() if r is not None} == moved_at
    summary = {x.round_id: x for x in sess.summaries().collect()}
    assert [summary[r].selection_size for r in (1, 2, 3)] == [k, k, k]
    balance = LB.pool_class_balance(sess, CLASSES).collect()
    totals = {x.round_id: x.labeled_total for x in balance}
    assert [totals[r] for r in (1, 2, 3)] == [totals[0] + k, totals[0] + 2 * k, totals[0] + 3 * k]

    resumed = LB.multi_round_labelling(spark, folder, k=k, out_dir=out)       # all rounds already done
    assert {x.image: x.pool for x in resumed.state().collect()} == states[3]


def test_resume_after_a_stopped_round(spark, folder, tmp_path):
    out = str(tmp_path / "work")
    sess = LB.multi_round_labelling(spark, folder, rounds=(1, 2), k=9, out_dir=out)
    sess.run_round(3, 9, commit=False)
    assert sess.store.latest_round() == 2
    sess = LB.multi_round_labelling(spark, folder, k=9, out_dir=out)           # resumes with round 3
    assert sess.store.latest_round() == 3


def test_running_a_round_again_leaves_readers_alone(spark, folder, tmp_path):
    _, sess = LB.start(spark, folder, "again", str(tmp_path / "work"))
    sess.run_round(1, 7)
    reader = LB.pool_rows(sess.state(1), with_score=True)                      # planned on the first attempt's files
    before = sorted(map(tuple, reader.collect()), key=str)
    sess.run_round(2, 7)
    sess.run_round(1, 7)
    assert sorted(map(tuple, reader.collect()), key=str) == before
    assert sorted(map(tuple, LB.pool_rows(sess.state(1), with_score=True).collect()), key=str) == before
    assert sess.store.latest_round() == 2


def test_job_resumes_in_its_workspace(spark, folder, tmp_path):
    out = str(tmp_path / "work")
    LB.multi_round_labelling(spark, folder, rounds=(1,), k=5, out_dir=out)
    final = pool_jobs.final_pools_after_rounds(spark, folder, k=9, workspace=out)
    per_round = {r.query_round: r["count"] for r in final.groupBy("query_round").count().collect()}
    assert [per_round[r] for r in (1, 2, 3)] == [5, 9, 9]


def test_emptied_pool_fails(spark, folder, tmp_path):
    with pytest.raises(SelectionError):
        LB.multi_round_labelling(spark, folder, k=200, out_dir=str(tmp_path / "work"))
