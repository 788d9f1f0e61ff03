import pytest
from pyspark.sql import functions as F

from canopy.operators import pools as P
from canopy.sources.stores import PoolStore, StateError


@pytest.fixture()
def state(spark):
    unl = spark.createDataFrame([(c, c.upper()) for c in "abcde"], "image string, labels string")
    lab = spark.createDataFrame([("z", "Z")], "image string, labels string")
    # Made-up scores for the test, including an image outside the pool (x).
    scores = spark.createDataFrame([("a", 0.2), ("b", 0.9), ("c", 0.9), ("d", float("nan")), ("x", 1.0)],
                                   "image string, query_score double")
    scores = scores.select("image", F.when(~F.isnan("query_score"), F.col("query_score")).alias("query_score"))
    return lab, unl, scores


def test_select_top_k_missing_last(spark, state):
    lab, unl, scores = state
    scored = P.attach_scores(unl, scores)
    assert [r.image for r in P.select_batch(scored, 1, 2).orderBy("rank").collect()] == ["b", "c"]
    assert [r.image for r in P.select_batch(scored, 1, 4).orderBy("rank").collect()] == ["b", "c", "a", "d"]
    assert sorted(r.image for r in P.select_batch(scored, 1, 9).collect()) == list("abcde")
    assert "x" not in {r.image for r in scored.collect()}


def test_commit_moves_batch(spark, state):
    lab, unl, scores = state
    sel = P.select_batch(P.attach_scores(unl, scores), 1, 2)
    new_lab = P.upsert_labeled(lab, sel)
    new_unl = P.remaining_pool(unl, sel)
    got = {r.image: r.query_round for r in new_lab.collect()}
    assert got == {"z": None, "b": 1, "c": 1}
    assert sorted(r.image for r in new_unl.collect()) == ["a", "d", "e"]
    again = P.upsert_labeled(new_lab, sel)
    assert sorted(r.image for r in again.collect()) == ["b", "c", "z"]


def test_selection_errors(spark, state):
    lab, unl, scores = state
    with pytest.raises(P.SelectionError):
        P.attach_scores(unl, scores.filter("image = 'x'"))
    with pytest.raises(P.SelectionError):
        P.attach_scores(unl.limit(0), scores)


def test_pool_store_commit_and_missing(spark, state, tmp_path):
    lab, unl, _ = state
    store = PoolStore(spark, str(tmp_path / "pools"))
    with pytest.raises(StateError):
        store.load()
    store.save(0, {"labeled": lab, "unlabeled": unl, "val": lab.limit(0), "test": None})
    store.save(1, {"labeled": unl, "unlabeled": lab}, commit=False)
    loaded = store.load()
    assert loaded.first().round_id == 0
    assert {r.image: r.pool for r in loaded.collect()} == {"z": "labeled", **{c: "unlabeled" for c in "abcde"}}
    with pytest.raises(StateError):
        store.save(2, {"labeled": lab, "unlabeled": None})
