import math

import numpy as np
import pytest
from canopy.operators import profiles
from canopy.operators import scoring as S

CLASSES3 = ["a", "b", "c"]


def logit(p):
    return math.log(p / (1 - p))


def outputs(spark):
    targets = [[1, 0, 0], [1, 1, 0], [0, 1, 0], [0, 0, 0]]
    probs = [[0.9, 0.2, 0.1], [0.5, 0.4, 0.1], [0.6, 0.7, 0.2], [0.1, 0.1, 0.3]]
    rows = [(0, None, "test", f"i{k}", [float(x) for x in t], [logit(p) for p in ps], None)
            for k, (t, ps) in enumerate(zip(targets, probs))]
    return spark.createDataFrame(rows, "run_id int, epoch int, phase string, image string, target array<float>, "
                                       "logits array<float>, proto_logits array<float>")


@pytest.mark.parametrize("pos,raw,used", [(0, 1.0, 1.0), (1, 998.999, 10.0), (100, 9.0, 3.0), (900, 1.0, 1.0)])
def test_class_weights(spark, pos, raw, used):
    rows = [(float(i < pos),) for i in range(1000)]
    df = spark.createDataFrame(rows, "y_a float")
    r = S.class_weights(df, ["a"]).first()
    assert (r.positive_count, r.negative_count) == (pos, 1000 - pos)
    assert r.raw_pos_weight == pytest.approx(raw, abs=1e-3) and r.used_pos_weight == pytest.approx(used, abs=1e-3)


def test_masked_mean_pool(spark):
    df = spark.createDataFrame([("i", 0, 1.0, [1.0, 2.0]), ("i", 1, 1.0, [3.0, 4.0]), ("i", 2, 0.0, [9.0, 9.0]),
                                ("i", 1, 1.0, [3.0, 4.0]), ("j", 0, 0.0, [5.0, 5.0]), ("k", 0, 1.0, None)],
                               "image string, slot int, mask float, features array<float>")
    got = {r.image: (r.valid_slots, r.pooled) for r in S.masked_mean_pool(df, 2).collect()}
    assert got["i"] == (2.0, [2.0, 3.0])
    assert got["j"] == (0.0, [0.0, 0.0]) and got["k"] == (0.0, [0.0, 0.0])


@pytest.mark.parametrize("values,bins,expected,lo,hi", [
    ([1, 2, 3, 6], None, [1, 1, 1, 0, 1], 1.0, 6.0),
    ([3, 3, 3], None, [0, 0, 3, 0, 0], 2.5, 3.5)])
def test_histograms_follow_numpy(spark, values, bins, expected, lo, hi):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = profiles.histogram(df, "v", bins=bins, count_name="n").collect()
    assert [r.n for r in rows] == expected
    assert rows[0].lower == pytest.approx(lo) and rows[-1].upper == pytest.approx(hi)
    counts, edges = np.histogram(values, bins=len(expected))
    assert list(counts) == expected and edges[0] == pytest.approx(lo)


def test_scoring_heads(spark):
    rng = np.random.default_rng(1)
    heads = S.Heads(rng.normal(size=(3, 4)), rng.normal(size=3), rng.normal(size=(5, 4)), rng.normal(size=5),
                    rng.normal(size=(2, 5)), rng.normal(size=2), rng.normal(size=(3, 2)))
    x = rng.normal(size=(6, 4))
    df = spark.createDataFrame([(f"i{k}", [float(v) for v in x[k]]) for k in range(6)], "image string, pooled array<float>")
    sc = {r.image: r for r in S.score_classes(df, heads).collect()}
    xf = np.array([np.float32(v) for v in x.ravel()]).reshape(6, 4)
    z = xf @ heads.classifier_w.T + heads.classifier_b
    assert np.allclose([sc[f"i{k}"].logits for k in range(6)], z, atol=1e-5)
    emb = {r.image: r.embedding for r in S.project_embeddings(df, heads).collect()}
    assert np.allclose([np.linalg.norm(emb[f"i{k}"]) for k in range(6)], 1.0, atol=1e-5)
    proto = S.prototype_similarity(S.project_embeddings(df, heads), heads).collect()
    assert all(-1 - 1e-6 <= v <= 1 + 1e-6 for r in proto for v in r.proto_logits)


def test_bag_pooling_matches_long_form(spark):
    bags = spark.createDataFrame([("i", [[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1.0, 1.0, 0.0]),
                                  ("j", [[5.0, 5.0]], [0.0])],
                                 "image string, features array<array<float>>, patch_mask array<float>")
    got = {r.image: (r.valid_slots, r.pooled) for r in S.masked_mean_pool_bags(bags).collect()}
    assert got == {"i": (2.0, [2.0, 3.0]), "j": (0.0, [0.0, 0.0])}


def test_per_class_target_fallback(spark):
    from canopy.functions import labels as L
    df = spark.createDataFrame([("a", "rust scab", 1.0)], "image string, labels string, y_healthy float")
    classes = ["healthy", "rust", "scab"]
    assert df.select(L.target_vector(df.columns, classes, per_class=True).alias("t")).first().t == [1.0, 1.0, 1.0]
    assert df.select(L.target_vector(df.columns, classes).alias("t")).first().t == [0.0, 1.0, 1.0]
