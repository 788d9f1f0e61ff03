import numpy as np

from canopy.operators import training as TR


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    cfg = TR.FitConfig(hidden=5, embed=3)
    heads = TR.init_heads(4, 3, cfg)
    heads.prototypes = rng.normal(size=heads.prototypes.shape)
    x = rng.normal(size=(7, 4))
    y = (rng.random((7, 3)) > 0.5).astype(float)
    w = np.array([2.0, 1.0, 3.0])
    _, g = TR.forward_backward(heads, x, y, w, 7)
    theta = TR.flatten(heads)
    eps = 1e-6
    for i in rng.choice(len(theta), 25, replace=False):
        tp, tm = theta.copy(), theta.copy()
        tp[i] += eps
        tm[i] -= eps
        lp, _ = TR.forward_backward(TR.unflatten(tp, heads), x, y, w, 7, grad=False)
        lm, _ = TR.forward_backward(TR.unflatten(tm, heads), x, y, w, 7, grad=False)
        assert abs((lp - lm) / (2 * eps) - g[i]) < 1e-5


def planted(spark, n, seed):
    rng = np.random.default_rng(seed)
    y = (rng.random((n, 3)) > 0.6).astype(np.float32)
    x = np.concatenate([y * 2 - 1, rng.normal(size=(n, 1))], axis=1) + rng.normal(scale=0.3, size=(n, 4))
    return spark.createDataFrame([([float(v) for v in x[i]], [float(v) for v in y[i]]) for i in range(n)],
                                 "features array<float>, target array<float>")


def test_fit_learns_and_does_not_depend_on_partitions(spark):
    train, val = planted(spark, 120, 1), planted(spark, 60, 2)
    cfg = TR.FitConfig(epochs=3, steps_per_epoch=5)
    a = TR.fit_heads(train.repartition(1), val, np.ones(3), 4, cfg)
    b = TR.fit_heads(train.repartition(3), val.repartition(2), np.ones(3), 4, cfg)
    assert a.history[-1]["val_macro_f1"] > 0.8
    assert a.history[-1]["final_train_loss"] < a.history[0]["train_loss"]
    assert np.array_equal(TR.flatten(a.heads), TR.flatten(b.heads))
