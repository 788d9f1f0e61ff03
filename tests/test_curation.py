"""Label errors, calibration, learning curves, contributions and the whole active-learning run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.operators import scoring as S
from canopy.operators.calibration import calibration_report
from canopy.operators.label_errors import FOLDS, label_suspicions
from canopy.plans import active_learning, curation_jobs
from canopy.plans.prepare import prepare

OUTPUTS = "run_id int, logits array<float>, target array<float>"


def test_suspicions_come_from_other_folds(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, (200, 2)).astype(float)
    x = np.round(np.concatenate([y, 1 - y], axis=1) + rng.normal(scale=0.2, size=(200, 4)), 3).astype(np.float32)
    wrong = [3, 50, 111]
    y[wrong, 0] = 1 - y[wrong, 0]
    def run(target, parts):
        rows = spark.createDataFrame([(f"{i}.jpg", x[i].tolist(), target[i].tolist()) for i in range(200)],
                                     "image string, features array<float>, target array<double>").repartition(parts)
        found = label_suspicions(rows, ["rust", "scab"], 4).withColumn("fold", F.pmod(F.xxhash64("image"), F.lit(FOLDS)))
        return {int(r.image[:-4]): r for r in found.collect()}
    found = run(y, 3)
    assert found == run(y, 5)
    assert set(sorted(found, key=lambda i: -found[i].suspicion)[:3]) == set(wrong) and all(found[i].suspect_class == "rust" for i in wrong)
    z = np.append(x, np.ones((200, 1)), axis=1).astype(float)
    for i in (0, 3):
        learnt = np.array([found[j].fold != found[i].fold for j in range(200)])
        w = np.linalg.solve(z[learnt].T @ z[learnt] + np.eye(5), z[learnt].T @ y[learnt])
        assert found[i].probabilities == pytest.approx(np.clip(z[i] @ w, 0, 1), abs=1e-6)
    changed = y.copy()
    changed[7] = 1 - changed[7]
    assert run(changed, 3)[7].probabilities == found[7].probabilities


def test_calibration(spark):
    worked = [(0, [2.0], [t]) for t in (1.0, 1.0, 1.0, 0.0)]
    flat, sure = [(1, [0.0], [1.0])], [(2, [1000.0], [1.0]), (2, [-3.0], [0.0])]
    found = {r.run_id: r for r in calibration_report(spark.createDataFrame(worked + flat + sure, OUTPUTS), spark.createDataFrame(sure, OUTPUTS), 1).collect()}
    assert found[0].temperature == pytest.approx(2 / np.log(3), abs=1e-6)
    assert (found[0].val_loss_before, found[0].val_loss_after) == pytest.approx((0.627, 0.562), abs=1e-3) and found[0].test_loss_after is None
    assert found[1].temperature == 1 and found[2].temperature == pytest.approx(0.1, abs=1e-6)
    assert found[2].test_loss_after == pytest.approx(found[2].val_loss_after) and found[2].val_loss_after < found[2].val_loss_before


def test_contributions_add_up_to_the_logit(spark):
    rng = np.random.default_rng(6)
    heads = S.Heads(rng.normal(size=(2, 3)), rng.normal(size=2), *[np.zeros((1, 1))] * 5)
    rows = [("a", s, float(s < 4), rng.normal(size=3).tolist()) for s in range(6)] + [("b", 0, 1.0, None), ("b", 1, 1.0, [1.0, 2.0, 3.0])]
    rows += rows[:1]
    patches = spark.createDataFrame(rows, "image string, slot int, mask float, features array<float>")
    parts = S.explain_logits(patches, heads, ["rust", "scab"]).collect()
    assert {(r.image, r.slot) for r in parts} == {("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 1)}
    for r in S.score_classes(S.masked_mean_pool(patches, 3), heads).collect():
        for c, name in enumerate(["rust", "scab"]):
            own = [p for p in parts if (p.image, p.class_name) == (r.image, name)]
            assert sum(p.contribution for p in own) + heads.classifier_b[c] == pytest.approx(r.logits[c], abs=1e-5)
            assert [p.contribution for p in own if p.is_strongest] == [max(p.contribution for p in own)]


def test_every_image_gets_labels(spark, small):
    rows = {r.image: r for r in curation_jobs.labelled_collection(spark, small).collect()}
    for r in prepare(spark, small).rows.collect():
        found = rows.pop(r.image)
        assert found.source in (("model", "none") if r.pool == "unlabeled" else ("recorded",))
        if found.source == "recorded":
            assert found.label_list == r.label_list
        elif found.source == "model":
            assert found.label_list and len(found.probabilities) == 6
    assert not rows


def test_active_learning_resumes(spark, small, tmp_path):
    whole = sorted(active_learning.active_learning_run(spark, small, 2, 4, f"{tmp_path}/whole").collect())
    for rounds in (0, 2):
        parts = active_learning.active_learning_run(spark, small, rounds, 4, f"{tmp_path}/parts")
    assert sorted(parts.collect()) == whole and [r.selected for r in whole] == [0, 4, 4]
    assert len({r.labeled_images + r.unlabeled_images for r in whole}) == 1
