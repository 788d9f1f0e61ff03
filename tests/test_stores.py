import datetime as dt

import pytest

from canopy.plans import region_jobs
from canopy.sources import tables
from canopy.sources.stores import SnapshotStore, StateError
from canopy.sources.tables import SCORES_SCHEMA
from canopy.streaming import feeds


def test_manifest_paths(spark, tmp_path):
    classes = ["rust"]
    schema = region_jobs.manifest_schema(classes)
    rows = spark.createDataFrame([tuple([f"x_lesion_0", "x.jpg", "train_images/x.jpg", "val", "val", "", 0, 1,
                                         0, 0, 5, 5, 5, 5, 25, '["rust"]', "rust", 0, "", 0, "", -1, 0, 1.0])],
                                 schema)
    region_jobs.write_manifests(rows, None)
    assert region_jobs.read_manifests(spark, None, classes) is None
    path = str(tmp_path / "m")
    region_jobs.write_manifests(rows, path)
    back = region_jobs.read_manifests(spark, path, classes)
    assert back.first().lesion_id == "x_lesion_0" and back.first().split == "val"
    with pytest.raises(StateError):
        region_jobs.read_manifests(spark, str(tmp_path / "absent"), classes)


def test_missing_table_or_column_fails(spark, tmp_path):
    spark.createDataFrame([("a.jpg",)], "image string").write.parquet(str(tmp_path / "leaf_catalog.parquet"))
    with pytest.raises(tables.MissingInputError):
        tables.read_catalog(spark, str(tmp_path))
    with pytest.raises(tables.MissingInputError):
        tables.read_submission(spark, str(tmp_path))


def test_snapshots_read_by_round(spark, tmp_path):
    snaps = SnapshotStore(spark, str(tmp_path / "s"))
    snaps.write(0, "before", spark.createDataFrame([("a",)], "image string"))
    snaps.write(1, "after", spark.createDataFrame([("b", 0.5)], "image string, query_score double"))
    assert [r.image for r in snaps.read(1).collect()] == ["b"]
    assert {r.image for r in snaps.read().collect()} == {"a", "b"}


def test_score_stream_keeps_current_score(spark, tmp_path):
    t = dt.datetime(2024, 10, 9)
    # Made-up score rows for the test: a rescore, an exact repeat, NaN and a tie on time.
    rows = [("a", 1, 0.2, 0.1, 0.1, t), ("a", 1, 0.7, 0.1, 0.1, t + dt.timedelta(hours=1)),
            ("a", 1, 0.7, 0.1, 0.1, t + dt.timedelta(hours=1)), ("b", 1, float("nan"), 0.1, 0.1, t),
            ("b", 1, 0.3, 0.1, 0.1, t), ("c", 2, None, 0.1, 0.1, t)]
    land = tmp_path / "scores"
    spark.createDataFrame(rows[3:], SCORES_SCHEMA).coalesce(1).write.parquet(str(land / "1"))
    out = str(tmp_path / "out")

    def run():
        feeds.run_score_stream(spark, spark.readStream.schema(SCORES_SCHEMA).parquet(str(land) + "/*"), out)

    run()
    spark.createDataFrame(rows[:3], SCORES_SCHEMA).coalesce(1).write.parquet(str(land / "2"))
    run()
    got = {(r.image, r.round_id): r.query_score for r in feeds.current_scores_table(spark, out).collect()}
    assert got == {("a", 1): 0.7, ("b", 1): 0.3, ("c", 2): None}
