"""Versioned tables, late catalog rows and manifests that follow the rounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.operators import extension as E
from canopy.plans import growth_jobs as G
from canopy.plans.prepare import prepare_catalog
from canopy.sources import tables
from canopy.sources.stores import StateError
from canopy.sources.versions import VersionedTable

CLASSES = ["rust", "scab"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_share_untouched_files(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", "k")
    with pytest.raises(StateError):
        table.load()
    table.create(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")), groups=8)
    before = rows_of(table.load())
    change = lambda rows, changes: rows.join(changes.withColumn("new", F.lit("new")), "k", "left").select("k", F.coalesce("new", "v").alias("v"))
    assert table.update(spark.createDataFrame([(3,), (4,)], "k long"), change) == 1
    assert rows_of(table.load()) == [(k, "new" if k in (3, 4) else "old") for k, _ in before]
    assert rows_of(table.load(0)) == before
    shared = set(table.load().inputFiles()) & set(table.load(0).inputFiles())
    assert len(shared) >= 6
    assert table.update(spark.createDataFrame([], "k long"), change) == 1


def test_empty_table_has_a_schema(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", "k")
    table.create(spark.createDataFrame([], "k long, v string"))
    assert table.load().dtypes == [("k", "bigint"), ("v", "string")] and table.load().count() == 0
    table.update(spark.createDataFrame([(1, "x")], "k long, v string"), lambda rows, changes: rows.unionByName(changes))
    assert rows_of(table.load()) == [(1, "x")]


def catalog(spark, rows):
    day = lambda d: dt.datetime(2024, 8, d, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, labels, day(1), day(d)) for i, labels, d in rows],
                                 "image string, labels string, captured_at timestamp, ingested_at timestamp")


def test_late_rows_in_any_batches(spark, tmp_path):
    early = catalog(spark, [(f"{i}.jpg", "rust" if i % 2 else "rust scab", 2) for i in range(40)])
    late = [("1.jpg", "scab", 20), ("2.jpg", "scab   rust", 20), ("3.jpg", None, 21), ("3.jpg", "rust", 20), ("3.jpg", "rust", 1),
            ("new.jpg", "scab", 19), ("new.jpg", "rust", 22), ("new.jpg", "rust", 22)]
    results = []
    for name, batches in {"once": [late], "twice": [late, late], "singly": [[r] for r in reversed(late)]}.items():
        store = G.open_dataset(spark, early, CLASSES, f"{tmp_path}/{name}")
        for batch in batches:
            store.update(catalog(spark, batch), E.merge_rows)
        results.append(rows_of(E.extension_report(store.load())))
    assert results[0] == results[1] == results[2]
    found = {r[0]: r[1:] for r in results[0]}
    pools = {r.image: r.pool for r in prepare_catalog(early, CLASSES).rows.collect()}
    assert {i: r[2] for i, r in found.items()} == pools | {"new.jpg": "unlabeled"}
    assert found["new.jpg"] == ("rust", "rust", "unlabeled", True, False)
    # Another order or more white space is no new label; a row without labels is.
    assert {i for i, r in found.items() if r[4]} == {"1.jpg", "3.jpg"}


def test_dataset_without_early_rows_fails(spark, small):
    with pytest.raises(tables.MissingInputError):
        G.extended_dataset(spark, small, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))


def test_manifests_follow_a_round(spark, tmp_path):
    names = ["lesion_id", "image", "split", "pool", "primary_label", "is_multilabel", "annotation_label", "is_annotated",
             "annotation_source", "query_round", "selected_for_query"]
    rows = []
    for image, pool, multi in [("a", "unlabeled", 0), ("b", "unlabeled", 1), ("c", "unlabeled", 0), ("d", "labeled", 0), ("e", "val", 0)]:
        own = {"unlabeled": "train_unlabeled", "labeled": "train_seed"}.get(pool, pool)
        seed = ("rust", 1, "weak_image_label") if pool == "labeled" else ("", 0, "")
        for split, p, note in [(own, pool, seed)] + [("train_pool", "train_pool", ("", 0, ""))] * (pool != "val"):
            rows += [(f"{image}_lesion_{i}", image, split, p, "rust", multi, *note, -1, 0) for i in range(2)]
    manifests = VersionedTable(spark, f"{tmp_path}/m", "image")
    manifests.create(spark.createDataFrame(rows, names))
    committed = spark.createDataFrame([("a",), ("b",), ("no regions",)], ["image"])
    assert G.record_round(manifests, committed, 1) == 1 and G.record_round(manifests, committed, 1) == 1
    expected = []
    for row in rows:
        r = dict(zip(names, row))
        if r["image"] in "ab":
            r |= {"query_round": 1, "selected_for_query": 1}
            if r["split"] == "train_unlabeled":
                r |= {"split": "train_seed", "pool": "labeled"}
                if r["image"] == "a":
                    r |= {"annotation_label": "rust", "is_annotated": 1, "annotation_source": "weak_image_label"}
        expected.append(tuple(r.values()))
    assert rows_of(manifests.load()) == sorted(expected, key=repr)
    assert rows_of(manifests.load(0)) == sorted(rows, key=repr)
