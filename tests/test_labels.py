import json

import pytest
from pyspark.sql import functions as F

from canopy.functions import labels as L

CLASSES = ["complex", "frog_eye_leaf_spot", "healthy", "powdery_mildew", "rust", "scab"]


def fields(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, labels string")
    return {r.i: r for r in df.select("i", *L.label_fields(F.col("labels"))).collect()}


def test_worked_label_cases(spark):
    rows = fields(spark, ["healthy", "scab  complex", "rust rust", "mould", "   ", None,
                          "\tscab Rust ", "rust  scab"])
    assert rows[0].label_combo == "healthy" and rows[0].num_labels == 1 and not rows[0].is_multilabel
    assert rows[1].label_list == ["scab", "complex"]
    assert rows[1].label_combo == "complex | scab" and rows[1].primary_label == "scab" and rows[1].is_multilabel
    assert rows[2].label_combo == "rust | rust" and rows[2].is_multilabel
    assert rows[3].label_combo == "mould" and rows[3].primary_label == "mould"
    for i in (4, 5):
        assert rows[i].label_list == [] and rows[i].num_labels == 0
        assert rows[i].label_combo == "" and rows[i].primary_label == "unknown" and not rows[i].is_multilabel
    assert rows[6].label_list == ["scab", "Rust"]            # tab and no-break space separate
    assert rows[7].label_list == ["rust", "scab"]


def test_multi_hot_ignores_unknown_and_case(spark):
    df = spark.createDataFrame([("a", "rust Rust mould rust")], "image string, labels string")
    row = df.select(*L.multi_hot(L.tokens(F.col("labels")), CLASSES)).first()
    assert [row[f"y_{c}"] for c in CLASSES] == [0.0, 0.0, 0.0, 0.0, 1.0, 0.0]


def test_normalize_labels_forms(spark):
    texts = ["['a', 'b']", '["a","b"]', "a b", "[1,2]", "[a b]", "  ['scab'] ", None, "", "[]",
             "[true]", " ['rust', 'scab']\t", "[1.50, 2e3]", "[\"x\\\"y\", 'z']"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, labels string")
    got = {r.i: r.l for r in df.select("i", L.normalize_labels(F.col("labels")).alias("l")).collect()}
    assert got[0] == got[1] == got[2] == ["a", "b"]
    assert got[3] == ["1", "2"]
    assert got[4] == ["[a", "b]"]
    assert got[5] == ["scab"]
    assert got[6] == [] and got[7] == [] and got[8] == []
    assert got[9] == ["[true]"]
    assert got[10] == ["rust", "scab"]
    assert got[11] == ["1.50", "2e3"]                        # numbers as written
    assert got[12] == ['x"y', "z"]


def test_target_vector_by_columns(spark):
    df = spark.createDataFrame([("x", '["rust", "scab"]')], "image string, labels string")
    t = df.select(L.target_vector(df.columns, CLASSES).alias("t")).first().t
    assert t == [0.0, 0.0, 0.0, 0.0, 1.0, 1.0]
    ys = df.select("image", *[F.lit(1.0).alias(f"y_{c}") for c in CLASSES])
    assert ys.select(L.target_vector(ys.columns, CLASSES).alias("t")).first().t == [1.0] * 6
    bare = df.select("image")
    assert bare.select(L.target_vector(bare.columns, CLASSES).alias("t")).first().t == [0.0] * 6


def test_resolve_label_fields(spark):
    df = spark.createDataFrame([("a", "scab rust", "  ", "YES"), ("b", "rust", "scab", "0")],
                               "image string, labels string, primary_label string, is_multilabel string")
    rows = {r.image: r for r in df.select("image", *L.resolve_label_fields(df.columns)).collect()}
    assert rows["a"].primary_label == "scab" and rows["a"].is_multilabel
    assert rows["b"].primary_label == "scab" and not rows["b"].is_multilabel
    only = spark.createDataFrame([("c", "rust scab")], "image string, labels string")
    r = only.select(*L.resolve_label_fields(only.columns)).first()
    assert r.label_list == ["rust", "scab"] and r.primary_label == "rust" and r.is_multilabel


def test_csv_sources_and_export(spark, tmp_path):
    from canopy.plans.dataset_jobs import export_splits_csv, read_splits_csv
    from canopy.sources import tables
    folder = tmp_path / "data" / "plant"
    folder.mkdir(parents=True)
    # Made-up catalog files for the test, with a quoted comma and a JSON-looking value.
    (folder / "train.csv").write_text('image,labels\na.jpg,rust scab\nb.jpg,"he said ""x"", y"\nc.jpg,\n')
    (folder / "sample_submission.csv").write_text("image,labels\nz.jpg,healthy\n")
    train, sub = tables.read_catalog_csv(spark, str(tmp_path / "data"), child_folders=["plant"])
    assert tables.locate_dataset(spark, str(tmp_path / "data")).endswith("/data/plant")
    (tmp_path / "data" / "aaa").mkdir()
    (tmp_path / "data" / "aaa" / "train.csv").write_text("image,labels\n")         # only one of the two files
    assert tables.locate_dataset(spark, str(tmp_path / "data")).endswith("/data/plant")
    with pytest.raises(tables.MissingInputError):
        tables.locate_dataset(spark, str(tmp_path / "data" / "aaa"))
    got = {r.image: r.labels for r in train.collect()}
    assert got == {"a.jpg": "rust scab", "b.jpg": 'he said "x", y', "c.jpg": None}
    assert sub.count() == 1
    rows = spark.createDataFrame([("a.jpg", ["rust", "it's"], "", "labeled"), ("b.jpg", [], "", "test"),
                                  ("c.jpg", ["[x", "é"], "[x | é", "val")],
                                 "image string, label_list array<string>, label_combo string, pool string")
    export_splits_csv(rows, str(tmp_path / "csv"))
    back = {r.image: (r.label_list, r.label_combo) for r in read_splits_csv(spark, str(tmp_path / "csv")).collect()}
    assert back == {"a.jpg": (["rust", "it's"], ""), "b.jpg": ([], ""), "c.jpg": (["[x", "é"], "[x | é")}


def test_prepare_from_csv_layout(spark, tmp_path):
    from canopy.plans.prepare import prepare_dataset_csv
    folder = tmp_path / "root" / "fgvc"
    folder.mkdir(parents=True)
    rows = ["image,labels"] + [f"{i:04d}.jpg,{['rust', 'scab', 'healthy', 'rust complex'][i % 4]}" for i in range(60)]
    rows.append("0001.jpg,scab")                                  # a repeated image in the made-up file
    (folder / "train.csv").write_text("\n".join(rows) + "\n")
    (folder / "sample_submission.csv").write_text("image,labels\nz.jpg,healthy\n")
    out = prepare_dataset_csv(spark, str(tmp_path / "root"), str(tmp_path / "out"))
    got = {r.pool: r["count"] for r in out.groupBy("pool").count().collect()}
    assert sum(got.values()) == 60 and got["test"] == 6 and got["val"] == 6 and got["labeled"] == 3


def test_long_lists_and_escapes(spark):
    many = [f"r{i}" for i in range(10_000)]
    texts = [json.dumps(["y" * 100_000]), json.dumps(many), str(many), '["\\u00e9", "a\\nb"]', "['it\\'s']", '["a\\qb"]']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", L.normalize_labels(F.col("t")).alias("l"))
    assert [r.l for r in rows.orderBy("i").collect()] == [["y" * 100_000], many, many, ["é", "a\nb"], ["it's"], ["aqb"]]
