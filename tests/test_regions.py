import datetime as dt

from canopy.operators import regions as R
from canopy.sources.tables import COMPONENTS_SCHEMA

T0 = dt.datetime(2024, 5, 1)


def comps(spark, rows):
    full = [(i, img, comp, x, y, w, h, area, fw, fh, T0) for i, (img, comp, x, y, w, h, area, fw, fh) in enumerate(rows)]
    return spark.createDataFrame(full, COMPONENTS_SCHEMA)


def test_top_regions_and_boxes(spark):
    frame = (100, 100)          # minimum area floor(100 * 100 * 0.002) = 20
    rows = [("a", k, 10 * k, 5, 10, 10, 20 + k, *frame) for k in range(1, 9)]       # eight kept, six survive
    rows += [("a", 9, 0, 0, 2, 2, 4, *frame)]                                         # a speck
    rows += [("b", 1, 0, 0, 3, 3, None, *frame), ("b", 2, 0, 0, 3, 3, 5, *frame)]    # nothing kept
    rows += [("c", 1, 95, 95, 10, 10, 50, *frame), ("c", 2, 0, 0, 10, 10, 50, *frame)]  # tie by component
    df = comps(spark, rows)
    df = df.unionByName(df.filter("image = 'a' AND component = 8"))                    # an exact repeat
    top = {(r.image, r.candidate_index): r.component for r in R.top_regions(df).collect()}
    assert [top[("a", i)] for i in range(6)] == [8, 7, 6, 5, 4, 3]
    assert ("b", 0) not in top
    assert [top[("c", i)] for i in range(2)] == [1, 2]
    boxes = {(r.image, r.candidate_index): r for r in R.region_boxes(df).collect()}
    assert boxes[("b", 0)].is_fallback and (boxes[("b", 0)].x2, boxes[("b", 0)].y2) == frame
    c0 = boxes[("c", 0)]
    assert (c0.x1, c0.y1, c0.x2, c0.y2) == (95, 95, 100, 100)       # clamped to the frame
    for r in boxes.values():
        assert 0 <= r.x1 <= r.x2 <= 100 and 0 <= r.y1 <= r.y2 <= 100
    per_image = {}
    for (img, _), _ in boxes.items():
        per_image[img] = per_image.get(img, 0) + 1
    assert per_image == {"a": 6, "b": 1, "c": 2}


def test_hot_image_limit_before_shuffle(spark):
    rows = [("hot", k, k, k, 5, 5, 100 + k, 200, 200) for k in range(1, 400)]
    df = comps(spark, rows).repartition(4)
    plan = R.top_regions(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert R.top_regions(df).count() == 6


def test_label_list_json_text(spark):
    from pyspark.sql import functions as F
    import json
    lists = [["scab", "complex"], [], ["é", 'a","b', "x\\"], ["rust"]]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists)], "i int, l array<string>")
    got = {r.i: r.t for r in df.select("i", R.json_list_text(F.col("l")).alias("t")).collect()}
    assert got == {i: json.dumps(l, ensure_ascii=False) for i, l in enumerate(lists)}
