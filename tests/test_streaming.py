import datetime as dt


from canopy.operators.current import current_catalog
from canopy.plans import stream_jobs
from canopy.sources.tables import CATALOG_SCHEMA, SCORES_SCHEMA, VOCAB_SCHEMA
from canopy.sources.versions import VersionedTable
from canopy.streaming import feeds

CLASSES = ["complex", "frog_eye_leaf_spot", "healthy", "powdery_mildew", "rust", "scab"]


def t(day, hour=0):
    return dt.datetime(2024, 5, day, hour)


# Made-up catalog rows for the test: corrections, exact repeats, null labels, ties.
ROWS = [("a.jpg", "rust", t(1), t(1, 5)), ("a.jpg", "scab", t(1), t(9)), ("b.jpg", "healthy", t(2), t(2, 1)),
        ("b.jpg", "healthy", t(2), t(2, 1)), ("c.jpg", None, t(3), t(4)), ("c.jpg", "complex", t(3), t(4)),
        ("d.jpg", "rust scab", t(3), t(20)), ("d.jpg", "rust", t(3), t(5))]


def test_catalog_stream_is_order_independent_and_restartable(spark, tmp_path):
    land = tmp_path / "landing"
    # Two arrival files, newest rows first, to check order independence.
    spark.createDataFrame(ROWS[4:], CATALOG_SCHEMA).coalesce(1).write.parquet(str(land / "part1"))
    out = str(tmp_path / "out")

    def run():
        src = spark.readStream.schema(CATALOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(land) + "/*")
        feeds.run_catalog_stream(spark, src, out, CLASSES)

    run()
    spark.createDataFrame(ROWS[:4], CATALOG_SCHEMA).coalesce(1).write.parquet(str(land / "part2"))
    run()
    run()                      # a restart with nothing new changes nothing
    got = {r.image: r.labels for r in feeds.current_catalog_table(spark, out).collect()}
    want = {r.image: r.labels for r in current_catalog(spark.createDataFrame(ROWS, CATALOG_SCHEMA)).collect()}
    assert got == want == {"a.jpg": "scab", "b.jpg": "healthy", "c.jpg": "complex", "d.jpg": "rust scab"}
    counts = {r.class_name: r.images for r in feeds.running_class_counts(spark, out).collect()}
    assert counts == {"complex": 1, "frog_eye_leaf_spot": 0, "healthy": 1, "powdery_mildew": 0, "rust": 1, "scab": 2}


def test_score_stream_keeps_one_row_per_image_and_round(spark, tmp_path):
    # Made-up scores: a rescoring that arrives first, a tie with NaN and null, an exact repeat, another round.
    nan = float("nan")
    rows = [("a.jpg", 1, 0.2, 0.5, 0.5, t(9)), ("b.jpg", 1, nan, 0.5, 0.5, t(2)), ("b.jpg", 1, None, 0.5, 0.5, t(2)),
            ("a.jpg", 1, 0.9, 0.5, 0.5, t(1)), ("b.jpg", 1, 0.1, 0.5, 0.5, t(2)), ("b.jpg", 1, 0.1, 0.5, 0.5, t(2)),
            ("a.jpg", 2, 0.7, 0.5, 0.5, t(3))]
    land, out = tmp_path / "landing", str(tmp_path / "out")

    def run():
        feeds.run_score_stream(spark, spark.readStream.schema(SCORES_SCHEMA).parquet(str(land) + "/*"), out)

    for i, part in enumerate((rows[:3], rows[3:], [])):
        if part:
            spark.createDataFrame(part, SCORES_SCHEMA).coalesce(1).write.parquet(str(land / f"part{i}"))
        run()
    got = sorted((r.image, r.round_id, r.query_score) for r in feeds.current_scores_table(spark, out).collect())
    assert got == [("a.jpg", 1, 0.2), ("a.jpg", 2, 0.7), ("b.jpg", 1, 0.1)]
    # The table is kept merged: it holds no superseded rows that readers would have to sort out.
    assert VersionedTable(spark, f"{out}/scores", "image").load().count() == 3


def test_many_small_files_become_one_batch(spark, tmp_path):
    spark.createDataFrame(ROWS, CATALOG_SCHEMA).repartition(5).write.parquet(str(tmp_path / "leaf_catalog.parquet"))
    spark.createDataFrame(list(enumerate(CLASSES)), VOCAB_SCHEMA).write.parquet(str(tmp_path / "label_vocab.parquet"))
    out = str(tmp_path / "out")
    assert stream_jobs.catalog_upsert_stream(spark, str(tmp_path), out).count() == 4
    assert spark.read.parquet(f"{out}/counts").select("batch_id").distinct().count() == 1


def test_lag_job_reads_a_feed_of_several_files(spark, tmp_path):
    spark.createDataFrame(ROWS, CATALOG_SCHEMA).repartition(3).write.parquet(str(tmp_path / "leaf_catalog.parquet"))
    got = stream_jobs.ingest_lag_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.capture_day.day, r.rows, r.late_rows) for r in got) == [(1, 2, 1), (2, 1, 0), (3, 4, 2)]


def test_capture_day_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 30),)], "ts timestamp")
    assert df.select(feeds.capture_day("ts").alias("d")).first().d == dt.date(2024, 5, 1)


def test_lag_stream_counts_late_rows_and_ignores_repeats(spark, tmp_path):
    land, out = tmp_path / "landing", str(tmp_path / "out")

    def run():
        feeds.run_lag_stream(spark, spark.readStream.schema(CATALOG_SCHEMA).parquet(str(land) + "/*"), out)

    spark.createDataFrame(ROWS[:5], CATALOG_SCHEMA).coalesce(1).write.parquet(str(land / "part1"))
    run()
    spark.createDataFrame(ROWS[3:], CATALOG_SCHEMA).coalesce(1).write.parquet(str(land / "part2"))   # repeats two rows
    run()
    got = {r.capture_day.day: (r.rows, r.late_rows, r.max_lag_hours) for r in feeds.lag_table(spark, out).collect()}
    assert got == {1: (2, 1, 192.0), 2: (1, 0, 1.0), 3: (4, 2, 408.0)}
