"""Region jobs over detector components, each taking (spark, data folder).

The manifests are built once per job from the component table and the
prepared pools, written partitioned by ``split``, and read back, so every
profile below reads the stored manifests with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators import region_profiles as RP
from canopy.operators import regions as R
from canopy.operators import quality as Q
from canopy.plans.prepare import CLASSES_SQL, PREPARED_CTE, prepare
from canopy.session import fresh_dir
from canopy.sources import tables
from canopy.sources.stores import StateError, write_document

MANIFEST_COLUMNS = ["lesion_id", "image", "split", "pool", "candidate_index", "num_candidates_from_image",
                    "x1", "y1", "x2", "y2", "box_area", "primary_label", "annotation_label",
                    "is_annotated", "annotation_source"]


def manifest_schema(classes: list[str]) -> T.StructType:
    """Fixed schema of a stored region manifest."""
    s, i, lg = T.StringType(), T.IntegerType(), T.LongType()
    fields = [("lesion_id", s), ("image", s), ("image_path", s), ("split", s), ("pool", s), ("crop_path", s),
              ("candidate_index", i), ("num_candidates_from_image", i), ("x1", i), ("y1", i), ("x2", i),
              ("y2", i), ("box_w", i), ("box_h", i), ("box_area", lg), ("label_list", s),
              ("primary_label", s), ("is_multilabel", i), ("annotation_label", s), ("is_annotated", i),
              ("annotation_source", s), ("query_round", i), ("selected_for_query", i)]
    fields += [(f"y_{c}", T.DoubleType()) for c in classes]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def components(spark: SparkSession, root: str) -> DataFrame:
    """The detector component table."""
    return tables.read_table(spark, root, "leaf_components")


def kept_regions(spark: SparkSession, root: str) -> DataFrame:
    """Kept components per image: image, component, area, candidate_index."""
    return R.top_regions(components(spark, root)).select("image", "component", "area", "candidate_index")


def padded_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Padded and clamped boxes, with one full-frame box for images without regions."""
    return R.region_boxes(components(spark, root)).select(
        "image", "candidate_index", "x1", "y1", "x2", "y2", "is_fallback")


def write_manifests(manifest: DataFrame, path: str | None) -> None:
    """Write manifests partitioned by split; a null path is skipped."""
    if path is None:
        return
    manifest.write.mode("overwrite").partitionBy("split").parquet(path)


def read_manifests(spark: SparkSession, path: str | None, classes: list[str]) -> DataFrame | None:
    """Read stored manifests by their fixed schema; None for a null path.

    Fails with :class:`StateError` when the path does not exist.
    """
    if path is None:
        return None
    schema = manifest_schema(classes)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise StateError(f"manifest not found: {path}") from exc
        raise


def build_manifests(spark: SparkSession, root: str, out_dir: str | None = None,
                    assign_seed: bool = True, annotate_eval: bool = False,
                    allow_multilabel: bool = False):
    """Build, write and reload the five manifests; also write the region
    summary and the catalog images that have no detector output (rejects).

    Returns (manifests as stored, classes, output folder).
    """
    out_dir = out_dir or fresh_dir(spark, "manifests")
    prep = prepare(spark, root)
    comps = components(spark, root)
    boxes = R.region_boxes(comps)
    m = R.manifests(boxes, prep.rows, prep.classes, assign_seed=assign_seed,
                    annotate_eval=annotate_eval, allow_multilabel=allow_multilabel)
    write_manifests(m, f"{out_dir}/manifests")
    stored = read_manifests(spark, f"{out_dir}/manifests", prep.classes)
    write_document(f"{out_dir}/region_summary", region_summary=RP.region_summary(stored))
    # Distinct detector images first: the partial aggregate collapses a hot
    # image map-side, so the anti join never receives its raw rows.
    detected = comps.select("image").distinct()
    rejects = prep.rows.select("image", "pool").join(detected, "image", "left_anti")
    rejects.withColumn("reason", F.lit("no_detector_output")).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return stored, prep.classes, out_dir


def manifests_from_components(spark: SparkSession, root: str) -> DataFrame:
    """The five region manifests built from detector components, as stored."""
    stored, _, _ = build_manifests(spark, root)
    return stored.select(*MANIFEST_COLUMNS)


def test_region_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Full manifest rows of the test pool."""
    prep = prepare(spark, root)
    boxes = R.region_boxes(components(spark, root))
    m = R.manifests(boxes, prep.rows, prep.classes, splits=["test"])
    return m.select(*[f.name for f in manifest_schema(prep.classes).fields])


def weak_annotation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Seed, val and test regions annotated with seed and evaluation flags on."""
    prep = prepare(spark, root)
    boxes = R.region_boxes(components(spark, root))
    m = R.manifests(boxes, prep.rows, prep.classes, splits=["train_seed", "val", "test"],
                    assign_seed=True, annotate_eval=True, allow_multilabel=False)
    return m.select("split", "lesion_id", "annotation_label", "is_annotated", "annotation_source")


def manifest_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the manifests, reload them by schema and return the reloaded rows."""
    stored, classes, out_dir = build_manifests(spark, root)
    reloaded = read_manifests(spark, f"{out_dir}/manifests", classes)
    return reloaded.select("split", "lesion_id", "image", "label_list", "annotation_label",
                           "query_round", "selected_for_query")


def region_split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Regions in each of the five manifests."""
    return RP.region_split_sizes(build_manifests(spark, root)[0])


def annotation_status(spark: SparkSession, root: str) -> DataFrame:
    """Annotated and unannotated regions of the seed, unlabeled, val and test manifests."""
    return RP.annotation_status(build_manifests(spark, root)[0])


def region_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Seed regions per vocabulary class by annotation label."""
    stored, classes, _ = build_manifests(spark, root)
    return RP.region_class_distribution(stored.filter(F.col("split") == "train_seed"), classes)


def regions_per_image_hist(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of regions per image over the train-pool manifest."""
    stored = build_manifests(spark, root)[0]
    return RP.regions_per_image_hist(stored.filter(F.col("split") == "train_pool"))


def box_area_hist(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histogram of box areas over the train-pool manifest."""
    stored = build_manifests(spark, root)[0]
    return RP.box_area_hist(stored.filter(F.col("split") == "train_pool"))


def top_images_by_regions(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen train-pool images with the most regions."""
    stored = build_manifests(spark, root)[0]
    return RP.top_images_by_regions(stored.filter(F.col("split") == "train_pool"))


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Regions, images, annotation counts and mean box area per manifest."""
    return RP.region_summary(build_manifests(spark, root)[0])


def region_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """All region profiles as one report, also written as one JSON document."""
    stored, classes, out_dir = build_manifests(spark, root)
    report = RP.region_report(stored, classes).cache()
    write_document(f"{out_dir}/region_eda_report", report=report)
    return report


def patch_bags(spark: SparkSession, root: str) -> DataFrame:
    """Six padded box slots per image with validity and class target."""
    prep = prepare(spark, root)
    boxes = R.region_boxes(components(spark, root))
    return R.pack_bags(boxes, prep.rows, prep.classes)


def component_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality report over detector output; bad rows are quarantined."""
    comps = components(spark, root)
    catalog = tables.read_catalog(spark, root)
    report, quarantine = Q.component_quality(comps, catalog)
    quarantine.write.mode("overwrite").parquet(fresh_dir(spark, "component_quarantine"))
    return report


# ----------------------------------------------------------------- SQL statements
# DuckDB statements of what the jobs above return, used to test them.
_KEPT = """cd AS (SELECT DISTINCT * FROM leaf_components),
kept AS (SELECT image, component, component_id, x, y, w, h, area,
         (row_number() OVER (PARTITION BY image ORDER BY area DESC, component ASC, component_id ASC) - 1)::INTEGER
           AS candidate_index
         FROM cd WHERE area IS NOT NULL AND area >= floor(frame_w::DOUBLE * frame_h * 0.002::DOUBLE)
         QUALIFY candidate_index < 6),
fr AS (SELECT image, max(frame_w) AS frame_w, max(frame_h) AS frame_h FROM leaf_components GROUP BY image),
boxes AS (
  SELECT f.image, coalesce(k.candidate_index, 0)::INTEGER AS candidate_index,
    (CASE WHEN k.image IS NULL THEN 0 ELSE greatest(0, k.x - floor(k.w * 0.08::DOUBLE)) END)::INTEGER AS x1,
    (CASE WHEN k.image IS NULL THEN 0 ELSE greatest(0, k.y - floor(k.h * 0.08::DOUBLE)) END)::INTEGER AS y1,
    (CASE WHEN k.image IS NULL THEN f.frame_w
          ELSE least(f.frame_w, k.x + k.w + floor(k.w * 0.08::DOUBLE)) END)::INTEGER AS x2,
    (CASE WHEN k.image IS NULL THEN f.frame_h
          ELSE least(f.frame_h, k.y + k.h + floor(k.h * 0.08::DOUBLE)) END)::INTEGER AS y2,
    k.image IS NULL AS is_fallback
  FROM fr f LEFT JOIN kept k ON f.image = k.image)"""

TOP_REGIONS_SQL = "WITH " + _KEPT + " SELECT image, component, area, candidate_index FROM kept"

REGION_BOXES_SQL = "WITH " + _KEPT + " SELECT image, candidate_index, x1, y1, x2, y2, is_fallback FROM boxes"


def _manifest_cte(assign_seed: bool = True, annotate_eval: bool = False, allow_multilabel: bool = False) -> str:
    eligible = "TRUE" if allow_multilabel else "p.num_labels <= 1"
    seed = f"(s.split = 'train_seed' AND {str(assign_seed).upper()} AND {eligible})"
    ev = f"(s.split IN ('val', 'test') AND {str(annotate_eval).upper()} AND {eligible})"
    ys = ", ".join(f"p.y_{c}::DOUBLE AS y_{c}" for c in CLASSES_SQL)
    return PREPARED_CTE + ", " + _KEPT + f""",
cnt AS (SELECT image, count(*)::INTEGER AS n FROM boxes GROUP BY image),
splitmap AS (SELECT * FROM (VALUES ('labeled', 'train_pool', 'train_pool'), ('labeled', 'train_seed', 'labeled'),
    ('unlabeled', 'train_pool', 'train_pool'), ('unlabeled', 'train_unlabeled', 'unlabeled'),
    ('val', 'val', 'val'), ('test', 'test', 'test')) t(pool, split, mpool)),
man AS (
  SELECT regexp_replace(b.image, '\\.[^./]*$', '') || '_lesion_' || b.candidate_index AS lesion_id,
    b.image, 'train_images/' || b.image AS image_path, s.split, s.mpool AS pool, '' AS crop_path,
    b.candidate_index, c.n AS num_candidates_from_image, b.x1, b.y1, b.x2, b.y2,
    greatest(1, b.x2 - b.x1)::INTEGER AS box_w, greatest(1, b.y2 - b.y1)::INTEGER AS box_h,
    (greatest(1, b.x2 - b.x1)::BIGINT * greatest(1, b.y2 - b.y1)) AS box_area,
    replace(to_json(p.label_list)::VARCHAR, '","', '", "') AS label_list, p.primary_label, p.is_multilabel::INTEGER AS is_multilabel,
    CASE WHEN {seed} OR {ev} THEN p.primary_label ELSE '' END AS annotation_label,
    CASE WHEN {seed} OR {ev} THEN 1 ELSE 0 END AS is_annotated,
    CASE WHEN {seed} THEN 'weak_image_label' WHEN {ev} THEN 'weak_image_label_eval' ELSE '' END AS annotation_source,
    -1 AS query_round, 0 AS selected_for_query, {ys}
  FROM boxes b JOIN cnt c USING (image) JOIN prepared p USING (image) JOIN splitmap s ON s.pool = p.pool)"""


MANIFEST_CTE = _manifest_cte()

BUILD_MANIFESTS_SQL = MANIFEST_CTE + """
SELECT lesion_id, image, split, pool, candidate_index, num_candidates_from_image, x1, y1, x2, y2, box_area,
       primary_label, annotation_label, is_annotated, annotation_source FROM man"""

MANIFEST_STORE_SQL = MANIFEST_CTE + """
SELECT split, lesion_id, image, label_list, annotation_label, query_round, selected_for_query FROM man"""

REGION_MANIFEST_SQL = MANIFEST_CTE + " SELECT * FROM man WHERE split = 'test'"

WEAK_ANNOTATIONS_SQL = _manifest_cte(True, True, False) + """
SELECT split, lesion_id, annotation_label, is_annotated, annotation_source FROM man
WHERE split IN ('train_seed', 'val', 'test')"""

_SUMMARY = """names AS (SELECT * FROM (VALUES ('train_pool', 0), ('train_seed', 1), ('train_unlabeled', 2), ('val', 3),
                                 ('test', 4)) t(split, o)),
summ AS (SELECT n.split, count(m.lesion_id)::BIGINT AS num_lesions, count(DISTINCT m.image)::BIGINT AS num_images,
                count_if(m.is_annotated = 1)::BIGINT AS annotated,
                (count(m.lesion_id) - count_if(m.is_annotated = 1))::BIGINT AS unannotated,
                avg(m.box_area::DOUBLE) AS avg_box_area
         FROM names n LEFT JOIN man m USING (split) GROUP BY n.split)"""

REGION_SUMMARY_SQL = MANIFEST_CTE + ", " + _SUMMARY + " SELECT * FROM summ"

REGION_SPLIT_SIZES_SQL = MANIFEST_CTE + ", " + _SUMMARY + " SELECT split, num_lesions AS regions FROM summ"

ANNOTATION_STATUS_SQL = MANIFEST_CTE + ", " + _SUMMARY + """
SELECT split, annotated, unannotated FROM summ WHERE split IN ('train_seed', 'train_unlabeled', 'val', 'test')"""

REGION_CLASS_DISTRIBUTION_SQL = MANIFEST_CTE + """
SELECT v.class_name, count(m.lesion_id)::BIGINT AS regions
FROM label_vocab v LEFT JOIN man m ON m.split = 'train_seed' AND m.annotation_label = v.class_name
GROUP BY v.class_name"""

TOP_IMAGES_BY_REGIONS_SQL = MANIFEST_CTE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, image ASC)::INTEGER AS rank, image, count(*)::BIGINT AS regions
FROM man WHERE split = 'train_pool' GROUP BY image QUALIFY rank <= 15"""

REGION_EDA_REPORT_SQL = MANIFEST_CTE + ", " + _SUMMARY + """
SELECT 'split_size' AS section, split AS name, num_lesions::DOUBLE AS value FROM summ
UNION ALL SELECT 'annotated', split, annotated::DOUBLE FROM summ WHERE split <> 'train_pool'
UNION ALL SELECT 'unannotated', split, unannotated::DOUBLE FROM summ WHERE split <> 'train_pool'
UNION ALL SELECT 'labeled_class', v.class_name, count(m.lesion_id)::DOUBLE
  FROM label_vocab v LEFT JOIN man m ON m.split = 'train_seed' AND m.annotation_label = v.class_name
  GROUP BY v.class_name
UNION ALL SELECT 'summary_images', split, num_images::DOUBLE FROM summ
UNION ALL SELECT 'mean_box_area', split, avg_box_area FROM summ"""


def _hist_sql(values: str, bins: str, count_name: str) -> str:
    """Equal-width bins with NumPy's rules over a relation ``vals(v)``."""
    return f""",
vals AS ({values}),
st0 AS (SELECT min(v) AS lo0, max(v) AS hi0, {bins} AS nb FROM vals),
st AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, nb::INTEGER AS nb FROM st0 WHERE lo0 IS NOT NULL),
b0 AS (SELECT v, lo, hi, nb, least(nb - 1, floor((v - lo) * nb / (hi - lo)))::INTEGER AS b FROM vals, st),
b1 AS (SELECT *, CASE WHEN v < b * ((hi - lo) / nb) + lo THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (SELECT *, CASE WHEN b1 <> nb - 1 AND v >= (CASE WHEN b1 + 1 >= nb THEN hi ELSE (b1 + 1) * ((hi - lo) / nb) + lo END)
                      THEN b1 + 1 ELSE b1 END AS bin FROM b1),
counts AS (SELECT bin, count(*) AS c FROM b2 GROUP BY bin),
grid AS (SELECT unnest(range(nb)) AS bin, lo, hi, nb FROM st)
SELECT g.bin::INTEGER AS bin, g.bin * ((g.hi - g.lo) / g.nb) + g.lo AS lower,
       CASE WHEN g.bin + 1 >= g.nb THEN g.hi ELSE (g.bin + 1) * ((g.hi - g.lo) / g.nb) + g.lo END AS upper,
       coalesce(c.c, 0)::BIGINT AS {count_name}
FROM grid g LEFT JOIN counts c USING (bin)"""


BOX_AREA_HIST_SQL = MANIFEST_CTE + _hist_sql(
    "SELECT box_area::DOUBLE AS v FROM man WHERE split = 'train_pool' AND box_area IS NOT NULL", "30", "regions")

REGIONS_PER_IMAGE_HIST_SQL = MANIFEST_CTE + _hist_sql(
    "SELECT count(*)::DOUBLE AS v FROM man WHERE split = 'train_pool' GROUP BY image",
    "least(20, greatest(5, count(DISTINCT v)))", "images")

PACK_BAGS_SQL = PREPARED_CTE + ", " + _KEPT + f""",
bags AS (SELECT image, list([x1, y1, x2, y2] ORDER BY candidate_index) AS bx FROM boxes GROUP BY image)
SELECT b.image, least(len(b.bx), 6)::INTEGER AS num_valid_patches,
       list_concat(b.bx[1:6], list_transform(range(6 - least(len(b.bx), 6)), lambda i: [-1, -1, -1, -1])) AS patch_boxes,
       list_transform(range(6), lambda i: CASE WHEN i < len(b.bx) THEN 1.0 ELSE 0.0 END)::FLOAT[] AS patch_mask,
       [{', '.join(f'p.y_{c}' for c in CLASSES_SQL)}]::FLOAT[] AS target
FROM bags b JOIN prepared p USING (image)"""

COMPONENT_QUALITY_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM leaf_components GROUP BY ALL),
cat AS (SELECT DISTINCT image AS cimage FROM leaf_catalog),
per AS (SELECT image, sum(copies) AS rows, count(*) AS distinct_rows, count_if(area IS NULL) AS null_area,
               count_if(w = 0 OR h = 0) AS zero_size, count_if(x + w > frame_w OR y + h > frame_h) AS past_frame
        FROM d GROUP BY image)
SELECT sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows, sum(null_area)::BIGINT AS null_area,
       sum(zero_size)::BIGINT AS zero_size, sum(past_frame)::BIGINT AS past_frame,
       count_if(cimage IS NULL)::BIGINT AS unknown_images, count(*)::BIGINT AS images,
       max(distinct_rows)::DOUBLE / sum(distinct_rows) AS largest_image_share
FROM per LEFT JOIN cat ON per.image = cat.cimage"""


def region_yield_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per vocabulary class: how well the detector covers its images.

    Over current catalog images that carry the class (y_<class> = 1): how
    many have detector output, the mean number of kept regions per such
    image, the share whose only region is the full-frame fallback, and the
    mean padded box area.  A low yield for one disease is a sign to tune the
    minimum-area ratio or the detector for it.
    """
    prep = prepare(spark, root)
    boxes = R.region_boxes(components(spark, root))
    per_image = boxes.groupBy("image").agg(
        F.count(F.lit(1)).alias("regions"), F.max(F.col("is_fallback").cast("int")).alias("fallback"),
        F.avg(((F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1"))).cast("double")).alias("box_area"))
    rows = prep.rows.join(per_image, "image", "left")
    aggs = []
    for i, c in enumerate(prep.classes):
        has = F.col(f"y_{c}") == 1.0
        aggs += [F.count_if(has).alias(f"n{i}"), F.count(F.when(has, F.col("regions"))).alias(f"w{i}"),
                 F.avg(F.when(has, F.col("regions"))).alias(f"m{i}"),
                 F.sum(F.when(has, F.col("fallback"))).alias(f"f{i}"),
                 F.avg(F.when(has, F.col("box_area"))).alias(f"a{i}")]
    one = rows.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(
        F.lit(c).alias("class_name"), F.col(f"n{i}").alias("images"), F.col(f"w{i}").alias("images_with_regions"),
        F.col(f"m{i}").alias("mean_regions"),
        F.coalesce(F.try_divide(F.col(f"f{i}").cast("double"), F.col(f"w{i}")), F.lit(0.0)).alias("fallback_share"),
        F.col(f"a{i}").alias("mean_box_area")) for i, c in enumerate(prep.classes)]))
    return one.select(stack.alias("s")).select("s.*")


REGION_YIELD_BY_CLASS_SQL = PREPARED_CTE + ", " + _KEPT + """,
per AS (SELECT image, count(*) AS regions, max(is_fallback::INTEGER) AS fallback,
               avg(((x2 - x1) * (y2 - y1))::DOUBLE) AS box_area FROM boxes GROUP BY image),
r AS (SELECT p.*, per.regions, per.fallback, per.box_area FROM prepared p LEFT JOIN per USING (image))
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS class_name, count(*)::BIGINT AS images, count(regions)::BIGINT AS images_with_regions,
       avg(regions) AS mean_regions, coalesce(sum(fallback)::DOUBLE / nullif(count(regions), 0), 0.0) AS fallback_share,
       avg(box_area) AS mean_box_area FROM r WHERE y_{c} = 1""" for c in CLASSES_SQL)
