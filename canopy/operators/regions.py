"""Region tables: keep the largest components, pad their boxes, build manifests.

Skew: one image may hold a large share of all component rows.  The top-k per
image is a ranking window that Spark limits per partition *before* the
shuffle (``WindowGroupLimit``), so at most k rows per image and partition
move, however hot the image.  Frame sizes come from a partial aggregate.
After the top-k every image has at most six rows, so joins to the catalog
are skew-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REGIONS = 6           # regions kept per image
MIN_AREA_RATIO = 0.002    # smallest kept component, as a share of the frame
BOX_PADDING = 0.08        # padding per side, as a share of the box size

# (split, pool) pairs of the five manifests.  train_pool repeats the seed and
# unlabeled rows, so never sum over all five.
MANIFEST_SPLITS = [("train_pool", "train_pool"), ("train_seed", "labeled"),
                   ("train_unlabeled", "unlabeled"), ("val", "val"), ("test", "test")]
SPLIT_NAMES = [s for s, _ in MANIFEST_SPLITS]

# Annotation sources of weakly annotated regions.
SEED_SOURCE = "weak_image_label"
EVAL_SOURCE = "weak_image_label_eval"


def min_area(frame_w: Column, frame_h: Column, ratio: float = MIN_AREA_RATIO) -> Column:
    return F.floor(frame_w.cast("long") * frame_h.cast("long") * F.lit(ratio))


def top_regions(components: DataFrame, k: int = MAX_REGIONS, ratio: float = MIN_AREA_RATIO) -> DataFrame:
    """The k largest kept components per image (ties by component index).

    Rows with null area or below ``floor(frame_w * frame_h * ratio)`` are
    dropped.  Exact repeated rows count once: copies share their ranking key,
    so ``dense_rank`` gives them one rank, and they are collapsed after the
    per-image limit, on at most k rows per image.  Output keeps the
    component's geometry plus ``candidate_index`` (0 = largest).
    """
    kept = components.filter(F.col("area").isNotNull()
                             & (F.col("area") >= min_area(F.col("frame_w"), F.col("frame_h"), ratio)))
    w = Window.partitionBy("image").orderBy(F.col("area").desc(), F.col("component").asc(),
                                            F.col("component_id").asc())
    ranked = kept.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= k)
    return (ranked.dropDuplicates(["image", "_r"])
            .withColumn("candidate_index", (F.col("_r") - 1).cast("int")).drop("_r"))


def frames(components: DataFrame) -> DataFrame:
    """Frame size of every image in the component table."""
    return components.groupBy("image").agg(F.max("frame_w").alias("frame_w"),
                                           F.max("frame_h").alias("frame_h"))


def region_boxes(components: DataFrame, k: int = MAX_REGIONS, ratio: float = MIN_AREA_RATIO,
                 padding: float = BOX_PADDING, image_frames: DataFrame | None = None) -> DataFrame:
    """Padded, clamped boxes of the kept regions; one full-frame box otherwise.

    Every image in ``components`` (or in ``image_frames``, a table of
    image, frame_w, frame_h, when given) gets 1 to k rows: image,
    candidate_index, x1, y1, x2, y2 (half-open, inside the frame),
    is_fallback, frame_w, frame_h and the component's area (null for a
    fallback box).  Pass ``image_frames`` when images without any component
    must still get their full-frame box (components found from pixels).
    """
    top = top_regions(components, k, ratio).select("image", "candidate_index", "x", "y", "w", "h", "area")
    sizes = image_frames.select("image", "frame_w", "frame_h") if image_frames is not None else frames(components)
    joined = sizes.join(top, "image", "left")
    pad_x = F.floor(F.col("w") * F.lit(padding)).cast("int")
    pad_y = F.floor(F.col("h") * F.lit(padding)).cast("int")
    fallback = F.col("candidate_index").isNull()
    return joined.select(
        "image",
        F.coalesce("candidate_index", F.lit(0)).cast("int").alias("candidate_index"),
        F.when(fallback, 0).otherwise(F.greatest(F.lit(0), F.col("x") - pad_x)).cast("int").alias("x1"),
        F.when(fallback, 0).otherwise(F.greatest(F.lit(0), F.col("y") - pad_y)).cast("int").alias("y1"),
        F.when(fallback, F.col("frame_w")).otherwise(
            F.least(F.col("frame_w"), F.col("x") + F.col("w") + pad_x)).cast("int").alias("x2"),
        F.when(fallback, F.col("frame_h")).otherwise(
            F.least(F.col("frame_h"), F.col("y") + F.col("h") + pad_y)).cast("int").alias("y2"),
        fallback.alias("is_fallback"),
        "frame_w", "frame_h", "area")


def json_list_text(lst: Column) -> Column:
    """A string array as JSON text with ", " between items (non-ASCII kept).

    Quotes inside JSON strings are always escaped, so the only unescaped
    '","' sequences are item separators.
    """
    return F.regexp_replace(F.to_json(lst), '","', '", "')


def _split_array() -> Column:
    """The manifests a pooled row belongs to, as (split, pool) structs."""
    def pair(split, pool):
        return F.struct(F.lit(split).alias("split"), F.lit(pool).alias("mpool"))
    return (F.when(F.col("pool") == "labeled", F.array(pair("train_pool", "train_pool"), pair("train_seed", "labeled")))
            .when(F.col("pool") == "unlabeled",
                  F.array(pair("train_pool", "train_pool"), pair("train_unlabeled", "unlabeled")))
            .when(F.col("pool") == "val", F.array(pair("val", "val")))
            .when(F.col("pool") == "test", F.array(pair("test", "test")))
            .otherwise(F.array().cast("array<struct<split:string,mpool:string>>")))


def weak_annotation(split: Column, eligible: Column, primary: Column, assign_seed: bool = True,
                    annotate_eval: bool = False) -> list[Column]:
    """annotation_label, is_annotated, annotation_source for a manifest row."""
    seed = (split == "train_seed") & F.lit(assign_seed) & eligible
    ev = split.isin("val", "test") & F.lit(annotate_eval) & eligible
    annotated = seed | ev
    return [
        F.when(annotated, primary).otherwise(F.lit("")).alias("annotation_label"),
        annotated.cast("int").alias("is_annotated"),
        F.when(seed, F.lit(SEED_SOURCE)).when(ev, F.lit(EVAL_SOURCE)).otherwise(F.lit("")).alias("annotation_source"),
    ]


def lesion_id() -> Column:
    """Name of a region: its image's name without the ending, and its number there."""
    return F.concat(F.regexp_replace("image", r"\.[^./]*$", ""), F.lit("_lesion_"), F.col("candidate_index").cast("string"))


def manifests(boxes: DataFrame, prepared: DataFrame, classes: list[str], splits=None,
              assign_seed: bool = True, annotate_eval: bool = False,
              allow_multilabel: bool = False, image_dir: str = "train_images") -> DataFrame:
    """Region manifest rows for the five splits, in one pass.

    ``boxes`` comes from :func:`region_boxes`; ``prepared`` holds one row per
    image with label fields, y_ columns and ``pool``.  Images missing from
    either side get no rows.  Each pooled region is emitted once per
    manifest it belongs to (seed and unlabeled rows also go to train_pool).
    """
    # A window, so that boxes found by a costly pass over images are computed once.
    boxes = boxes.withColumn("num_candidates_from_image", F.count(F.lit(1)).over(Window.partitionBy("image")).cast("int"))
    lab = prepared.select("image", "pool", "label_list", "num_labels", "primary_label", "is_multilabel",
                          *[f"y_{c}" for c in classes])
    rows = (boxes.join(lab, "image")
            .select("*", F.explode(_split_array()).alias("_m")))
    if splits is not None:
        rows = rows.filter(F.col("_m.split").isin(list(splits)))
    box_w = F.greatest(F.lit(1), F.col("x2") - F.col("x1"))
    box_h = F.greatest(F.lit(1), F.col("y2") - F.col("y1"))
    eligible = (F.col("num_labels") <= 1) | F.lit(allow_multilabel)
    split = F.col("_m.split")
    return rows.select(
        lesion_id().alias("lesion_id"),
        "image",
        F.concat(F.lit(image_dir + "/"), F.col("image")).alias("image_path"),
        split.alias("split"),
        F.col("_m.mpool").alias("pool"),
        F.lit("").alias("crop_path"),
        "candidate_index", "num_candidates_from_image",
        "x1", "y1", "x2", "y2",
        box_w.cast("int").alias("box_w"), box_h.cast("int").alias("box_h"),
        (box_w.cast("long") * box_h.cast("long")).alias("box_area"),
        json_list_text(F.col("label_list")).alias("label_list"),
        "primary_label",
        F.col("is_multilabel").cast("int").alias("is_multilabel"),
        *weak_annotation(split, eligible, F.col("primary_label"), assign_seed, annotate_eval),
        F.lit(-1).alias("query_round"),
        F.lit(0).alias("selected_for_query"),
        *[F.col(f"y_{c}").cast("double").alias(f"y_{c}") for c in classes])


def move_to_seed(manifest: DataFrame, committed: DataFrame, round_id: int, assign_seed: bool = True,
                 allow_multilabel: bool = False) -> DataFrame:
    """Manifest rows after a labelling round committed some images.

    Their regions leave ``train_unlabeled`` for ``train_seed``, where they are annotated like
    all others, and record the round there and in ``train_pool``.  Other rows, and
    regions that moved before, stay as they are.
    """
    rows = manifest.join(committed.select("image", F.lit(True).alias("_committed")).distinct(), "image", "left")
    was_unlabeled = F.col("_committed") & (F.col("split") == "train_unlabeled")
    queried = F.col("_committed") & F.col("split").isin("train_unlabeled", "train_pool") & (F.col("query_round") < 0)
    eligible = (F.col("is_multilabel") == 0) | F.lit(allow_multilabel)
    label, annotated, source = weak_annotation(F.lit("train_seed"), eligible, F.col("primary_label"), assign_seed)
    new = {"split": (was_unlabeled, F.lit("train_seed")), "pool": (was_unlabeled, F.lit("labeled")),
           "annotation_label": (was_unlabeled, label), "is_annotated": (was_unlabeled, annotated), "annotation_source": (was_unlabeled, source),
           "query_round": (queried, F.lit(round_id)), "selected_for_query": (queried, F.lit(1))}
    return rows.select(*[F.when(new[c][0], new[c][1]).otherwise(F.col(c)).alias(c) if c in new else c for c in manifest.columns])


def pack_bags(boxes: DataFrame, prepared: DataFrame, classes: list[str], slots: int = MAX_REGIONS) -> DataFrame:
    """One row per image with ``slots`` padded box slots, validity and target.

    Each image contributes at most ``slots`` boxes, so collecting them per
    image is bounded.
    """
    box = F.array(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    bags = boxes.groupBy("image").agg(
        F.array_sort(F.collect_list(F.struct(F.col("candidate_index").alias("i"), box.alias("b")))).alias("_s"))
    valid = F.least(F.size("_s"), F.lit(slots))
    pad = F.lit(slots) - valid
    target = F.array(*[F.col(f"y_{c}").cast("float") for c in classes])
    return (bags.join(prepared.select("image", target.alias("target")), "image")
            .select("image", valid.cast("int").alias("num_valid_patches"),
                    F.concat(F.slice(F.transform("_s", lambda s: s["b"]), 1, slots),
                             F.array_repeat(F.array(*[F.lit(-1)] * 4), pad)).alias("patch_boxes"),
                    F.concat(F.array_repeat(F.lit(1.0).cast("float"), valid),
                             F.array_repeat(F.lit(0.0).cast("float"), pad)).alias("patch_mask"),
                    "target"))
