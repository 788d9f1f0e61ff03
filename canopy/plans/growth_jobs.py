"""Jobs that keep a split dataset and its region manifests up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import extension as E
from canopy.operators import regions as R
from canopy.operators.current import current_catalog
from canopy.plans.labelling import DEFAULT_K, start
from canopy.plans.prepare import prepare_catalog
from canopy.session import fresh_dir
from canopy.sources import tables
from canopy.sources.versions import VersionedTable

# Rows that arrived before this moment are the dataset as it was first split.
SPLIT_CUTOFF = dt.datetime(2024, 8, 15, tzinfo=dt.timezone.utc)


def open_dataset(spark: SparkSession, catalog: DataFrame, classes: list[str], folder: str) -> VersionedTable:
    """Split a catalog and write its state as version 0 of an extendable dataset."""
    store = VersionedTable(spark, folder, "image")
    store.create(E.initial_state(current_catalog(catalog), prepare_catalog(catalog, classes).rows))
    return store


def extended_dataset(spark: SparkSession, root: str, cutoff: dt.datetime = SPLIT_CUTOFF) -> DataFrame:
    """Split the rows from before the cutoff, then take in all later ones as a new version.

    No image changes its pool; images that come later join the unlabeled pool.
    """
    catalog = tables.read_catalog(spark, root)
    early = F.col("ingested_at") < F.lit(cutoff)
    store = open_dataset(spark, catalog.where(early), tables.read_vocab(spark, root), fresh_dir(spark, "extended_dataset"))
    store.update(catalog.where(~early).select(E.CATALOG_COLUMNS), E.merge_rows)
    return E.extension_report(store.load())


def record_round(manifests: VersionedTable, committed: DataFrame, round_id: int) -> int:
    """Move the regions of committed images to the seed manifest; returns the manifests' version.

    Only file groups with such regions are rewritten; recording a round again changes nothing.
    """
    waiting = manifests.load().where("split = 'train_unlabeled'").select("image").distinct()
    return manifests.update(waiting.join(committed, "image", "left_semi"),
                            lambda rows, images: R.move_to_seed(rows, images, round_id))


def manifests_after_round(spark: SparkSession, root: str, round_id: int = 1, k: int = DEFAULT_K) -> DataFrame:
    """Regions of the seed and unlabeled manifests after one labelling round."""
    prep, session = start(spark, root, "manifests_after_round")
    manifests = VersionedTable(spark, f"{session.out_dir}/manifests", "image")
    manifests.create(R.manifests(R.region_boxes(tables.read_table(spark, root, "leaf_components")), prep.rows, prep.classes))
    record_round(manifests, session.run_round(round_id, k).selected.select("image"), round_id)
    return manifests.load().where("split IN ('train_seed', 'train_unlabeled')").select(
        "lesion_id", "image", "split", "pool", "query_round", "selected_for_query", "annotation_label", "is_annotated", "annotation_source")
