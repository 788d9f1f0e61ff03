"""Find lesion regions in camera photographs, and say why where that fails.

Spark's own image source decodes the files in the JVM.  It reads folders, so photographs
that arrive as a table are first written out, one file each, by Spark's text
writer, which passes bytes through as they are.  The decoder fills up pictures that were
cut short, so a file's own structure tells whether it is complete.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from canopy.functions import pixels as px
from canopy.functions.shipping import ship_by_value
from canopy.operators.images import kept_boxes, lesion_mask

ship_by_value(__name__)

BOXES = "array<struct<candidate_index: int, x1: int, y1: int, x2: int, y2: int>>"


def is_whole_picture(content: bytes) -> bool:
    """Whether a JPEG file goes on to its end marker, or a PNG file to its last chunk.

    JPEG segments before the picture data are skipped by their length, so a
    preview image inside them does not count.
    """
    if content.startswith(b"\x89PNG"):
        return content.rstrip(b"\0")[-8:-4] == b"IEND"
    at = 2 if content.startswith(b"\xff\xd8") else len(content)
    while content[at:at + 1] == b"\xff":
        if content[at + 1:at + 2] == b"\xda":
            return content.find(b"\xff\xd9", at) > 0
        at += 1 if content[at + 1:at + 2] == b"\xff" else 2 + int.from_bytes(content[at + 2:at + 4])
    return False


@F.pandas_udf(BooleanType())
def _whole(contents: pd.Series) -> pd.Series:
    return contents.map(lambda c: c is not None and is_whole_picture(bytes(c))).astype(bool)


def decoded_pictures(files: DataFrame, folder: str) -> DataFrame:
    """``image, height, width, channels, data`` of picture files given as ``image, content``.

    The files are written below ``folder``, which must be new.
    """
    spark = files.sparkSession
    # The prefix keeps names that look like numbers or dates as they are.
    files.select(F.concat(F.lit("photo-"), "image").alias("photo"), F.col("content").cast("string")).write.partitionBy("photo").text(folder)
    pictures = spark.read.format("image").load(folder)
    if "photo" not in pictures.columns:
        pictures = pictures.withColumn("photo", F.lit(None).cast("string"))
    return pictures.where("image.height > 0").select(F.substring("photo", 7, 1 << 30).alias("image"), "image.height", "image.width",
                                                     F.col("image.nChannels").alias("channels"), "image.data")


def picture_regions(pictures: DataFrame) -> DataFrame:
    """``image, height, width, boxes``: the padded boxes of a picture's largest lesions, or one for the full frame."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                # Stored as blue, green, red; grey pictures have one channel for all.
                pixels = np.frombuffer(row["data"], np.uint8).reshape(row["height"], row["width"], row["channels"])[..., 2::-1]
                rgb = np.ascontiguousarray(np.broadcast_to(pixels, (*pixels.shape[:2], 3)))
                boxes = [dict(zip(("candidate_index", "x1", "y1", "x2", "y2"), box[:5]))
                         for box in kept_boxes(px.label_components(lesion_mask(rgb)), row["height"], row["width"])]
                yield pa.RecordBatch.from_pylist([{"image": row["image"], "height": row["height"], "width": row["width"], "boxes": boxes}], schema)
    box = pa.struct([(name, pa.int32()) for name in ("candidate_index", "x1", "y1", "x2", "y2")])
    schema = pa.schema([("image", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("boxes", pa.list_(box))])
    return pictures.mapInArrow(run, f"image string, height int, width int, boxes {BOXES}")


def photo_regions(photos: DataFrame, folder: str) -> DataFrame:
    """``image, status, height, width, boxes`` of every photo (``image``, unique, and ``content``).

    ``status`` is ``missing`` without content, ``unreadable`` where the content is not
    one complete picture, else ``ok``; only the last has a size and boxes.
    """
    found = picture_regions(decoded_pictures(photos.where(_whole("content")), folder))
    status = F.when(F.col("is_missing"), "missing").when(F.col("height").isNull(), "unreadable").otherwise("ok")
    return (photos.select("image", F.col("content").isNull().alias("is_missing")).join(found, "image", "left")
            .select("image", status.alias("status"), "height", "width", "boxes"))
