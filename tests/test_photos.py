"""Photographs: complete or not, and regions that do not depend on other files."""

import pytest

from canopy.operators.photos import is_whole_picture, photo_regions
from canopy.sources import tables

# A made-up JPEG frame: a segment holding a preview with its own end marker, then picture data.
PREVIEW = b"\xff\xe1\x00\x08\xff\xda\xff\xd9xx"


@pytest.mark.parametrize("content, whole", [
    (b"\xff\xd8" + PREVIEW + b"\xff\xda\x00\x02data\xff\x00data\xff\xd9", True), (b"\xff\xd8" + PREVIEW + b"\xff\xda\x00\x02data\xff\xd9\0\0", True),
    (b"\xff\xd8" + PREVIEW + b"\xff\xda\x00\x02data\xff\x00", False), (b"\xff\xd8" + PREVIEW, False), (b"\xff\xd8\xff", False), (b"", False),
    (b"<html>", False), (b"\x89PNG....IEND\xae\x42\x60\x82", True), (b"\x89PNG....", False)])
def test_whole_pictures(content, whole):
    assert is_whole_picture(content) == whole


def test_broken_photos_change_no_other(spark, small, tmp_path):
    photos = [(r.image, r.content and bytes(r.content)) for r in tables.read_table(spark, small, "leaf_photos").select("image", "content").collect()]
    good = [(i, c) for i, c in photos if c and is_whole_picture(c)][:4]
    run = lambda rows, name: {r.image: r for r in photo_regions(spark.createDataFrame(rows, "image string, content binary"), f"{tmp_path}/{name}").collect()}
    alone = run(good, "good")
    assert all(r.status == "ok" and r.height > 0 and 1 <= len(r.boxes) <= 6 for r in alone.values())
    mixed = run(good[1:] + [(good[0][0], good[0][1][:-900]), ("2024-01-01", good[0][1]), ("none", None), ("empty", b""), ("page", b"<html></html>")], "mixed")
    assert {i: r for i, r in mixed.items() if i in alone and i != good[0][0]} == {i: alone[i] for i, _ in good[1:]}
    assert mixed["2024-01-01"][1:] == alone[good[0][0]][1:]
    assert {i: mixed[i].status for i in (good[0][0], "none", "empty", "page")} == {
        good[0][0]: "unreadable", "none": "missing", "empty": "unreadable", "page": "unreadable"}


def test_no_readable_photo(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", b"")], "image string, content binary")
    assert sorted((r.image, r.status) for r in photo_regions(rows, f"{tmp_path}/f").collect()) == [("a", "missing"), ("b", "unreadable")]
