from canopy.llm.license_texts import TEMPLATES
from canopy.llm.licenses import license_notices


def found(spark, *texts):
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return sorted((r.doc_id, r.line_no, r.license, r.notice) for r in rows)


def test_notices_inside_and_across_lines(spark):
    # Made-up texts.
    assert found(
        spark, "Copyright 2021 Acme. All rights reserved.", "Licensed under the MIT License.",
        "We sing at sea. This song is released under the MIT\nLicense. Play it often.\nAll rights reserved.", "The sea is licensed to nobody.",
        "", None, "This work is licensed under the GNU Affero General Public License, version 3.") == [
        (0, 1, "all-rights-reserved", "All rights reserved."), (1, 1, "MIT", "Licensed under the MIT License."),
        (2, 1, "MIT", "released under the MIT\nLicense."), (2, 3, "all-rights-reserved", "All rights reserved."),
        (6, 1, "AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.")]


def test_every_wording_is_found_within_other_text(spark):
    wordings = [(name, text) for name, texts in TEMPLATES.items() for text in texts.split("\n\n")]
    rows = found(spark, *(f"Some words before.\n# {text}\nand some words after" for _, text in wordings))
    assert [(i, name) for i, _, name, _ in rows] == [(i, name) for i, (name, _) in enumerate(wordings)]
