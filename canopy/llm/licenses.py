"""Find licence notices and licence texts in documents by word bigrams.

Every run of words of a text is compared with the licence wordings, wherever it
starts and across line ends.  Both sides are lower-cased and reduced to letters
and digits; their likeness is the Dice coefficient of their word bigrams.  A
coefficient of t needs a share of t / (2 - t) of a wording's bigrams, so a text
without any of a wording's longest bigrams, one more than may be absent, cannot
match it; most texts are ruled out that way.  The scan is one pass of SQL
functions without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import read_table
from canopy.llm.license_texts import TEMPLATES

DICE = 0.8
SIGNS = r"[^\p{L}\p{N}]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bigrams(words: Column) -> Column:
    """The word pairs of an array of words, in order."""
    return _let(words, lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))


def _wordings(templates: dict[str, str], least: float) -> list[tuple[str, list[str], list[str]]]:
    """License, bigrams and telling bigrams of each wording of two or more words."""
    found = []
    for name, texts in sorted(templates.items()):
        for text in re.split(r"\n\s*\n", texts):
            words = re.findall(r"[^\W_]+", text.lower())
            pairs = list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))
            absent = len(pairs) - math.ceil(least * len(pairs) - 1e-9)
            if pairs:
                found.append((name, pairs, sorted(pairs, key=len, reverse=True)[:absent + 1]))
    return found


def license_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, dice: float = DICE, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Runs of words that match a licence wording.

    Returns ``key, line_no, license, dice, notice``: the line, counted from 1,
    in which the run starts, and the run as written.  Of matches that share words
    the one furthest above the limit counts, which favours longer wordings; of
    equal ones the first by name.  The coefficient is twice the wording's pairs
    found in the run, over the pairs of both.  Null and empty texts match
    nothing; repeated rows are reported each.
    """
    least = dice / (2 - dice)
    known = _wordings(templates, least)
    table = F.array(*(F.struct(
        F.lit(-i).alias("place"), F.lit(name).alias("license"), F.split(F.lit("|".join(pairs)), "[|]").alias("pairs"),
        F.split(F.lit("|".join(telling)), "[|]").alias("telling"),
        F.sequence(F.lit(math.ceil(least * len(pairs) - 1e-9)), F.lit(math.floor(len(pairs) / least + 1e-9))).alias("counts"))
        for i, (name, pairs, telling) in enumerate(known)))
    telling = sorted({pair for _, _, some in known for pair in some})

    def runs(pairs: Column, t: Column) -> Column:
        """Runs that start and end with a pair of the wording and reach the limit."""
        total = lambda run: F.size(t["pairs"]) + run["last"] - run["first"] + 1
        hits = F.filter(F.transform(pairs, lambda pair, i: F.when(F.array_contains(t["pairs"], pair), i)), lambda i: i.isNotNull())
        # Counting repeated pairs each time gives a bound that rules out most runs.
        near = _let(hits, lambda at: F.flatten(F.transform(t["counts"], lambda n: F.filter(
            F.transform(at, lambda first, i: F.struct(first.alias("first"), F.get(at, i + n - 1).alias("last"))),
            lambda run: run["last"].isNotNull() & (2 * n >= dice * total(run))))))
        scored = F.transform(near, lambda run: _let(
            2.0 * F.size(F.array_intersect(t["pairs"], F.slice(pairs, run["first"] + 1, run["last"] - run["first"] + 1))),
            lambda shared: F.struct((shared - dice * total(run)).alias("above"), t["place"].alias("place"), (-run["first"]).alias("start"),
                                    run["first"].alias("first"), run["last"].alias("last"), t["license"].alias("license"), (shared / total(run)).alias("dice"))))
        return F.filter(scored, lambda run: run["dice"] >= dice)

    def apart(found: Column) -> Column:
        """The best runs of which no two share a word, in the order of the text."""
        kept = _let(F.sort_array(found, asc=False), lambda best: F.aggregate(best, F.slice(best, 1, 0), lambda kept, run: F.when(
            F.exists(kept, lambda k: (k["first"] <= run["last"] + 1) & (run["first"] <= k["last"] + 1)), kept).otherwise(F.concat(kept, F.array(run)))))
        return F.array_sort(kept, lambda a, b: a["first"] - b["first"])

    def notices(pieces: Column) -> Column:
        """Matches in a text cut before each word."""
        pairs = _bigrams(F.transform(pieces, lambda piece: F.lower(F.regexp_replace(piece, SIGNS, ""))))
        found = _let(pairs, lambda pairs: _let(F.filter(pairs, lambda pair: pair.isin(telling)), lambda seen: F.flatten(
            F.transform(F.filter(table, lambda t: F.arrays_overlap(t["telling"], seen)), lambda t: runs(pairs, t)))))
        written = lambda start, n: F.array_join(F.slice(pieces, start, n), "")
        return F.transform(apart(found), lambda run: F.struct(
            F.size(F.split(written(F.lit(1), run["first"]), "\n")).alias("line_no"), run["license"].alias("license"), run["dice"].alias("dice"),
            F.regexp_replace(written(run["first"] + 1, run["last"] - run["first"] + 2), rf"\s{SIGNS}*$", "").alias("notice")))

    words = F.split(F.lower(F.col(text)), SIGNS + "+")
    first_words = sorted({pair.split(" ")[0] for pair in telling})
    # Few words can start a telling pair, so few pairs are put together.
    told = _let(words, lambda w: F.array_contains(F.transform(w, lambda word, i: (
        word.isin(first_words) & F.concat_ws(" ", word, F.get(w, i + 1)).isin(telling))), True))
    pieces = F.split(F.col(text), rf"(?<={SIGNS})(?=[\p{{L}}\p{{N}}])")
    # A filter before the explode, or an inner explode, would make Spark compute the matches again for it.
    return (docs.where(told)
            .select(F.col(key), F.explode_outer(_let(pieces, notices)).alias("unit")).where("unit is not null")
            .select(key, "unit.line_no", "unit.license", "unit.dice", "unit.notice"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, folder, "documents"))
