"""Text quality scores from document statistics.

Every text is summed up in a few numbers, such as the share of repeated words or
of symbols.  Random Fourier features of these approximate a Gaussian kernel; a
ridge regression on them is fitted from normal equations that tasks sum over
their rows, and isotonic regression turns its output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import fold_of, map_arrow, read_table, text_slices
from canopy.session import materialize

ship_by_value(__name__)

FEATURES = 256
SAMPLE = 60_000
SHARDS = 6
CALIBRATION = 5
THRESHOLD = 0.3

STATISTICS = ["chars", "words", "word_length", "upper", "digits", "punctuation", "symbols", "spaces", "distinct_words", "repeated_words",
              "top_word", "symbol_ends", "bare_symbols", "short_words", "line_length", "repeated_lines", "entropy"]

_KIND = np.zeros(256, np.int8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_KIND[[9, 10, 11, 12, 13, 32]] = 5


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of a text; all zero without a word."""
    content = (text or "").encode()
    words = content.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    share = counts[counts > 0] / len(content)
    kinds = np.bincount(_KIND, counts, 6)[1:] / len(content)
    n = len(words)
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    lines = [line for line in content.split(b"\n") if line.strip()]
    ends = np.bincount(np.frombuffer(bytes(w[-1] for w in words), np.uint8), minlength=256)
    return [np.log1p(len(content)), np.log1p(n), sum(map(len, words)) / n, *kinds.tolist(),
            np.log1p(len(numbers)) / np.log1p(n), np.count_nonzero(codes[1:] == codes[:-1]) / n, np.bincount(codes).max() / n,
            ends[_KIND == 4].sum() / n, sum(len(w) == 1 and _KIND[w[0]] == 4 for w in numbers) / n, sum(len(w) < 4 for w in words) / n,
            np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), -(share * np.log2(share)).sum()]


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` of every row."""
    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text):
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))], [key, "statistics"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"`{key}` {kind}, statistics array<double>")


@dataclass
class QualityModel:
    """Standardisation, random directions, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        angles = np.clip((rows - self.mean) / self.spread, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return np.interp(self.features(rows) @ self.weights, self.outputs, self.chances)


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing chances that fit the labels best, as points to interpolate."""
    order = np.argsort(outputs, kind="stable")
    values, counts = np.unique(outputs[order], return_counts=True)
    sums = np.add.reduceat(labels[order].astype(float), np.cumsum(counts) - counts)
    blocks: list[list[float]] = []
    for value, count, total in zip(values, counts, sums):
        blocks.append([value, value, count, total])
        while len(blocks) > 1 and blocks[-2][3] / blocks[-2][2] >= blocks[-1][3] / blocks[-1][2]:
            _, high, count, total = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + count, blocks[-1][3] + total]
    points = np.array([(end, total / count) for low, high, count, total in blocks for end in ((low, high) if high > low else (low,))])
    return points[:, 0], points[:, 1]


def fit_quality(rows: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality", sample: int = SAMPLE,
                width: float = 1.5, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Learn quality from the rows of ``document_statistics`` that have a label.

    Means and spreads cover all rows.  The regression is fitted on about ``sample``
    labelled rows chosen by a hash of their key, one in five of which serves the
    calibration alone.  A document labelled both ways counts as bad.  Without any
    label every score is 0.5.
    """
    known = labels.where(F.col(quality).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(quality).cast("double").alias("label"))
    count = len(STATISTICS)
    moments = rows.agg(*(f(F.col("statistics")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(count))).first()
    mean, spread = np.array([v or 0.0 for v in moments], float).reshape(2, count)
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.maximum(spread, 1e-6), rng.normal(size=(count, FEATURES)) / (width * np.sqrt(count)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    labelled = materialize(rows.join(known, rows[key] == known["id"]).select("id", "statistics", "label"))
    total = labelled.count()
    if not total:
        return model
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))
    drawn = (labelled.where(chance < int(min(1.0, sample / total) * 1_000_000))
             .withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(CALIBRATION))).select("part", "statistics", "label"))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("statistics").flatten().to_numpy().reshape(-1, count)

    def normal_equations(batches):
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if batch.num_rows:
                x = model.features(matrix(batch))
                left += x.T @ x
                right += x.T @ batch.column("label").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()]), pa.array([right.tobytes()])], ["left", "right"])

    sums = drawn.where("part > 0").repartition(SHARDS).mapInArrow(normal_equations, "left binary, right binary").collect()
    left, right = (sum(np.frombuffer(s[i]) for s in sums) for i in (0, 1))
    left = left.reshape(FEATURES + 1, -1)
    model.weights = np.linalg.solve(left + ridge * max(left[-1, -1], 1.0) / FEATURES * np.eye(FEATURES + 1), right)

    def outputs(batch: pa.RecordBatch):
        yield pa.RecordBatch.from_arrays([pa.array(model.features(matrix(batch)) @ model.weights), batch.column("label")], ["output", "label"])
    kept = map_arrow(drawn.where("part = 0"), outputs, "output double, label double").toPandas()
    if len(kept):
        model.outputs, model.chances = isotonic(kept["output"].to_numpy(), kept["label"].to_numpy())
    return model


def quality_of(model: QualityModel) -> Column:
    """Function of a text column: its quality score."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))
    return score


def keep_good_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without texts that score below ``threshold``."""
    return docs.where(quality_of(model)(F.col(text)) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    rows = materialize(document_statistics(read_table(spark, folder, "documents")))
    model = fit_quality(rows, read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0))

    def score(batch: pa.RecordBatch):
        scores = model.score(batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    scored = map_arrow(rows, score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
