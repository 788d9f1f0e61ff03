"""Language identification by logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three letters.  Document
frequencies come from all training texts; the weights are learnt from a bounded
sample, in which rare languages keep all their texts, by
follow-the-regularised-leader steps with L1 and L2 penalties, on several tasks
whose states are averaged after each round.  A temperature fitted
on texts kept out of that makes the scores honest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import fold_of, map_arrow, read_table
from canopy.session import materialize

ship_by_value(__name__)

HASH_BITS = 15
SAMPLE = 20_000
SHARDS = 6
ROUNDS = 3
CALIBRATION = 5
UNKNOWN = "und"
CONFIDENT = 0.5


class NGrams:
    """Counts of hashed letter n-grams of a text."""

    def __init__(self, bits: int = HASH_BITS):
        self.bits = bits
        self.letter = np.array([chr(c).isalpha() for c in range(0x110000)])

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and their counts; none for a text without letters."""
        chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        keep = self.letter[chars]
        if not keep.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each run of other characters becomes one gap.
        chars = np.where(keep, chars, 0)[keep | np.concatenate([[True], keep[:-1]])]
        chars = np.concatenate([[0], chars, [0]]).astype(np.uint32)
        one = chars * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ chars[1:]) * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ chars[2:]) * np.uint32(0xC2B2AE3D)
        counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(32 - self.bits), minlength=1 << self.bits)
        found = np.flatnonzero(counts)
        return found, counts[found]


@dataclass
class LanguageModel:
    """Weights (features x languages), document frequencies and temperature."""

    languages: list[str]
    grams: NGrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = self.grams(text)
        values = (1 + np.log(counts)) * self.idf[found]
        return found, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Likeliest language and its probability; ``und`` and 0 without letters."""
        names, scores = [], []
        for text in texts:
            found, values = self.vector(text)
            if not len(found) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chance = softmax(values @ self.weights[found] / self.temperature)
            best = int(chance.argmax())
            names.append(self.languages[best])
            scores.append(float(chance[best]))
        return names, scores


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


class Leader:
    """Follow-the-regularised-leader state of a multinomial logistic regression."""

    def __init__(self, gradient: np.ndarray, squares: np.ndarray, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01):
        self.gradient, self.squares, self.rate, self.l1, self.l2 = gradient, squares, rate, l1, l2

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradient[rows], self.squares[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, found: np.ndarray, values: np.ndarray, language: int) -> None:
        w = self.weights(found)
        miss = softmax(values @ w)
        miss[language] -= 1
        step = values[:, None] * miss
        n = self.squares[found]
        self.gradient[found] += step - (np.sqrt(n + step ** 2) - np.sqrt(n)) / self.rate * w
        self.squares[found] += step ** 2


def _document_frequencies(texts: DataFrame, text: str, grams: NGrams) -> tuple[np.ndarray, int]:
    def count(batches):
        total = np.zeros((1 << grams.bits) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total[grams(value.as_py())[0]] += 1
            total[-1] += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["feature", "n"])
    rows = texts.select(text).mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((1 << grams.bits) + 1, np.int64)
    total[rows["feature"].astype(int)] = rows["n"]
    return total[:-1], int(total[-1])


def _shares(counts: np.ndarray, sample: int) -> np.ndarray:
    """Share of each language's texts to draw for ``sample`` texts in all.

    All languages have the same bound; what the rare ones leave goes to the others.
    """
    left, shares = float(sample), np.ones(len(counts))
    for done, i in enumerate(np.argsort(counts, kind="stable")):
        bound = left / (len(counts) - done)
        shares[i] = min(1.0, bound / counts[i])
        left -= shares[i] * counts[i]
    return shares


def fit_languages(rows: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE, rounds: int = ROUNDS) -> LanguageModel:
    """Learn languages from the rows that have one.

    Document frequencies and the list of languages cover all rows.  Weights and
    temperature come from about ``sample`` different texts, chosen by a hash with
    the same bound for every language; of these, one in five serves the
    temperature alone, where each counts for the texts it was drawn from.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    grams = NGrams()
    texts = {r.lang: max(r.n, 1) for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    languages = sorted(texts)
    frequency, total = _document_frequencies(rows, "text", grams)
    features = 1 << grams.bits
    model = LanguageModel(languages, grams, np.log((1 + total) / (1 + frequency)) + 1, np.zeros((features, len(languages))))
    if not total:
        return model
    shares = _shares(np.array([texts[x] for x in languages]), sample)
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000_000))
    limits = F.from_json(F.lit(json.dumps({x: int(share * 1_000_000_000) for x, share in zip(languages, shares)})), "map<string,bigint>")

    def vectors(batch: pa.RecordBatch):
        made = [model.vector(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("part"), pa.array([languages.index(x) for x in batch.column("lang").to_pylist()], pa.int32()),
            pa.array([f for f, _ in made], pa.list_(pa.int32())), pa.array([v for _, v in made], pa.list_(pa.float32()))],
            ["part", "language", "found", "values"])
    drawn = rows.where(chance < limits[F.col("lang")]).distinct().repartition(SHARDS).withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(CALIBRATION)))
    kept = materialize(map_arrow(drawn, vectors, "part bigint, language int, found array<int>, values array<float>"))

    gradient, squares = np.zeros((2, features, len(languages)))
    for _ in range(rounds):
        def learn(batches, gradient=gradient.astype(np.float32), squares=squares.astype(np.float32)):
            leader = Leader(gradient.astype(float), squares.astype(float))
            for batch in batches:
                for found, values, language in zip(batch.column("found"), batch.column("values"), batch.column("language").to_pylist()):
                    leader.learn(found.values.to_numpy(), values.values.to_numpy().astype(float), language)
            yield pa.RecordBatch.from_arrays([pa.array([v.astype(np.float32).tobytes()]) for v in (leader.gradient, leader.squares)], ["gradient", "squares"])
        states = kept.where("part > 0").mapInArrow(learn, "gradient binary, squares binary").collect()
        gradient, squares = (np.mean([np.frombuffer(s[i], np.float32).reshape(features, -1) for s in states], axis=0, dtype=float) for i in (0, 1))
    model.weights = Leader(gradient, squares).weights()
    model.temperature = _temperature(kept.where("part = 0"), model, 1 / shares)
    return model


def _temperature(rows: DataFrame, model: LanguageModel, weights: np.ndarray) -> float:
    """Temperature with the least log loss over rows that served no other purpose, weighted by language."""
    grid = np.geomspace(0.02, 20, 80)

    def losses(batch: pa.RecordBatch):
        total = np.zeros(len(grid))
        for found, values, language in zip(batch.column("found"), batch.column("values"), batch.column("language").to_pylist()):
            scores = values.values.to_numpy() @ model.weights[found.values.to_numpy()]
            total -= weights[language] * np.log(np.maximum(softmax(scores / grid[:, None])[:, language], 1e-12))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(grid))), pa.array(total)], ["step", "loss"])
    found = map_arrow(rows, losses, "step bigint, loss double").groupBy("step").agg(F.sum("loss").alias("loss")).orderBy("loss", "step").first()
    return float(grid[found.step]) if found else 1.0


def language_of(model: LanguageModel) -> Column:
    """Function of a text column: struct of ``lang`` and ``score``."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})
    return predict


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", confident: float = CONFIDENT) -> DataFrame:
    """``docs`` without texts that have no letters or no language at least ``confident``.

    A model that learnt no language rejects nothing.
    """
    if not model.languages:
        return docs
    return docs.where(language_of(model)(F.col(text))["score"] >= confident)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
