"""Contexts of several words: scores against a plain count, repeated passages, odd texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from canopy.llm import suffix_tree
from canopy.llm.word_contexts import fit_word_contexts
from canopy.llm.word_lookups import asked_rows, from_planes, planes, shortened
from canopy.session import brief_shuffles, materialize


def expected_scores(train, texts, tree, size, least_gain):
    """Score of each text, from counts of all that follows ``size`` words in the training texts."""
    words = lambda text: [*(text or "").encode().lower().decode().split(), ""]
    counts, after = Counter(w for t in train for w in words(t)), defaultdict(Counter)
    for own in map(words, train):
        for i in range(len(own) - size):
            after[tuple(own[i:i + size])][own[i + size]] += 1
    tokens = sum(counts.values())
    scores = []
    for text in texts:
        own, score = words(text), 0.0
        for i, (word, spelled) in enumerate(zip(own, tree.spell(suffix_tree.split_words([text or ""])))):
            share = (counts[word] + 1) / (tokens + len(counts) + 1)
            chance = 0.15 * share + 0.85 * 10 ** spelled if word in counts else 10 ** spelled * (0.85 + 0.15 * share)
            found = after.get(tuple(own[i - size:i])) if i >= size else None
            if found:
                every = found.total() + len(found)
                kept = {w: n for w, n in found.items() if n >= 2}
                if kept and sum(n * np.log(n / every * tokens / counts[w]) for w, n in kept.items()) >= least_gain:
                    chance = (kept.get(word, 0) + (every - sum(kept.values())) * chance) / every
            score += np.log10(chance)
        scores.append(score)
    return scores


@pytest.mark.parametrize("size, least_gain", [(1, 5.0), (2, 1.0), (3, 5.0)])
def test_scores_equal_those_from_plain_counts(spark, size, least_gain):
    rng = random.Random(size)
    vocabulary = [rng.choice("abcdé") * rng.randint(1, 4) + rng.choice("xyz") for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) + rng.choice(["", " " + passage, "\n" + passage.upper()]) for _ in range(60)]
    texts += [None, "", " \t", "one", "never seen before at all", "aax " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    train = docs.where("doc_id % 4 <> 0")
    counts, tree = suffix_tree.word_counts(train), suffix_tree.fit_suffix_tree(train)
    contexts = fit_word_contexts(train, counts, suffix_tree.split_words, size=size, least_gain=least_gain)
    assert contexts.table.count() > 0
    expected = expected_scores([t for i, t in enumerate(texts) if i % 4], texts, tree, size, least_gain)
    for share in (1e-6, 1.0):
        found = suffix_tree.word_scores(docs, counts, tree, frequent_share=share, contexts=contexts).collect()
        scores = {r.doc_id: r.score for r in found}
        assert len(found) == len(texts) and np.allclose([scores[i] for i in range(len(texts))], expected, rtol=1e-6)


def test_a_passage_that_occurs_twice_is_likelier_than_its_words_in_new_order(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    corpus = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(400)]
    passage = rng.choices(vocabulary, k=40)
    corpus[17] += " " + " ".join(passage)
    corpus[230] += " " + " ".join(passage)
    train = spark.createDataFrame([(t,) for t in corpus], "text string")
    asked = spark.createDataFrame([(0, " ".join(passage)), (1, " ".join(rng.sample(passage, len(passage))))], "doc_id int, text string")
    counts = suffix_tree.word_counts(train)
    contexts = fit_word_contexts(train, counts, suffix_tree.split_words)
    scores = {r.doc_id: r.score for r in suffix_tree.word_scores(asked, counts, suffix_tree.fit_suffix_tree(train), contexts=contexts).collect()}
    assert scores[0] > scores[1] + 40


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    counts = suffix_tree.word_counts(none)
    contexts = fit_word_contexts(none, counts, suffix_tree.split_words)
    asked = spark.createDataFrame([(1, "some words that follow others")], "doc_id long, text string")
    assert contexts.table.count() == 0
    assert suffix_tree.word_scores(asked, counts, suffix_tree.fit_suffix_tree(none), contexts=contexts).count() == 1


def test_looking_up_a_context_sends_few_bytes():
    rng = np.random.default_rng(1)
    n = 100_000
    contexts, words = (rng.integers(0, 1 << bits, n, np.uint64) for bits in (40, 48))
    rows = asked_rows(0, rng.integers(0, 150, n), np.sort(rng.integers(0, 2500, n)), -rng.random(n) * 9, words, contexts)
    sent = sum(len(pa.compress(value, "lz4", asbytes=True)) for name in ("docs", "spelled", "contexts", "words") for value in rows.column(name).to_pylist())
    assert rows.num_rows == 150 and sent < 18 * n


def test_packed_numbers_come_back():
    values = np.array([0.0, -1.5, 1e-9, -123.456789])
    assert (from_planes(planes(values), np.float64) == values).all()
    assert np.allclose(shortened(values), values, rtol=1e-10, atol=0)


def test_brief_shuffles_keep_results_and_restore_the_setting(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, counted = spark.conf.get(name, None), spark.range(1000).groupBy("id").count()
    with brief_shuffles(spark):
        assert spark.conf.get(name) == "true"
        rows = materialize(counted)
    assert rows.count() == counted.count() == 1000 and spark.conf.get(name, None) == before
