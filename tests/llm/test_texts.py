"""Classifiers, scores, tokenisation, packing and licence scans on small tables."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.llm import language, licenses, packing, pieces, quality, suffix_tree
from canopy.llm.common import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, score double"
ODD = [None, "", " ", "\n", "a", "  two  spaces ", "▁x ▁", "don't!!! É́ <|endoftext|> \x00\x01 日本 😀", "x" * 5000, "no " * 5000]

# Syllables of two made-up languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "ru", "ta"], "bb": ["sch", "ent", "ung", "ber", "ü"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, rng.randint(5, 80)), lang, 0.0) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(300 + i, t, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language(docs):
    model = language.fit_languages(docs.where("doc_id % 3 <> 0"))
    found = docs.withColumn("found", language.language_of(model)("text")).collect()
    held_out = [r for r in found if r.doc_id % 3 == 0 and r.lang]
    assert np.mean([r.found.lang == r.lang for r in held_out]) > 0.97 and all(0 <= r.found.score <= 1 for r in found)
    assert all(r.found == ("und", 0.0) for r in found if not any(c.isalpha() for c in r.text or ""))
    kept = language.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.where("lang is not null").count() == 300


def test_language_without_labels(docs):
    model = language.fit_languages(docs.where("lang is null"))
    assert {r.lang for r in docs.select(language.language_of(model)("text")["lang"].alias("lang")).collect()} == {"und"}


def test_quality(spark, docs):
    junk = docs.where("lang is not null").select((F.col("doc_id") + 1000).alias("doc_id"), F.upper(F.regexp_replace("text", " ", "!! ")).alias("text"))
    rows = docs.select("doc_id", "text").unionByName(junk)
    labels = rows.where("doc_id < 300 or doc_id >= 1000").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = quality.fit_quality(quality.document_statistics(rows), labels.where("doc_id % 4 <> 0"))
    kept = {r.doc_id for r in quality.keep_good_quality(rows, model).collect()}
    held_out = [r for r in labels.collect() if r.doc_id % 4 == 0]
    assert np.mean([(r.doc_id in kept) == bool(r.quality) for r in held_out]) > 0.95
    blind = quality.fit_quality(quality.document_statistics(rows), labels.where("false"))
    assert (blind.score(np.zeros((3, len(quality.STATISTICS)))) == 0.5).all()


def test_isotonic():
    x, y = quality.isotonic(np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1]))
    assert np.allclose(np.interp([0, 1, 2, 3, 4, 9], x, y), [0, 0, 0.5, 0.5, 1, 1])


def test_scores(docs):
    train = docs.where("doc_id % 5 <> 0")
    tree = suffix_tree.fit_suffix_tree(train)
    chances = 10.0 ** tree.chance.astype(float)
    assert np.allclose(chances[:, :-1].sum(axis=1) + chances[:, -1] * (257 - chances.shape[1]), 1, atol=1e-5)
    rows = docs.select("doc_id", "text").collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in rows}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    total = sum(counts.values())
    # With a share of 1 % only a few words are looked up directly; the result must not depend on it.
    for share in (1e-6, 0.01, 1.0):
        found = suffix_tree.word_scores(docs, suffix_tree.word_counts(train), tree, frequent_share=share).collect()
        assert len(found) == len(rows)
        for r in found:
            own = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
            assert np.isclose(r.base_score, sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        scores = {r.doc_id: r.score for r in found}
        assert share == 1e-6 or np.allclose([scores[i] for i in before], list(before.values()))
        before = scores
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def random_texts(seed):
    rng = random.Random(seed)
    parts = [" ", " ", "a", "B", "the", "\n", "\t", "▁", "É", "日", "😀", "\x00", "'s", "İ", "7", "!", ".", "\x1c", "<s>", "<|endoftext|>", "́"]
    return [t or "" for t in ODD] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]


def test_pieces_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCodec(open(path, "rb").read())
    texts = random_texts(1)
    for by_word in (codec.by_word, False):
        codec.by_word = by_word
        ids, sizes, decoded = codec(texts)
        for text, own, back in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), decoded.to_pylist()):
            expected = library.encode(text, add_bos=True, add_eos=True)
            assert own.tolist() == expected and back == library.decode(expected)


def test_words_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), packing.WordCodec(open(path, "rb").read())
    texts = random_texts(2)
    assert codec.by_word
    ids, sizes = codec(texts)
    assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_alone_after_others():
    codec = packing.WordCodec(open(tokenizer_file("word_bpe_49k.json"), "rb").read())
    codec(["some words, with marks."])
    for text in ("other plain words", "more", "", "!!"):
        ids, sizes = codec([text])
        assert ids.tolist() == codec._ids(text) and sizes.tolist() == [len(ids)]


def test_packing(docs):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs.collect()}
    found = packing.pack_documents(docs, window=128).collect()
    windows, covered = {}, Counter()
    for r in found:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(own.tobytes()) and len(own) == r.length
        covered[r.doc_id] += r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(v) for i, v in ids.items()}
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(n for _, n in own) <= 128
    assert sum(covered.values()) / (128 * len(windows)) > 0.95


def test_probabilities_of_texts_add_up_to_one_at_most(spark):
    known = spark.createDataFrame([("ab a ab",), ("b ab",), ("aab a",)], "text string")
    every = [""] + ["".join(w) for n in range(1, 9) for w in itertools.product("ab", repeat=n)]
    every += [f"{a} {b}" for a in every[1:15] for b in every[1:15]]
    asked = spark.createDataFrame(list(enumerate(every + ["b" * 3000])), "doc_id int, text string")
    model = suffix_tree.fit_suffix_tree(known)
    scores = {r.doc_id: r.score for r in suffix_tree.word_scores(asked, suffix_tree.word_counts(known), model).collect()}
    assert 0.3 < sum(10 ** s for s in scores.values()) <= 1
    assert -np.inf < scores[len(every)] < -300


def test_licenses(spark):
    rows = [(1, "Some prose here.\nReleased under the MIT license!\nmore"), (2, "All rights reserved."), (3, "Licensed under CC BY-NC 4.0."),
            (4, "released UNDER the\nMIT License"), (5, "The licence of all rights is reserved for others."), (6, None), (7, ""), (8, "word " * 3000)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.license) for r in found) == [
        (1, 2, "MIT"), (2, 1, "all-rights-reserved"), (3, 1, "CC-BY-NC-4.0"), (4, 1, "MIT")]
    assert all(r.dice == 1 for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = quality.fit_quality(quality.document_statistics(none), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality.keep_good_quality(none, model).count() == 0
    assert language.keep_known_languages(none, language.fit_languages(none)).count() == 0
    assert packing.pack_documents(none).count() == licenses.license_notices(none).count() == 0
    assert pieces.encode_documents(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert suffix_tree.word_scores(none, suffix_tree.word_counts(none), suffix_tree.fit_suffix_tree(none)).count() == 0
