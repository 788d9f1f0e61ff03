"""Duplicate operators against brute force, on small tables with odd rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from canopy.llm import binary_codes, digest_index, lines, simhash
from canopy.llm.pairing import local_roots

SCHEMA = "doc_id bigint, text string, hash string, node bigint"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(60)]
    made += made[:5] + [made[0].replace(" ", "\t \n"), None, "", " \n", "x" * 20_000, "word " * 5000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those the operators make inside.
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], SCHEMA)


def components(n, pairs):
    a, b = (np.array([p[i] for p in pairs], int) for i in (0, 1))
    return local_roots(n, a, b).tolist()


def test_exact_duplicates(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    for row in digest_index.exact_duplicates(docs).collect():
        same = [i for i, p in enumerate(plain) if p == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), same[0] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


def test_index_follows_inserts_and_removals(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "c")], "doc_id bigint, text string")
    digests = digest_index.document_digests(table)
    index = digest_index.insert_digests(digest_index.new_index(spark), digests.where("doc_id < 4"), 4)
    index = digest_index.insert_digests(index, digests.where("doc_id >= 4"), 4)
    index = digest_index.remove_digests(index, digests.where("doc_id in (1, 3)"), digests.where("doc_id not in (1, 3)"), 4)
    assert sorted((r.keep_id, r.copies) for r in index.where("digest is not null").collect()) == [(2, 1), (4, 2)]


def test_cuckoo_filter_has_no_false_negatives():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64))
    cuckoo = digest_index.CuckooFilter(len(hashes))
    assert cuckoo.insert(hashes[:4000]) and cuckoo.contains(hashes[:4000]).all()
    assert cuckoo.contains(hashes[4000:]).mean() < 0.01
    cuckoo.remove(hashes[:2000])
    assert cuckoo.contains(hashes[2000:4000]).all() and cuckoo.contains(hashes[:2000]).mean() < 0.01
    assert not digest_index.CuckooFilter(4).insert(hashes)


def test_trie_links_match_brute_force():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**64, 40, np.uint64)
    near = seeds[rng.integers(0, 40, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400, np.uint64))
    values = np.unique(np.concatenate([seeds, near]))
    whole = np.array([[0, len(values)]])
    a, b = simhash.trie_links(values, whole, whole, 3)
    expected = {(i, j) for i, j in itertools.combinations(range(len(values)), 2) if np.bitwise_count(values[i] ^ values[j]) <= 3}
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist())} == expected and len(a) == len(expected)


@pytest.mark.parametrize("distance", [0, 3, 20])
def test_simhash_groups(docs, texts, distance):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, distance=distance).collect()}
    prints = [simhash.fingerprint(t or "") for t in texts]
    close = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= distance]
    assert [rows[i].component_id for i in range(len(texts))] == components(len(texts), close)
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints


def test_near_copies_are_dropped_once(spark, docs):
    kept = simhash.drop_near_duplicates(docs)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == groups
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "x y z"), (1, "p q r"), (2, "p q r")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(odd).collect()) == [
        (0, "a b c"), (0, "a b c"), (1, "p q r"), (1, "x y z")]


def repeated(texts, near_words):
    earlier, found = [], set()
    for doc, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            own = line.encode().split()
            if own and any(own == x or min(len(own), len(x)) >= near_words and lines.within_one_edit(own, x) for x in earlier):
                found.add((doc, at))
            if own:
                earlier.append(own)
    return found


def test_documents_with_text_keys(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([("b", text), ("a", text + " "), ("c", "something else entirely"), ("d", None)], "name string, text string")
    groups = {r.name: r.component_id for r in simhash.near_duplicates(docs, key="name").collect()}
    assert groups == {"a": "a", "b": "a", "c": "c", "d": "d"}


def test_close_fingerprints_share_three_blocks():
    rng = np.random.default_rng(11)
    for distance in (0, 1, 3, 7):
        values = rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        others = values.copy()
        for _ in range(distance):
            others ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
        pairs = list(zip(simhash.rearranged(values, distance), simhash.rearranged(others, distance)))
        assert np.any([a[0] == b[0] for a, b in pairs], axis=0).all()
        assert all((np.bitwise_count(a[1] ^ b[1]) == np.bitwise_count(values ^ others)).all() for a, b in pairs)


def test_repeated_lines(spark):
    rng = random.Random(9)
    pool = [words(rng, n) for n in (1, 2, 7, 8, 8, 9, 12, 20)]
    made = []
    for _ in range(80):
        text = []
        for _ in range(rng.randint(1, 4)):
            line = list(rng.choice(pool))
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = words(rng, rng.randint(0, 2), 5)
            text.append("  ".join(line))
        made.append("\n".join(text))
    made += [None, "", "\n\n", made[0]]
    table = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(made)], SCHEMA)
    expected = repeated(made, 8)
    assert {(r.doc, r.line) for r in lines.repeated_lines(table).collect()} == expected
    cleaned = lines.remove_repeated_lines(table)
    assert cleaned.columns == table.columns
    for row in cleaned.collect():
        text = made[row.doc_id]
        assert row.text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (row.doc_id, i) not in expected))


def test_different_lines_with_equal_hashes_stay(spark):
    # Words of two letters in this order, and with the letters swapped, have equal polynomial hashes.
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    assert len(set(lines.LineHashes(f"{word}\n{other}".encode()).whole().tolist())) == 1
    table = spark.createDataFrame([(1, word), (2, other), (3, other)], "doc_id bigint, text string")
    assert [(r.doc, r.line) for r in lines.repeated_lines(table).collect()] == [(3, 0)]


def test_embedding_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * rng.choice([0.02, 0.12])).tolist() for i in range(400)]
    vectors += [vectors[0]] * 20 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], []]
    labels = [i % 3 if i % 17 else None for i in range(len(vectors))]
    labels[-3:] = [1, 1, 1]
    rows = [(i, v, label, "clash") for i, (v, label) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in binary_codes.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, unit string")).collect()}
    unit = [None if not v or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v) / np.linalg.norm(v) for v in vectors]
    close = [(i, j) for i, j in itertools.combinations(range(len(vectors)), 2)
             if labels[i] is not None and labels[i] == labels[j] and unit[i] is not None and unit[j] is not None
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98]
    links = np.bincount(np.array(close).ravel(), minlength=len(vectors))
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    assert len(found) == len(vectors) and (counted <= links).all() and counted.sum() >= 0.97 * links.sum()


@pytest.mark.parametrize("run", [digest_index.exact_duplicates, simhash.near_duplicates, lines.remove_repeated_lines])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_embeddings(spark):
    assert binary_codes.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
