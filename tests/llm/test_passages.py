"""Repeated windows, periodic runs and phrases against brute force, on small made-up tables with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from canopy.llm import periodic_runs, phrases, repeated_windows

SCHEMA = "doc_id bigint, text string, lang string, slot int, key string, part bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passages = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)] for n in (3, 8, 15, 30)]
    made = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice(passages)[rng.randint(0, 2):] * rng.choice([1, 1, 1, 5])
            words += [rng.choice("pqrstuv") * rng.randint(1, 3) for _ in range(rng.randint(0, 6))]
        made.append(" ".join(w + rng.choice(["", "", "", ",", ".\n", "\t", " "]) for w in words))
    made += made[:10] * 3 + [None, "", " \n\t", ".", "One ONE one " * 3000, "Été été " * 12, "x" * 50_000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those the operators make inside.
    rows = [(i, t, [None, "en", "und", "fr"][i % 4], 5, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def without_repeats(texts, window):
    seen, result = set(), []
    for text in texts:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        result.append((words, gone))
    return result


@pytest.mark.parametrize("window", [1, 6, 20])
def test_repeated_windows(docs, texts, window):
    found = {r.doc_id: r for r in repeated_windows.remove_repeated_windows(docs, window=window).collect()}
    assert len(found) == len(texts)
    for i, (words, gone) in enumerate(without_repeats(texts, window)):
        row = found[i]
        assert row.n_words == len(words) and row.kept == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert {j for r in row.removed for j in range(r.start, r.stop)} == gone
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_windows_of_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, passage), (None, passage), (7, passage), (7, passage), (9, "a b " + passage), (-3, "short")]
    found = repeated_windows.remove_repeated_windows(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    # Rows without a key and rows of one key leave each other alone; only the later key loses words.
    assert sorted((r.doc_id or 0, r.kept) for r in found) == sorted([(0, passage), (0, passage), (7, passage), (7, passage), (9, "a b"), (-3, "short")])


def test_packed_places_round_trip():
    rng = np.random.default_rng(3)
    docs = np.sort(rng.integers(-2**40, 2**40, 50)).repeat(20)
    starts = np.cumsum(rng.integers(1, 70_000, (50, 20)), axis=1).ravel()
    slots, hashes = rng.integers(0, 9, 1000), rng.integers(0, 2**64, 1000, np.uint64)
    packed = repeated_windows.pack_places(slots, docs, starts, hashes)
    assert sorted(zip(*(x.tolist() for x in repeated_windows.unpack_places(packed)))) == sorted(zip(docs.tolist(), starts.tolist(), hashes.tolist()))


def runs_of(words, min_length=6, min_turns=4):
    found = []
    for period in range(1, len(words) // min_turns + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(min_length, min_turns * period) and not shorter:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found)


def test_runs_match_brute_force():
    rng = random.Random(1)
    made = []
    for _ in range(600):
        words = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            turn, at = [rng.choice("abc") for _ in range(rng.randint(1, 6))], rng.randint(0, len(words))
            words[at:at] = (turn * 8)[:rng.randint(3, 40)]
        made.append(words)
    for limits in ((6, 4), (1, 3), (20, 5)):
        assert periodic_runs.text_runs([" ".join(w).encode() for w in made], *limits)[1] == [runs_of(w, *limits) for w in made]


def test_collapsed_documents(docs, texts):
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_of(words) if len(words) < 500 else [(0, 8999, 3)] if "ONE" in text else []
        if text and "ONE" in text:
            runs = [(0, 9000, 3)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        row, best = found[i], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert row.n_runs == len(runs) and (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for j, w in enumerate(words) if j not in gone).encode()).hexdigest()


def strongest(rows, min_count, top):
    counts, total, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        best = []
        for phrase, a in often.items():
            if any(len(p) > len(phrase) and phrase in (p[:2], p[1:]) and 2 * b >= a for p, b in often.items()):
                continue
            score, cut = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 7)])
def test_collocations(docs, texts, min_count, top):
    found = phrases.collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, found)) == strongest([([None, "en", "und", "fr"][i % 4], t) for i, t in enumerate(texts)], min_count, top)


def test_trie_keeps_counts_when_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    rng = np.random.default_rng(6)
    trie, taken, expected = phrases.PhraseTrie(), Counter(), Counter()
    for _ in range(20):
        triples = rng.integers(0, 300, (500, 3), np.uint64) * np.array([0, 1, 1], np.uint64)
        trie.add(triples)
        expected.update(map(tuple, triples.tolist()))
        if len(trie) > 3000:
            rows, counts = trie.spill(1000)
            taken.update(dict(zip(map(tuple, rows.tolist()), counts.tolist())))
    rows, counts = trie.spill(0)
    taken.update(dict(zip(map(tuple, rows.tolist()), counts.tolist())))
    assert taken == expected and len(trie) == 0


@pytest.mark.parametrize("run", [repeated_windows.remove_repeated_windows, periodic_runs.run_digests, phrases.collocations])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrase_runs_are_merged_in_as_many_tasks_as_parts(spark, capsys):
    docs = spark.createDataFrame([("en", "a few words")], "lang string, text string")
    phrases.phrase_counts(docs, 70, np.zeros(0, np.uint64)).explain()
    assert re.search(r"hashpartitioning\(part#\d+, 70\), REPARTITION_BY_NUM", capsys.readouterr().out)
