"""Runs of repeated words against trying every stretch."""

import hashlib
import re

import numpy as np
import pytest

from urbanpulse.llm import periodic_runs


def brute_force(words, shortest):
    """Every start, length and period by the definition."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            if words[at] != words[at + period]:
                at += 1
                continue
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(shortest, 2 * period):
                found.setdefault((at, length), period)
            at = end
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng):
    """Random words with stretches that repeat, some of them within others."""
    words = list(rng.integers(0, rng.choice([1, 2, 3, 8, 40]), rng.integers(0, 40)))
    for _ in range(rng.integers(0, 5)):
        low = rng.integers(0, len(words) + 1)
        words[low:low] = words[low:low + rng.integers(0, 12)] * int(rng.integers(1, 6))
        if len(words) > 400:
            break
    return [str(w).encode() for w in words]


@pytest.mark.parametrize("shortest", [4, 5, 12])
def test_runs_equal_brute_force(shortest):
    rng, several = np.random.default_rng(shortest), 0
    for _ in range(1500):
        words = made_up_words(rng)
        got = [tuple(map(int, r)) for r in periodic_runs.word_runs(words, shortest)]
        assert got == brute_force(words, shortest), words
        several += len(got) > 2
    assert several > 100


def test_long_texts():
    words = [b"%d" % (i % 7001) for i in range(60_000)]
    assert periodic_runs.word_runs(words).tolist() == [[0, 60_000, 7001]]
    assert periodic_runs.word_runs([b"a"] * 100_000).tolist() == [[0, 100_000, 1]]
    assert periodic_runs.word_runs([b"%d" % (i * i % 65_537) for i in range(30_000)]).tolist() == []


def test_odd_documents(spark, odd_docs):
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(odd_docs).collect()}
    assert len(got) == odd_docs.select("doc_id").distinct().count()
    assert (got[0].n_words, got[0].runs, got[0].collapsed) == (0, [], "")
    given = {r.doc_id: r.text for r in odd_docs.collect()}
    assert got[7].collapsed == " ".join(re.findall(r"[^\x20\x09-\x0D]+", given[7]))
    assert [tuple(r) for r in got[12].runs] == [(0, 6000, 1)] and got[12].collapsed == "word"
    assert periodic_runs.periodic_runs(odd_docs.limit(0)).count() == 0


def test_digests(spark):
    text = "x " + "a b c\t" * 5 + "tail " * 12 + "\nend"
    df = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "no run", 5)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1])[1:] == (2, 1, 15, 3, 5000, sha("1,15,3\n16,12,1\n"), sha("x a b c tail end"))
    assert tuple(rows[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[3])[1:] == (0, None, None, None, None, sha(""), sha("no run"))
