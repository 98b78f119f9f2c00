"""Removed passages against a direct search for every string of 100 bytes."""

import hashlib
import random

import numpy as np

from urbanpulse.llm import suffix_dedup


def by_search(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(raw[p:p + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_docs():
    """Random words with passages copied whole, cut, edited and overlapping; one text repeats itself."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.choice([12, 30, 90, 300]))) for _ in range(14)]
    docs = []
    for i in range(160):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [rng.choice([p, p[a:], p[:a], p.replace(p[a:a + 3], "X", 1), word()])]
        docs.append((rng.randrange(10**6) * 200 + i, " ".join(parts)))
    return docs + [(3, "x" * 1000), (5, "x" * 99), (1, "ab" * 400), (7, None), (9, ""), (11, "é" * 50), (13, "é" * 51)]


def test_removed_bytes_equal_a_direct_search(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, spans string").repartition(5)
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.without_repeats(df).collect()}
    want = by_search(docs)
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}


def test_passages_that_repeat_themselves_once(spark):
    """Made-up lines and rows of characters, each in one text only, or alone in one partition after the other."""
    rng = random.Random(8)
    unit = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    docs = [(i, f"{unit(40)}{unit(n) * times}{unit(20)}") for i, (n, times) in enumerate([(1, 120), (2, 70), (33, 5), (68, 3), (99, 3)])]
    docs += [(10, "-" * 199), (11, "=" * 101)] + [(20 + i, "+" + "only " * 20) for i in range(12)]
    df = spark.createDataFrame(docs[::-1], "doc_id long, text string").repartition(12, "doc_id")
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.without_repeats(df).collect()}
    assert got == by_search(docs)


def test_odd_rows(spark, odd_docs):
    rows = suffix_dedup.without_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc._text for r in rows} == {"mine"}
    assert suffix_dedup.without_repeats(odd_docs.limit(0)).count() == 0


def test_equal_strings_hash_alike_in_every_block():
    passage = random.Random(8).randbytes(700)
    size = suffix_dedup.BLOCK
    raw = np.frombuffer((passage * (2 * size // 700 + 2))[:2 * size + 150], np.uint8)
    for of_raw, of_passage in zip(suffix_dedup._hashes(raw), suffix_dedup._hashes(np.frombuffer(passage + passage[:99], np.uint8))):
        assert len(of_raw) == len(raw) - suffix_dedup.WINDOW + 1
        assert (of_raw == np.resize(of_passage, len(of_raw))).all()
