"""The word model learns order, and its slopes are those of its loss."""

import random
import zlib

import numpy as np

from urbanpulse.llm import lm_scoring


def test_slopes_match_small_changes():
    network, rng = lm_scoring.BidirectionalNetwork(), np.random.default_rng(1)
    classes, ends = rng.integers(0, lm_scoring.CLASSES, 50), np.array([20, 20, 50])
    around = network.around(classes, ends)
    network.params = [p.astype(np.float64) for p in network.params]
    slopes, at = network.slopes(classes, around), 0
    for p in network.params:
        k = int(np.abs(slopes[at:at + p.size]).argmax())
        p.flat[k] += 1e-5
        changed = network.slopes(classes, around)[-2]
        p.flat[k] -= 1e-5
        assert abs((changed - slopes[-2]) / 1e-5 - slopes[at + k]) < 1e-2
        at += p.size


def test_ordered_text_is_likelier_than_shuffled(spark):
    rng = random.Random(2)
    ring = [f"w{i}" for i in range(12)]  # made-up language: each word has one successor
    texts = [" ".join(ring[(s + k) % 12] for k in range(60)) for s in (rng.randrange(12) for _ in range(80))] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scorer = lm_scoring.fit_scorer(lm_scoring.word_slots(docs), rounds=30)
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in texts[:80]]
    tested = spark.createDataFrame([(0, texts[0]), *[(i, t) for i, t in enumerate(shuffled, 1)]], "doc_id long, text string")
    score = {r.doc_id: r.per_word for r in lm_scoring.score_documents(lm_scoring.word_slots(tested), scorer).collect()}
    assert all(score[0] > s + 0.5 for i, s in score.items() if i)


def test_rare_word_keeps_its_own_count(spark):
    same = lambda w: zlib.crc32(w.encode()) % 65536
    rare = next(w for w in (f"x{i}" for i in range(10**7)) if same(w) == same("often"))  # made up: equal in the hash's last 16 bits
    docs = spark.createDataFrame([(i, "often seen") for i in range(500)] + [(500, f"{rare} seen")], "doc_id long, text string")
    words = lm_scoring.word_slots(docs)
    tested = lm_scoring.word_slots(spark.createDataFrame([(0, "often seen"), (1, f"{rare} seen")], "doc_id long, text string"))
    score = {r.doc_id: r.per_word for r in lm_scoring.score_documents(tested, lm_scoring.fit_scorer(words, rounds=20)).collect()}
    assert score[0] > score[1] + 1


def test_classes_grow_with_the_words(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i * 100, i * 100 + 100))) for i in range(200)], "doc_id long, text string")
    vocabulary = lm_scoring.fit_vocabulary(lm_scoring.word_slots(docs))
    assert vocabulary.words.count() == 20_000
    assert vocabulary.classes > 2 * lm_scoring.CLASSES


def test_odd_rows(spark, odd_docs):
    odd = lm_scoring.word_slots(odd_docs)
    for docs in (odd_docs, odd_docs.limit(0)):
        rows = lm_scoring.score_documents(odd, lm_scoring.fit_scorer(lm_scoring.word_slots(docs), rounds=1)).collect()
        assert len(rows) == odd_docs.count()
        assert all((r.per_word is None) == (r.n_words == 0) and np.isfinite(r.log_likelihood) for r in rows)
    assert lm_scoring.score_documents(odd.limit(0), lm_scoring.fit_scorer(odd.limit(0))).count() == 0
