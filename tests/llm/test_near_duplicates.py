"""Near copies against all pairs compared, and connected groups against a plain search."""

import random

from urbanpulse.llm import ngram_join


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_search(ids, linked):
    root = {i: i for i in ids}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in ids}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(4)
    docs = []
    for group in range(60):  # made-up texts with some words changed in each copy
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.1]) else "new" for w in words]
            docs.append((len(docs) * 7 + 1, " ".join(copy)))
    docs += [(2, ""), (3, None), (4, "One two"), (5, "one  TWO")]
    sets = {i: shingles(t) for i, t in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.class_id for r in ngram_join.near_duplicates(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaves string")).collect()}
    want = classes_by_search(sets, linked)
    assert got.keys() == want.keys()
    assert all(want[i] == want[c] for i, c in got.items())  # nothing is joined that isn't connected
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_every_copy_links_to_its_original(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 40)
    rng = random.Random(6)
    original = [f"w{i}" for i in range(200)]  # a made-up text; each copy changes three of its words
    docs = [(1000, " ".join(original))]
    for i in range(400):
        changed = rng.sample(range(5, 195), 3)
        docs.append((i, " ".join(f"c{i}x{k}" if k in changed else w for k, w in enumerate(original))))
    sets = {i: shingles(t) for i, t in docs}
    want = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    got = {r.doc_id: r for r in ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert want[1000] == 400
    assert got[1000].n_links >= 0.99 * want[1000]
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(want.values())
    assert {r.class_id for r in got.values()} == {0}


def test_connected_groups(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)] + [(500, i) for i in range(501, 560)]
    nodes = {i for pair in links for i in pair}
    want = {i: r for i, r in classes_by_search(nodes, links).items() if i != r}
    assert {r.node: r.root for r in ngram_join.connected(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_odd_rows(spark, odd_docs):
    got = ngram_join.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.class_id for r in got if r.doc_id in (3, 4, 5)} == {3}
    assert ngram_join.near_duplicates(odd_docs.limit(0)).count() == 0
