"""The mix of sources against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from urbanpulse.llm import jobs, mixing


def want_targets(sizes, weights, share, most):
    """Deal out by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, rest = {}, set(names), share * sum(sizes.values())
    while open_:
        per = rest / sum(weight[s] for s in open_)
        above = {s for s in open_ if per * weight[s] > most * sizes[s]}
        if not above:
            return targets | {s: per * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in above}
        rest -= sum(most * sizes[s] for s in above)
        open_ -= above
    return targets


def check(docs, rows, share=1.5, most=2.0):
    sizes, taken, target, largest = Counter(), Counter(), {}, defaultdict(int)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((d.doc_id, words(d.text)) for d in docs)
    source = {d.doc_id: d.source for d in docs}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
        assert r.taken <= most * r.size
    want = want_targets(sizes, (5, 2, 1), share, most)
    assert target == pytest.approx(want)
    assert all(r.source_size == sizes[source[r.doc_id]] for r in rows)
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 for s in want)
    # A source passes over all its documents before it takes one again.
    passes = defaultdict(set)
    for r in rows:
        if r.size:
            passes[source[r.doc_id]].add(r.taken // r.size)
    assert all(max(p) - min(p) <= 1 for p in passes.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    rows = jobs.mixed_documents(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    check(docs, rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.mixed_documents(spark, folder).collect()))


def test_odd_documents(spark, odd_docs):
    source = F.when(F.col("doc_id") % 3 > 0, (F.col("doc_id") % 3).cast("string"))
    mix = mixing.mixed(odd_docs.where("doc_id != 3").withColumn("source", source), (5, 2, 1))
    assert mix.agg(F.max("copies")).first()[0] <= 2
    rows = mix.select("doc.doc_id", "doc.source", "doc.text", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")).collect()
    check(rows, rows)
    out = mixing.repeated_by_mix(mix)
    assert out.columns == [*odd_docs.columns, "pass"]
    assert out.count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mixed(odd_docs.limit(0), (1,)).count() == 0
    assert [r.copies for r in mixing.mixed(odd_docs.where("doc_id < 2"), (1,)).collect()] == [0, 0]


def test_better_documents_come_first(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'one two' as text", "'s' as source", "if(id % 2 = 0, 3.0D, 1.0D) as q")
    mix = mixing.mixed(docs, (1,), share=0.1, quality=F.col("q"))
    drawn = {r.q: r.n for r in mix.where("copies = 1").groupBy("doc.q").agg(F.count("*").alias("n")).collect()}
    assert sum(drawn.values()) == 2000
    assert drawn[3.0] / drawn[1.0] == pytest.approx(3, rel=0.15)
