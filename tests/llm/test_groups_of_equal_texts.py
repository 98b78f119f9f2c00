"""Exact duplicates and shards against plain Python over the same rows."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from urbanpulse.llm import exact_dedup, sharding


def groups_of(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    return groups


@pytest.fixture(params=["odd", "copies"])
def docs(request, spark, odd_docs):
    if request.param == "odd":
        return odd_docs
    rows = [(i, "the same line" if i % 3 else f"line {i % 50}") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_row_of_each_text_stays(docs):
    got, groups = exact_dedup.exact_duplicates(docs).collect(), groups_of(docs.collect())
    assert len(got) == docs.count()
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_sha[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids)) and r.doc_id in ids
    assert sorted((r.doc_id, r.text_sha256) for r in got if r.kept) == sorted((max(i), s) for s, i in by_sha.items())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((max(i), t) for t, i in groups.items())


def test_shards_hold_whole_groups_in_even_sizes(docs):
    got, rows = sharding.assign_shards(docs, 4).collect(), docs.collect()
    sizes = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (r.doc_id, sizes(r.text), zlib.crc32((r.text or "").encode())) for r in rows)
    slots, crcs, total = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        crcs[r.text_crc32].add(r.shard)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in crcs.values()) and set(slots) <= set(range(4))
    largest = max(sizes(t) * len(ids) for t, ids in groups_of(rows).items())
    assert max(total.values()) <= max(sum(total.values()) / 4 + largest, largest)


def smallest_capacity(sizes, shards):
    """By trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for s in sizes:
            used, room = (used, room - s) if s <= room else (used + 1, capacity - s)
        if used <= shards:
            return capacity


def test_capacity_is_the_smallest(spark):
    docs = spark.createDataFrame([(i, "x" * (i * i % 97)) for i in range(120)], "doc_id long, text string")
    sizes = {}
    for r in docs.collect():
        key = hashlib.sha256(r.text.encode()).hexdigest()
        sizes[key] = sizes.get(key, 0) + len(r.text) + 1
    total = defaultdict(int)
    for r in sharding.assign_shards(docs, 5).collect():
        total[r.shard] += r.size
    assert max(total.values()) <= smallest_capacity([sizes[k] for k in sorted(sizes)], 5)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert sharding.assign_shards(empty).count() == 0
