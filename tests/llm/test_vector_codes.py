"""Vector codes against the plain algorithm in Python's whole numbers."""

import hashlib
import math
import os

import pytest

from urbanpulse.llm import jobs, vector_codes


def plain(rows, parts=16, size=64, rounds=2):
    """vec_id -> code and error, and the codebooks, one part at a time."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v and None not in v and all(map(math.isfinite, v)))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:size]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(members[k]) for c in zip(*members[k])) if k in members else e for k, e in enumerate(book)]
    found = {i: [near(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_codes_of_embeddings(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").distinct().collect()
    want, books = plain([(r.vec_id, r.embedding) for r in rows])
    got = jobs.vector_codes_of_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
    label, errors = {r.vec_id: r.label for r in rows}, {}
    for r in got:
        errors[label[r.vec_id]] = errors.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == errors[label[r.vec_id]] for r in got)


def test_odd_vectors(spark):
    vectors = [[1.5, 2.0, -0.001, 4.0], [1.5, 2.0, 0.0, 4.0], [1.5, 2.0, 0.0, 4.0], None, [1.0, None, 0.0, 0.0], [float("nan")] * 4,
               [float("inf")] * 4, [1.0, 2.0], [1.0, 2.0, 3.0], [], [1e30] * 4]
    df = spark.createDataFrame([(i // 2 if i in (1, 2) else i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, row string")
    coded, books = vector_codes.encoded_vectors(df, parts=2, size=2, rounds=1)
    rows = sorted((r.row_data.vec_id, r.codes, r.error) for r in coded.collect())
    assert books.tolist() == [[[384, 512], [384, 512]], [[-1, 1024], [0, 1024]]]
    assert rows == [(0, [0, 0], 0), (0, [0, 1], 0), (1, [0, 1], 0)]
    assert vector_codes.encoded_vectors(df.limit(0))[0].count() == 0
