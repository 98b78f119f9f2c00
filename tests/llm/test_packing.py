"""Packed pieces against the tokenizer itself, and plans against their bounds."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbanpulse.llm import packing


@pytest.fixture(scope="module")
def tokenizer(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_hold_the_tokenizers_ids(odd_docs, tokenizer):
    plain, length = Tokenizer.from_str(tokenizer), 64
    got = packing.pack_documents(odd_docs, tokenizer, length, with_ids=True).collect()
    want = Counter()
    for row in odd_docs.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), length)):
            want[row.doc_id, piece, at, tuple(ids[at:at + length])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got) == want
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    assert packing.pack_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_words_of_any_characters_get_the_tokenizers_ids(tokenizer):
    plain, rng = Tokenizer.from_str(tokenizer), random.Random(5)

    def character():
        """Made up: control characters, capitals, marks that combine, other scripts, and what contractions consist of."""
        return chr(rng.choice([rng.randrange(1, 0x100), rng.randrange(0x21, 0x7F), rng.randrange(0x100, 0x3000), rng.choice(b"'stSMD 0")]))

    texts = ["".join(character() for _ in range(12)) for _ in range(3000)]
    encoder = packing.WordEncoder(tokenizer)
    for at in range(0, 3000, 1000):
        got = encoder.encode(texts[at:at + 1000], 1)
        assert [ids.tolist() for ids in got] == [e.ids + [1] for e in plain.encode_batch(texts[at:at + 1000], add_special_tokens=False)]


@pytest.mark.parametrize("seed", range(12))
def test_plans_place_every_piece_and_waste_little(seed):
    rng = random.Random(seed)
    length = rng.choice([16, 100, 256])
    sizes = Counter(min(length, 1 + int(rng.expovariate(4 / length))) for _ in range(rng.choice([1, 7, 400])))
    plan = packing.Plan(dict(sizes), length)
    placed = Counter()
    for pattern, times in plan.patterns:
        assert sum(pattern) <= length and times > 0
        for s in pattern:
            placed[s] += times
    assert placed == sizes
    least = -(-sum(s * n for s, n in sizes.items()) // length)
    assert sum(times for _, times in plan.patterns) <= least * 1.15 + 1
