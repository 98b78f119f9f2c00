"""Token ids against the tiktoken library, and back to the text."""

import hashlib
import os

import numpy as np
import tiktoken

from urbanpulse.llm import byte_bpe, jobs


def test_ids_are_tiktokens_and_decode_to_the_text(spark, tokenizers, data_root, odd_docs):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=jobs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    for docs in (odd_docs.select("doc_id", "text"), table.where("length(text) < 2000")):
        want = sorted((r.doc_id, plain.encode_ordinary(r.text or ""), r.text or "") for r in docs.collect())
        got = sorted(byte_bpe.encode_documents(docs, ranks, jobs.WORD_PATTERN, with_ids=True).collect())
        assert [(r.doc_id, r.ids) for r in got] == [(i, ids) for i, ids, _ in want]
        assert [r.ids_sha256 for r in got] == [hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for _, ids, _ in want]
        assert [r.decoded_sha256 for r in got] == [hashlib.sha256(t.encode()).hexdigest() for *_, t in want]
    assert byte_bpe.encode_documents(odd_docs.limit(0), ranks, jobs.WORD_PATTERN).count() == 0


def test_small_batches_hold_only_their_own_words(spark, tokenizers):
    """Made-up texts: words that most of them share, and one that only one text has."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=jobs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [f"shared words, qz{'xkv'[i % 3]}{i * 7919:x}wq  and\n more" for i in range(2 * byte_bpe.BATCH_TEXTS + 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.ids for r in byte_bpe.encode_documents(docs, ranks, jobs.WORD_PATTERN, with_ids=True).collect()}
    assert got == {i: plain.encode_ordinary(t) for i, t in enumerate(texts)}
    runs = byte_bpe.Runs([" shared"], jobs.WORD_PATTERN)
    assert (runs[" shared"], runs[" new,"], len(runs)) == ((0,), (1, 2), 2)
    runs.forget()
    assert list(runs) == [" shared"] and not runs.new_words


def test_long_words_and_kept_runs(spark, tokenizers):
    """Made-up texts: words on both sides of the length from which pairs are copied, and spaces of all kinds."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=jobs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "thequickbrownfoxjumpsoverthelazydogandrunsßéñ" * 7
    texts = [letters[k % 11:k % 11 + k] + "  two \n　 x \t" for k in (2, 3, 48, 49, 50, 51, 52, 53, 90, 300)] + [" ", "", " a", "a ", "zz" * 60, "  b"]
    assert all("".join(byte_bpe.runs_of(t)) == t for t in texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in byte_bpe.encode_documents(docs, ranks, jobs.WORD_PATTERN, with_ids=True).collect()}
    assert got == {i: plain.encode_ordinary(t) for i, t in enumerate(texts)}
    runs = byte_bpe.Runs([" shared", ","], jobs.WORD_PATTERN)
    assert (runs[" shared,"], runs[" new,"]) == ((0, 1), (2, 1))
    runs.forget()
    assert list(runs) == [" shared", ",", " shared,"]
