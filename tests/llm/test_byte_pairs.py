"""Byte-pair ids against the tiktoken library, and back to the same bytes. The texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from firmflow.llm import byte_pairs, jobs
from firmflow.llm.byte_pairs import BytePairs, broadcast_ranks, decode_tokens, encode_texts, read_ranks
from firmflow.llm.token_counts import PIECES

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.isfile(RANK_FILE), reason="no tokenizer files")


@pytest.fixture(scope="module")
def ranks():
    with open(RANK_FILE, "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    alphabets = ["ab", "a", "the ing", "aeiou", "é́a", "abcdefghijklmnopqrstuvwxyz", "中文😀a", "=-_'s", "0123", " \n\t\r", "\x00\x1c\x85　 x"]
    return ["".join(rng.choice(rng.choice(alphabets)) if i % 3 == 0 else rng.choice(alphabets[i % 11]) for _ in range(rng.randrange(60))) for i in range(n)]


def test_same_ids_as_the_library(spark, ranks, library):
    texts = [*random_texts(2000), "", None, "a" * 50_000, "<|endoftext|>", "word " * 60_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int").repartition(4)
    shared = broadcast_ranks(docs, f"file://{RANK_FILE}")
    rows = decode_tokens(encode_texts(docs, shared), shared).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_steps_back_where_no_token_fits():
    # Made-up ranks: "abc" is the longest match but merging joins "ab" first, then "cd".
    tokens = [b"a", b"b", b"c", b"d", b"ab", b"cd", b"abc", b"bcd"]
    small = BytePairs({t: i for i, t in enumerate(tokens)})
    library = tiktoken.Encoding("small", pat_str=r"[a-d]+", mergeable_ranks=dict(zip(tokens, range(8))), special_tokens={})
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 12)))
        assert list(small.encode_piece(text)) == library.encode_ordinary(text), text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (1, "twice"), (1, "twice")], "doc_id long, text string")
    shared = broadcast_ranks(docs, f"file://{RANK_FILE}")
    got = decode_tokens(encode_texts(docs, shared), shared)
    assert sorted(bytes(r.decoded) for r in got.collect()) == [b"some text", b"twice", b"twice"]
    assert decode_tokens(encode_texts(docs.limit(0), shared), shared).count() == 0


def test_workers_hold_few_texts_at_once(spark, tmp_path, monkeypatch):
    def small(make):
        def wrapped(ranks):
            inner = make(ranks)

            def run(batches):
                def checked():
                    for batch in batches:
                        assert batch.num_rows <= 1000
                        yield batch

                return inner(checked())

            return run

        return wrapped

    for name in ("_encode", "_decode"):
        monkeypatch.setattr(byte_pairs, name, small(getattr(byte_pairs, name)))
    spark.range(3000).selectExpr("id doc_id", "concat('text ', id) text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.byte_pair_tokens(spark, str(tmp_path)).count() == 3000
