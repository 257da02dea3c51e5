"""Token counts and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm import byte_bpe, pretokens, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
LETTERS = random.Random(1)

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  x \t",
    "I'm sure they'll say we've  done it.",
    "stop<|endoftext|>go <|endoftext|><|endoftext|>",
    "naïve café 東京 ١٢٣ 🙂🙂",
    "a" * 3000,
    "".join(LETTERS.choice("abcdefghijklmnop0123456789") for _ in range(5000)),
    "the cat sat. " * 4000,
]


def _rows(docs):
    return docs([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4])])


def test_counts_equal_the_library(spark, docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = token_counts.count_tokens(_rows(docs), path).collect()
    assert len(got) == len(ODD_TEXTS) + 1
    for row in got:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.doc_id


def test_only_proven_entries_are_counted_directly():
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    words = token_counts.whole_tokens(library)
    assert len(words) > 40_000
    for word in random.Random(2).sample(words, 500):
        assert len(library.encode(word, add_special_tokens=False).ids) == 1


def test_ids_equal_the_library_and_decode_exactly(spark, docs):
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=RANKS, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(_rows(docs), RANKS), RANKS).collect()
    for row in coded:
        ids = library.encode_ordinary(row.text or "")
        assert bytes(row.token_ids) == struct.pack(f"<{len(ids)}I", *ids), row.doc_id
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize("seed", range(5))
def test_both_merge_orders_agree(seed):
    word = "".join(random.Random(seed).choice("theandinger ") for _ in range(95)).encode()
    assert byte_bpe._merge_long(word, RANKS) == byte_bpe.merge(word, RANKS)


def test_memo_stays_bounded():
    encoder = byte_bpe.Encoder(RANKS)
    encoder.room = 10
    assert [encoder.encode(f"w{i} xyzzy") for i in range(50)][7] == encoder.encode("w7 xyzzy")
    assert len(encoder) <= 10


def test_queries_on_tables(spark, data_root):
    for table in ("odd", "sf0.001"):
        folder = os.path.join(data_root, table)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        texts = {}
        for row in docs.collect():
            texts.setdefault(row.doc_id, set()).add(hashlib.sha256((row.text or "").encode()).hexdigest())
        coded = byte_bpe.run_byte_bpe(spark, folder).collect()
        assert len(coded) == docs.count()
        assert all(r.decoded_sha256 in texts[r.doc_id] for r in coded)
        counts = token_counts.run_token_counts(spark, folder).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in counts) == sorted((str(r.doc_id), r.n_tokens) for r in coded)
        assert all(r.over_limit == (r.n_tokens > 1024) for r in counts)


def test_empty_table(spark, docs):
    assert byte_bpe.encode(docs([]), RANKS).count() == 0
    assert token_counts.count_tokens(docs([]), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
