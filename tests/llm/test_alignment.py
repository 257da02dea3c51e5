"""Token alignment against a plain walk over both tokenizers' tokens, byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment, byte_bpe


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), file.read()


def _brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    entries = {rank: entry for entry, rank in byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken").items()}

    def piece(i):
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(entries.get, a)) != whole or b"".join(map(piece, b)) != whole:
            a = b = []
        owner_a = [k for k, i in enumerate(a) for _ in entries[i]]
        owner_b = [k for k, i in enumerate(b) for _ in piece(i)]
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, i, j = [], 0, 0
        for at in range(len(owner_a)):
            last = at + 1 == len(owner_a)
            if last or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
                x, y = owner_a[at] + 1, owner_b[at] + 1
                groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
                i, j = x, y
        rows.append((a, b, groups, [(a[x], b[y]) for x, y in links]))
    counts = Counter(pair for row in rows for pair in row[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
        + (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",)
        for a, b, groups, links in rows
    ]


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_equals_a_plain_walk(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id or -1, *w) for r, w in zip(rows, _brute([r.text for r in rows]), strict=True))
    got = sorted((r[0] or -1, *r[1:]) for r in alignment.run_alignment(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("room", [0, 20, 500_000])
def test_odd_texts_and_rare_pairs(spark, docs, files, room):
    texts = [None, "", " ", "  ", "a  b", "tabs\t\t x\n  y \n", "▁", "a ▁b", "<|endoftext|> <s>", "你好 \U0001f600 é"]
    texts += ["don't stop", "don't stop", "x" * 300, "　wide   spaces", "end  ", "\x1c \x85 a", "1234567 12 !!!?? --", "so " * 5000]
    table = docs([(i, t) for i, t in enumerate(texts)]).withColumn("row", alignment.F.col("doc_id")).withColumn("groups", alignment.F.lit(1))
    aligned = alignment.align(table, *files).withColumn("row", alignment.F.col("doc_id")).checkpoint()
    got = alignment.weigh_links(aligned, alignment.count_pairs(aligned), room).orderBy("doc_id").collect()
    mine = [
        (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
        for r in got
    ]
    assert mine == _brute(texts)
    assert alignment.weigh_links(aligned.limit(0), alignment.count_pairs(aligned.limit(0))).count() == 0
