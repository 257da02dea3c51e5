"""Count the tokens of whole texts, with a shortcut for words that are one token.

Most pre-tokens of a text are themselves entries of the vocabulary.  Being an entry is not
enough to count as one token: the merges must also lead there.  :func:`whole_tokens` proves
this once, before any text is read, by encoding every entry alone.  A text's count is then a
sum of table look-ups; only pre-tokens without such a proof go through the merges, once per
worker and distinct pre-token.

Null texts count as empty.  Strings of added tokens (such as ``<|endoftext|>``) inside a text
are one token each, as the tokenizer library treats them by default.  Rows are independent:
repeated rows, ties and extra columns pass through unchanged, an empty table stays empty, and
a text of any length is counted whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from shoplens.llm.pretokens import WordMemo, small_batches, split

BYTE_LEVEL = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _merged(tokenizer: Tokenizer, word: str) -> int:
    """Tokens that the merges leave of one pre-token."""
    return len(tokenizer.model.tokenize(BYTE_LEVEL.pre_tokenize_str(word)[0][0]))


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that are one pre-token and that the merges turn into one token."""
    plain = decoders.ByteLevel()
    words = {plain.decode([entry]) for entry in tokenizer.get_vocab(with_added_tokens=False)}
    return sorted(w for w in words if w and len(split(w)) == 1 and _merged(tokenizer, w) == 1)


class TokenCounter(WordMemo):
    """Token counts of pre-tokens: 1 for the proven ones, the length after merging for the rest."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(dict.fromkeys(whole_tokens(tokenizer), 1))
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = tokenizer
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")

    def __reduce__(self):
        return _counter, (self.tokenizer.to_str(),)

    def work(self, word: str) -> int:
        return _merged(self.tokenizer, word)

    def count(self, text: str | None) -> int:
        parts = self.added.split(text or "")
        return len(parts) - 1 + sum(sum(map(self.__getitem__, split(part))) for part in parts)


def _counter(definition: str) -> TokenCounter:
    return TokenCounter(Tokenizer.from_str(definition))


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of column ``text`` in column ``into`` (long), which it replaces if there is one.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers
    library; it is read by the caller's process and sent to the workers, whose size it bounds.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(Tokenizer.from_file(tokenizer_file)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, counted(F.col(text)))


def run_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document, ``over_limit`` telling
    whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
