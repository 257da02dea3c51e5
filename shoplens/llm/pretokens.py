"""The split of a text into pre-tokens that byte-level BPE vocabularies are trained on.

No merge crosses a pre-token's border, so a text's tokens are those of its pre-tokens,
one after the other, and each distinct pre-token has to be worked out only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import regex
from pyspark.sql import SparkSession

#: English contractions, letters, digits and other signs each with one leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split = regex.compile(PATTERN).findall

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send ``rows`` texts at a time to Python workers, unless the session names a number itself.

    Spark's own 10,000 suits short rows.  As many whole texts take up hundreds of megabytes, several
    times over: in the executor, on the way, and in the worker.
    """
    if not spark.conf.get(BATCH_ROWS, None):
        spark.conf.set(BATCH_ROWS, str(rows))


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send ``rows`` rows at a time to Python workers in the jobs that run inside the block."""
    before = spark.conf.get(BATCH_ROWS, None)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_ROWS) if before is None else spark.conf.set(BATCH_ROWS, before)


class WordMemo(dict):
    """A per-worker memo of what ``work`` returns for a pre-token, over fixed ``known`` entries.

    It holds at most ``room`` learned entries (and none for pre-tokens above 64 characters),
    then starts anew from the known ones, so a worker's memory does not grow with the corpus.
    Subclasses say in ``work`` how an unknown pre-token is handled.
    """

    def __init__(self, known: dict | None = None, room: int = 400_000):
        super().__init__(known or {})
        self.known, self.room = known or {}, room

    def work(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        value = self.work(word)
        if len(word) <= 64:
            if len(self) - len(self.known) >= self.room:
                self.clear()
                self.update(self.known)
            self[word] = value
        return value
