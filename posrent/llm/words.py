"""Frequent words of a corpus, counted in bounded memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.llm.tables import slices

# A task forgets words seen once when it holds this many.
MAX_COUNTED = 400_000


def frequent_words(docs: DataFrame, split: Callable[[bytes], list], most: int,
                   text: str = "text") -> list[bytes]:
    """The ``most`` most frequent words of all texts, the most frequent first, as ``split`` cuts them into
    UTF-8 bytes or strings.

    Each task counts its words in bounded memory and reports its ``most`` most
    frequent. So counts of rare words may fall short, and with them the order
    near the end of the list; frequent words are exact. Ties go by the word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    counts.update(split(value))
                    if len(counts) > MAX_COUNTED:
                        counts = Counter({w: n for w, n in counts.items() if n > 1})
        top = counts.most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def words_seen(docs: DataFrame, split: Callable[[bytes], list], least: int,
               text: str = "text") -> list[tuple[bytes, int]]:
    """Every word that all texts together have ``least`` times or more, with its exact count, the most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    counts.update(split(value))
                    if len(counts) > MAX_COUNTED:
                        yield told()
                        counts.clear()
        yield told()

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= least).toArrow()
    return sorted(zip(found["word"].to_pylist(), found["n"].to_pylist(), strict=True), key=lambda w: (-w[1], w[0]))
