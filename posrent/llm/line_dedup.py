"""Passages that documents share, found through line hashes, aligned with patience diff and kept once.

Frequent lines say little, so documents are matched on runs: from each line on
and up to each line, the shortest run of lines with enough words. Such runs are
rare however common their lines are, and those inside a shared passage cover it
whole. A document is aligned only with the earliest that holds one of its runs:
there is at most one pair per run of a document, also where thousands share a
passage, and the earliest copy of a passage always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from posrent.llm.tables import LONGS, map_texts, slices, written

MIN_WORDS = 50


def line_runs(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """(first line, end) of the shortest run with ``min_words`` words from each line that has words, and up to each."""
    runs, end, inside = set(), 0, 0
    for begin in range(len(lines)):
        while end < len(lines) and inside < min_words:
            inside += words[end]
            end += 1
        if inside < min_words:
            break
        if words[begin]:
            runs.add((begin, end))
        inside -= words[begin]
    begin, inside = 0, 0
    for end in range(len(lines)):
        inside += words[end]
        while inside - words[begin] >= min_words:
            inside -= words[begin]
            begin += 1
        if words[end] and inside >= min_words:
            runs.add((begin, end + 1))
    return sorted(runs)


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal lines in ascending order in both: common ends first, then lines that are unique in both."""
    matches, left = [], [(0, len(a), 0, len(b))]
    while left:
        a0, a1, b0, b1 = left.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and in_b[line] == 1}
        anchors = _longest_rise([(places[line], j) for j, line in enumerate(b[b0:b1], b0) if line in places])
        for i, j in anchors:
            left.append((a0, i, b0, j))
            matches.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            left.append((a0, a1, b0, b1))
    return sorted(matches)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [i]
        piles[pile:pile + 1] = [n]
    rise, n = [], piles[-1] if piles else -1
    while n >= 0:
        rise.append(pairs[n])
        n = before[n]
    return rise[::-1]


def shared_lines(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    """The lines of ``later`` in blocks of at least ``min_words`` words that ``earlier`` has as well."""
    gone: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(earlier, later), (-1, -1)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[k] for k in block) >= min_words:
                gone.update(block)
            block = []
        block.append(j)
        last = (i, j)
    # Blocks that stand in another order, or several times, have no place in the alignment: align each from its run.
    places: dict[int, list[int]] = {}
    for i, line in enumerate(earlier):
        places.setdefault(line, []).append(i)
    for begin, end in line_runs(later, words, min_words):
        if all(k in gone for k in range(begin, end)):
            continue
        if any(earlier[i:i + end - begin] == later[begin:end] for i in places.get(later[begin], ())):
            gone.update(range(begin, end))
    return sorted(gone)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text") -> DataFrame:
    """The lines to delete: ``doc_id``, ``text_hash`` and the sorted line numbers ``gone``, from 0.

    A line goes if it stands in a block of lines with at least ``min_words``
    words that a document with a smaller ``doc_id`` has as well. A blank line at
    the edge of such a block may stay. Rows with a
    null id or text neither lose lines nor cost others any; rows that repeat an
    id aren't compared with each other.
    """
    def start():
        def read(text: bytes) -> tuple[list[int], list[int], list[int]]:
            parts = text.split(b"\n")
            words = [len(p.split()) for p in parts]
            lines = [xxh64_intdigest(p) - (1 << 63) if n else 0 for p, n in zip(parts, words, strict=True)]
            runs = {xxh64_intdigest(repr(lines[a:b]).encode()) - (1 << 63)
                    for a, b in line_runs(lines, words, min_words)}
            return lines, words, sorted(runs)

        return lambda texts: list(map(list, zip(*map(read, texts), strict=True)))

    texts = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull()).select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    lines = map_texts(texts, ["doc_id", "text_hash"], {"lines": LONGS, "words": LONGS, "runs": LONGS}, start)
    lines = written(lines.where("size(runs) > 0"), "lines")
    runs = lines.select(F.explode("runs").alias("run"), "doc_id")
    earliest = written(runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest"))
                       .where("latest > earlier").select("run", "earlier"), "runs")
    pairs = written(runs.join(earliest, "run").where("doc_id > earlier").select("earlier", "doc_id").distinct(),
                    "pairs")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                earlier, later, words = (part.column(c).to_pylist() for c in (2, 3, 4))
                gone = [shared_lines(*pair, min_words) for pair in zip(earlier, later, words, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(gone, pa.list_(pa.int64()))],
                                                 ["doc_id", "text_hash", "gone"])

    with_earlier = pairs.join(lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines")),
                              "earlier")
    both = with_earlier.join(lines, "doc_id").select("doc_id", "text_hash", "earlier_lines", "lines", "words")
    aligned = both.mapInArrow(align, "doc_id long, text_hash long, gone array<long>")
    return written(aligned.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("gone")), "gone")


def without_lines(docs: DataFrame, gone: DataFrame, text: str = "text", count_as: str | None = None) -> DataFrame:
    """``docs``, all rows and columns, with the lines that ``repeated_lines`` found cut out of ``text``.

    With ``count_as``, a column of that name tells how many lines went.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                       F.col("doc_id").alias("key"), F.col(text).alias("text"))
    found = gone.select(F.col("doc_id").alias("key"), "text_hash", "gone")
    # Lines to delete grow with the corpus, so they are never broadcast, small as they may be.
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(found.hint("merge"), ["key", "text_hash"], "left")
    schema = rows.select("row", "text", F.lit(0).cast("long").alias("count")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                numbers = part.column(2).to_pylist()
                texts = [_cut(t, n) if n else t for t, n in zip(part.column(1).to_pylist(), numbers, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()),
                                                  pa.array([len(n or ()) for n in numbers])], ["row", "text", "count"])

    left = rows.select("row", "text", "gone").mapInArrow(cut, schema)
    columns = [F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return left.select(*columns, *([F.col("count").alias(count_as)] if count_as else []))


def _cut(text: str, numbers: list[int]) -> str:
    gone = set(numbers)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
