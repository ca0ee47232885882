"""Removal of strings that stand more than once in a corpus, found with suffix arrays.

Every string of ``width`` bytes (a window) is judged by where else it stands. To
share this out, a window goes by its anchor: the substring of fewer bytes in it
with the smallest hash. Equal windows have equal anchors, so each anchor's
windows can be sorted on their own. Neighbouring windows of a text mostly share
their anchor and travel together, as one segment of text. Anchors that stand once
in the corpus are left out, and equal segments are sorted once, with their number.

Segments are sorted in two stages. Only suffixes smaller than the one behind them
are compared directly; each of the others follows from the place of its successor,
by a scan over the buckets of first bytes. Windows whose common prefix with their
neighbour in that order covers them are the same.

An anchor whose segments are too many for one task, such as a passage that many
documents share between other text, is cut again into longer anchors; at full
width every window is its own anchor and stands there once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrent.llm.tables import BINARY, LONG, map_columns, slices, written

WIDTH = 400
# Anchor lengths as parts of the width: the first for all texts, the next for anchors that are too crowded.
ANCHOR_SHARES = (0.25, 0.75, 1.0)
# An anchor with more bytes of different segments is crowded.
CROWDED_BYTES = 4 << 20
# Segments are sorted together up to so many bytes, or by anchor if one has more.
SORTED_BYTES = 1 << 20
SHARES = 8
# Long texts are hashed so many bytes at a time.
HASHED_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
# Of a hash and a place in one number, the bits of the hash.
_HASH_BITS = np.uint64(-1 << 21 & (1 << 64) - 1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For places in a piece of text: the powers of the hash base, those of its inverse, and the places."""
    size = 2 * HASHED_BYTES
    powers, inverse = (np.cumprod(np.array([1] + [base] * size, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    return powers, inverse, np.arange(size, dtype=np.uint64)


def anchored_runs(text: bytes, width: int, anchor: int) -> Iterator[tuple[int, int, int]]:
    """``(key, start, windows)`` of each run of windows with the same anchor; the key is the anchor's hash."""
    for begin in range(0, len(text) - width + 1, HASHED_BYTES):
        part = np.frombuffer(text[begin:begin + HASHED_BYTES + width - 1], np.uint8)
        powers, inverse, places = _powers()
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part.astype(np.uint64) * powers[:len(part)], out=sums[1:])
        keys = (sums[anchor:] - sums[:-anchor]) * inverse[:len(part) - anchor + 1]
        keys ^= keys >> np.uint64(31)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(29)
        # The least of the upper bits wins, then the first place, which the lower bits hold.
        least = keys & _HASH_BITS | places[:len(keys)]
        span, covered = width - anchor + 1, 1
        while covered < span:
            step = min(covered, span - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        changes = (np.flatnonzero(least[1:] != least[:-1]) + 1).tolist()
        starts = [0, *changes]
        anchors = keys.view(np.int64)[(least[starts] & ~_HASH_BITS).astype(np.int64)]
        yield from zip(anchors.tolist(), [begin + s for s in starts],
                       [b - a for a, b in zip(starts, [*changes, len(least)])])


def sorted_windows(segments: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the segments in the order of their bytes, as places in the joined segments.

    The second array holds the length of each window's common prefix with the one before.
    """
    joined = b"".join(segments)
    units = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(s) for s in segments])
    starts = np.r_[0, ends[:-1]]
    # A suffix is smaller than its successor if its run of equal bytes is followed by a greater one.
    last = np.zeros(len(units), bool)
    last[ends - 1] = True
    run_ends = np.flatnonzero(last | np.r_[units[1:] != units[:-1], True])
    rises = ~last[run_ends] & (units[np.minimum(run_ends + 1, len(units) - 1)] > units[run_ends])
    smaller = np.repeat(rises, np.diff(run_ends, prepend=-1))
    # Behind each segment's last window, suffixes are wanted up to the first that needs no successor.
    stops = np.flatnonzero(smaller | last)
    final = stops[np.searchsorted(stops, ends - width)]
    edges = np.zeros(len(units) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, final + 1, -1)
    wanted = np.cumsum(edges[:-1]) > 0

    text = joined.decode("latin-1")
    direct = np.flatnonzero(wanted & smaller)
    until = np.minimum(direct + width, ends[np.searchsorted(ends, direct, "right")])
    keys = [text[a:b] for a, b in zip(direct.tolist(), until.tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys

    induced = wanted & ~smaller
    buckets = _Buckets(units)
    buckets.add(np.flatnonzero(induced & last))  # the end of a segment comes before every byte
    induced &= ~last
    bounds = np.searchsorted(units[direct], np.arange(257))
    order = []
    for byte in range(256):
        wave = buckets.take(byte)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[induced[before] & (units[before] == byte)]
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        ordered = np.concatenate(bucket)
        before = ordered[ordered > 0] - 1
        buckets.add(before[induced[before] & (units[before] > byte)])
        order.append(ordered)
    found = np.concatenate(order)
    found = found[found + width <= ends[np.searchsorted(ends, found, "right")]]
    return found, common_prefixes(units, found, width)


class _Buckets:
    """Suffixes by their first byte, in the order in which they came."""

    def __init__(self, units: np.ndarray):
        self._units, self._held = units, [[] for _ in range(256)]

    def add(self, suffixes: np.ndarray) -> None:
        first = self._units[suffixes]
        suffixes = suffixes[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for byte in np.flatnonzero(counts):
            self._held[byte].append(suffixes[ends[byte] - counts[byte]:ends[byte]])

    def take(self, byte: int) -> np.ndarray:
        held, self._held[byte] = self._held[byte], []
        return np.concatenate(held) if held else np.zeros(0, np.int64)


def common_prefixes(units: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """How many bytes each window has in common with the one before it in ``order``; none for the first."""
    windows = np.lib.stride_tricks.sliding_window_view(units, width)
    common = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 4096):
        here = order[at:at + 4096]
        differs = windows[here] != windows[order[at - 1:at - 1 + len(here)]]
        common[at:at + 4096] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return common


def repeated_windows(segments: list[bytes], copies: list[int], width: int) -> list[list[int]]:
    """Per segment the runs of its windows that stand more than once, as starts and ends in turn."""
    order, common = sorted_windows(segments, width)
    ends = np.cumsum([len(s) for s in segments])
    same = np.cumsum(common < width) - 1
    times = np.bincount(same, np.array(copies)[np.searchsorted(ends, order, "right")])
    repeated = np.zeros(int(ends[-1]) + 1, np.int8)
    repeated[order] = times[same] > 1
    # A segment's last bytes start no window, so no run goes on into the next segment.
    edges = np.flatnonzero(np.diff(repeated, prepend=0))
    bounds = np.searchsorted(edges, np.r_[0, ends])
    return [(edges[a:b] - end + len(s)).tolist() for a, b, end, s in zip(bounds, bounds[1:], ends, segments)]


def repeated_runs(texts: DataFrame, width: int = WIDTH, shares: tuple[float, ...] = ANCHOR_SHARES) -> DataFrame:
    """``(id, runs)`` for every text with windows that stand more than once.

    ``texts`` holds ``id`` (equal for equal texts only), ``text`` as bytes and
    ``copies``. A run holds the first start of such windows and the end of the last.
    """
    anchor = max(1, round(shares[0] * width))
    marks = written(_marks(texts, width, anchor), "anchored-windows")
    shared = marks.groupBy("key").agg(F.sum("copies").alias("total")).where("total > 1").select("key")
    # The rows of a frequent anchor are dealt into shares, and the few shared anchors repeated for each.
    dealt = marks.withColumn("share", F.monotonically_increasing_id() % SHARES)
    repeated = shared.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")))
    places = written(dealt.join(repeated.hint("shuffle_hash"), ["key", "share"])
                     .groupBy("id", "start", "key", "segment", "windows").agg(F.sum("copies").alias("copies")),
                     "shared-anchors")
    segments = places.groupBy("key", "segment").agg(
        F.sum("copies").alias("copies"), F.first("windows").alias("windows"),
        F.min(F.struct("id", "start")).alias("place"))
    sizes = segments.groupBy("key").agg(F.sum(F.col("windows") + width - 1).alias("size"))
    segments = written(segments.join(sizes, "key"), "segments")
    runs = _sorted_segments(_with_texts(segments.where(F.col("size") <= CROWDED_BYTES), texts, width), width)
    crowded = segments.where(F.col("size") > CROWDED_BYTES)
    if len(shares) > 1 and not crowded.isEmpty():
        again = _with_texts(crowded, texts, width).select(F.col("segment").alias("id"), "text", "copies")
        runs = runs.union(repeated_runs(written(again, "crowded-segments"), width, shares[1:]))
    elif len(shares) == 1:
        runs = runs.union(_sorted_segments(_with_texts(crowded, texts, width), width))
    moved = F.transform("runs", lambda place: place + F.col("start"))
    return (places.join(runs.withColumnRenamed("id", "segment"), "segment")
            .groupBy("id").agg(F.flatten(F.collect_set(moved)).alias("runs")))


def _marks(texts: DataFrame, width: int, anchor: int) -> DataFrame:
    """A row for each run of windows with the same anchor, with a hash of its segment of text."""
    schema = "id binary, copies long, key long, start long, windows long, segment binary"

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, found = [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    for key, start, windows in anchored_runs(text, width, anchor):
                        rows.append(row)
                        segment = xxhash.xxh3_128_digest(text[start:start + windows + width - 1])
                        found.append((key, start, windows, segment))
                columns = zip(*found) if found else [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(rows), part["copies"].take(rows)]
                    + [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    ["id", "copies", "key", "start", "windows", "segment"])

    long_enough = texts.where(F.octet_length("text") >= width)
    return long_enough.select("id", "copies", "text").mapInArrow(mark, schema)


def _with_texts(segments: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``(key, segment, copies, text)``, each segment's text cut from one of the texts that hold it."""
    wanted = segments.groupBy(F.col("place.id").alias("id")).agg(F.collect_list(
        F.struct("key", "segment", "copies", "place.start", "windows")).alias("cuts"))
    once = texts.groupBy("id").agg(F.first("text").alias("text"))
    cut = F.transform("cuts", lambda c: F.struct(
        c["key"].alias("key"), c["segment"].alias("segment"), c["copies"].alias("copies"),
        F.substring("text", c["start"].cast("int") + 1, (c["windows"] + width - 1).cast("int")).alias("text")))
    return once.join(wanted, "id").select(F.inline(cut))


def _sorted_segments(segments: DataFrame, width: int) -> DataFrame:
    """``(id, runs)`` of segments with repeated windows, those with the same key sorted together."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            runs = repeated_windows(texts, copies, width) if texts else []
            kept = [(i, r) for i, r in zip(ids, runs) if r]
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.binary()),
                                               pa.array([r for _, r in kept], pa.list_(pa.int64()))], ["id", "runs"])

        ids, texts, copies, size, last = [], [], [], 0, None
        for batch in batches:
            for key, i, n, text in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and key != last:
                    yield found()
                    ids, texts, copies, size = [], [], [], 0
                ids.append(i)
                copies.append(n)
                texts.append(text)
                size, last = size + len(text), key
        yield found()

    return (segments.select("key", "segment", "copies", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(sort, "id binary, runs array<long>"))


def text_id(text: Column) -> Column:
    """The first half of the text's SHA-256."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def without_repeats(docs: DataFrame, keep: list[str], width: int = WIDTH, text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each text.

    A byte goes if a string of ``width`` bytes that covers it starts anywhere else
    too, in the same text or another. All copies of such a string go, so texts of
    that length that are equal lose all their bytes. Strings are judged on the texts
    as given and never reach from one into the next. A null text counts as empty;
    shorter texts stay as they are; repeated rows each get a row. Kept columns named
    like a result give way to it. Cut characters can leave bytes that are no UTF-8.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string").cast("binary"), F.lit(b""))
    runs = repeated_runs(docs.select(text_id(body).alias("id"), body.alias("text"), F.lit(1).cast("long").alias("copies")),
                         width)
    results = {"n_bytes": LONG, "n_removed": LONG, "n_spans": LONG, "kept": BINARY}
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep if c not in results]).alias("given"),
                        body.alias("body"), text_id(body).alias("id"))

    def cut(bodies: list[bytes], found: list[list[int] | None]) -> Iterator[tuple]:
        for whole, runs_ in zip(bodies, found):
            spans = merged_spans(runs_ or [], width)
            edges = [0, *(place for span in spans for place in span), len(whole)]
            kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield len(whole), len(whole) - len(kept), len(spans), kept

    return map_columns(given.join(runs, "id", "left").select("given.*", "body", "runs"),
                       [c for c in keep if c not in results], ["body", "runs"], results, cut)


def merged_spans(runs: list[int], width: int) -> list[list[int]]:
    """The stretches of bytes that runs of windows cover, those that touch put together."""
    spans: list[list[int]] = []
    for start, end in sorted(zip(runs[::2], runs[1::2])):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end + width - 1)
        else:
            spans.append([start, end + width - 1])
    return spans
