"""Class-based bigram language model: learns word classes from a corpus and scores every text.

A word's probability is that of its class after the class before, times the
word's share in its class. Classes come from exchange clustering: a word moves
to the class that raises the likelihood of the corpus' class bigrams most, until
that gains no more. Every word seen often enough moves on its own; rarer ones
move with the rare words that end alike. So every word has a class, also one
never seen.

The most frequent words are exchanged one after another, which gives The most frequent words are exchanged one after another, which gives the classes
their shape. Then all words are exchanged in parallel: pairs of neighbours are
stored by word. A sweep reads them once, to count the classes beside each word;
the rest needs only these counts and the small table of class bigrams.

Counts cover the whole training part. Rare words, whose number grows with the
corpus, are counted by hash where Spark shuffles them to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from posrent.llm.tables import DOUBLE, LONG, LONGS, map_texts, slices, written
from posrent.llm.words import words_seen

LEAST_SEEN = 20  # how often a word must stand in training texts to move on its own
LEADING_WORDS = 383  # the most frequent words, which shape the classes
ENDINGS = 128  # groups of rarer words, by their last letters
CLASSES = 32
SMOOTHING = 0.1
PRIOR_TOKENS = 20  # how many tokens a class's own frequency counts for among those after a class
SWEEPS = 20
LEAST_GAIN = 1e-4  # nats a token; sweeps end when they gain less
RARE_ROWS_PER_PART = 1_000_000

_WORDS_PER_BLOCK = 500
_BLOCKS_PER_FILE = 8
_MAX_PAIRS = 2_000_000  # neighbours that a task holds before it sums them up
_MAX_REMEMBERED = 500_000
_PAIRS = "side binary, other binary, counts binary, runs binary, twice binary"


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def ending_of(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


class WordUnits(dict):
    """What a word moves with: itself if it is one of ``frequent``, by its place there, else its ending."""

    def __init__(self, frequent: list[bytes]):
        super().__init__((word, unit) for unit, word in enumerate(frequent))
        self.frequent = len(frequent)
        self.end = self.frequent + ENDINGS  # a text's end

    def __missing__(self, word: bytes) -> int:
        unit = self.frequent + ending_of(word)
        if len(self) < self.frequent + _MAX_REMEMBERED:
            self[word] = unit
        return unit

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _gain(counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    """What x log x gains as ``more`` is added to ``counts``."""
    return _x_log_x(counts + more) - _x_log_x(counts)


def _move_gains(table: np.ndarray, out: np.ndarray, back: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """What the likelihood gains as a unit joins each class of ``table``, which doesn't count the unit.

    ``out`` and ``back`` count the classes after and before the unit, ``twice`` the unit behind itself.
    """
    def inner(square: np.ndarray) -> np.ndarray:
        return np.diagonal(square, axis1=-2, axis2=-1)

    twice = np.asarray(twice)[..., None]
    alone = _x_log_x(table)
    rows, columns = _x_log_x(table + out[..., None, :]) - alone, _x_log_x(table + back[..., :, None]) - alone
    return (rows.sum(axis=-1) - inner(rows) + columns.sum(axis=-2) - inner(columns)
            + _gain(inner(table), out + back + twice)
            - _gain(table.sum(axis=-1), out.sum(axis=-1, keepdims=True) + twice)
            - _gain(table.sum(axis=-2), back.sum(axis=-1, keepdims=True) + twice))


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Each unit's class, for the counts of one unit after another; the last unit, a text's end, has a class alone."""
    units = len(bigrams)
    bigrams = bigrams.astype(float)
    order = np.argsort(-bigrams.sum(axis=0)[:-1], kind="stable")
    assigned = np.full(units, classes - 1)
    assigned[order] = np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[assigned]
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = False
        for unit in order:
            own, out, back, self_count = assigned[unit], after[unit].copy(), before[unit].copy(), bigrams[unit, unit]
            out[own] -= self_count
            back[own] -= self_count
            table[own] -= out
            table[:, own] -= back
            table[own, own] -= self_count
            gains = _move_gains(table, out, back, self_count)
            best = int(np.argmax(gains[:-1]))
            if gains[best] <= gains[own] + 1e-6:
                best = own
            table[best] += out
            table[:, best] += back
            table[best, best] += self_count
            if best != own:
                moved, assigned[unit] = True, best
                after[:, own] -= bigrams[:, unit]
                after[:, best] += bigrams[:, unit]
                before[:, own] -= bigrams[unit]
                before[:, best] += bigrams[unit]
        if not moved:
            break
    return assigned


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else counts


@dataclass(frozen=True)
class Neighbours:
    """How often each unit stands before and after each other one, in blocks of units.

    A block holds the units that leave the same remainder. Its pairs are stored
    by rising count: ``side`` is the unit's place in the block times two, plus
    one for the neighbour in front; ``other`` is the neighbour; and each of
    ``counts`` holds for as many pairs as ``runs`` says. ``twice`` tells how
    often each unit stands behind itself.
    """

    pairs: DataFrame
    units: int
    blocks: int

    @classmethod
    def count(cls, training: DataFrame, frequent: list[bytes], text: str) -> Neighbours:
        shared = training.sparkSession.sparkContext.broadcast(frequent)
        units, blocks = len(frequent) + ENDINGS + 1, len(frequent) // _WORDS_PER_BLOCK + 1

        def dealt(paths: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            codes, counts = np.unique(np.concatenate(paths), return_counts=True)
            first, second = np.divmod(codes, units)
            for unit, side, other in ((first, 0, second), (second, 1, first)):
                place, block = np.divmod(unit, blocks)
                keys = (place * 2 + side) * units + other
                order = np.argsort(block, kind="stable")
                ends = np.cumsum(np.bincount(block, minlength=blocks))
                for number, places in enumerate(np.split(order, ends[:-1])):
                    if len(places):
                        yield _row(block=number, keys=keys[places], counts=counts[places].astype(np.uint32))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = WordUnits(shared.value)
            paths, held = [], 0
            for batch in batches:
                for part in slices(batch):
                    for value in part.column(0).to_pylist():
                        path = np.concatenate([[table.end], table.of(split_words(value or b"")), [table.end]])
                        paths.append(path[:-1] * units + path[1:])
                        held += len(path)
                        if held > _MAX_PAIRS:
                            yield from dealt(paths)
                            paths, held = [], 0
            if paths:
                yield from dealt(paths)

        def merged(block: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys, counts = _summed(*map(np.concatenate, zip(*held, strict=True)))
            order = np.argsort(counts, kind="stable")
            side, other = np.divmod(keys[order], units)
            values, runs = np.unique(counts, return_counts=True)
            itself = other == side // 2 * blocks + block
            twice = np.bincount(side[itself], counts[order][itself], minlength=2 * len(range(block, units, blocks)))
            return _row(block=block, side=side.astype(np.uint16), other=other.astype(np.uint32), counts=values, runs=runs,
                        twice=twice[::2].astype(np.int64))

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, list] = {}
            for batch in batches:
                for part in slices(batch):
                    for block, keys, counts in zip(*(column.to_pylist() for column in part.columns), strict=True):
                        held = parts.setdefault(block, [])
                        held.append((np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32)))
                        if len(held) > 1 and sum(len(k) for k, _ in held[1:]) > max(_MAX_PAIRS, len(held[0][0])):
                            held[:] = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
            for block in list(parts):
                yield merged(block, parts.pop(block))

        found = training.select(F.col(text).cast("binary").alias("text")).mapInArrow(
            read, "block long, keys binary, counts binary")
        pairs = found.repartition(blocks, "block").mapInArrow(merge, f"block long, {_PAIRS}")
        return cls(written(pairs.coalesce(-(-blocks // _BLOCKS_PER_FILE)), "neighbours"), units, blocks)

    def table(self, groups: np.ndarray, size: int) -> np.ndarray:
        """How often each of ``size`` groups of units stands behind each other one."""
        shared = self.pairs.sparkSession.sparkContext.broadcast(groups)
        units, blocks = self.units, self.blocks

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros((size, size), np.int64)
            for block, beside, _ in _beside(batches, shared.value, size):
                np.add.at(table, shared.value[block:units:blocks], beside[:, 0])
            yield _cells(table)

        return _added(self.pairs.mapInArrow(count, "cell long, n long"), size)

    def around(self, classes: np.ndarray, size: int) -> tuple[DataFrame, np.ndarray]:
        """The classes beside each unit, for ``moves``, and how often each class stands behind each other one.

        The first stays on the executors' disks until it is unpersisted; what is lost there is counted again.
        """
        shared = self.pairs.sparkSession.sparkContext.broadcast(classes.astype(np.min_scalar_type(size)))
        units, blocks = self.units, self.blocks

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, beside, twice in _beside(batches, shared.value, size):
                table = np.zeros((size, size), np.int64)
                np.add.at(table, shared.value[block:units:blocks], beside[:, 0])
                yield _row(block=block, beside=beside.astype(np.min_scalar_type(beside.max())), twice=twice, bigrams=table)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros((size, size), np.int64)
            for batch in batches:
                for bigrams in batch.column(0):
                    table += np.frombuffer(bigrams.as_buffer(), np.int64).reshape(size, size)
            yield _cells(table)

        beside = self.pairs.mapInArrow(count, "block long, beside binary, twice binary, bigrams binary").persist(
            StorageLevel.DISK_ONLY)
        return beside, _added(beside.select("bigrams").mapInArrow(add, "cell long, n long"), size)

    def moves(self, beside: DataFrame, classes: np.ndarray, table: np.ndarray, turn: int,
              turns: int) -> tuple[np.ndarray, np.ndarray]:
        """Units that do better in another class, and that class, among every ``turns``-th unit of each block."""
        shared = self.pairs.sparkSession.sparkContext.broadcast((classes, table.astype(float)))
        units, blocks, size = self.units, self.blocks, len(table)

        def exchange(block: int, near: pa.Buffer, twice: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
            classes, table = shared.value
            members, twice = np.arange(block, units, blocks), np.frombuffer(twice, np.int64)
            near = np.frombuffer(near, f"u{near.size // (len(members) * 2 * size)}").reshape(len(members), 2, size)
            asked = np.flatnonzero((np.arange(len(members)) % turns == turn) & (members < units - 1)
                                   & near.any(axis=(1, 2)))
            best = classes[members]
            for at in range(0, len(asked), 64):
                some = asked[at:at + 64]
                own, row = classes[members[some]], np.arange(len(some))
                out, back = near[some, 0].astype(float), near[some, 1].astype(float)
                out[row, own] -= twice[some]
                back[row, own] -= twice[some]
                without = np.repeat(table[None], len(some), axis=0)
                without[row, own] -= out
                without[row, :, own] -= back
                without[row, own, own] -= twice[some]
                gains = _move_gains(without, out, back, twice[some])
                gains[:, -1] = -np.inf
                to = gains.argmax(axis=1)
                best[some] = np.where(gains[row, to] > gains[row, own] + 1e-6, to, own)
            moved = best != classes[members]
            return members[moved], best[moved]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, near, twice in zip(*batch.columns, strict=True):
                    moved, to = exchange(block.as_py(), near.as_buffer(), twice.as_buffer())
                    yield pa.RecordBatch.from_arrays([pa.array(moved), pa.array(to.astype(np.int64))], ["unit", "to"])

        found = beside.select("block", "beside", "twice").mapInArrow(run, "unit long, to long").toArrow()
        return found["unit"].to_numpy(), found["to"].to_numpy()


def _row(block: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row with a block's number and the bytes of its arrays."""
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()),
                                       **{name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()}})


def _beside(batches: Iterator[pa.RecordBatch], groups: np.ndarray,
            size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per row of stored pairs: the block, how often each group stands behind and before each of its units, and ``twice``."""
    for batch in batches:
        for block, *arrays in zip(*batch.columns, strict=True):
            side, other, counts, runs, twice = (np.frombuffer(a.as_buffer(), kind) for a, kind in zip(
                arrays, (np.uint16, np.uint32, np.int64, np.int64, np.int64), strict=True))
            beside = np.bincount(side.astype(np.int64) * size + groups[other], np.repeat(counts, runs),
                                 minlength=len(twice) * 2 * size)
            yield block.as_py(), beside.astype(np.int64).reshape(len(twice), 2, size), twice


def _cells(table: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table.ravel()[cells])], ["cell", "n"])


def _added(cells: DataFrame, size: int) -> np.ndarray:
    """One table of ``size`` by ``size`` from the cells that tasks counted."""
    sums = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return table.reshape(size, size)


def _likelihood(table: np.ndarray) -> float:
    """The part of the corpus' log-likelihood that depends on the classes."""
    return float(_x_log_x(table).sum() - _x_log_x(table.sum(axis=0)).sum() - _x_log_x(table.sum(axis=1)).sum())


@dataclass(frozen=True)
class ClassModel:
    """Frequent words and their counts, the number of texts, every unit's class, and class bigrams."""

    frequent: list[bytes]
    counts: np.ndarray
    texts: int
    classes: np.ndarray
    table: np.ndarray

    def transitions(self) -> np.ndarray:
        """log10 probability of a class after another, drawn towards the class's own frequency where counts are few."""
        alone = self.table.sum(axis=0) + SMOOTHING
        smooth = self.table + PRIOR_TOKENS * alone / alone.sum()
        return np.log10(smooth / smooth.sum(axis=1, keepdims=True))


def fit_classes(training: DataFrame, text: str = "text") -> ClassModel:
    """Count the training texts' frequent words and neighbours, and find the classes.

    Units that move at once don't see each other's moves, so a sweep moves every
    second one. If that lowers the likelihood, it is undone and fewer move at once.
    """
    seen = words_seen(training, split_words, LEAST_SEEN, text)
    frequent = [word for word, _ in seen]
    near = Neighbours.count(training, frequent, text)

    leading = min(LEADING_WORDS, len(frequent))
    groups = np.array([*range(leading), *(leading + ending_of(word) for word in frequent[leading:]),
                       *range(leading, leading + ENDINGS + 1)])
    classes = exchange_classes(near.table(groups, leading + ENDINGS + 1), CLASSES)[groups]
    beside, table = near.around(classes, CLASSES)
    turns, idle = 2, 0
    for sweep in range(SWEEPS):
        units, to = near.moves(beside, classes, table, sweep % turns, turns)
        moved = classes.copy()
        moved[units] = to
        beside_after, after = near.around(moved, CLASSES)
        gain = _likelihood(after) - _likelihood(table)
        if gain < 0:
            beside_after.unpersist()
            turns *= 2
            continue
        beside.unpersist()
        classes, table, beside = moved, after, beside_after
        idle = idle + 1 if gain <= LEAST_GAIN * table.sum() else 0
        if idle == turns:
            break
    beside.unpersist()
    return ClassModel(frequent, np.array([n for _, n in seen], np.int64), int(table[-1].sum()), classes, table)


def _rare_counts(rare: DataFrame) -> DataFrame:
    """Per text, what its rare words add up to; and per ending, the different rare words in training texts.

    ``rare`` has a row for each such word of each text. All rows of a word meet
    in one part. Rare words are rare by choice, so parts are even and each fits
    in memory.
    """
    parts = max(int(rare.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                rare.count() // RARE_ROWS_PER_PART + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
        if not read:
            return
        word, row, training, ending = map(np.concatenate, zip(*read, strict=True))
        _, first, which = np.unique(word, return_index=True, return_inverse=True)
        seen = np.bincount(which, training)
        texts, where = np.unique(row, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts), pa.nulls(len(texts), pa.int64()),
             pa.array(np.bincount(where, np.log10(seen + SMOOTHING)[which])),
             pa.array(np.bincount(where, seen[which] > 0).astype(np.int64))], ["row", "ending", "log_counts", "n"])
        endings = np.bincount(ending[first][seen > 0], minlength=1)
        found = np.flatnonzero(endings)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(found), pa.int64()), pa.array(found), pa.nulls(len(found), pa.float64()),
             pa.array(endings[found].astype(np.int64))], ["row", "ending", "log_counts", "n"])

    dealt = rare.select("word", "row", "training", "ending").repartition(parts, "word")
    return written(dealt.mapInArrow(count, "row long, ending long, log_counts double, n long"), "rare-words")


def score_texts(docs: DataFrame, held_out: Column, keep: list[str], text: str = "text") -> DataFrame:
    """Learn from the texts that aren't ``held_out`` and score every whole text.

    Adds to the ``keep`` columns: ``held_out``; ``n_tokens``, the words and one
    end; ``n_known``, those in training texts; ``train_tokens``; ``base_score``,
    the text's log10 probability by smoothed word counts; and ``score``, that by
    the class model. A null or empty text is its end alone. Repeated rows count
    and are scored each. Without training texts every token is unknown.
    """
    columns = [F.col(f"`{c}`") for c in keep]
    rows = docs.select(F.struct(*columns).alias("kept"), held_out.alias("held_out"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    model = fit_classes(rows.where("not held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        table, transitions = WordUnits(model.frequent), model.transitions()
        logs = np.r_[np.log10(model.counts + SMOOTHING), np.zeros(ENDINGS)]
        end = math.log10(model.texts + SMOOTHING)

        def read(text: bytes | None) -> tuple:
            words = split_words(text or b"")
            units = table.of(words)
            path = model.classes[np.concatenate([[table.end], units, [table.end]])]
            rare = np.flatnonzero(units >= table.frequent).tolist()
            return (len(words) + 1, len(words) - len(rare) + (model.texts > 0), float(logs[units].sum()) + end,
                    float(transitions[path[:-1], path[1:]].sum()), np.bincount(path[1:], minlength=CLASSES),
                    [xxh64_intdigest(words[i]) - (1 << 63) for i in rare], units[rare])

        return lambda texts: list(map(list, zip(*map(read, texts), strict=True)))

    results = {"n_tokens": LONG, "n_known": LONG, "log_counts": DOUBLE, "path": DOUBLE, "in_class": LONGS,
               "rare": LONGS, "endings": LONGS}
    read = written(map_texts(rows, ["kept", "held_out", "row"], results, start), "texts")
    rare = read.select("row", (~F.col("held_out")).cast("double").alias("training"),
                       F.explode(F.arrays_zip("rare", "endings")).alias("w")).select(
        F.col("w.rare").alias("word"), "row", "training", F.col("w.endings").alias("ending"))
    counted = _rare_counts(rare)

    # Different words, and tokens, per class; an ending stands for one unseen word, too.
    different = np.r_[np.ones(len(model.frequent)), np.zeros(ENDINGS + 1)]
    for found in counted.where("row is null").groupBy("ending").agg(F.sum("n").alias("n")).collect():
        different[found.ending] = found.n
    vocabulary = int(different.sum()) + (model.texts > 0)
    different[len(model.frequent):] += 1
    sizes = model.table.sum(axis=0) + SMOOTHING * np.bincount(model.classes, different, minlength=CLASSES)
    tokens = int(model.table.sum())
    base = math.log10(tokens + SMOOTHING * (vocabulary + 1))

    sums = counted.where("row is not null").groupBy("row").agg(
        F.sum("log_counts").alias("rare_logs"), F.sum("n").alias("rare_known"))
    logs = F.array(*[F.lit(float(v)) for v in np.log10(np.maximum(sizes, SMOOTHING))])
    shares = F.aggregate(F.zip_with("in_class", logs, lambda n, size: n * size), F.lit(0.0), lambda a, b: a + b)
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return read.join(sums, "row", "left").select(
        "kept.*", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (F.col("path") + log_counts - shares).alias("score"))
