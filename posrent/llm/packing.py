"""Best-fit packing of token sequences, improved by swaps between underfull bins.

Texts become token ids with an end id each. Only texts over the sequence length
are cut. Pieces go by best fit, the longest first; then local search moves
pieces out of the emptiest sequences, one at a time, one for one, one for two or
two for one. Each step makes the fuller of two sequences fuller, so the sum of
squared fills grows until sequences come free or nothing helps.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.llm.encoding import shared_byte_level_encoder
from posrent.llm.tables import LONGS, map_texts, written

MAX_TOKENS = 1024
# Pieces packed together. A group wastes at most its last sequence.
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: the fullest that has room for it, the longest pieces first."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # rooms: bit r is set if a bin has r tokens left
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[piece] = chosen
        if room > need:
            by_room[room - need].append(chosen)
            rooms |= 1 << (room - need)
    return bins


class SwapSearch:
    """Empties underfull bins by moving and swapping pieces; ``bins`` is changed in place.

    It ends when there are as few bins as the tokens need, or when no move or
    swap between two bins makes the sum of squared fills larger.
    """

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths, self.bins, self.capacity = lengths, bins, capacity
        self.fill = np.bincount(bins, lengths).astype(np.int64)

    def run(self) -> None:
        fewest = -(-int(self.lengths.sum()) // self.capacity)
        improved = True
        while improved:
            improved = False
            for donor in np.argsort(self.fill, kind="stable"):
                if np.count_nonzero(self.fill) <= fewest:
                    return
                while 0 < self.fill[donor] < self.capacity and self._step(donor):
                    improved = True

    def _step(self, donor: int) -> bool:
        room = np.where(self.fill > 0, self.capacity - self.fill, 0)
        room[donor] = 0
        # Squared fill grows if the donor gives more than it is ahead.
        ahead = np.maximum(self.fill[donor] - self.fill, 0)
        mine, mine_twice = self._kinds(np.flatnonzero(self.bins == donor))
        for piece in mine[::-1]:
            fits = np.flatnonzero((room >= self.lengths[piece]) & (ahead < self.lengths[piece]))
            if len(fits):
                self._move([piece], fits[np.argmin(room[fits])])
                return True
        others, others_twice = self._kinds(np.flatnonzero(room[self.bins] > 0))
        return (self._swap(donor, mine[::-1, None], others[:, None], room, ahead)
                or self._swap(donor, mine[::-1, None], self._pairs(others_twice), room, ahead)
                or self._swap(donor, self._pairs(mine_twice), others[:, None], room, ahead))

    def _kinds(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One piece of each length in each bin, and up to two, by bin and length. More would only repeat a swap."""
        pieces = pieces[np.lexsort((self.lengths[pieces], self.bins[pieces]))]
        kind = self.bins[pieces] * (self.capacity + 1) + self.lengths[pieces]
        first = np.r_[True, kind[1:] != kind[:-1]][:len(kind)]
        return pieces[first], pieces[first | np.r_[True, True, kind[2:] != kind[:-2]][:len(kind)]]

    def _pairs(self, pieces: np.ndarray) -> np.ndarray:
        """All pairs of ``pieces``, which are in order of bins, that share a bin."""
        found, apart = [np.empty((0, 2), np.int64)], 1
        while True:
            together = self.bins[pieces[apart:]] == self.bins[pieces[:-apart]]
            if not together.any():
                return np.concatenate(found)
            found.append(np.stack([pieces[:-apart][together], pieces[apart:][together]], axis=1))
            apart += 1

    def _swap(self, donor: int, given: np.ndarray, taken: np.ndarray, room: np.ndarray, ahead: np.ndarray) -> bool:
        """Swap the pieces of one row of ``given`` for one row of ``taken``, where that fills its bin up the most."""
        if not len(taken):
            return False
        size, bins = self.lengths[taken].sum(axis=1), self.bins[taken[:, 0]]
        least, most = size + ahead[bins], size + room[bins]
        for pieces, length in zip(given, self.lengths[given].sum(axis=1), strict=True):
            gain = np.where((length > least) & (length <= most), length - size, 0)
            best = int(np.argmax(gain))
            if gain[best] > 0:
                self._move(taken[best], donor)
                self._move(pieces, bins[best])
                return True
        return False

    def _move(self, pieces: Iterable[int], to: int) -> None:
        for piece in pieces:
            self.fill[self.bins[piece]] -= self.lengths[piece]
            self.fill[to] += self.lengths[piece]
            self.bins[piece] = to


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin, and its offset there."""
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return lengths, lengths
    bins = best_fit(lengths, capacity)
    SwapSearch(lengths, bins, capacity).run()
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, bins[order][1:] != bins[order][:-1]]
    offsets = np.empty_like(lengths)
    offsets[order] = before - before[first][np.cumsum(first) - 1]
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS,
                 text: str = "text") -> DataFrame:
    """Per piece of each text's ids: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A text over ``max_tokens`` gives full pieces, all but the first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encoder = shared_byte_level_encoder(tokenizer.value)

        def cut(text: bytes | None) -> tuple[list[int], list[int], list[int]]:
            ids = encoder.encode((text or b"").decode("utf-8", "replace")).astype("<u4").tobytes() + end
            first = (len(ids) // 4 - 1) % max_tokens + 1
            bounds = [0, *range(4 * first, len(ids) + 1, 4 * max_tokens)]
            view = memoryview(ids)
            return ([a // 4 for a in bounds[:-1]],
                    [(b - a) // 4 for a, b in zip(bounds, bounds[1:], strict=False)],
                    [crc32(view[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])

        def encode(texts: list[bytes | None]) -> list[list]:
            return list(map(list, zip(*map(cut, texts), strict=True)))

        return encode

    cut = map_texts(docs, ["doc_id"], {"starts": LONGS, "lengths": LONGS, "crcs": LONGS}, start, text)
    pieces = cut.select("doc_id", F.posexplode(F.arrays_zip("starts", "lengths", "crcs")).alias("piece", "p"))
    return pieces.select("doc_id", "piece", F.col("p.starts").alias("start"), F.col("p.lengths").alias("length"),
                         F.col("p.crcs").alias("ids_crc32"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS,
                   group_pieces: int = GROUP_PIECES, text: str = "text") -> DataFrame:
    """Where each piece of each text goes: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    Pieces are dealt evenly into groups of about ``group_pieces``, packed side
    by side, so no group grows with the input or with a hot key. A full piece is
    a sequence by itself. A null or empty text is its end id alone; repeated
    rows are packed each; an empty table gives an empty result.
    """
    pieces = written(token_pieces(docs, tokenizer_file, end_id, max_tokens, text), "pieces")
    full = pieces.where(F.col("length") == max_tokens).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < max_tokens)
    groups = max(1, round(short.count() / group_pieces))

    def pack_group(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack(pieces["length"].to_numpy(), max_tokens)
        return pieces.drop(columns="group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    dealt = short.withColumn("group", F.monotonically_increasing_id() % groups)
    packed = dealt.groupBy("group").applyInPandas(pack_group, full.schema)
    return full.union(packed)
