"""Which tokens of two tokenizers cover the same text, and which pairs of ids go together in a corpus.

Both token sequences of a text are held as arrays of the byte offsets where
tokens end. Offsets where both end cut the text into groups. Most stretches are
one to one, so the arrays are compared at the current shift between them in steps
that double while they agree; only where they differ is a group worked out token
by token, which may change the shift.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.llm.encoding import ByteLevelEncoder
from posrent.llm.tables import BINARY, LONG, STRING, map_texts, slices, written

# Ids of both tokenizers fit in so many bits, so a pair fits in 32.
ID_BITS = 16
# Both arrays are first compared over so many tokens (a power of two).
FIRST_STEP = 8
# Links of groups with more are counted per pair of ids instead of being listed one by one.
LISTED_LINKS = 4096
# So many of the most frequent id pairs are sent to every worker (13 bytes each); the others are joined.
REMEMBERED_PAIRS = 1 << 20
# So many pairs are counted at once by a worker.
COUNTED_PAIRS = 4 << 20


def open_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """The tokens of each sequence that don't end a group. Both arrays ascend and have the same last offset."""
    a, b, n, width = ends_a.tolist(), ends_b.tolist(), len(ends_a), ends_a.itemsize
    raw_a, raw_b = ends_a.tobytes(), ends_b.tobytes()
    open_a, open_b = [], []
    # i is a place in A, and shift leads from there to the same place in B; both count bytes of the raw arrays.
    i, shift, end = 0, 0, n * width
    while True:
        step = FIRST_STEP * width
        while i < end and raw_a[i:i + step] == raw_b[i + shift:i + shift + step]:
            i += step
            step *= 2
        if i >= end:
            return open_a, open_b
        while step > width:
            step //= 2
            if raw_a[i:i + step] == raw_b[i + shift:i + shift + step]:
                i += step
        if i >= end:
            return open_a, open_b
        p, q = first_a, first_b = i // width, (i + shift) // width
        while (x := a[p]) != (y := b[q]):
            if x < y:
                p += 1
            else:
                q += 1
        open_a += range(first_a, p)
        open_b += range(first_b, q)
        i, shift = (p + 1) * width, (q - p) * width


def group_ends(open_tokens_: list[int], n: int) -> np.ndarray:
    """Where each group ends, in tokens, given those that don't end one."""
    closes = np.ones(n, bool)
    closes[open_tokens_] = False
    return np.flatnonzero(closes) + 1


def linked_pairs(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that share a group, as ``a << 16 | b``, and how many links each has."""
    n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    from_a, from_b = to_a - n_a, to_b - n_b
    links = n_a * n_b
    listed = np.flatnonzero(links <= LISTED_LINKS)
    of = np.repeat(listed, links[listed])
    place = np.arange(len(of)) - np.repeat(np.cumsum(links[listed]) - links[listed], links[listed])
    codes = a[from_a[of] + place // n_b[of]] << ID_BITS | b[from_b[of] + place % n_b[of]]
    pairs, times = np.unique(codes, return_counts=True)
    if len(listed) == len(links):
        return pairs, times
    total = Counter(dict(zip(pairs.tolist(), times.tolist())))
    for g in np.flatnonzero(links > LISTED_LINKS):
        ids_a, times_a = np.unique(a[from_a[g]:to_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[from_b[g]:to_b[g]], return_counts=True)
        total.update(dict(zip((ids_a[:, None] << ID_BITS | ids_b).ravel().tolist(),
                              (times_a[:, None] * times_b).ravel().tolist())))
    found = sorted(total.items())
    return np.array([p for p, _ in found]), np.array([t for _, t in found])


class TokenPair:
    """A byte-level tokenizer (A) and a SentencePiece model with byte fallback (B), applied to space + text.

    Special tokens are neither added nor recognised.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece

        self._a = ByteLevelEncoder(byte_level_json, special_as_text=True)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._text_a = self._a.token_bytes
        self._text_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(n) else piece.replace("▁", " ").encode()
                        for n, piece in enumerate(map(self._b.id_to_piece, range(self._b.vocab_size())))]
        self._length_a, self._length_b = (np.array([len(t) for t in texts]) for texts in (self._text_a, self._text_b))
        if max(len(self._text_a), len(self._text_b)) > 1 << ID_BITS:
            raise ValueError("a vocabulary has too many ids")
        # Each id as it is written: inside its side of a group, or last there.
        names = [(str(n), last) for side, last in ((self._text_a, "|"), (self._text_b, ";")) for n in range(len(side))]
        self._written = np.array([n + "," for n, _ in names] + [n + last for n, last in names], object)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of both tokenizers, or None for an empty text or where B changes or loses some of it."""
        spaced = [" " + text for text in texts]
        for text, b in zip(spaced, self._b.encode(texts, num_threads=1), strict=True):
            a, whole = self._a.encode(text).astype(np.int64), text.encode()
            # A has no normalisation, so its tokens always give the text back.
            lossless = len(whole) > 1 and b"".join(map(self._text_b.__getitem__, b)) == whole
            yield (a, np.array(b)) if lossless else None

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each group ends in both sequences, in tokens."""
        open_a, open_b = open_tokens(np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b]))
        return group_ends(open_a, len(a)), group_ends(open_b, len(b))

    def group_text(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, in order."""
        size = len(self._text_a) + len(self._text_b)
        names_a, names_b = a.copy(), b + len(self._text_a)
        names_a[to_a - 1] += size
        names_b[to_b - 1] += size
        names = np.empty(len(a) + len(b), np.int64)
        # A token comes behind the other side's tokens of the groups before, and those of B behind their own group's A.
        n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        names[np.arange(len(a)) + np.repeat(to_b - n_b, n_a)] = names_a
        names[np.arange(len(b)) + np.repeat(to_a, n_b)] = names_b
        return "".join(self._written[names].tolist())[:-1]


@lru_cache(maxsize=1)
def _shared_pair(byte_level_json: str, piece_model: bytes) -> TokenPair:
    """This Python process's tokenizers, kept from one task to the next."""
    return TokenPair(byte_level_json, piece_model)


def align_tokens(docs: DataFrame, keep: list[str], byte_level_path: str, piece_path: str) -> DataFrame:
    """The ``keep`` columns with both token counts, ``n_groups``, ``n_links`` and the ``groups`` of each text.

    ``pairs`` and ``times`` hold the distinct id pairs that share a group and
    their links, for :func:`score_links`. Texts that are null, empty, or changed
    by a tokenizer have no tokens: counts of zero and empty groups.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_path, "rb") as file:
        pieces = file.read()

    def start() -> Callable[[list[bytes | None]], list[list]]:
        tokenizers = _shared_pair(byte_level, pieces)

        def described(ids: tuple[np.ndarray, np.ndarray] | None) -> tuple:
            if ids is None:
                return 0, 0, 0, 0, "", b"", b""
            ends = tokenizers.align(*ids)
            pairs, times = linked_pairs(*ids, *ends)
            return (len(ids[0]), len(ids[1]), len(ends[0]), int(times.sum()), tokenizers.group_text(*ids, *ends),
                    pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes())

        def work(texts: list[bytes | None]) -> list[list]:
            decoded = [(text or b"").decode(errors="replace") for text in texts]
            return list(zip(*map(described, tokenizers.encode(decoded))))

        return work

    results = {"n_a": LONG, "n_b": LONG, "n_groups": LONG, "n_links": LONG, "groups": STRING,
               "pairs": BINARY, "times": BINARY}
    return map_texts(docs, keep, results, start)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair of ids counts as many documents as hold it linked, in the whole
    table. ``count_sum`` adds the counts of a text's links; ``n_best`` counts
    the links whose pair has the highest count of its A id, ties included.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = written(_pair_counts(rows), "token-pairs")
    common = counts.orderBy(F.desc("docs"), "pair").limit(REMEMBERED_PAIRS).select("pair", "docs", "best").toArrow()
    common = common.sort_by("pair")
    known, docs, best = (common[name].to_numpy() for name in ("pair", "docs", "best"))
    schema = "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for pairs, times in zip(batch["pairs"].to_pylist(), batch["times"].to_pylist()):
                pairs, times = np.frombuffer(pairs, "<u4").astype(np.int64), np.frombuffer(times, "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, links = at[found], times[found]
                made.append((int(links @ best[at]), int(links @ docs[at]),
                             [{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist())]))
            n_best, count_sum, rare = zip(*made) if made else ([], [], [])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                                              pa.array(rare, kind)], ["row", "n_best", "count_sum", "rare"])

    scored = written(rows.select("row", "pairs", "times").mapInArrow(score, schema), "scored-tokens")
    rest = (scored.select("row", F.inline("rare")).join(counts, "pair")
            .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum")))
    sums = (scored.select("row", "n_best", "count_sum").union(rest)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.drop("pairs", "times", "n_best", "count_sum").join(sums, "row").drop("row")


def _pair_counts(rows: DataFrame) -> DataFrame:
    """``(pair, docs, best)``: how many documents link each pair of ids, and whether that is its A id's highest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], ["pair", "docs"])

        held, size = [np.zeros(0, "<u4")], 0
        for batch in batches:
            for part in slices(batch):
                held += [np.frombuffer(pairs, "<u4") for pairs in part["pairs"].to_pylist()]
                size += part.nbytes // 4
                if size > COUNTED_PAIRS:
                    yield told()
                    held, size = [np.zeros(0, "<u4")], 0
        yield told()

    counts = (rows.select("pairs").mapInArrow(count, "pair long, docs long")
              .groupBy("pair").agg(F.sum("docs").alias("docs"))
              .withColumn("a", F.shiftright("pair", ID_BITS)))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    return counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
