"""Fill-in-the-middle training texts, arranged with a piece table.

A text is cut into prefix, middle and suffix, and a model learns to write the
middle from both sides. Text is never copied to arrange it: a document is a list
of pieces, each a range of an immutable buffer (the text or the sentinels).
Cutting splits a piece, arranging permutes the list, hashing reads the ranges.

An arranged text starts with ``<P>`` (psm: prefix, suffix, middle) or ``<S>``
(spm: suffix, prefix, middle). Each sentinel stands once in it, so the
arrangement can be undone from the text and its form alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.llm.tables import LONG, STRING, map_columns

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
# Of 100 texts, so many stay plain; of 100 arranged ones, so many take the order suffix, prefix, middle.
PLAIN_SHARE, SPM_SHARE = 10, 20
# Where the prefix, the middle and the suffix come in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class Piece:
    """A range of an immutable buffer."""

    buffer: bytes
    start: int
    end: int

    def cut(self, places: list[int]) -> list[Piece]:
        """The piece split at ``places``, counted from its start, in ascending order."""
        edges = [self.start, *(self.start + p for p in places), self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start:self.end]


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


_SENTINEL_PIECES = tuple(map(whole, SENTINELS))


def digest(pieces: list[Piece]) -> str:
    """The hex SHA-256 of the pieces' text, read range by range."""
    made = hashlib.sha256()
    for piece in pieces:
        made.update(piece.view())
    return made.hexdigest()


def text_of(pieces: list[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def token_starts(text: bytes) -> np.ndarray:
    """Where each run of letters A-Z and a-z, and each other character, starts in a UTF-8 text."""
    units = np.frombuffer(text, np.uint8)
    letter = ((units | 32) >= 97) & ((units | 32) <= 122)
    starts = (units & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def arrange(text: bytes, draws: tuple[int, int, int, int]) -> tuple[int, str, list[Piece], list[Piece]]:
    """The text's token count, form, parts (prefix, middle, suffix; none if plain) and arranged pieces.

    The first two ``draws`` choose the cuts, the third whether the text stays
    plain, the fourth the order. Empty texts and those that hold a sentinel
    always stay plain.
    """
    starts = token_starts(text)
    n = len(starts)
    if not text or draws[2] % 100 >= 100 - PLAIN_SHARE or any(s in text for s in SENTINELS):
        return n, "plain", [], [whole(text)]
    edges = [*starts.tolist(), len(text)]
    parts = whole(text).cut(sorted(edges[draw % (n + 1)] for draw in draws[:2]))
    form = "spm" if draws[3] % 100 < SPM_SHARE else "psm"
    marked = list(zip((_SENTINEL_PIECES[0], _SENTINEL_PIECES[2], _SENTINEL_PIECES[1]), parts))
    return n, form, parts, [piece for part in ORDERS[form] for piece in marked[part]]


def restore(arranged: bytes, form: str) -> list[Piece]:
    """The pieces of the original text, cut from the arranged one and put back in order."""
    if form == "plain":
        return [whole(arranged)]
    first, second, third = ((PREFIX, MIDDLE, SUFFIX)[part] for part in ORDERS[form])
    a, b = arranged.index(second), arranged.index(third)
    # Sentinel and text in turn; the texts come in the form's order.
    texts = whole(arranged).cut([len(first), a, a + len(second), b, b + len(third)])[1::2]
    return [texts[ORDERS[form].index(part)] for part in range(3)]


def characters(piece: Piece) -> int:
    units = np.frombuffer(piece.buffer, np.uint8)[piece.start:piece.end]
    return int(np.count_nonzero((units & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, keep: list[str], seed: int = 1, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The ``keep`` columns with each text's ``n`` tokens, ``form``, part lengths, ``arranged`` text and its hash.

    The cuts are drawn from a hash of ``seed`` and the id, so a rerun gives the
    same texts. A null text counts as empty, a null id as an empty one; repeated
    rows each get a row. Kept columns named like a result give way to it.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    results = {"n": LONG, "form": STRING, "prefix_chars": LONG, "middle_chars": LONG,
               "arranged": STRING, "output_sha256": STRING}

    def work(texts: list[bytes | None], hashes: list[str]) -> Iterator[tuple]:
        for body, drawn in zip(texts, hashes):
            draws = tuple(int(drawn[at:at + 8], 16) for at in range(0, 32, 8))
            n, form, parts, pieces = arrange(body or b"", draws)
            sizes = [characters(part) for part in parts[:2]] or [None, None]
            yield n, form, *sizes, text_of(pieces), digest(pieces)

    keep = [c for c in keep if c not in results]
    given = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").cast("binary").alias("given text"),
                        hashed.alias("drawn from"))
    return map_columns(given, keep, ["given text", "drawn from"], results, work)


def restore_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of arranged texts with the original ``restored`` text and its hash."""
    def work(texts: list[bytes], forms: list[str]) -> Iterator[tuple]:
        for arranged, form in zip(texts, forms):
            pieces = restore(arranged, form)
            yield text_of(pieces), digest(pieces)

    return map_columns(docs.withColumn("arranged text", F.col("arranged").cast("binary")), keep,
                       ["arranged text", "form"], {"restored": STRING, "restored_sha256": STRING}, work)
