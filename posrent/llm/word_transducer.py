"""Tokenizer encoding and decoding with a transducer of frequent words.

The frequent words stand in a minimal acyclic automaton in which words share
both beginnings and endings. On its way through, a word adds up its own number,
and the number points to the word's token ids. The automaton is a few flat
arrays in one file, which every Python worker maps into memory. Other words are
merged from their bytes, by the tokenizer's own merge rules.
"""

from __future__ import annotations

import json
import tempfile
import unicodedata
from functools import lru_cache
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame

from posrent.llm.encoding import WORD_SPLIT, bare_pieces, byte_letters, require_word_split
from posrent.llm.tables import LONG, STRING, map_texts
from posrent.llm.words import frequent_words

LEXICON_WORDS = 50_000
MAX_REMEMBERED = 300_000
# Words are merged together up to so many bytes, the room for the longest counted for each.
MERGED_TOGETHER = 1 << 20

_PIECES = regex.compile(WORD_SPLIT)


class MergeRules:
    """Exact encoding of words by byte-pair merges, as a tokenizer file states them.

    Words are merged together, a step at a time in all of them.
    """

    def __init__(self, tokenizer_json: str):
        stated = json.loads(tokenizer_json)
        require_word_split(stated)
        model = stated["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Every part that can arise has a number; the last entry of _ids stands for no part.
        letters = byte_letters()
        last_letters = [letter + (model["end_of_word_suffix"] or "") for letter in letters]
        products = [left + right for left, right in merges]
        parts = dict.fromkeys([*letters, *last_letters, *products, *(p for pair in merges for p in pair)])
        number = {part: n for n, part in enumerate(parts)}
        self._ids = np.array([*(self.vocabulary.get(part, -1) for part in parts), -1])
        self._letters = np.array([number[x] for x in letters])
        self._last_letters = np.array([number[x] for x in last_letters])
        self._products = np.array([number[x] for x in products])
        pairs = np.array([number[left] << 32 | number[right] for left, right in merges])
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._merged: dict[str, list[int]] = {}

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each text; none may hold ASCII white space."""
        if len(self._merged) > MAX_REMEMBERED:
            self._merged.clear()
        cut = [self._cut(word.decode("utf-8", "replace")) for word in words]
        fresh = {piece for pieces in cut for piece in pieces if piece not in self._merged and piece not in self.special}
        group: list[str] = []
        for piece in sorted(fresh, key=len):
            if group and (len(group) + 1) * 4 * len(piece) > MERGED_TOGETHER:
                self._merge(group)
                group = []
            group.append(piece)
        if group:
            self._merge(group)
        special = {piece: [i] for piece, i in self.special.items()}
        return [[i for piece in pieces for i in special.get(piece) or self._merged[piece]] for pieces in cut]

    def _cut(self, text: str) -> list[str]:
        """Special tokens as they stand, and the pieces between them."""
        pieces: list[str] = []
        for part in self._special.split(text) if "<|" in text else [text]:
            if part in self.special:
                pieces.append(part)
                continue
            plain = part.lower() if part.isascii() else "".join(
                c.lower() for c in unicodedata.normalize("NFC", part))
            pieces += _PIECES.findall(plain)
        return pieces

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[found] == pairs, self._ranks[found], len(self._pairs))

    def _merge(self, pieces: list[str]) -> None:
        """Each step merges every piece's pair of lowest rank, the first of equals, until none has a rank."""
        coded = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        letters = np.frombuffer(b"".join(coded), np.uint8)
        parts = np.full((len(coded), int(lengths.max()) + 1), -1)
        parts[np.arange(parts.shape[1]) < lengths[:, None]] = self._letters[letters]
        parts[np.arange(len(coded)), lengths - 1] = self._last_letters[letters[np.cumsum(lengths) - 1]]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(coded))
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == len(self._pairs)
            if done.any():
                ids = self._ids[parts[done]]
                ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
                ids = ids[ids >= 0].tolist()
                for row, begin, end in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    self._merged[pieces[row]] = ids[begin:end]
                rows, parts, ranks, at, best = (x[~done] for x in (rows, parts, ranks, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            parts[every, at] = self._products[best]
            parts = _without(parts, at + 1)
            ranks = _without(ranks, at)
            ranks[every, at] = self._rank(parts[every, at], parts[every, at + 1])
            inner = every[at > 0]
            before = at[inner] - 1
            ranks[inner, before] = self._rank(parts[inner, before], parts[inner, before + 1])


def _without(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The table with one column taken out of each row."""
    keep = np.ones(table.shape, bool)
    keep[np.arange(len(table)), columns] = False
    return table[keep].reshape(len(table), -1)


def build_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The minimal automaton of ``words`` with their ids, as one block of arrays.

    Words are added in sorted order. What a word doesn't share with the next
    one is final: a state with the same ending and moves as an earlier one is
    replaced by it.
    """
    ordered = sorted(words)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # is a word's end; moves (byte, state), the last still open

    def close(depth: int, letters: bytes) -> None:
        while len(path) > depth + 1:
            ends, moves = path.pop()
            key = (ends, tuple(moves))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            path[-1][1].append((letters[len(path) - 1], register[key]))

    before = b""
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, before, strict=False)) if a != b),
                      min(len(word), len(before)))
        close(shared, before)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    close(0, before)
    states.append((path[0][0], tuple(path[0][1])))

    # Words below each state: a move skips the words that sort before it, so the skips add up to the word's number.
    below = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for state, (ends, moves) in enumerate(states):
        seen = int(ends)
        for letter, target in moves:
            keys.append(state << 8 | letter)
            targets.append(target)
            skips.append(seen)
            seen += int(below[target])
        below[state] = seen
    outputs = [words[w] for w in ordered]
    arrays = [np.array(keys, "<i8"), np.array(targets, "<i8"), np.array(skips, "<i8"),
              np.array([ends for ends, _ in states], "<i8"), np.cumsum([0, *map(len, outputs)]).astype("<i8"),
              np.array([i for ids in outputs for i in ids], "<i8")]
    return np.array([len(a) for a in arrays], "<i8").tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """A built lexicon, mapped from a file of this process that has no name and goes with it."""

    def __init__(self, data: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(data)
        self._file.flush()
        mapped = np.memmap(self._file, "<i8", "r")
        bounds = np.cumsum([6, *mapped[:6]])
        self._keys, self._targets, self._skips, self._ends, self._starts, self._ids = (
            mapped[a:b] for a, b in zip(bounds, bounds[1:], strict=False))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1. All words take a step at a time together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        numbers = np.zeros(len(words), np.int64)
        at = np.full(len(words), len(self._ends) - 1)
        alive = np.arange(len(words))
        for step in range(int(lengths.max(initial=0))):
            alive = alive[lengths[alive] > step]
            if not len(alive) or not len(self._keys):
                break
            keys = at[alive] << 8 | letters[begins[alive] + step]
            moves = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[moves] == keys
            at[alive[~known]] = -1
            alive, moves = alive[known], moves[known]
            numbers[alive] += self._skips[moves]
            at[alive] = self._targets[moves]
        found = at >= 0
        found[found] = self._ends[at[found]] > 0
        if not len(self._keys):
            found &= lengths == 0
        return np.where(found, numbers, -1)

    def ids(self, number: int) -> np.ndarray:
        return self._ids[self._starts[number]:self._starts[number + 1]]


def cut_words(text: bytes) -> list[str]:
    """A text's words; if it may spell out a special token, as they stand."""
    plain = text.decode("utf-8", "replace")
    return plain.split() if "<|" in plain else bare_pieces(plain)


class TransducerCodec:
    """Encodes and decodes texts with a lexicon, and the merge rules for other words."""

    def __init__(self, tokenizer_json: str, lexicon: bytes):
        self._rules = MergeRules(tokenizer_json)
        self._lexicon = Lexicon(lexicon)
        self._tokens = {i: t.encode() for t, i in (self._rules.vocabulary | self._rules.special).items()}
        self._known: dict[int, tuple[bytes, bytes]] = {}
        self._others: dict[str, tuple[bytes, bytes]] = {}

    def _both(self, ids: list[int]) -> tuple[bytes, bytes]:
        """A word's ids, four bytes each, and its decoded text with a space before each token."""
        return np.array(ids, "<u4").tobytes(), b"".join(b" " + self._tokens[i] for i in ids)

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Per text the bytes of its ids, little-endian, and the text that they decode to."""
        cut = [cut_words(text) for text in texts]
        words = list({word for one in cut for word in one})
        coded = [word.encode() for word in words]
        if len(self._others) > MAX_REMEMBERED:
            self._others.clear()
        numbers = self._lexicon.find(coded).tolist()
        unseen = [word for word, number in zip(words, numbers, strict=True)
                  if number < 0 and word not in self._others]
        self._others.update(zip(unseen, map(self._both, self._rules.encode([w.encode() for w in unseen])), strict=True))
        known: dict[str, tuple[bytes, bytes]] = {}
        for word, number in zip(words, numbers, strict=True):
            if number < 0:
                known[word] = self._others[word]
                continue
            if number not in self._known:
                self._known[number] = self._both(self._lexicon.ids(number).tolist())
            known[word] = self._known[number]
        found = [[known[word] for word in one] for one in cut]
        return [(b"".join([f[0] for f in one]), b"".join([f[1] for f in one])[1:]) for one in found]


@lru_cache(maxsize=1)
def _shared_codec(tokenizer_json: str, lexicon: bytes) -> TransducerCodec:
    return TransducerCodec(tokenizer_json, lexicon)


def encode_round_trip(docs: DataFrame, tokenizer_file: str, keep: list[str], lexicon_words: int = LEXICON_WORDS,
                      text: str = "text") -> DataFrame:
    """Encode and decode every whole text: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first hash is of the ids as little-endian unsigned 32-bit integers, the
    second of the decoded text, tokens joined by spaces, as the tokenizer has no
    decoder. A null or empty text has no ids and decodes to nothing. The corpus'
    ``lexicon_words`` most frequent words go through the transducer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rules = MergeRules(tokenizer)
    words = frequent_words(docs, cut_words, lexicon_words, text)
    lexicon = build_lexicon(dict(zip(words, rules.encode(words), strict=True)))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, lexicon))

    def start():
        codec = _shared_codec(*shared.value)

        def digest(texts: list[bytes | None]) -> list[list]:
            coded = codec.encode([t or b"" for t in texts])
            return [[len(ids) // 4 for ids, _ in coded], [sha256(ids).hexdigest() for ids, _ in coded],
                    [sha256(decoded).hexdigest() for _, decoded in coded]]

        return digest

    return map_texts(docs, keep, {"n_tokens": LONG, "ids_sha256": STRING, "decoded_sha256": STRING}, start, text)
