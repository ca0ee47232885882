"""Whole-text encoding with tokenizer files.

Byte-level tokenizers are run by a library made for them. For tokenizers with
word ends, each distinct word is encoded once: a text is cut only where the
tokenizer's own split always falls, so the ids of the pieces, put together, are
the ids of the text, and a Python worker remembers the ids of the pieces it has
met, from one task to the next.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from itertools import islice

import numpy as np
import regex

# The characters with Unicode's White_Space property; Python's \s has four more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(rf"[^{_SPACE}]+")
# Also behind the one letter (a dotted I) that ends in a separate mark once it is lower case.
_PUNCTUATION_RUN = re.compile(r"(?:[^\w\s]|[_\u0130])[.,]\s")

MAX_REMEMBERED = 500_000

# The split of the tokenizer file with word ends, a text's pieces; what it doesn't match is dropped.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = regex.compile(WORD_SPLIT)
# The split of byte-level tokenizer files that ask for the standard one.
_BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(plain, map(chr, plain), strict=True))
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + n) for n, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class ByteLevelEncoder:
    """Encodes texts with a byte-level tokenizer file, without added special tokens.

    ``token_bytes`` holds the bytes that each id stands for. Special tokens spelled
    out in a text are recognised, as the file asks, unless ``special_as_text``.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        import tiktoken

        stated = json.loads(tokenizer_json)
        split = stated["pre_tokenizer"]
        if stated["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a byte-level tokenizer with the standard split")
        special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(value[letter] for letter in piece): number
                 for piece, number in stated["model"]["vocab"].items() if piece not in special}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for piece, number in [*ranks.items(), *((name.encode(), number) for name, number in special.items())]:
            self.token_bytes[number] = piece
        self._library = tiktoken.Encoding("byte level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self._allowed = set() if special_as_text else set(special)

    def encode(self, text: str) -> np.ndarray:
        return self._library.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())


def bare_pieces(text: str) -> list[str]:
    """For tokenizers that drop white space and case: the words in lower case (A-Z), most without their comma or stop.

    A comma or stop is a piece by itself behind a letter or digit; in a run of
    punctuation it isn't.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # Python's split takes these for white space
        return _WORDS.findall(text)
    if not _PUNCTUATION_RUN.search(text):
        text = text.replace(", ", " , ").replace(". ", " . ").replace(".\n", " .\n")
    return text.encode().lower().decode().split()


def require_word_split(stated: dict) -> None:
    """Refuse a tokenizer file whose texts would be cut or put in lower case in another way than here."""
    kinds = [step["type"] for step in stated["normalizer"]["normalizers"]]
    split = stated["pre_tokenizer"]["pretokenizers"][0]
    if kinds != ["NFC", "Replace", "Lowercase"] or split["pattern"] != {"Regex": WORD_SPLIT}:
        raise ValueError("the tokenizer file states another normalisation or split")


class WordMerges:
    """Encodes words with a tokenizer that marks word ends, by a merging library that knows bytes only.

    The mark is a byte that no UTF-8 text has. A last letter and its mark are one
    part from the start, so such pairs merge before all others.
    """

    _MARK = b"\xff"

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        stated = json.loads(tokenizer_json)
        require_word_split(stated)
        vocabulary, suffix = stated["model"]["vocab"], stated["model"]["end_of_word_suffix"]
        letters = byte_letters()
        value = {letter: byte for byte, letter in enumerate(letters)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in stated["model"]["merges"]]
        parts = dict.fromkeys([*letters, *(letter + suffix for letter in letters[:-1]), *merged])
        spelt = [bytes(value[letter] for letter in part.removesuffix(suffix)) + self._MARK * part.endswith(suffix)
                 for part in parts]
        self._ids = [vocabulary.get(part, -1) for part in parts]
        library = tiktoken.Encoding("word ends", pat_str=r"\S+", special_tokens={},
                                    mergeable_ranks={part: rank for rank, part in enumerate(spelt)})
        self._merge = library._core_bpe.encode_single_piece
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalise = self._tokenizer.normalizer.normalize_str

    def encode(self, piece: str) -> list[int]:
        """The ids of a piece without white space."""
        if not piece.isascii() and not piece.isprintable():  # whether a new character is a letter differs by library
            return self._tokenizer.encode(piece, add_special_tokens=False).ids
        plain = piece.lower() if piece.isascii() else self._normalise(piece)
        words = [plain] if plain.isalpha() else _WORD_SPLIT.findall(plain)
        return [self._ids[rank] for word in words for rank in self._merge(word.encode() + self._MARK)]


class _KnownWords(dict):
    """The packed ids of each piece met so far; a new piece is encoded when it is looked up."""

    def __init__(self, merges: WordMerges, known=()):
        super().__init__(known)
        self._merges = merges

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = _packed(self._merges.encode(piece))
        return ids


class WordEncoder:
    """Encodes texts to the bytes of their ids, four each, little-endian, with a tokenizer that drops white space.

    A text that may spell out a special token goes to the library whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = WordMerges(tokenizer_json)
        self._known = _KnownWords(self._merges)

    def encode(self, text: str) -> bytes:
        if len(self._known) > MAX_REMEMBERED:  # the frequent pieces came first
            self._known = _KnownWords(self._merges, islice(self._known.items(), MAX_REMEMBERED // 2))
        if "<|" in text:
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self._known.__getitem__, bare_pieces(text)))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def shared_word_encoder(tokenizer_json: str) -> WordEncoder:
    """This Python process's encoder for a tokenizer, so that later tasks find its words known."""
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def shared_byte_level_encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """This Python process's encoder for a tokenizer, as building one takes a second."""
    return ByteLevelEncoder(tokenizer_json)
