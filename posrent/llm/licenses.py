"""Licence scan: licence wording as templates, matched word by word with an automaton.

A template is licence text with two kinds of mark-up. What stands between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing; a
``<<var;name="owner";words="0-12">>`` stands for any words, as many as it says.
All other words are mandatory and must match exactly. Case, punctuation and
line breaks don't count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from posrent.llm.tables import DOUBLE, LONG, STRING, map_texts

# Words are runs of digits, a-z and any character beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_MARKUP = re.compile(r'<<(beginOptional|endOptional|var;name="[^"]*";words="(\d+)-(\d+)")>>')

# Names of licences as they are mentioned in passing, with the family they belong to.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_FSF = "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
_LATER = "<<beginOptional>>, or <<beginOptional>>(at your option) <<endOptional>>any later version<<endOptional>>"


def _gnu(name: str, version: str) -> list[str]:
    """How files are put under a GNU licence, this version only or later ones, too."""
    return [
        f"""under the terms of the {name}{_FSF}<<beginOptional>>; either<<endOptional>> version {version} of the
        License{_LATER}""",
        f"""under the terms of the {name}<<beginOptional>>,<<endOptional>> version {version}{_FSF}{_LATER}""",
        f"under the terms of version {version} of the {name}{_FSF}{_LATER}",
    ]


def _creative_commons(name: str) -> list[str]:
    """The notice of a Creative Commons licence in version 4.0, as its publisher words it."""
    return [
        f"""<<beginOptional>>This work is <<endOptional>>licensed under <<beginOptional>>a <<endOptional>>
        <<beginOptional>>the <<endOptional>><<beginOptional>>Creative Commons <<endOptional>>{name} 4.0
        International<<beginOptional>> Public<<endOptional>><<beginOptional>> License<<endOptional>>""",
    ]


def _eclipse(version: str) -> list[str]:
    """How files are put under an Eclipse licence; its version is written in several ways."""
    grant = "made available under the terms of the Eclipse Public License"
    return [f"{grant} v{version}.0",
            f"{grant}<<beginOptional>> v.<<endOptional>><<beginOptional>> version<<endOptional>> {version}.0"]


def _creative_commons_3(name: str) -> list[str]:
    """The notice of a Creative Commons licence in version 3.0, unported or for one country."""
    return [
        f"""licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>Creative Commons {name} 3.0
        <<var;name="jurisdiction";words="0-3">> License""",
    ]


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    <<beginOptional>>2. <<endOptional>>Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="holder";words="1-20">> "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name="liable";words="1-20">> BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licence statements and grants by the licence they put a text under.
LICENSE_TEMPLATES = {
    "agpl-3.0": _gnu("GNU Affero General Public License", "3"),
    "apache-2.0": [
        """Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License"); you may not use this
        file except in compliance with the License<<endOptional>>""",
    ],
    "cc-by-4.0": [
        """Licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>Creative Commons Attribution
        <<endOptional>>CC BY 4.0""",
        *_creative_commons("Attribution"),
    ],
    "cc-by-nc-4.0": [
        "Licensed under <<beginOptional>>a <<endOptional>>CC BY-NC 4.0",
        *_creative_commons("Attribution-NonCommercial"),
    ],
    "cc-by-nc-nd-4.0": [
        "Licensed under <<beginOptional>>a <<endOptional>>CC BY-NC-ND 4.0",
        *_creative_commons("Attribution-NonCommercial-NoDerivatives"),
    ],
    "cc-by-nc-sa-4.0": [
        "Licensed under <<beginOptional>>a <<endOptional>>CC BY-NC-SA 4.0",
        *_creative_commons("Attribution-NonCommercial-ShareAlike"),
    ],
    "cc-by-nd-4.0": [
        "Licensed under <<beginOptional>>a <<endOptional>>CC BY-ND 4.0",
        *_creative_commons("Attribution-NoDerivatives"),
    ],
    "cc-by-sa-4.0": [
        "Licensed under <<beginOptional>>a <<endOptional>>CC BY-SA 4.0",
        *_creative_commons("Attribution-ShareAlike"),
    ],
    "cc0-1.0": [
        """To the extent possible under law, <<var;name="owner";words="1-20">> waived all copyright and related or
        neighboring rights to""",
        """To the extent possible under law, <<var;name="owner";words="1-20">> dedicated all copyright and related
        and neighboring rights to <<var;name="work";words="1-20">> to the public domain worldwide""",
        """<<beginOptional>>licensed under <<endOptional>><<beginOptional>>marked with <<endOptional>>CC0 1.0
        <<beginOptional>>Universal<<endOptional>>""",
    ],
    "cc-by-3.0": _creative_commons_3("Attribution"),
    "cc-by-nc-3.0": _creative_commons_3("Attribution-NonCommercial"),
    "cc-by-nc-nd-3.0": _creative_commons_3("Attribution-NonCommercial-NoDerivs"),
    "cc-by-nc-sa-3.0": _creative_commons_3("Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd-3.0": _creative_commons_3("Attribution-NoDerivs"),
    "cc-by-sa-3.0": _creative_commons_3("Attribution-ShareAlike"),
    "epl-1.0": _eclipse("1"),
    "epl-2.0": _eclipse("2"),
    "gpl-2.0": [
        """licensed under the GNU General Public License<<beginOptional>> as published by the Free Software
        Foundation<<endOptional>><<beginOptional>>,<<endOptional>> version 2""",
        *_gnu("GNU General Public License", "2"),
    ],
    "gpl-3.0": [
        """licensed under the GNU General Public License<<beginOptional>> as published by the Free Software
        Foundation<<endOptional>>, version 3""",
        *_gnu("GNU General Public License", "3"),
    ],
    "lgpl-2.0": _gnu("GNU Library General Public License", "2"),
    "lgpl-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu("GNU Lesser General Public License", "3"),
    "mit": [
        """<<beginOptional>>Released <<endOptional>><<beginOptional>>Licensed <<endOptional>>under the MIT License""",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL <<var;name="holders";words="1-20">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "mpl-1.1": [
        """The contents of this file are subject to the Mozilla Public License Version 1.1<<beginOptional>> (the
        "License"); you may not use this file except in compliance with the License<<endOptional>>""",
    ],
    "mpl-2.0": [
        """subject to the terms of the Mozilla Public License, v. 2.0<<beginOptional>>. If a copy of the MPL was not
        distributed with this file, You can obtain one at<<endOptional>>""",
    ],
    "bsd-2-clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "bsd-3-clause": [
        f"""{_BSD_CONDITIONS} <<beginOptional>>3. <<endOptional>>Neither the name of <<var;name="owner";words="1-20">> nor
        the names of <<var;name="others";words="1-3">> may be used to endorse or promote products derived from this
        software without specific prior written permission. {_BSD_DISCLAIMER}""",
    ],
    "isc": [
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";words="1-20">> DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
        EVENT SHALL <<var;name="liable";words="1-20">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    ],
    "unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
        any purpose, commercial or non-commercial, and by any means.""",
    ],
}

ANY = None


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split() if text else []


@dataclass
class TemplateAutomaton:
    """All templates in one automaton over words, made deterministic as texts need it.

    ``templates`` are (label, text) pairs. A template must begin with a word,
    mandatory or optional, not with a replaceable region.
    """

    templates: list[tuple[str, str]]
    _moves: list[dict[bytes | None, set[int]]] = field(default_factory=list)
    _skips: list[set[int]] = field(default_factory=list)
    _accepts: dict[int, int] = field(default_factory=dict)
    _numbers: dict[frozenset, int] = field(default_factory=dict)
    _sets: list[frozenset] = field(default_factory=list)
    _next: list[dict[bytes, int]] = field(default_factory=list)
    _other: list[int | None] = field(default_factory=list)
    _ends: list[tuple[int, ...]] = field(default_factory=list)

    def __post_init__(self) -> None:
        start = self._state()
        for number, (_, text) in enumerate(self.templates):
            self._accepts[self._compile(start, text)] = number
        if self._reached(frozenset([start]), ANY):
            raise ValueError("a template begins with a replaceable region")
        self._number(frozenset())  # 0: no match any more
        self._start = self._number(self._closed({start}))
        self.first_words = {w for s in self._closed({start}) for w in self._moves[s]}

    def _state(self) -> int:
        self._moves.append({})
        self._skips.append(set())
        return len(self._moves) - 1

    def _compile(self, at: int, text: str) -> int:
        opened: list[int] = []
        position = 0
        for mark in [*_MARKUP.finditer(text), None]:
            for word in words_of(text[position:mark.start() if mark else None].encode()):
                after = self._state()
                self._moves[at].setdefault(word, set()).add(after)
                at = after
            if mark is None:
                break
            position = mark.end()
            if mark[1] == "beginOptional":
                at = self._skip(at)
                opened.append(at)
            elif mark[1] == "endOptional":
                at = self._skip(at)
                self._skips[opened.pop()].add(at)
            else:
                fewest, most = int(mark[2]), int(mark[3])
                end = self._state()
                for n in range(most + 1):
                    if n >= fewest:
                        self._skips[at].add(end)
                    if n < most:
                        after = self._state()
                        self._moves[at].setdefault(ANY, set()).add(after)
                        at = after
                at = end
        if opened:
            raise ValueError("an optional region is not closed")
        return at

    def _skip(self, at: int) -> int:
        after = self._state()
        self._skips[at].add(after)
        return after

    def _closed(self, states: set[int]) -> frozenset:
        found, left = set(states), list(states)
        while left:
            for s in self._skips[left.pop()] - found:
                found.add(s)
                left.append(s)
        return frozenset(found)

    def _reached(self, states: frozenset, word: bytes | None) -> frozenset:
        after: set[int] = set()
        for s in self._closed(set(states)):
            after |= self._moves[s].get(word, set()) | self._moves[s].get(ANY, set())
        return self._closed(after)

    def _number(self, states: frozenset) -> int:
        if states not in self._numbers:
            self._numbers[states] = len(self._sets)
            self._sets.append(states)
            self._next.append({})
            self._other.append(None)
            self._ends.append(tuple(sorted(self._accepts[s] for s in states if s in self._accepts)))
        return self._numbers[states]

    def _step(self, at: int, word: bytes) -> int:
        if any(word in self._moves[s] for s in self._sets[at]):
            self._next[at][word] = after = self._number(self._reached(self._sets[at], word))
            return after
        if self._other[at] is None:
            self._other[at] = self._number(self._reached(self._sets[at], ANY))
        return self._other[at]

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, end) of every place where a template matches, its longest match there."""
        found = []
        first, steps, ends = self.first_words, self._next, self._ends
        for begin in [i for i, word in enumerate(words) if word in first]:
            at, i, longest = self._start, begin, {}
            while at and i < len(words):
                word = words[i]
                at = steps[at].get(word) if word in steps[at] else self._step(at, word)
                i += 1
                for template in ends[at]:
                    longest[template] = i
            found += [(template, begin, end) for template, end in longest.items()]
        return found


def scan_licenses(docs: DataFrame, keep: list[str], phrases: dict[str, str] | None = None,
                  templates: dict[str, list[str]] | None = None, text: str = "text") -> DataFrame:
    """Licence mentions and statements in each whole text.

    Adds to the ``keep`` columns: ``n_words``; ``n_base``, the places where a
    family phrase stands; ``first_word`` and ``last_word``, the first and last
    such place counted in words (null without any); ``base_labels``, the
    families; ``labels``, these and the licences whose template matches; and
    ``score``, the share of the words that stand inside matched wording. A null
    or empty text has no words, no labels and score 0. Repeated rows each get
    their own result.
    """
    phrases = FAMILY_PHRASES if phrases is None else phrases
    templates = LICENSE_TEMPLATES if templates is None else templates
    wordings = [(label, t) for t, label in phrases.items()]
    wordings += [(label, t) for label, texts in templates.items() for t in texts]

    def start():
        automaton = TemplateAutomaton(wordings)

        def scan(text: bytes | None) -> tuple:
            words = words_of(text)
            matches = automaton.matches(words)
            places = sorted(begin for template, begin, _ in matches if template < len(phrases))
            families = {wordings[template][0] for template, _, _ in matches if template < len(phrases)}
            inside = {i for _, begin, end in matches for i in range(begin, end)}
            labels = families | {wordings[template][0] for template, _, _ in matches}
            return (len(words), len(places), places[0] if places else None, places[-1] if places else None,
                    ",".join(sorted(families)), ",".join(sorted(labels)), len(inside) / max(1, len(words)))

        return lambda texts: list(map(list, zip(*map(scan, texts), strict=True)))

    results = {"n_words": LONG, "n_base": LONG, "first_word": LONG, "last_word": LONG,
               "base_labels": STRING, "labels": STRING, "score": DOUBLE}
    return map_texts(docs, keep, results, start, text)
