"""Licence scan and text quality against plain counts."""

import re
from collections import Counter

import pytest

from posrent.llm import licenses, quality

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower_az(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_phrases_match_a_plain_search(odd_docs, odd_rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = Counter()
    for doc_id, text in odd_rows:
        words = word.findall(lower_az(text or ""))
        places = [i for phrase in licenses.FAMILY_PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        want[doc_id, len(words), len(places), min(places, default=None), max(places, default=None)] += 1
    found = licenses.scan_licenses(odd_docs, ["doc_id"]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word) for r in found) == want


def matched(template, text):
    automaton = licenses.TemplateAutomaton([("x", template)])
    return [(begin, end) for _, begin, end in automaton.matches(licenses.words_of(text.encode()))]


@pytest.mark.parametrize("text, places", [
    ("Copyright by Ann Lee. All rights reserved", [(0, 7)]),
    ("copyright ALL RIGHTS, reserved", [(0, 4)]),
    ("copyright by a b c d all rights reserved", []),  # one word too many
    ("copyright by Ann some rights reserved", []),
    ("copyright all rights reserved copyright all rights reserved", [(0, 4), (4, 8)]),
])
def test_optional_and_replaceable_regions(text, places):
    template = 'Copyright <<beginOptional>>by <<var;name="owner";words="1-3">> <<endOptional>>all rights reserved'
    assert matched(template, text) == places


def test_templates_must_be_well_formed():
    with pytest.raises(ValueError):
        matched('<<var;name="a";words="0-3">> word', "word")
    with pytest.raises(ValueError):
        matched("a <<beginOptional>>b", "a b")


def test_statement_adds_its_licence(odd_docs):
    found = {r.labels for r in licenses.scan_licenses(odd_docs, ["doc_id"]).where("doc_id = 6").collect()}
    assert found == {"mit"}


GNU_NOTICE = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1} as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version."""
CC_NOTICE = """This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this
license, visit http://creativecommons.org/licenses/ or send a letter to Creative Commons, PO Box 1866, Mountain View"""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


@pytest.mark.parametrize("notice, labels", [
    (f"{MIT_GRANT}\n\n{MIT_DISCLAIMER}", "mit"),
    # The JSON licence is the same but for one sentence, which is no part of MIT.
    (f"{MIT_GRANT}\n\nThe Software shall be used for Good, not Evil.\n\n{MIT_DISCLAIMER}", ""),
    ("""This is free and unencumbered software released into the public domain.

     Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
     or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""", "unlicense"),
    ("""This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
     which accompanies this distribution""", "epl-1.0"),
    ("""This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
     which is available at https://www.eclipse.org/legal/epl-2.0/""", "epl-2.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa-3.0"),
    ("This work is licensed under the Creative Commons Attribution 3.0 United States License.", "cc-by-3.0"),
    (GNU_NOTICE.format(";", "General Public License", ";", "2"), "gpl,gpl-2.0"),
    (GNU_NOTICE.format(":", "General Public License", ",", "3"), "gpl,gpl-3.0"),
    (GNU_NOTICE.format(";", "Library General Public License", ";", "2"), "lgpl-2.0"),
    (GNU_NOTICE.format(";", "Lesser General Public License", ";", "2.1"), "lgpl-2.1"),
    (GNU_NOTICE.format(":", "Lesser General Public License", ",", "3"), "lgpl-3.0"),
    (GNU_NOTICE.format(":", "Affero General Public License", ",", "3"), "agpl-3.0"),
    ("""This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
     Public License version 2 as published by the Free Software Foundation.""", "gpl,gpl-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    (CC_NOTICE.format("Attribution"), "cc-by-4.0"),
    (CC_NOTICE.format("Attribution-ShareAlike"), "cc-by-sa-4.0"),
    (CC_NOTICE.format("Attribution-NoDerivatives"), "cc-by-nd-4.0"),
    (CC_NOTICE.format("Attribution-NonCommercial"), "cc-by-nc-4.0"),
    (CC_NOTICE.format("Attribution-NonCommercial-ShareAlike"), "cc-by-nc-sa-4.0"),
    (CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives"), "cc-by-nc-nd-4.0"),
    ("""To the extent possible under law, the person who associated CC0 with this work has waived all copyright and
     related or neighboring rights to this work.""", "cc0-1.0"),
    ("""To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
     rights to this software to the public domain worldwide. This software is distributed without any warranty.""",
     "cc0-1.0"),
    ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
     not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "mpl-2.0"),
    ("""The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
     use this file except in compliance with the License.""", "mpl-1.1"),
])
def test_published_notices_tell_their_licence(notice, labels):
    wordings = [(label, t) for t, label in licenses.FAMILY_PHRASES.items()]
    wordings += [(label, t) for label, texts in licenses.LICENSE_TEMPLATES.items() for t in texts]
    found = licenses.TemplateAutomaton(wordings).matches(licenses.words_of(notice.encode()))
    assert ",".join(sorted({wordings[template][0] for template, _, _ in found})) == labels


def test_rule_counts_match_plain_counts(odd_rows):
    for _, text in [*odd_rows, (0, "a b c d e f a b c d e a b c d e\nx # $\n\nx # $")]:
        words = SPACED.findall(text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))
        assert quality.rule_counts((text or "").encode()) == want


def test_classifier_is_right_on_texts_it_never_saw(spark):
    # Invented texts: plain words against words with symbols stuck on.
    def text(n):
        words = [f"word{(n * 7 + k * k) % 91}" for k in range(40)]
        return " ".join(w + "$$$" for w in words) if n % 3 == 0 else " ".join(words)

    docs = spark.createDataFrame([(n, text(n)) for n in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 != 0)) for n in range(200)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = quality.score_quality(docs.where("doc_id >= 200"), model, ["doc_id"]).collect()
    right = sum((r.probability >= 0.5) == (r.doc_id % 3 != 0) for r in found)
    assert right >= 0.98 * len(found)


def test_without_two_kinds_of_labels_rules_decide(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality.fit_quality(odd_docs, labels) is None
    found = quality.score_quality(odd_docs, None, ["doc_id", "n_tokens"]).collect()
    assert len(found) == 11 and {r.n_tokens for r in found} == {"own"}
    assert {r.doc_id for r in found if r.kept} == {None, 1, 2}
    assert quality.score_quality(no_docs, None, ["doc_id"]).count() == 0
    assert licenses.scan_licenses(no_docs, ["doc_id"]).count() == 0
