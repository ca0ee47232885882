"""Token groups and id-pair counts against a plain version that compares all offsets."""

import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from posrent.llm import token_alignment
from posrent.llm.encoding import byte_letters


def plain_groups(a, b):
    """Groups of (id, end) lists, cut where both end."""
    common = sorted({end for _, end in a} & {end for _, end in b})
    groups = [([], []) for _ in common]
    for side, tokens in enumerate((a, b)):
        for i, end in tokens:
            groups[bisect_left(common, end)][side].append(i)
    return groups


class PlainTokenizers:
    def __init__(self, folder):
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.value = {letter: byte for byte, letter in enumerate(byte_letters())}

    def groups(self, text):
        if not text:
            return []
        found = self.a.encode(" " + text, add_special_tokens=False)
        spelt_a = [bytes(self.value[c] for c in self.a.id_to_token(i)) for i in found.ids]
        ids_b = self.b.encode(text)
        spelt_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, self.b.id_to_piece(i)) for i in ids_b)]
        if not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            return []
        return plain_groups(list(zip(found.ids, np.cumsum([len(p) for p in spelt_a]).tolist())),
                            list(zip(ids_b, np.cumsum([len(p) for p in spelt_b]).tolist())))


@pytest.mark.parametrize("remembered", [1 << 20, 20, 0])
def test_alignment_matches_the_plain_version(spark, odd_rows, no_docs, tokenizers_dir, monkeypatch, remembered):
    monkeypatch.setattr(token_alignment, "REMEMBERED_PAIRS", remembered)
    # Invented texts: other scripts, runs that the tokenizers cut differently, characters that one of them changes.
    rows = odd_rows + [(20, "日本語のテキスト 🙂🙂 mixed"), (21, " " * 300 + "x" + "=" * 500), (22, "ﬁne ½ ①"),
                       (23, "a b\tc\r\nd"), (24, "<s> </s> <0x41>")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row long").repartition(3)
    files = [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.score_links(token_alignment.align_tokens(docs, ["doc_id"], *files)).collect()

    plain = PlainTokenizers(tokenizers_dir)
    grouped = [(i, plain.groups(t)) for i, t in rows]
    links = [(i, groups, [(a, b) for ga, gb in groups for a in ga for b in gb]) for i, groups in grouped]
    docs_with = Counter(pair for _, _, pairs in links for pair in set(pairs))
    best = defaultdict(int)
    for (a, _), n in docs_with.items():
        best[a] = max(best[a], n)
    want = Counter(
        (i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(pairs),
         ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups),
         sum(docs_with[p] == best[p[0]] for p in pairs), sum(docs_with[p] for p in pairs))
        for i, groups, pairs in links)
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
                   for r in found) == want
    assert token_alignment.score_links(token_alignment.align_tokens(no_docs, ["doc_id"], *files)).count() == 0


def test_open_tokens_of_any_offsets():
    rng = np.random.default_rng(1)
    for share in (0.05, 0.5, 0.95):
        for _ in range(50):
            a, b = (np.r_[np.flatnonzero(rng.random(200) < share), 200] for _ in range(2))
            b = np.union1d(b, a[::2]) if share > 0.9 else b
            open_a, open_b = token_alignment.open_tokens(a, b)
            common = set(a.tolist()) & set(b.tolist())
            assert open_a == [i for i, end in enumerate(a.tolist()) if end not in common]
            assert open_b == [i for i, end in enumerate(b.tolist()) if end not in common]


def test_large_groups_are_counted_not_listed(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 200)
    ends = np.array([100, 300]), np.array([10, 200])
    listed = token_alignment.linked_pairs(a, b, *ends)
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 5_000)
    counted = token_alignment.linked_pairs(a, b, *ends)
    plain = Counter((x << 16 | y) for p, q, r, s in ((0, 100, 0, 10), (100, 300, 10, 200))
                    for x in a[p:q].tolist() for y in b[r:s].tolist())
    for pairs, times in (listed, counted):
        assert dict(zip(pairs.tolist(), times.tolist())) == plain
