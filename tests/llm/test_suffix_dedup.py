"""Removal of repeated strings against a plain count of all strings."""

from collections import Counter

import numpy as np
import pytest

from posrent.llm import suffix_dedup


def plainly_cut(texts, width):
    times = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - width + 1):
            if times[t[i:i + width]] > 1:
                gone[i:i + width] = True
        yield (len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()),
               bytes(b for b, g in zip(t, gone) if not g))


def invented_texts(rng):
    """Invented texts that share passages, with runs of one letter, short periods, copies and near copies."""
    words = ["".join(rng.choice(list("abcé"), rng.integers(1, 6))) for _ in range(40)]
    passages = [" ".join(rng.choice(words, rng.integers(5, 40))) for _ in range(8)]
    texts = [" ".join([passages[p] if rng.random() < 0.5 else " ".join(rng.choice(words, 10))
                       for p in rng.integers(0, 8, rng.integers(1, 6))]) for _ in range(120)]
    return texts + texts[:5] + ["a" * 300, "ab" * 200, "x" + "a" * 90 + "b", "zyx" * 50, "z" * 41, "", "short"]


@pytest.mark.parametrize("crowded", [4 << 20, 3_000])
def test_repeated_strings_go_as_a_plain_count_says(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", crowded)
    texts = invented_texts(np.random.default_rng(4)) + [None]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, id string")
    found = suffix_dedup.without_repeats(docs.repartition(3), ["doc_id", "id"], width=40).collect()
    want = dict(enumerate(plainly_cut([(t or "").encode() for t in texts], 40)))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert len(found) == len(texts) and sum(removed > 0 for _, removed, _, _ in want.values()) > 50


def test_odd_rows(odd_docs, no_docs, odd_rows):
    found = suffix_dedup.without_repeats(odd_docs, ["doc_id"]).collect()
    want = Counter((n, *cut) for (n, _), cut in zip(odd_rows, plainly_cut([(t or "").encode() for _, t in odd_rows], 400)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert suffix_dedup.without_repeats(no_docs, ["doc_id"]).count() == 0


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(8)
    for letters in (b"ab", b"abcdefgh", bytes(range(256))):
        segments = [bytes(rng.choice(list(letters), rng.integers(20, 200)).astype(np.uint8)) for _ in range(30)]
        order, common = suffix_dedup.sorted_windows(segments, 20)
        joined = b"".join(segments)
        windows = [joined[i:i + 20] for i in order.tolist()]
        assert windows == sorted(windows) and len(windows) == sum(len(s) - 19 for s in segments)
        for a, b, n in zip(windows, windows[1:], common[1:].tolist()):
            assert a[:n] == b[:n] and (n == 20 or a[n] != b[n])


def test_long_texts_are_cut_alike(monkeypatch):
    text = bytes(np.random.default_rng(2).integers(97, 101, 5_000).astype(np.uint8))
    whole = [(key, start + n) for key, start, size in suffix_dedup.anchored_runs(text, 60, 15) for n in range(size)]
    monkeypatch.setattr(suffix_dedup, "HASHED_BYTES", 700)
    parts = [(key, start + n) for key, start, size in suffix_dedup.anchored_runs(text, 60, 15) for n in range(size)]
    assert parts == whole and [at for _, at in whole] == list(range(len(text) - 59))
