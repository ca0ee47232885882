"""Token files, packing, the round trip and the language model."""

import itertools
import math
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posrent.llm import class_model, packing, token_store, word_transducer
from posrent.session import run_folder


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_direct_codes_give_every_id():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 1 << b, 700, np.uint32) for b in (3, 8, 9, 16, 17, 31)] + [[2**32 - 1, 0]])
    codes = token_store.DirectCodes(token_store.encode_codes(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]
    assert len(token_store.DirectCodes(token_store.encode_codes(ids[:0]))) == 0
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_token_store_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizers_dir):
    tokenizer = f"{tokenizers_dir}/word_bpe_49k.json"
    path = run_folder(spark, "tokens")
    token_store.write_tokens(odd_docs, tokenizer, 2, path, segment_tokens=100)
    ids = {i: [*library_ids(tokenizer, t), 2] for i, t in odd_rows}
    start = 0
    for r in token_store.read_documents(spark, path).orderBy("start").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), checksum(ids[r.doc_id]))
        start += r.n_tokens
    assert start == sum(len(ids[i]) for i, _ in odd_rows)
    places = spark.createDataFrame([(7, 0), (7, 5), (8, 29_999), (4, 0), (4, 1)], "doc_id long, position long")
    found = {(r.doc_id, r.position): r.token_id for r in token_store.tokens_at(spark, path, places).collect()}
    assert found == {(i, p): ids[i][p] if p < len(ids[i]) else None for i, p in found} and len(found) == 5
    empty = run_folder(spark, "tokens")
    token_store.write_tokens(no_docs, tokenizer, 2, empty)
    assert token_store.read_documents(spark, empty).count() == 0


def test_packing_keeps_every_token_once(odd_docs, odd_rows, no_docs, tokenizers_dir):
    tokenizer = f"{tokenizers_dir}/byte_bpe_50k.json"
    found = packing.pack_documents(odd_docs, tokenizer, 2, max_tokens=64, group_pieces=100).collect()
    ids = {i: [*library_ids(tokenizer, t), 2] for i, t in odd_rows}
    assert sum(r.length for r in found) == sum(len(ids[i]) for i, _ in odd_rows)
    for r in found:
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
        assert r.length == 64 or r.piece == 0
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(no_docs, tokenizer, 2).count() == 0


def test_swaps_free_bins_that_best_fit_fills_badly():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3] * 10)  # best fit puts fours together, which leaves no room for a three
    bins, _ = packing.pack(lengths, 10)
    assert len(set(bins.tolist())) < len(set(packing.best_fit(lengths, 10).tolist()))
    assert np.bincount(bins, lengths).max() <= 10
    assert len(packing.pack(lengths[:0], 10)[0]) == 0


def test_round_trip_equals_the_library(odd_docs, odd_rows, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    want = Counter()
    for doc_id, text in odd_rows:
        ids = library_ids(path, text)
        decoded = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
        want[doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             sha256(decoded.encode()).hexdigest()] += 1
    found = word_transducer.encode_round_trip(odd_docs, path, ["doc_id", "n_tokens"], lexicon_words=20).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found) == want
    assert word_transducer.encode_round_trip(no_docs, path, ["doc_id"]).count() == 0


def test_words_merged_together_equal_the_library(tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    words = ["", "a", "unhappiness", "zq" * 300, "a" * 999, "É\u0301té", "\u0130x", "it's", "1234", "?!...", "日本語",
             "<|endoftext|>end", "<|", "\U0001f600"]
    with open(path, encoding="utf-8") as file:
        rules = word_transducer.MergeRules(file.read())
    assert rules.encode([w.encode() for w in words]) == [library_ids(path, w) for w in words]
    assert rules.encode([]) == []


def test_lexicon_knows_its_words_only():
    words = {w.encode(): [n, n + 1] for n, w in enumerate(["tax", "taxes", "axes", "box", "boxes", "é"])}
    lexicon = word_transducer.Lexicon(word_transducer.build_lexicon(words))
    asked = [*words, b"taxe", b"b", b"boxess", b"", b"z"]
    numbers = lexicon.find(asked).tolist()
    assert [lexicon.ids(n).tolist() if n >= 0 else None for n in numbers] == [*words.values()] + [None] * 5


def test_language_model(spark, odd_docs, no_docs):
    # Invented texts in two made-up languages, so that a word tells the class of the next.
    def text(n):
        return " ".join(f"{'ab'[n // 10 % 2]}{w}" for w in np.random.default_rng(n).integers(0, 40, 50))

    docs = spark.createDataFrame([(n, text(n)) for n in range(300)] + [(999, "never seen")], "doc_id long, text string")
    found = class_model.score_texts(docs, F.col("doc_id") % 10 == 9, ["doc_id"]).collect()
    counts = Counter(w for n in range(300) if n % 10 != 9 for w in [*text(n).split(), None])
    total, different = sum(counts.values()), len(counts)
    for r in found:
        words = [*(text(r.doc_id) if r.doc_id < 300 else "never seen").split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_model.score_texts(odd_docs, F.lit(False), ["doc_id", "score"]).count() == 11
    assert class_model.score_texts(odd_docs, F.lit(True), ["doc_id"]).agg(F.max("n_known")).first()[0] == 0
    assert class_model.score_texts(no_docs, F.lit(False), ["doc_id"]).count() == 0


def test_every_frequent_word_finds_its_class(spark):
    # Invented texts in two made-up languages of 600 words each, whose words end alike.
    def text(n):
        return " ".join(f"{'ab'[n % 2]}{w:03}" for w in np.random.default_rng(n).integers(0, 600, 100))

    docs = spark.createDataFrame([(n, text(n)) for n in range(600)], "doc_id long, text string")
    held = class_model.score_texts(docs, F.col("doc_id") >= 580, ["doc_id"]).where("held_out").collect()
    gained = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gained > 0.9 * math.log10(2)  # who knows the language has half the words to choose from


def test_packing_needs_the_fewest_sequences():
    rng = np.random.default_rng(4)
    cuts = np.sort(rng.integers(1, 100, (200, 2)), axis=1)
    lengths = np.c_[cuts[:, 0], cuts[:, 1] - cuts[:, 0], 100 - cuts[:, 1]].ravel()
    bins, _ = packing.pack(rng.permutation(lengths[lengths > 0]), 100)
    assert len(set(bins.tolist())) == 200  # the pieces were cut from 200 full sequences
    # Best fit takes three sequences here; one swap makes two do.
    assert len(set(packing.pack(np.array([5, 4, 4, 3, 2, 2]), 10)[0].tolist())) == 2


def test_no_exchange_between_sequences_is_left():
    rng = np.random.default_rng(8)
    for _ in range(20):
        lengths = rng.integers(25, 45, 30)
        bins, _ = packing.pack(lengths, 100)
        held = [lengths[bins == b].tolist() for b in set(bins.tolist())]
        assert all(sum(b) <= 100 for b in held)
        if len(held) == -(-int(lengths.sum()) // 100):
            continue
        for a, b in itertools.permutations(held, 2):
            for give, take in ((1, 0), (1, 1), (1, 2), (2, 1)):
                for given, taken in itertools.product(itertools.combinations(a, give), itertools.combinations(b, take)):
                    more = sum(given) - sum(taken)
                    x, y = sum(a) - more, sum(b) + more
                    assert max(x, y) > 100 or x * x + y * y <= sum(a) ** 2 + sum(b) ** 2
