"""SimHash groups, vector groups, shared passages and components against brute force."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from posrent.llm import line_dedup, near_vectors, simhash
from posrent.functions.components import connected_components

from .conftest import PASSAGE


def plain_components(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(3)
    edges = [(i, i + 1) for i in range(100, 112)] + [(200, i) for i in range(201, 260)] + [(7, 7), (None, 8)]
    edges += [tuple(map(int, rng.integers(300, 360, 2))) for _ in range(30)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    want = plain_components({n for e in real for n in e}, real)
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_definition():
    for text in ("", "One", "one two", "a b c d e f g", "a b c a b c a b c É"):
        words = text.lower().split() if text.isascii() else text.replace("É", "É").split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == want


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_fingerprints_are_joined(spark, bits):
    rng = np.random.default_rng(bits)
    prints = {int(x) for x in rng.integers(-(1 << 63), 1 << 63, 40)}
    for value in list(prints):
        for _ in range(4):
            turned = value % (1 << 64)
            for bit in rng.choice(64, int(rng.integers(1, 4)), replace=False):
                turned ^= 1 << int(bit)
            prints.add(turned - (1 << 64) if turned >> 63 else turned)
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "simhash long"), bits).collect()

    def apart(a, b):
        return ((a ^ b) % (1 << 64)).bit_count()

    assert all(apart(r.a, r.b) <= bits for r in links)
    close = [(a, b) for a in prints for b in prints if a < b and apart(a, b) <= bits]
    assert plain_components(prints, [(r.a, r.b) for r in links]) == plain_components(prints, close)


def test_simhash_groups_of_odd_rows(odd_docs, no_docs):
    found = {}
    for r in simhash.simhash_groups(odd_docs).collect():
        found.setdefault(r.doc_id, []).append(r.component_id)
    assert found[6] == [6, 6] and found[9] == [8]
    assert found[3] == found[4] == found[5] == [3]  # texts without words
    assert found[None] == [None]
    assert simhash.simhash_groups(no_docs).count() == 0


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = [[float(x) for x in c + 0.12 * rng.normal(size=16)] for c in centres for _ in range(12)]
    rows = list(enumerate(vectors)) + [(900, vectors[0]), (901, None), (902, [0.0] * 16), (None, vectors[0]),
                                       (903, [float("nan")] * 16), (904, [None] + vectors[0][1:]), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(frame).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and i < 901}
    pairs = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.95]
    links = sum(found[i].n_links for i in usable) / 2
    assert 0.99 * len(pairs) <= links <= len(pairs)
    assert found[900].component_id == 0 and not found[900].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (901, 902, 903, 904, 905))
    assert found[None].n_links == 0
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0


def test_crowded_codes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    rng = np.random.default_rng(6)
    rows = [(n, [float(x) for x in 1 + 0.01 * rng.normal(size=8)]) for n in range(150)]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(149, 0)}


def test_only_the_earliest_copy_of_a_passage_stays(odd_docs, no_docs):
    gone = line_dedup.repeated_lines(odd_docs)
    left = line_dedup.without_lines(odd_docs, gone)
    assert left.columns == odd_docs.columns
    texts = {}
    for r in left.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert PASSAGE in texts[1][0] and texts[2] == ["other start\nother end"]
    assert texts[3] == [None] and texts[4] == [""] and len(texts[6]) == 2 and texts[9] == [""]
    assert line_dedup.without_lines(no_docs, line_dedup.repeated_lines(no_docs)).count() == 0


def test_blocks_in_another_order_are_found_too():
    a, b = list(range(1, 8)), list(range(11, 18))
    assert line_dedup.shared_lines(a + [99] + b, b + [77] + a, [10] * 15, 50) == [*range(7), *range(8, 15)]
    assert line_dedup.shared_lines(a[:4], a[:4], [10] * 4, 50) == []
    assert line_dedup.patience_matches([1, 2, 3, 4], [1, 9, 3, 4]) == [(0, 0), (2, 2), (3, 3)]


def test_every_line_of_a_shared_block_is_found(spark):
    rng = np.random.default_rng(11)
    lines = ["", *[" ".join(f"w{n}x{i}" for i in range(size)) for n, size in enumerate([1, 1, 2, 3, 4, 6, 9, 12])]]
    texts = [[lines[i] for i in rng.integers(0, len(lines), rng.integers(1, 9))] for _ in range(150)]
    texts += [[lines[-1]], [lines[-1], "tail"], [lines[-1], "tail", "more"], [lines[-1], "tail", "more"]]
    gone = {}
    for later, text in enumerate(texts):
        for earlier in texts[:later]:
            for i in range(len(earlier)):
                for j in range(len(text)):
                    size = 0
                    while i + size < len(earlier) and j + size < len(text) and earlier[i + size] == text[j + size]:
                        size += 1
                    if sum(len(line.split()) for line in text[j:j + size]) >= 10:
                        gone.setdefault(later, set()).update(k for k in range(j, j + size) if text[k])
    docs = spark.createDataFrame(list(enumerate(map("\n".join, texts))), "doc_id long, text string")
    found = {r.doc_id: {k for k in r.gone if texts[r.doc_id][k]} for r in line_dedup.repeated_lines(docs, 10).collect()}
    assert {doc: found_lines for doc, found_lines in found.items() if found_lines} == gone
