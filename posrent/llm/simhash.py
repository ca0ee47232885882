"""SimHash near-duplicates, found with a multi-index over fingerprint segments.

A fingerprint has 64 bits. It is cut into segments with a table each. A table
lists every fingerprint under the values within a small Hamming ball of its
segment, next to the untouched other segments. Two fingerprints that differ in
twice the ball's radius or less meet under some value, and a table's entry holds
only fingerprints that close to it: at most 65 for radius one, however many near
copies there are. So the links grow with the number of different fingerprints,
not with the square of a group's size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from posrent.functions.components import connected_components
from posrent.llm.tables import LONG, map_texts, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 4
BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:len(words) - max(0, min(shingle_words, len(words)) - 1) + i]
            for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*runs, strict=True))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(runs[0]))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS,
                 text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``simhash``, the fingerprint of each whole text's word shingles."""
    def start():
        return lambda texts: [[fingerprint(t or b"", shingle_words) for t in texts]]

    return map_texts(docs, keep, {"simhash": LONG}, start, text)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints(simhash)`` that differ in ``max_bits`` bits or fewer.

    Not every close pair is listed, but any two are joined through links
    between fingerprints that are as close. ``prints`` must be distinct.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are matched at 0 to 2 differing bits")
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    width = BITS // segments
    # The ball of radius one in each segment: the value itself and each of its bits turned.
    tables = [F.array(*[F.col("simhash").bitwiseXOR(F.lit(_signed(1 << bit)))
                        for bit in range(s * width, (s + 1) * width)]) for s in range(segments)]
    codes = prints.select("simhash", F.explode(F.concat(F.array("simhash"), *tables)).alias("code"))
    if max_bits == 1:  # two fingerprints in an entry may be two bits apart; the entry's own value is one from each
        return codes.join(prints.select(F.col("simhash").alias("code")), "code").where("simhash <> code").select(
            F.col("simhash").alias("a"), F.col("code").alias("b"))
    before = F.lag("simhash").over(Window.partitionBy("code").orderBy("simhash"))
    matches = codes.select(F.col("simhash").alias("a"), before.alias("b")).where("b is not null")
    return matches.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``simhash`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` that links lead to, a
    document's own included. Null, empty and blank texts have fingerprint 0 and
    are linked like others. Documents with a null id take part in links and are
    never a component's smallest, unless all ids there are null. Exact copies
    share one fingerprint, which is compared once.
    """
    marked = written(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                     .transform(lambda d: fingerprints(d, ["doc_id"], shingle_words)), "simhash")
    prints = written(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(near_fingerprints(prints.select("simhash"), max_bits))
    joined = prints.join(linked, prints.simhash == linked.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    joined = written(joined, "components")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = written(joined.join(smallest, "component").select("simhash", "component_id"), "groups")
    return marked.join(groups, "simhash").select("doc_id", "simhash", "component_id")
