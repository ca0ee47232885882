"""Token ids as directly addressable codes, in files that give any token without decoding its neighbours.

An id is split into chunks of eight bits, the lowest first. Level one holds the
first chunk of every id, with a bitmap of those that go on; level two holds the
second chunk of those, and so on. Counts of set bits before each block of 512
positions, the rank directory, tell where an id goes on in the next level.

A store is a folder of two Parquet tables, so that Spark commits, retries and
reads it like any other. ``segments`` holds runs of documents in ``doc_id``
order with their codes; ``parts`` tells how many ids stand before each part.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrent.llm.encoding import shared_word_encoder
from posrent.llm.tables import slices

CHUNK_BITS = 8
RANK_BLOCK = 512
SEGMENT_TOKENS = 1 << 20

_SEGMENTS = "part int, segment int, start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, codes binary"
_LEVEL = struct.Struct("<I")


def encode_codes(ids: np.ndarray) -> bytes:
    """The ids as directly addressable codes: per level its length, chunks, bitmap and rank directory."""
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest >> np.uint32(CHUNK_BITS) > 0
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(rest), RANK_BLOCK)))])
        out += [_LEVEL.pack(len(rest)), rest.astype(np.uint8).tobytes(),
                np.packbits(more, bitorder="little").tobytes(), ranks[:-1].astype("<u4").tobytes()]
        rest = rest[more] >> np.uint32(CHUNK_BITS)
    return b"".join(out)


class DirectCodes:
    """Encoded ids: ``codes[i]`` is id number i, ``codes.all()`` are all of them."""

    def __init__(self, data: bytes):
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = 0
        while at < len(data):
            n = _LEVEL.unpack_from(data, at)[0]
            at += _LEVEL.size
            level = []
            for kind, size in (("u1", n), ("u1", -(-n // 8)), ("<u4", -(-n // RANK_BLOCK))):
                level.append(np.frombuffer(data, kind, size, at))
                at += level[-1].nbytes
            self._levels.append(tuple(level))

    def __len__(self) -> int:
        return len(self._levels[0][0]) if self._levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self._levels):
            value |= int(chunks[i]) << (CHUNK_BITS * depth)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BLOCK
            before = np.unpackbits(bitmap[block * RANK_BLOCK // 8:(i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(before[:i - block * RANK_BLOCK].sum())
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self._levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bitmap, count=len(chunks), bitorder="little") > 0] |= ids << np.uint32(CHUNK_BITS)
            ids = here
        return ids


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str,
                 segment_tokens: int = SEGMENT_TOKENS, text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write a store to the new folder ``path``.

    Documents stand in ascending ``doc_id`` order, null ids first; rows that
    repeat an id stand side by side. A null or empty text is its end id alone.
    An empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", F.col(text).cast("binary").alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared_word_encoder(tokenizer.value)
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, doc_ends, ids, size = [], [], [], 0

        def filled() -> pa.RecordBatch:
            codes = encode_codes(np.frombuffer(b"".join(ids), "<u4"))
            columns = [[part], [segment], [start], [size], [doc_ids], [doc_ends], [codes]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["part", "segment", "start", "n_tokens", "doc_ids", "doc_ends", "codes"])

        for batch in batches:
            for some in slices(batch):
                texts = [(t or b"").decode("utf-8", "replace") for t in some.column(1).to_pylist()]
                for doc_id, encoded in zip(some.column(0).to_pylist(), map(encoder.encode, texts), strict=True):
                    ids += [encoded, end]
                    size += len(encoded) // 4 + 1
                    doc_ids.append(doc_id)
                    doc_ends.append(size)
                    if size >= segment_tokens:
                        yield filled()
                        segment, start = segment + 1, start + size
                        doc_ids, doc_ends, ids, size = [], [], [], 0
        if doc_ids:
            yield filled()

    ordered.mapInArrow(encode, _SEGMENTS).write.parquet(f"{path}/segments")
    # One row per part of the store, whose number is fixed above.
    totals = _segments(docs.sparkSession, path).groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of its ids."""
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    segments = _segments(spark, path).join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "doc_ends", "codes")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                start, doc_ids, doc_ends, codes = (batch.column(c)[at] for c in range(4))
                data = memoryview(DirectCodes(codes.as_buffer()).all().astype("<u4").tobytes())
                ends = doc_ends.values.to_numpy(zero_copy_only=False)
                starts = np.r_[0, ends[:-1]]
                checks = [crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()), pa.array(ends - starts),
                     pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The id at each of ``places(doc_id, position)``, read straight from its code.

    Adds ``token_id``: null where the document has no such position. Places in
    documents that the store lacks, or with a null ``doc_id``, are left out.
    """
    rows = _segments(spark, path)
    index = rows.select("part", "segment", F.explode(F.arrays_zip("doc_ids", "doc_ends", F.concat(
        F.array(F.lit(0).cast("long")), F.expr("slice(doc_ends, 1, size(doc_ends) - 1)")).alias("begin"))).alias("d"))
    index = index.select("part", "segment", F.col("d.doc_ids").alias("doc_id"), F.col("d.begin").alias("begin"),
                         F.col("d.doc_ends").alias("end"))
    found = places.select("doc_id", "position").join(index, "doc_id").join(
        rows.select("part", "segment", "codes"), ["part", "segment"])

    @F.udf("long")
    def read(codes: bytes, begin: int, end: int, position: int) -> int | None:
        inside = position is not None and 0 <= position < end - begin
        return DirectCodes(codes)[begin + position] if inside else None

    return found.select("doc_id", "position", read("codes", "begin", "end", "position").alias("token_id"))
