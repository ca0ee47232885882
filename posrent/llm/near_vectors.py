"""Near-duplicate vectors by random-hyperplane hashing and exact cosine.

In each table a vector's code has a bit per random hyperplane: the side it lies
on. Vectors that share a code in some table are compared exactly. Pairs are
never listed: where vectors meet, their links are counted and joined into local
groups, a row per vector. A pair counts only in the first table where it meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.functions.components import connected_components
from posrent.llm.tables import written

MIN_COSINE = 0.95
RECALL = 0.995
# Vectors that an average code should hold, and those compared at once where more share a code.
MEAN_BUCKET = 12
BLOCK = 1024
SEED = 20


def table_plan(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(tables, bits a code) so that a pair at ``min_cosine`` meets in some table with chance ``recall``."""
    bits = min(30, max(4, round(math.log2(max(1, vectors) / MEAN_BUCKET))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), bits


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's components as bytes; null for one that is null, zero or not finite throughout."""
    for batch in batches:
        ids, lists = batch.columns
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype("<f8") + 0.0
        rows = [values[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=False)]
        packed = [v.tobytes() if np.isfinite(v).all() and v.any() else None for v in rows]
        yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _unit_rows(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _codes(tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            codes: list = [None] * len(vectors)
            sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, size]).normal(size=(size // 8, tables * bits))
                sides = (_unit_rows([vectors[i] for i in chosen]) @ planes[size] > 0).reshape(-1, tables, bits)
                for i, row in zip(chosen, sides @ (1 << np.arange(bits)), strict=True):
                    codes[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                                             ["node", "copies", "vector", "codes"])
    return run


def _links(nodes: np.ndarray, copies: np.ndarray, vectors: list[bytes], codes: np.ndarray, blocks: np.ndarray,
           table: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors that share a code: those with links, how many, and the smallest node of their group here."""
    unit = _unit_rows(vectors)
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if blocks[0] != blocks[-1]:  # pairs inside a block have a place of their own
        linked &= blocks[:, None] != blocks
    if not linked.any():
        return nodes[:0], copies[:0], nodes[:0]
    for before in range(table):
        linked &= codes[:, None, before] != codes[None, :, before]
    roots, last = nodes.copy(), None
    while last is None or (roots != last).any():
        last = roots
        roots = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
    some = np.flatnonzero(linked.any(axis=1))
    return nodes[some], (linked[some] @ copies), roots[some]


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding)``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is
    ``min_cosine`` or more; ``n_links`` counts a vector's links,
    ``component_id`` is the smallest ``vec_id`` that links lead to, its own
    included, and ``kept`` tells whether that is the vector itself. A pair just
    at ``min_cosine`` is found with chance ``recall``, closer ones more surely,
    and none below. Vectors of different length aren't compared. One that is
    null, zero or has a component that is null or not finite has no links, nor
    has one with a null id. Equal vectors are compared once and count as often
    as they occur.
    """
    read = written(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                   .mapInArrow(_usable, "vec_id long, vector binary"), "vectors")
    usable = read.where("vector is not null and vec_id is not null")
    distinct = written(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                       .select("node", "copies", "vector"), "distinct")
    tables, bits = table_plan(distinct.count(), min_cosine, recall)
    coded = written(distinct.mapInArrow(_codes(tables, bits), "node long, copies long, vector binary, codes array<long>"),
                    "codes")

    place = F.posexplode("codes").alias("table", "code")
    crowded = written(coded.select(place).groupBy("table", "code").count().where(F.col("count") > BLOCK)
                      .select("table", "code", F.ceil(F.col("count") / BLOCK).alias("blocks")), "crowded")
    # Where many share a code, they are dealt into blocks, and each two blocks meet in a place of their own.
    met = coded.select("*", place).join(crowded, ["table", "code"], "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("table", "code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     F.length("vector").alias("size"), "block", "node", "copies", "vector", "codes")
    key = ["table", "code", "low", "high", "size"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in _runs(batches, len(key)):
            if place.num_rows > 1:
                table = place.column(0)[0].as_py()
                block, node, copies = (place.column(c).to_numpy() for c in (5, 6, 7))
                codes = place.column(9).combine_chunks().flatten().to_numpy().reshape(place.num_rows, -1)
                found = _links(node, copies, place.column(8).to_pylist(), codes, block, table, min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["node", "links", "root"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = written(met.repartition(parts, *key).sortWithinPartitions(*key, "block")
                    .mapInArrow(compare, "node long, links long, root long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = written(distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "classes")
    own = F.when(F.col("vec_id").isNotNull(), F.col("vector")).alias("vector")
    all_rows = read.select("vec_id", own).join(classes, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return all_rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                           F.col("vec_id").eqNullSafe(component).alias("kept"))


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of sorted batches in runs with equal first ``keys`` columns."""
    left: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).to_numpy() for c in range(keys)])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if left and any(left[-1].column(c)[-1] != batch.column(c)[0] for c in range(keys)):
            yield pa.Table.from_batches(left)
            left = []
        for begin, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*left, batch.slice(begin, end - begin)])
            left = []
        left.append(batch.slice(cuts[-2]))
    if left:
        yield pa.Table.from_batches(left)
