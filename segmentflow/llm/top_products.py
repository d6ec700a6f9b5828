"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length, longest first. A query that
has found enough results needs, of any other vector, a product at least as large
as its last result. Divided by the lengths of the query and of a bucket's longest
vector, that is the least cosine a vector of the bucket must have. Above 1 the
whole bucket is skipped. If it is large, vectors whose direction differs too much
in the query's largest coordinate are skipped; else vectors too short to reach
the product. What remains is verified by its exact product.

Queries travel in blocks, and each bucket meets each block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.sources.shared import stored

BUCKET = 4096
#: Queries in a block.
BLOCK = 1024
#: Most groups that buckets are dealt into; each gets a copy of all queries.
GROUPS = 1000
#: Least cosine from which one coordinate skips more vectors than their length does.
COORDINATE_FROM = 0.4
#: Products up to this size are exact in floating point.
EXACT = float(1 << 53)

#: ``width`` is the number of bytes of a component.
PACKED = pa.schema(
    [("size", pa.int32()), ("ids", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary()), ("longest", pa.float64())]
)
PACKED_TYPE = "size int, ids binary, width int, vectors binary, longest double"


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, vector, length): components times ``scale``, rounded down; rows without an id or with a null or
    non-finite component are left out."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    return (
        rows.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
        .select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    )


def pack(size: int):
    """Function that packs the rows of a partition, in their order, into rows of up to ``size`` vectors."""

    def packed(table: pa.Table) -> pa.RecordBatch:
        ids, vectors, lengths = (table.column(i).combine_chunks() for i in range(3))
        width = max(1, np.diff(vectors.offsets.to_numpy()).max())
        counts = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(ids), width), np.int64)
        matrix[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy()
        matrix = next(m for m in map(matrix.astype, (np.int16, np.int32, np.int64)) if (m == matrix).all())
        row = [[len(ids)], [ids.to_numpy().tobytes()], [matrix.itemsize], [matrix.tobytes()], [lengths.to_numpy().max()]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, PACKED)], schema=PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, new]) if waiting else new
            while len(waiting) >= size:
                yield packed(waiting.slice(0, size))
                waiting = waiting.slice(size)
        if waiting:
            yield packed(waiting)

    return run


def unpacked(vectors: bytes, width: int, size: int) -> np.ndarray:
    """The matrix of ``size`` packed vectors."""
    return np.frombuffer(vectors, f"i{width}").astype(np.int64).reshape(size, -1)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; a shorter vector counts as filled up with zeros."""
    width = min(vectors.shape[1], len(query))
    vectors, query = vectors[:, :width], query[:width]
    if np.abs(vectors).max(initial=0) * float(np.abs(query).sum()) < EXACT:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors @ query


class Best:
    """The best results of one query so far."""

    def __init__(self, own: int, query: np.ndarray, k: int):
        self.own, self.query, self.k = own, query, k
        self.length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        self.focus = int(np.abs(query).argmax())
        self.ids, self.scores = np.array([], np.int64), np.array([], np.int64)

    def search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Take in one bucket, its vectors ordered by length, longest first."""
        chosen: slice | np.ndarray = slice(None)
        least = self.scores[-1] if len(self.scores) == self.k else None
        if least is not None and least > 0:
            if not self.length * lengths[0]:
                return
            # a little lower than computed, so that rounding skips nothing
            cosine = least / (self.length * lengths[0]) - 1e-9
            if cosine > 1:
                return
            if cosine >= COORDINATE_FROM and self.focus < vectors.shape[1]:
                own = self.query[self.focus] / self.length
                spread = np.sqrt(max(0.0, 1 - cosine * cosine) * max(0.0, 1 - own * own)) + 1e-9
                chosen = np.nonzero(vectors[:, self.focus] * np.sign(own) >= (abs(own) * cosine - spread) * lengths)[0]
            else:
                chosen = slice(0, int(np.searchsorted(-lengths, -(least / self.length * (1 - 1e-9)), side="right")))
        scores, ids = products(vectors[chosen], self.query), ids[chosen]
        good = ids != self.own if least is None else (ids != self.own) & (scores >= least)
        self.ids, self.scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((self.ids, -self.scores))[: self.k]
        self.ids, self.scores = self.ids[order], self.scores[order]


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """``query_id``, ``rank``, the id and the ``score`` of the ``k`` best other vectors for each query.

    Queries are the rows for which ``is_query`` holds. Scores are exact inner
    products of components times ``scale``, rounded down; they must stay within
    a long. Equal scores rank by id. Rows without an id, null vectors and vectors
    with null or non-finite components take no part. If an id repeats, one row of
    it is a query, and a row is a result for other ids as often as it occurs.
    """
    rows = whole_vectors(vectors, id_column, vector_column, scale)
    buckets = stored(
        rows.repartitionByRange(F.col("length").desc(), "id")
        .sortWithinPartitions(F.col("length").desc(), "id")
        .mapInArrow(pack(BUCKET), PACKED_TYPE),
        "buckets",
    )
    asked = whole_vectors(vectors.where(is_query), id_column, vector_column, scale).dropDuplicates(["id"])
    queries = stored(asked, "queries")
    blocks = queries.repartition(max(1, -(-queries.count() // BLOCK)), "id").mapInArrow(pack(BLOCK), PACKED_TYPE)
    groups = max(1, min(GROUPS, buckets.count()))
    meetings = (
        buckets.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
        .join(
            blocks.select(
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
                F.xxhash64("ids").alias("block"), F.col("size").alias("asked"),
                F.col("ids").alias("own"), F.col("width").alias("own_width"), F.col("vectors").alias("queries"),
            ).hint("merge"),  # Spark overlooks that each group has a copy, and would broadcast all of them
            "group",
        )
        .select("block", "asked", "own", "own_width", "queries", "longest", "size", "ids", "width", "vectors")
        .sortWithinPartitions("block", F.col("longest").desc())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                block, asked, own, own_width, queries, _, size, ids, width, vectors = (c[i].as_py() for c in batch.columns)
                if block != current:
                    yield from found(best)
                    questions = unpacked(queries, own_width, asked)
                    current = block
                    best = [Best(q, v, k) for q, v in zip(np.frombuffer(own, np.int64).tolist(), questions)]
                matrix = unpacked(vectors, width, size)
                lengths = np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))
                for query in best:
                    query.search(np.frombuffer(ids, np.int64), matrix, lengths)
        yield from found(best)

    def found(best: list[Best]) -> Iterator[pa.RecordBatch]:
        if best:
            own = np.repeat([b.own for b in best], [len(b.ids) for b in best])
            ids, scores = (np.concatenate([getattr(b, n) for b in best]) for n in ("ids", "scores"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own, ids, scores)], names=["query_id", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return (
        meetings.mapInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
