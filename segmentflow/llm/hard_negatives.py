"""Hard negatives for contrastive training, found with an inverted multi-index.

An anchor's positives are the rows of its own label with the largest inner
products. A hard negative has another label and a product in a window below that
of a positive: close enough to teach something, not so close that its label is in
doubt.

Vectors are cut into two halves, each with a small codebook of its own; a pair of
codes is a cell. The product of an anchor with any row of a cell is at most the
sum of two half-scores, each the product with a code plus the anchor's length
times the code's radius. A heap walks the cells in the order of these sums. The
first cells give every window a preliminary result; the walk then goes on until no
other cell can improve one, which certifies the result as exact.

Rows are dealt into shards of similar size, cell after cell, so a popular cell
spans several shards. An anchor is sent only to shards that hold cells of its walk.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.llm.top_products import EXACT
from segmentflow.sources.shared import stored

#: Codes of each half; a codebook is fitted on at most ``SAMPLE`` rows, every row is indexed.
CODES = 16
SAMPLE = 8192
#: Most rows of a shard and most anchors that meet it in one task.
SHARD = 65_536
#: Shards of a small table, so that its work spreads over tasks.
LEAST_SHARDS = 16
#: Scores held at once.
SCORES = 2_000_000
#: Bounds of a window that takes every score.
NO_LIMIT = 1 << 62

FOUND = "anchor long, slot int, id long, score long"


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; a shorter one is filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means, started at evenly spaced rows."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = closest(points, centres)[0]
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(axis=0)
    return centres


def closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    codes = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return codes, np.sqrt(((points - centres[codes]) ** 2).sum(axis=1))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers."""
    largest = np.abs(left).max(initial=0) * np.abs(right).astype(float).sum(axis=1).max(initial=0)
    if largest < EXACT:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest allowed scores of each row; equal ones from left to right."""
    if scores.shape[1] > k:
        scores = np.where(allowed, scores, -NO_LIMIT)
        last = np.partition(scores, -k, axis=1)[:, -k, None]
        equal = allowed & (scores == last)
        room = k - (scores > last).sum(axis=1, keepdims=True)
        allowed = (scores > last) | (equal & (equal.cumsum(axis=1) <= room))
    return np.nonzero(allowed)


class MultiIndex:
    """Codebooks, cells and the place of every cell in the shards. At most ``CODES`` squared cells."""

    def __init__(self, codebooks: list[np.ndarray], cells: list[tuple], first_rows: int):
        self.codebooks, self.first_rows = codebooks, first_rows
        self.radii = [np.zeros(len(book)) for book in codebooks]
        self.cells, rows = {}, 0
        for first, second, count, *distances in sorted(cells):
            self.cells[first, second] = (rows, count)
            rows += count
            for radii, code, distance in zip(self.radii, (first, second), distances):
                radii[code] = max(radii[code], distance)
        for radii, book in zip(self.radii, codebooks):
            # a little wider than measured, so that rounding hides nothing
            radii += 1e-9 * (1 + radii + np.sqrt((book**2).sum(axis=1)))
        self.size = max(1, -(-rows // max(LEAST_SHARDS, -(-rows // SHARD))))

    def shards(self, cell: tuple[int, int]) -> range:
        start, count = self.cells[cell]
        return range(start // self.size, (start + count - 1) // self.size + 1)

    def walk(self, vector: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """All cells with rows, by falling bound of their scores."""
        half = self.codebooks[0].shape[1]
        bounds, orders = [], []
        for part, book, radii in zip((vector[:half], vector[half:]), self.codebooks, self.radii):
            bound = book @ part + radii * np.sqrt((part.astype(float) ** 2).sum())
            orders.append(np.argsort(-bound).tolist())
            bounds.append(bound[orders[-1]].tolist())
        (left, right), (first, second) = bounds, orders
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if (first[i], second[j]) in self.cells:
                yield -bound, (first[i], second[j])
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def visits(self, vector: np.ndarray, least: int, near: bool) -> Iterator[tuple[int, int]]:
        """Cells that may hold a score of ``least``: the first ones of the walk if ``near``, else those after them."""
        rows = 0
        for bound, cell in self.walk(vector):
            if bound < least or (near and rows >= self.first_rows):
                return
            if near or rows >= self.first_rows:
                yield cell
            rows += self.cells[cell][1]


def build_index(rows: DataFrame, first_rows: int) -> tuple[DataFrame, MultiIndex, int]:
    """``rows`` with their cell and shard, the index, and the length of the vectors."""
    width = max(2, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    half = width // 2
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    points = as_matrix(sample.column(0), width).astype(float)
    books = [codebook(points[:, :half], CODES), codebook(points[:, half:], CODES)]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch.column("vector"), width).astype(float)
            halves = [closest(p, b) for p, b in zip((points[:, :half], points[:, half:]), books)]
            columns = [*batch.columns, *(pa.array(x) for x in (*halves[0], *halves[1]))]
            names = [*batch.schema.names, "first", "first_distance", "second", "second_distance"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    rows = stored(
        rows.mapInArrow(coded, f"{kinds}, first long, first_distance double, second long, second_distance double"),
        "multi_index",
    )
    cells = rows.groupBy("first", "second").agg(F.count("*"), F.max("first_distance"), F.max("second_distance"))
    index = MultiIndex(books, [tuple(c) for c in cells.collect()], first_rows)
    places = F.create_map(*(F.lit(x) for (a, b), (start, _) in index.cells.items() for x in (a * CODES + b, start)))
    counts = F.create_map(*(F.lit(x) for (a, b), (_, n) in index.cells.items() for x in (a * CODES + b, n)))
    cell = F.col("first") * CODES + F.col("second")
    shard = F.floor((places[cell] + F.pmod(F.xxhash64("id"), counts[cell])) / index.size)
    return rows.select("id", "label", "vector", cell.alias("cell"), shard.alias("shard")), index, width


def meet(rows: DataFrame, index: MultiIndex, width: int, anchors: DataFrame, slices: int, k: int,
         same_label: bool, near: bool) -> DataFrame:
    """Up to ``k`` scores for each window and cell that the anchors visit."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                chosen, shards, cells = [], [], []
                lows = [min((w["low"] for w in windows), default=None) for windows in batch.column("windows").to_pylist()]
                for n, (vector, low) in enumerate(zip(as_matrix(batch.column("vector"), width), lows)):
                    wanted: dict[int, list[int]] = {}
                    for cell in index.visits(vector, low, near) if low is not None else ():
                        for shard in index.shards(cell):
                            wanted.setdefault(shard, []).append(cell[0] * CODES + cell[1])
                    chosen += [n] * len(wanted)
                    shards += wanted.keys()
                    cells += wanted.values()
                columns = [*batch.take(pa.array(chosen, pa.int64())).columns,
                           pa.array(shards, pa.int64()), pa.array(cells, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "shard", "cells"])

    def scored(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [], [], [], []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            labels = np.concatenate([t.column("label").to_numpy(zero_copy_only=False) for t in (anchors, rows)])
            labels = np.unique(labels, return_inverse=True)[1]
            own, ids = (t.column("id").to_numpy() for t in (anchors, rows))
            asked, vectors = (as_matrix(t.column("vector"), width) for t in (anchors, rows))
            windows = anchors.column("windows").to_pylist()
            wanted = anchors.column("cells").combine_chunks()
            visitor = np.repeat(np.arange(len(own)), np.diff(wanted.offsets.to_numpy()))
            wanted, cell = wanted.flatten().to_numpy(), rows.column("cell").to_numpy()
            for c in np.unique(cell):
                here, all_visitors = np.nonzero(cell == c)[0], visitor[wanted == c]
                step = max(1, SCORES // len(here))
                for start in range(0, len(all_visitors), step):
                    visitors = all_visitors[start : start + step]
                    scores = exact_products(asked[visitors], vectors[here])
                    fits = (labels[visitors][:, None] == labels[len(own) + here]) == same_label
                    fits &= own[visitors][:, None] != ids[here]
                    for slot in range(max(len(windows[v]) for v in visitors)):
                        none = {"slot": 0, "low": 1, "high": 0}
                        own_windows = [windows[v][slot] if slot < len(windows[v]) else none for v in visitors]
                        low, high, slots = (np.array([w[n] for w in own_windows]) for n in ("low", "high", "slot"))
                        inside = fits & (scores >= low[:, None]) & (scores <= high[:, None])
                        i, j = best(scores, inside, k)
                        for values, new in zip(found, (own[visitors[i]], slots[i], ids[here[j]], scores[i, j])):
                            values.append(new)
        kinds = zip(found, ("anchor", "slot", "id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))
        return pa.table({name: pa.array(np.concatenate([*v, np.array([], np.int64)]), kind) for v, name, kind in kinds})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in anchors.schema)
    slice_of = F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice")
    sent_anchors = anchors.mapInArrow(sent, f"{kinds}, shard long, cells array<long>").select("*", slice_of)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice")
    return (
        sent_anchors.groupBy("shard", "slice")
        .cogroup(rows.select("*", every).groupBy("shard", "slice"))
        .applyInArrow(scored, FOUND)
    )


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best results of each window with their ``rank``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, index: MultiIndex, width: int, anchors: DataFrame, slices: int, k: int,
           same_label: bool) -> DataFrame:
    """The exact ``k`` best results of every window of every anchor."""
    first = stored(ranked(meet(rows, index, width, anchors, slices, k, same_label, True), k), "first_cells")
    full = first.where(F.col("rank") == k).groupBy("anchor").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("least")
    )
    raised = F.transform("windows", lambda w: F.struct(
        w["slot"].alias("slot"), F.greatest(w["low"], F.col("least")[w["slot"]]).alias("low"), w["high"].alias("high")
    ))
    certain = anchors.join(full, anchors["id"] == full["anchor"], "left").select(
        "id", "label", "vector", raised.alias("windows")
    )
    rest = meet(rows, index, width, certain, slices, k, same_label, False)
    return ranked(first.drop("rank").union(rest), k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    first_rows: int = 4096,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    For each anchor (a row for which ``is_anchor`` holds) and each of its
    ``positives`` best rows of the same label: the ``negatives`` best rows of
    another label whose score is from ``low`` to ``high`` percent of the
    positive's. Scores are exact inner products of components times ``scale``,
    rounded down, and must stay within a long; equal ones rank by id. A positive
    with a negative score has no such rows. An anchor's preliminary result comes from
    cells with ``first_rows`` rows or more; the number changes speed, not results.

    Rows without an id or a label, null vectors and vectors with null or
    non-finite components take no part; a shorter vector counts as filled up with
    zeros. If an id repeats, its smallest row is the anchor, and its rows are
    results for other ids as often as they occur. An empty table gives no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & finite)
    columns = (
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )
    rows = stored(usable.select(*columns, is_anchor.alias("asks")), "labelled_vectors")
    result = ("anchor_id long, positive_id long, rank int, negative_id long, "
              "positive_score long, negative_score long")
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    rows, index, width = build_index(rows.drop("asks"), first_rows)
    every = F.array(F.struct(
        F.lit(0).alias("slot"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")
    ))
    anchors = stored(anchors.select("id", "row.label", "row.vector", every.alias("windows")), "anchors")
    slices = max(1, -(-anchors.count() // SHARD))
    near = stored(search(rows, index, width, anchors, slices, positives, True), "positives")

    score = F.col("score")
    window = F.struct(
        F.col("rank").alias("slot"),
        F.expr(f"(score * {low} + 99) div 100").alias("low"),
        F.expr(f"score * {high} div 100").alias("high"),
    )
    windows = near.where(score >= 0).groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    asking = stored(
        anchors.drop("windows").join(windows, anchors["id"] == windows["anchor"]).select("id", "label", "vector", "windows"),
        "windows",
    )
    far = search(rows, index, width, asking, slices, negatives, False)
    near = near.select("anchor", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), score.alias("positive_score"))
    return far.join(near, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
