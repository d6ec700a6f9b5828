"""Near-duplicate documents by SimHash, found with anchor points.

Fingerprints have 64 bits, and two documents are linked if theirs differ in a
few bits at most. To find such pairs without comparing all, a covering code
supplies anchors: words spread so evenly that every fingerprint lies within a
known radius of one. Each fingerprint is at home at its nearest anchor, and is
copied to all anchors within the covering radius plus the threshold. Whatever
lies within the threshold of a fingerprint has a copy at its home, so comparing
the residents of each anchor with the copies there misses no pair.

The code is the perfect Golay code of 23 bits, used on three parts of the
fingerprint (23, 23 and 18 bits): each part is within 3 bits of exactly one code
word, and the differing bits of a pair are shared out over the parts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from segmentflow.llm.batches import map_batches
from segmentflow.llm.components import connected_components
from segmentflow.sources.shared import stored

SEED = 42
#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
PARTS = (23, 23, 18)
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, letters A-Z lower-cased; 0 without words.

    A bit is set if more than half of the shingles' hashes have it, each shingle
    counted as often as it occurs. Fewer words than a shingle has are one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for code words, else it names the error."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << bit - 11, 0)
    return words


@lru_cache(maxsize=1)
def corrections() -> np.ndarray:
    """By remainder, the up to three bits that lead to the only code word within three bits."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    found = np.zeros(1 << 11, np.int64)
    found[remainder(errors)] = errors
    return found


@lru_cache(maxsize=8)
def reach(width: int, threshold: int) -> list[np.ndarray]:
    """For each number of changed bits up to ``threshold`` a table by remainder: what to change in a part to
    get each anchor that is nearest after so many changes, but not after fewer. Rows are filled up with -1."""
    changes = [
        np.array([sum(1 << b for b in bits) for bits in combinations(range(width), n)]) for n in range(threshold + 1)
    ]
    ends = [remainder(c) for c in changes]
    rows: list[list[np.ndarray]] = [[] for _ in changes]
    for start in range(1 << 11):
        known = np.array([], np.int64)
        for n, (change, end) in enumerate(zip(changes, ends)):
            new = np.setdiff1d(change ^ corrections()[start ^ end], known)
            known = np.union1d(known, new)
            rows[n].append(new)
    tables = []
    for found in rows:
        table = np.full((len(found), max(map(len, found))), -1)
        for start, new in enumerate(found):
            table[start, : len(new)] = new
        tables.append(table)
    return tables


def split_parts(prints: np.ndarray) -> list[np.ndarray]:
    parts, shift = [], 0
    for width in PARTS:
        parts.append((prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64))
        shift += width
    return parts


def home_anchors(prints: np.ndarray) -> np.ndarray:
    """Number of the anchor nearest to each fingerprint: the upper 12 bits of the three code words."""
    anchor = np.zeros(len(prints), np.int64)
    for part in split_parts(prints):
        anchor = anchor << 12 | (part ^ corrections()[remainder(part)]) >> 11
    return anchor


def reached_anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of the fingerprint, anchor) for all anchors within the covering radius plus ``threshold``."""
    sets = []
    for width, part in zip(PARTS, split_parts(prints)):
        start = remainder(part)
        changes = [table[start] for table in reach(width, threshold)]
        sets.append([np.where(c < 0, -1, (part[:, None] ^ c) >> 11) for c in changes])
    places, anchors = [], []
    for i, j, k in product(range(threshold + 1), repeat=3):
        if i + j + k <= threshold:
            a, b, c = sets[0][i][:, :, None, None], sets[1][j][:, None, :, None], sets[2][k][:, None, None, :]
            place, *_ = real = np.nonzero((a >= 0) & (b >= 0) & (c >= 0))
            places.append(place)
            anchors.append((a << 24 | b << 12 | c)[real])
    return np.concatenate(places), np.concatenate(anchors)


def near_pairs(prints: DataFrame, threshold: int) -> DataFrame:
    """Pairs (low, high) of different fingerprints with at most ``threshold`` differing bits.

    ``prints`` has one row for each fingerprint, in the column ``print``. No
    fingerprint has more partners than there are words within the threshold.
    """
    anchors = pa.schema([("anchor", pa.int64()), ("print", pa.int64())])

    def homes(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(home_anchors(own.view(np.uint64))), pa.array(own)], schema=anchors)

    def copies(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            for start in range(0, len(own), 1000):
                some = own[start : start + 1000]
                places, reached = reached_anchors(some.view(np.uint64), threshold)
                yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(some[places])], schema=anchors)

    at_home = prints.select("print").mapInArrow(homes, "anchor long, low long")
    # Spark takes the copies for as small as the fingerprints, and would send them all to every executor
    copied = prints.select("print").mapInArrow(copies, "anchor long, high long").hint("merge")
    return at_home.join(copied, "anchor").where(
        (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= threshold)
    ).select("low", "high")


def grouped(documents: DataFrame, id_column: str, text_column: str, shingle: int, threshold: int) -> DataFrame:
    """Every document's ``id``, ``key`` (a hash of id and text), ``print`` and ``first``, the (no id, id, key)
    of the smallest document of its group."""
    kind = documents.schema[id_column].dataType.simpleString()
    text = F.col(text_column).cast("string")
    prints = stored(
        map_batches(
            documents,
            {"id": F.col(id_column), "key": F.xxhash64(id_column, text), "text": text},
            lambda ids, keys, texts: (
                (i, k, p - (p >> 63 << 64)) for i, k, p in zip(ids, keys, (fingerprint(t, shingle) for t in texts))
            ),
            f"id {kind}, key long, print long",
        ),
        "fingerprints",
    )
    document = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    groups = stored(prints.groupBy("print").agg(F.min(document).alias("first")), "fingerprints")
    roots = connected_components(near_pairs(groups, threshold), "low", "high")
    linked = groups.join(roots, groups["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(linked.drop("first").join(firsts, "root").drop("root"), "print")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    threshold: int = 2,
) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents belong together if a chain of links leads from one to the other;
    ``component_id`` is the smallest id among them. Only different fingerprints
    are compared, so any number of exact copies costs one comparison. Null and
    empty texts have fingerprint 0 and are linked like others. Rows with a null
    id take part; a group without any id has a null ``component_id``. Repeated
    rows come back each; other columns are ignored.
    """
    return grouped(documents, id_column, text_column, shingle, threshold).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def without_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, threshold: int = 2
) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest id.

    A document without an id stays only if none of its group has one, and of
    rows that repeat both id and text only one stays.
    """
    chosen = grouped(documents, id_column, text_column, shingle, threshold).select(
        F.col("first.key").alias("chosen_key"), F.col("first.id").alias("chosen_id")
    ).distinct()
    columns = documents.columns
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, F.col(text_column).cast("string")).alias("key"),
        F.struct(*(documents[c] for c in columns)).alias("row"),
    )
    # the hash alone could be that of another document too
    same = (F.col("key") == F.col("chosen_key")) & F.col("id").eqNullSafe(F.col("chosen_id"))
    once = Window.partitionBy("key", "id").orderBy("key")
    return (
        rows.join(chosen, same, "left_semi")
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .select(*(F.col(f"row.`{c}`").alias(c) for c in columns))
    )
