"""Compressed binary files of token ids, in the order of the documents' ids.

A file is a row of segments. Each starts with the bytes ``TKI2``, the lengths of
its two parts (4 bytes each) and the checksum of the first. The first part is a
compressed index with the ids and token counts of its documents and the lengths of
its blocks. The second part holds the blocks, as :mod:`segmentflow.llm.range_coder`
writes them: first what it has learned about the segment's token ids, then the ids.
Each block has a checksum of its own. A line feed ends the segment.

That line feed is what Spark's text writer puts after each row, so that files may
lie anywhere Spark can write and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentflow.llm.prefix_bpe import LOOSE_SPACE, tokenizer_folder
from segmentflow.llm.range_coder import decode_blocks, encode_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"TKI2"
HEAD = struct.Struct("<4sIII")
END_ID = 2
BLOCK_IDS = 1024
#: Ids in a segment; more blocks at once are faster, but need more memory.
SEGMENT_IDS = 4_000_000
#: Bytes of texts whose words are encoded together; a longer text is encoded alone.
BYTES_AT_ONCE = 32_000_000
#: How byte-level vocabularies write each byte: most that are printable in Latin-1 as they are, others from U+0100 on.
OTHERS = [*range(33), *range(127, 161), 173]
WRITTEN = "".join(chr(256 + OTHERS.index(b) if b in OTHERS else b) for b in range(256))
SPACE = WRITTEN[ord(" ")]
#: Marks that often end a word.
MARKS = ".,;:!?"


def joined(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of ``values``, which lie there one after the other with the given sizes, in the order of ``picks``; their sizes."""
    starts, picked = np.cumsum(sizes) - sizes, sizes[picks]
    shift = starts[picks] - (np.cumsum(picked) - picked)
    return values[np.arange(picked.sum()) + np.repeat(shift, picked)], picked


class Words:
    """Encodes texts with a tokenizer of the tokenizers library, each different word of some texts only once.

    Byte-level tokenizers never join text across a space before a word, nor letters
    and digits with the marks behind them, so texts can be cut there; texts with
    other spaces are encoded as a whole.
    """

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = True
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        #: By id: whether it begins with a space.
        self.spaced = np.zeros(max(names.values()) + 1, bool)
        self.spaced[[i for name, i in names.items() if name.startswith(SPACE)]] = True

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode_whole`, each word with a space before it."""
        stems = pc.utf8_rtrim(words, MARKS)
        cut = pc.and_(pc.ascii_is_alnum(pc.utf8_slice_codeunits(stems, -1)), pc.not_equal(stems, words))
        ends = [w[len(w.rstrip(MARKS)) :] for w in words.filter(cut).to_numpy(zero_copy_only=False)]
        stems, ends = pc.if_else(cut, stems, words).dictionary_encode(), pa.array(ends, pa.string()).dictionary_encode()

        texts = stems.dictionary.to_numpy(zero_copy_only=False)
        # the tokenizer never splits a word of letters, so its model can take it as it is
        plain = pc.utf8_is_alpha(stems.dictionary).to_numpy(zero_copy_only=False)
        model = self.tokenizer.model
        written, _ = charmap_decode(" ".join(texts[plain]).encode(), "strict", WRITTEN)
        ids = [t.id for word in written.split(SPACE)[: plain.sum()] for t in model.tokenize(SPACE + word)]
        others = texts[~plain]
        other_ids, _ = self.encode_whole([f" {' '.join(others[i : i + 50])}" for i in range(0, len(others), 50)])
        ids = np.append(np.array(ids, np.int32), other_ids)
        sizes = np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))
        places = np.empty(len(texts), np.int64)
        places[np.argsort(~plain, kind="stable")] = np.arange(len(texts))
        # what stands behind a stem, at first nothing
        end_ids, end_sizes = self.encode_whole(["", *ends.dictionary.to_pylist()])
        picks = np.full((len(words), 2), len(texts))
        picks[:, 0] = places[stems.indices.to_numpy()]
        picks[cut.to_numpy(zero_copy_only=False), 1] += 1 + ends.indices.to_numpy()
        found, picked = joined(np.append(ids, end_ids), np.append(sizes, end_sizes), picks.ravel())
        return found, picked.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pa.array([LOOSE_SPACE.search(text) is not None for text in texts.to_pylist()])
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, first = parts.values, np.zeros(len(parts.values), bool)
        first[parts.offsets.to_numpy()[:-1]] = True
        different = words.filter(pa.array(~first)).dictionary_encode()
        ids, sizes = self.encode_words(different.dictionary)
        # nothing goes before a text's first word, nor before a text that isn't cut
        first_ids, first_sizes = self.encode_whole(pc.if_else(whole, texts, words.filter(pa.array(first))).to_pylist())
        picks = np.zeros(len(first), np.int64)
        picks[~first] = different.indices.to_numpy()
        picks[first] = len(sizes) + np.arange(len(texts))
        found, picked = joined(np.append(ids, first_ids), np.append(sizes, first_sizes), picks)
        return np.split(found, np.cumsum(np.add.reduceat(picked, np.flatnonzero(first)))[:-1])


@lru_cache(maxsize=2)
def words_of(file: bytes) -> Words:
    # Spark runs a task on each core already
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Words(file)


def pack_segment(docs: list, ids: list[np.ndarray]) -> bytes:
    """One segment, without the line feed that ends it."""
    total = sum(map(len, ids))
    blocks = encode_blocks(np.concatenate(ids), -(-total // BLOCK_IDS)) if total else []
    index = {"docs": docs, "tokens": [len(i) for i in ids], "blocks": [len(b) for b in blocks]}
    packed, body = zlib.compress(json.dumps(index).encode()), b"".join(blocks)
    return HEAD.pack(MAGIC, len(packed), len(body), zlib.crc32(packed)) + packed + body


def read_segments(data: bytes) -> Iterator[tuple[object, np.ndarray]]:
    """(document, ids) of everything in a file; raises ValueError if it has been damaged."""
    at = 0
    while at < len(data):
        magic, index_size, body_size, checksum = HEAD.unpack_from(data, at)
        packed = data[at + HEAD.size : at + HEAD.size + index_size]
        if magic != MAGIC or zlib.crc32(packed) != checksum:
            raise ValueError("not a file of token ids, or a damaged one")
        index = json.loads(zlib.decompress(packed))
        at += HEAD.size + index_size
        ends = np.cumsum([0, *index["blocks"]]) + at
        blocks = [data[a:b] for a, b in zip(ends, ends[1:])]
        places = np.cumsum([0, *index["tokens"]])
        ids = decode_blocks(blocks, -(-int(places[-1]) // (len(blocks) - 1))) if blocks else np.array([], np.int64)
        for doc, start, end in zip(index["docs"], places, places[1:]):
            yield doc, ids[start:end]
        at += body_size + 1


def parts_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of documents and texts so that no part holds much more than BYTES_AT_ONCE of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def write_tokens(
    documents: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    folder: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Encode every whole text, add ``end_id``, and write all ids into new files in the folder ``path``.

    Files and the documents in them are in ascending order of the ids, which must
    be whole numbers or strings; rows without an id come first. A null text is an
    empty one. Repeated rows are written each; other columns are ignored. The
    tokenizer's file lies in ``folder``, which defaults to the variable
    TOKENIZER_DIR; Spark's driver reads it (a few MB) and sends it to the executors.
    """
    with open(os.path.join(tokenizer_folder(folder), TOKENIZER_FILE), "rb") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(tokenizer.value)
        docs, ids, total = [], [], 0
        for batch in batches:
            for some in parts_of(batch):
                for doc, found in zip(some.column(0).to_pylist(), words.encode(some.column(1))):
                    docs.append(doc)
                    ids.append(np.append(found, np.int32(end_id)))
                    total += len(ids[-1])
                    if total >= SEGMENT_IDS:
                        yield pa.RecordBatch.from_pydict({"segment": [pack_segment(docs, ids)]})
                        docs, ids, total = [], [], 0
        if docs:
            yield pa.RecordBatch.from_pydict({"segment": [pack_segment(docs, ids)]})

    (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(segments, "segment binary")
        .select(F.col("segment").cast("string").alias("value"))
        .write.text(path)
    )


def read_tokens(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``path``, ``id``, ``place`` (tokens before it in the file), ``n_tokens`` and ``ids`` (little-endian numbers
    of 32 bits) of every document in the files of a folder."""
    kinds = {"path": pa.string(), "id": pa.string(), "place": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, place, rows = batch.column(0)[i].as_py(), 0, []
                for doc, ids in read_segments(batch.column(1)[i].as_py()):
                    rows.append((name, None if doc is None else str(doc), place, len(ids), ids.astype("<u4").tobytes()))
                    place += len(ids)
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path)
    rows = files.select("path", "content").mapInArrow(unpack, "path string, id string, place long, n_tokens long, ids binary")
    return rows.select("path", F.col("id").cast(id_type).alias("id"), "place", "n_tokens", "ids")


def with_starts(rows: DataFrame) -> DataFrame:
    """Replace a document's file and place in it by ``start``, its place in all files.

    Only one row for each file is brought into order in one task.
    """
    order = Window.orderBy(F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("total"))
    before = files.select("path", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    return rows.join(before, "path").withColumn("start", F.col("before") + F.col("place")).drop("path", "before", "place")
