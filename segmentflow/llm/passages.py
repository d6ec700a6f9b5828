"""Remove passages that other documents already hold.

Texts are cut into small units: wherever a line or a sentence ends or a
capitalised word follows, and within longer units at words chosen by their hash
among their neighbours, so that both copies of a passage are cut alike however it
is written and wherever it was pasted. Each unit is hashed together with those
after it, up to the fewest words that are worth removing, and the digests of these
stretches are grouped over all documents. The first occurrence of a stretch, by
document id and place, stays; later ones go, and overlapping ones go as one
passage. So only words go that stand elsewhere in the same order, and what many
texts share in a few words, such as greetings and names, stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from segmentflow.llm.batches import map_batches
from segmentflow.sources.shared import stored

#: Where the next unit starts, besides lines: after the end of a sentence, and at a capitalised word.
UNIT_START = regex.compile(r"(?<=[.!?…。！？]\S?)\s+|\s+(?=\p{Lu})")
WORD = re.compile(r"\S+")
#: Of so many words in a row, at least one starts a unit.
NEIGHBOURS = 12
#: Fewest words in a stretch that is removed. A passage of 50 words that begins and ends within units has as many
#: in whole ones.
MIN_WORDS = 25


def chosen_words(words: list[str]) -> list[int]:
    """Places of the words whose hash is the least among NEIGHBOURS in a row; the first of equal ones."""
    hashes = [*map(crc32, " ".join(words).encode("utf-8", "replace").split(b" "))]
    found, least = [], -1
    for last in range(NEIGHBOURS - 1, len(hashes)):
        first = last - NEIGHBOURS + 1
        if least < first:
            least = min(range(first, last + 1), key=hashes.__getitem__)
        elif hashes[last] < hashes[least]:
            least = last
        else:
            continue
        found.append(least)
    return found


def units(text: str) -> Iterator[tuple[int, list[str]]]:
    """(start, words in lower case) of each unit; white space between units belongs to the one before."""
    start = 0
    for cut in [*(m.end() for m in UNIT_START.finditer(text)), len(text)]:
        part = text[start:cut]
        words = part.lower().split()
        if not words:
            continue
        if len(words) <= NEIGHBOURS and "\n" not in part.strip():
            yield start, words
        else:
            places = [m.start() for m in WORD.finditer(part)]
            lines = (bisect_left(places, m.end()) for m in re.finditer("\n", part))
            # the first word starts a unit in any case, so the others are chosen among those after it
            firsts = sorted({0, *(i + 1 for i in chosen_words(words[1:])), *lines} - {len(words)})
            for a, b in zip(firsts, [*firsts[1:], len(words)]):
                yield start + (places[a] if a else 0), words[a:b]
        start = cut


def stretches(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(number of the first word, start, end, words, digest) of the fewest units from each one on that have enough words."""
    found = list(units(text))
    starts = [*(start for start, _ in found), len(text)]
    numbers = [0, *accumulate(len(words) for _, words in found)]
    joined = [" ".join(words).encode("utf-8", "replace") for _, words in found]
    last = 0
    for first, number in enumerate(numbers[:-1]):
        while numbers[last] < number + max(min_words, 1):
            last += 1
            if last == len(numbers):
                return
        digest = xxh64_intdigest(b" ".join(joined[first:last]))
        yield number, starts[first], starts[last], numbers[last] - number, digest - (digest >> 63 << 64)


def repeated_runs(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """(id, key, start, end, words, first_id) of each run to remove; ``key`` is a hash of id and text."""
    kind = documents.schema[id_column].dataType.simpleString()
    text = F.col(text_column).cast("string")
    rows = stored(
        map_batches(
            documents,
            {"id": F.col(id_column), "key": F.xxhash64(id_column, text), "text": text},
            lambda ids, keys, texts: (
                (i, k, *stretch) for i, k, t in zip(ids, keys, texts) for stretch in stretches(t or "", min_words)
            ),
            f"id {kind}, key long, number int, start int, end int, words int, digest long",
        ),
        "passages",
    )
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "number")
    # written, so that the join below deals both sides out by itself and can split a stretch that half the texts share
    firsts = stored(
        rows.groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("found"))
        .where("found > 1")
        .drop("found"),
        "passages",
    )
    later = rows.join(firsts, "digest").where(
        (F.col("key") != F.col("first.key")) | (F.col("number") != F.col("first.number"))
    )
    # a row that repeats id and text has the same key and numbers: its stretches are counted once
    later = later.groupBy("key", "number").agg(
        *(F.first(c).alias(c) for c in ("id", "start", "end", "words")), F.first("first.id").alias("first_id")
    )
    in_order = Window.partitionBy("key").orderBy("number")
    before = F.max(F.col("number") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("number") > before, F.lit(True)).cast("int")
    return (
        later.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(in_order))
        .groupBy("key", "run")
        .agg(
            F.first("id").alias("id"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("number") + F.col("words")) - F.min("number")).cast("long").alias("words"),
            F.min_by("first_id", "number").alias("first_id"),
        )
        .drop("run")
    )


def repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row for each passage to remove: the id, ``start`` and ``end`` (in characters of the original text),
    ``words`` and ``first_id``, the document that keeps the first occurrence of the passage's beginning.

    Documents rank by id, those without one last. Null and empty texts have no
    passages. Rows that repeat both id and text count as one document. Other
    columns are ignored.
    """
    return repeated_runs(documents, id_column, text_column, min_words).select(
        F.col("id").alias(id_column), "start", "end", "words", "first_id"
    )


def without_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents with repeated passages cut out; all rows and columns stay, only texts change."""
    spans = (
        repeated_runs(documents, id_column, text_column, min_words)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    def cut(texts, all_spans):
        def without(text, gone):
            if gone is None or text is None:
                return text
            starts = [0, *(s["end"] for s in gone)]
            ends = [*(s["start"] for s in gone), len(text)]
            return "".join(text[a:b] for a, b in zip(starts, ends))

        return texts.combine(all_spans, without)

    columns = documents.columns
    text = documents[text_column].cast("string")
    rows = documents.select(
        F.xxhash64(documents[id_column], text).alias("key"), text.alias("text"), F.struct(*(documents[c] for c in columns)).alias("row")
    ).join(spans, "key", "left")
    rows = rows.withColumn("text", F.pandas_udf(cut, "string")("text", "spans"))
    return rows.select(*(F.col("text" if c == text_column else f"row.`{c}`").alias(c) for c in columns))
