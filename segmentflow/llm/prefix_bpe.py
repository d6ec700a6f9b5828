"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can be the last of its
encoding. :class:`Prefixes` stores that token for each prefix. The table gives
the encoding of every prefix by walking back from its end, grows by appending
bytes without touching what is there, and after an edit is recomputed only
from the edit up to where it agrees with the old table again.

The last token of a prefix is found among the tokens that end there: it is the
one whose remaining prefix ends in a token that BPE would leave standing
beside it. Two tokens stand side by side if none of the merges that build them
would have been preceded by a merge across their border.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.llm.remembered import Remembered

#: How texts are split into pieces that are encoded separately.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words, pieces and pairs of tokens that a Python worker remembers of each kind.
REMEMBERED = 150_000
#: Texts that are held in memory together with their ids.
ROWS = 500
#: A space that no word follows.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Stands for the token before the first.
START = -1
NEVER = 1 << 60


class Vocabulary:
    """Tokens by rank, and which of them may stand side by side."""

    def __init__(self, ranks_file: bytes):
        """``ranks_file``: one base64 token and its rank on each line."""
        self.tokens = tokens_from(ranks_file)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.longest = max(self.lengths.values())
        #: Finds all tokens that end at each byte; bytes are looked up as the characters of Latin-1.
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), rank))
        self.endings.make_automaton()
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        #: By left id * 2^32 + right id: whether BPE leaves the two tokens standing side by side.
        self.beside = Remembered(
            lambda pair: self._stand(self.tokens.get(pair >> 32), self.tokens[pair & 0xFFFFFFFF]), 2 * REMEMBERED
        )
        self.pieces = Remembered(self._encode_piece, REMEMBERED)
        self.words = Remembered(self._encode_word, REMEMBERED)

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and for tokens no merges lead to."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min(
                    (self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1)
                )
                if rank >= self.ranks[token]:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def reachable(self, token: bytes) -> bool:
        """Whether merges of single bytes lead to ``token``."""
        return len(token) == 1 or self.halves(token) is not None

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one edge while ``token`` is built, largest first, each with the rank of the merge that ends it."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if len(token) == 1:
                return found
            until = self.ranks[token]
            token = self.halves(token)[side]

    def _stand(self, left: bytes | None, right: bytes) -> bool:
        if left is None:
            return self.reachable(right)
        if not (self.reachable(left) and self.reachable(right)):
            return False
        ends, starts = self._edges(left, 1), self._edges(right, 0)
        i, j = len(ends) - 1, len(starts) - 1
        while True:
            (a, until_a), (b, until_b) = ends[i], starts[j]
            across = self.ranks.get(a + b, NEVER)
            # of equal merges the leftmost comes first
            if across < until_a and across <= until_b and across < NEVER:
                return False
            if i == j == 0:
                return True
            if until_a <= until_b:
                i -= 1
            else:
                j -= 1

    def _encode_piece(self, piece: str) -> bytes:
        """One match of the split pattern; a piece that is a token as a whole needs no merges."""
        raw = piece.encode("utf-8", "replace")
        whole = self.ranks.get(raw)
        return array("i", Prefixes(self, raw).ids() if whole is None else [whole]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():  # letters only, so the split pattern takes it as one piece
            return self._encode_piece(" " + word)
        pieces = SPLIT.findall(" " + word)
        # a word of one piece is remembered as a word only
        encode = self._encode_piece if len(pieces) == 1 else self.pieces.__getitem__
        return b"".join(map(encode, pieces))

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.

        No match of the split pattern runs on across a space before a word, so
        a text cut there can be encoded word by word, each remembered with its
        space. Texts with other spaces are matched as a whole.
        """
        if LOOSE_SPACE.search(text):
            return np.frombuffer(self._encode_pieces(text), np.int32)
        first, *words = text.split(" ")
        return np.frombuffer(self._encode_pieces(first) + b"".join(map(self.words.__getitem__, words)), np.int32)


class Prefixes:
    """The last token of every prefix of a byte string that grows and changes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary = vocabulary
        self.text = b""
        #: By the prefix's length; the empty prefix ends in no token.
        self.last: list[int] = [START]
        self.append(text)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for shorter prefixes stays right."""
        last, beside = self.last, self.vocabulary.beside
        skip = max(0, len(last) - self.vocabulary.longest)
        missing = len(last) - skip - 1
        self.text += more
        add = last.append
        # each match is a token that ends at the byte with the given number
        for end, (length, rank) in self.vocabulary.endings.iter(self.text[skip:].decode("latin-1")):
            if end == missing and beside[last[-length] << 32 | rank]:
                add(rank)
                missing += 1
        if len(last) <= len(self.text):
            raise ValueError("the vocabulary must hold all single bytes")

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Prefixes up to ``start`` keep their tokens. Behind the edit tokens are
        found anew until they agree with the old ones over as many bytes as the
        longest token has: from there on all do. Returns how many were found anew.
        """
        old, rest, step = self.last[end + 1 :], self.text[end:], self.vocabulary.longest
        self.text = self.text[:start]
        del self.last[start + 1 :]
        self.append(new)
        for at in range(0, len(rest), step):
            self.append(rest[at : at + step])
            if self.last[-step:] == old[at : at + step]:
                found = len(self.text) - start
                self.text += rest[at + step :]
                self.last += old[at + step :]
                return found
        return len(self.text) - start

    def ids(self) -> list[int]:
        """The encoding of the whole text."""
        last, lengths = self.last, self.vocabulary.lengths
        found, end = [], len(self.text)
        while end:
            token = last[end]
            found.append(token)
            end -= lengths[token]
        found.reverse()
        return found


@lru_cache(maxsize=4)
def tokens_from(ranks_file: bytes) -> dict[int, bytes]:
    """Tokens by rank; all that decoding needs."""
    pairs = (line.split() for line in ranks_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


@lru_cache(maxsize=4)
def vocabulary_from(ranks_file: bytes) -> Vocabulary:
    """One vocabulary for each Python worker, with all that it remembers."""
    return Vocabulary(ranks_file)


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def encode_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None
) -> DataFrame:
    """Encode every whole text: the id and ``ids``, an array of token ids.

    ``folder`` holds the rank file and defaults to the variable TOKENIZER_DIR;
    Spark's driver reads the file (a few MB) and sends it to the executors. A
    null or empty text has no tokens. Repeated rows are encoded each by itself;
    other columns are ignored.
    """
    with open(os.path.join(tokenizer_folder(folder), RANKS_FILE), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        vocabulary = vocabulary_from(ranks.value)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            ids = [vocabulary.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, ends[:0]])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=[id_column, "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text of it"))
    return texts.mapInArrow(encode, f"`{id_column}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ids_column: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; null ids decode to no bytes."""
    with open(os.path.join(tokenizer_folder(folder), RANKS_FILE), "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(rows):
        token = tokens_from(ranks.value).__getitem__
        return rows.map(lambda ids: b"" if ids is None else b"".join(map(token, ids.tolist())))

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")(ids_column))
