"""Tokens: agreement with public encoders, edits, files and damaged files. Texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from segmentflow.llm import prefix_bpe, range_coder, token_files

TEXTS = [
    "It's the cat's  own\n\n hat.\t", "", None, " ", "ΑΒΓ 漢字 🙂🙂 naïve", "a" * 3000, "<|endoftext|> 12345 #",
    "It's the cat's  own\n\n hat.\t", "x y   z", "word " * 500,
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.RANKS_FILE), "rb") as file:
        return prefix_bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_match(vocabulary, encoder):
    chance = random.Random(5)
    for _ in range(3000):
        text = "".join(chance.choice(" aeiothns'sB.\n\tß漢0") for _ in range(chance.randint(0, 25)))
        assert vocabulary.encode(text).tolist() == encoder.encode_ordinary(text)


def test_edits_match_fresh_tables(vocabulary):
    chance = random.Random(6)
    for _ in range(50):
        text = bytes(chance.choice(b"the cat and hen") for _ in range(400))
        prefixes = prefix_bpe.Prefixes(vocabulary, text)
        start = chance.randint(0, 400)
        end = min(400, start + chance.randint(0, 9))
        prefixes.replace(start, end, b"other"[: chance.randint(0, 5)])
        assert prefixes.last == prefix_bpe.Prefixes(vocabulary, prefixes.text).last


def test_encode_and_decode_tables(spark, encoder):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = prefix_bpe.decode_ids(prefix_bpe.encode_texts(documents)).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [encoder.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in TEXTS]
    assert prefix_bpe.encode_texts(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("count", "blocks"), [(1, 1), (5, 2), (3000, 3)])
def test_blocks_come_back(count, blocks):
    for largest in (1, 300, range_coder.LARGEST):
        ids = np.random.default_rng(count).integers(0, largest, count)
        coded = range_coder.encode_blocks(ids, blocks)
        assert (range_coder.decode_blocks(coded, -(-count // blocks))[:count] == ids).all()
    with pytest.raises(ValueError, match="changed"):
        range_coder.decode_blocks([coded[0][:-1] + bytes([coded[0][-1] ^ 1])], 1)


def test_words_are_encoded_once(monkeypatch):
    """The ids are those of whole texts, though a word goes to the tokenizer once, whatever marks follow it."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as file:
        words = token_files.Words(file.read())
    whole, given = words.encode_whole, []
    monkeypatch.setattr(words, "encode_whole", lambda texts: (given.extend(texts), whole(texts))[1])
    words.encode(pa.array(["a na\u00efve2 na\u00efve2, na\u00efve2. na\u00efve2?!"] * 9))
    assert " ".join(given).count("na\u00efve2") == 1
    chance = random.Random(7)
    texts = ["".join(chance.choice(" aeiothns'sB.\n\t,;\u00df\u6f220\u00b2?!:") for _ in range(chance.randint(0, 25))) for _ in range(3000)]
    for text, ids in zip([*TEXTS, *texts], words.encode(pa.array([*TEXTS, *texts]))):
        assert ids.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_coded_ids_are_small():
    """Ids that follow from the one before take under 4 bits, though no block holds any of them twice."""
    ids = np.random.default_rng(1).permutation(2000)[np.arange(64_000) % 2000]
    assert sum(map(len, range_coder.encode_blocks(ids, 64))) < len(ids) / 2


def test_files(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    documents = spark.createDataFrame([(9 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, path int")
    token_files.write_tokens(documents.repartition(3), str(tmp_path / "out"))
    rows = token_files.with_starts(token_files.read_tokens(spark, str(tmp_path / "out"))).orderBy("id").collect()
    start = 0
    for row, text in zip(rows, reversed(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(rows) == len(TEXTS)
    token_files.write_tokens(documents.limit(0), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
