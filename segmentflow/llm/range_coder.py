"""Arithmetic coding of token ids by mixed contexts.

What is known about the ids of a call is learned first and stored with them: the
id that most often follows the last two ids (order 2), the one that most often
follows the last id (order 1), and how frequent each id is otherwise (order 0).
Order 2 proposes the next id, or else order 1. How far to trust the proposal
depends on both: for each mix of how reliable the two are and whether they agree,
it is measured how often the proposal was right. Any other id is coded by its
frequency among those that were not proposed.

Each block can be decoded alone, given what was learned. Blocks are coded side by
side, one column of numpy arrays each, so that a step of Python handles an id of
every block. All arithmetic is in whole numbers: the same input gives the same
bytes on every machine.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids must be below this.
ID_BITS = 17
LARGEST = 1 << ID_BITS
#: Hash values of two ids.
PAIRS = 1 << 16
#: A context proposes an id that has followed it so many times at least.
LEAST = 4
CHANCE_BITS = 12
ONE = 1 << CHANCE_BITS
COUNT_BITS = 20
#: A range is kept from here to 2^16 times as much.
SMALLEST = 1 << 46


class Encoder:
    """Range coder for one id of each block at a time; collects words of 16 bits."""

    def __init__(self, blocks: int, steps: int):
        self.low = np.zeros(blocks, np.int64)
        self.range = np.full(blocks, SMALLEST << 16, np.int64)
        self.used = np.zeros(blocks, np.int64)
        # an id takes CHANCE_BITS + COUNT_BITS at most
        self.words = np.zeros((blocks, 2 * steps + 3), np.int32)

    def put_word(self, some) -> None:
        low = self.low[some]
        self.words[some, self.used[some]] = low >> 46
        self.low[some] = (low & SMALLEST - 1) << 16
        self.used[some] += 1

    def code(self, start, size, place, count) -> None:
        """Narrow each range to ``size`` of ONE parts from ``start`` on, and that to ``count`` parts from ``place`` on."""
        unit = self.range >> CHANCE_BITS
        self.low += unit * start
        unit = unit * size >> COUNT_BITS
        self.low += unit * place
        self.range = unit * count
        small = np.flatnonzero(self.range < SMALLEST)
        while len(small):
            self.put_word(small)
            self.range[small] <<= 16
            small = small[self.range[small] < SMALLEST]

    def finish(self) -> list[bytes]:
        # the next number that ends in zeros is still in the range, and zeros needn't be written
        self.low += SMALLEST - 1
        self.put_word(np.arange(len(self.low)))
        # a word over 16 bits carries into the one before
        for at in range(int(self.used.max()) - 1, 0, -1):
            self.words[:, at - 1] += self.words[:, at] >> 16
        words = self.words.astype("<u2")
        return [words[i, :n].tobytes() for i, n in enumerate(self.used.tolist())]


class Decoder:
    """Reads back what :class:`Encoder` wrote."""

    def __init__(self, payloads: list[bytes]):
        words = np.zeros((len(payloads), max(map(len, payloads)) // 2 + 6), np.int64)
        for i, payload in enumerate(payloads):
            words[i, : len(payload) // 2] = np.frombuffer(payload, "<u2")
        self.value = words[:, 0] << 46 | words[:, 1] << 30 | words[:, 2] << 14 | words[:, 3] >> 2
        # 62 bits are read, so the next 16 begin with the last two of a word
        self.words = ((words[:, 3:-1] & 3) << 14 | words[:, 4:] >> 2).astype(np.int32)
        self.range = np.full(len(payloads), SMALLEST << 16, np.int64)
        self.unit = self.range
        self.used = np.zeros(len(payloads), np.int64)

    def look(self, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each block's next id is the proposed one, and the place in the range that is left."""
        unit = self.range >> CHANCE_BITS
        start = unit * chance
        hit = self.value < start
        self.value -= np.where(hit, 0, start)
        self.unit = unit * np.where(hit, chance, ONE - chance) >> COUNT_BITS
        return hit, np.where(hit, 0, self.value // self.unit)

    def take(self, place: np.ndarray, count: np.ndarray) -> None:
        self.value -= self.unit * place
        self.range = self.unit * count
        small = np.flatnonzero(self.range < SMALLEST)
        while len(small):
            self.value[small] = self.value[small] << 16 | self.words[small, self.used[small]]
            self.used[small] += 1
            self.range[small] <<= 16
            small = small[self.range[small] < SMALLEST]


def learn(contexts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each context the id that most often follows it, times 8, plus how reliably it does (1 to 7); 0 for none."""
    keys = np.sort((contexts << ID_BITS | ids).ravel())
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts, keys = np.diff(first, append=len(keys)), keys[first]
    contexts = keys >> ID_BITS
    first = np.flatnonzero(np.diff(contexts, prepend=-1))
    best = np.maximum.reduceat(counts << ID_BITS | keys & LARGEST - 1, first)
    hits = best >> ID_BITS
    table = np.zeros(size, np.int32)
    reliable = 1 + 6 * hits // np.add.reduceat(counts, first)
    table[contexts[first]] = np.where(hits >= LEAST, (best & LARGEST - 1) << 3 | reliable, 0)
    return table


def pair(last: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return last * 40503 + previous * 210077 >> 3 & PAIRS - 1


class Model:
    """What is known about ids, which are numbered from the most frequent on."""

    def __init__(self, names, order1, order2, chances=None, counts=None):
        self.names, self.order1, self.order2, self.chances, self.counts = names, order1, order2, chances, counts

    def propose(self, last: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next id by the last two, and what both orders think of it. Without a proposal it is the most frequent id."""
        one, two = self.order1[last], self.order2[pair(last, previous)]
        return np.where(two, two, one) >> 3, (two & 7) << 4 | (one & 7) << 1 | ((one ^ two) < 8)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the range begins and how large it is; last the whole range, for what was proposed."""
        counts = np.append(self.counts, 1 << COUNT_BITS).astype(np.int64)
        places = np.cumsum(counts) - counts
        places[-1] = 0
        return places, counts

    def pack(self) -> bytes:
        parts = [np.asarray(p, "<i4") for p in (self.names, self.order1, self.order2, self.chances, self.counts)]
        # bytes of the same weight are alike
        return zlib.compress(np.concatenate(parts).view(np.uint8).reshape(-1, 4).T.tobytes())

    @classmethod
    def unpack(cls, packed: bytes) -> Model:
        numbers = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
        n = (len(numbers) - PAIRS - 128) // 3
        return cls(*np.split(numbers, np.cumsum([n, n, PAIRS, 128])))


def sealed(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little") + data


def encode_blocks(ids: np.ndarray, blocks: int) -> list[bytes]:
    """What was learned about ``ids``, and then ``blocks`` parts of equal length, the last filled up."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < LARGEST:
        raise ValueError(f"ids must be from 0 to {LARGEST - 1}")
    seen = np.bincount(ids)
    names = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)]
    numbers = np.zeros(len(seen), np.int64)
    numbers[names] = np.arange(len(names))
    steps = -(-len(ids) // blocks)
    filled = np.zeros(blocks * steps, np.int64)
    filled[: len(ids)] = numbers[ids]
    # two rows of zeros stand before the first ids
    rows = np.zeros((steps + 2, blocks), np.int64)
    rows[2:] = filled.reshape(blocks, steps).T
    last, previous, rows = rows[1:-1], rows[:-2], rows[2:]
    model = Model(names, learn(last, rows, len(names)), learn(pair(last, previous), rows, PAIRS))

    # twice the opinion, plus one if the proposal is right
    cases = np.zeros(rows.shape, np.uint8)
    for i, row in enumerate(rows):
        proposal, opinions = model.propose(last[i], previous[i])
        cases[i] = opinions << 1 | (proposal == row)
    misses, hits = np.bincount(cases.ravel(), minlength=256).reshape(-1, 2).T
    model.chances = np.clip(hits * ONE // np.maximum(hits + misses, 1), 1, ONE - 1)
    others = np.bincount(rows[cases & 1 == 0], minlength=len(names))
    model.counts = others * ((1 << COUNT_BITS) - len(names)) // max(1, others.sum()) + (others > 0)
    model.counts[0] += (1 << COUNT_BITS) - model.counts.sum()

    coder, (places, counts) = Encoder(blocks, steps), model.shares()
    starts = np.stack([model.chances, np.zeros_like(model.chances)], axis=1).ravel()
    sizes = np.stack([ONE - model.chances, model.chances], axis=1).ravel()
    for row, case in zip(rows, cases):
        other = np.where(case & 1, len(names), row)
        coder.code(starts[case], sizes[case], places[other], counts[other])
    return [sealed(part) for part in (model.pack(), *coder.finish())]


def decode_blocks(parts: list[bytes], steps: int) -> np.ndarray:
    """The ids of some blocks of ``steps`` ids each, one after the other; first comes what was learned about them."""
    if any(sealed(part[4:]) != part for part in parts):
        raise ValueError("a block has changed since it was written")
    model, blocks = Model.unpack(parts[0][4:]), len(parts) - 1
    chances, (places, counts) = model.chances.astype(np.int64), model.shares()
    at = np.repeat(np.arange(len(model.names)), model.counts)
    coder = Decoder([part[4:] for part in parts[1:]])
    rows = np.zeros((steps + 2, blocks), np.int64)
    for i in range(2, steps + 2):
        proposal, opinion = model.propose(rows[i - 1], rows[i - 2])
        hit, place = coder.look(chances[opinion])
        other = np.where(hit, len(model.names), at[place])
        rows[i] = np.where(hit, proposal, other)
        coder.take(places[other], counts[other])
    return model.names[rows[2:]].T.ravel()
