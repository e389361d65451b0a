"""Lossless coding of token ids by mixed predictions and a range coder.

A block is up to 2048 ids.  Each id is predicted from the two ids before it
(order 2), from the last one (order 1) and from how often ids like it came so
far (order 0).  The three predictions share the coding interval by weights
that follow their success.  Every block starts from the same state, so blocks
can be decoded alone; they are also coded side by side, one step of all blocks
at a time, which is what makes this fast in numpy.  The tables looked up at
every step are kept small, so that they stay in the processor's cache.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
#: Blocks coded side by side.
LANES = 2048
#: Remembered contexts of each order and block.
SLOTS = 2048
#: Ids between two updates of the order-0 frequencies.
REFRESH = 128

UNIT = np.uint64
ONE = 1 << 16
TOP, BOTTOM = UNIT(48), UNIT(1 << 32)
SHIFT, LOW_BITS = UNIT(16), UNIT((1 << 32) - 1)


class _Model:
    """What every block of a batch expects next; the same while coding and decoding."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes) * SLOTS
        self.follows_one = np.zeros(lanes * SLOTS, np.uint16)
        self.follows_two = np.zeros(lanes * SLOTS, np.uint16)
        self.trust_two = np.full(lanes, 2000)
        self.trust_one = np.full(lanes, 2000)
        # Only the low bits of a context's hash count, so it may overflow.
        self.last, self.before_last = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        self.row = np.arange(lanes) * 256
        self.seen = np.zeros(lanes * 256, np.int32)
        self.steps = 0

    def predict(self) -> None:
        if self.steps % REFRESH == 0:
            # Frequency of each high byte of an id, in 65536ths, at least one each.
            seen = self.seen.reshape(-1, 256)
            share = 1 + seen * (ONE - 256) // max(1, self.steps)
            begins = np.zeros((len(share), 257), np.int32)
            np.cumsum(share, axis=1, out=begins[:, 1:])
            begins[:, -1] = ONE
            self.begins = begins.ravel()
        hashed = self.last * 40503
        self.at_one = self.base + (hashed >> 3 & SLOTS - 1)
        self.at_two = self.base + (hashed + self.before_last * 60493 >> 3 & SLOTS - 1)
        self.one, self.two = self.follows_one.take(self.at_one), self.follows_two.take(self.at_two)
        self.width_two = self.trust_two
        self.width_one = (ONE - self.trust_two) * self.trust_one >> 16

    def learn(self, ids: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray) -> None:
        self.trust_two = self.trust_two + ((hit_two * 60000 + 64 - self.trust_two) >> 5)
        self.trust_one = self.trust_one + ((hit_one * 60000 + 64 - self.trust_one) >> 5) * ~hit_two
        self.follows_one[self.at_one] = ids
        self.follows_two[self.at_two] = ids
        self.seen[self.row + (ids >> 8)] += 1
        self.last, self.before_last = ids.astype(np.uint32), self.last
        self.steps += 1


def _unsettled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Where the first 16 bits are final, or the interval has become too narrow."""
    return ((low ^ (low + width)) >> TOP == 0) | (width < BOTTOM)


def _shifted(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval after its first 16 bits are dropped; one that straddles them is cut short first."""
    width = np.where((low ^ (low + width)) >> TOP == 0, width, (~low + UNIT(1)) & LOW_BITS)
    return low << SHIFT, width << SHIFT


class _Encoder:
    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, UNIT), np.full(lanes, ~UNIT(0))
        self.room = 4 * BLOCK + 8
        self.words, self.at = np.zeros(lanes * self.room, "<u2"), np.arange(lanes) * self.room

    def _emit(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.words[self.at[lanes]] = low >> TOP
        self.at[lanes] += 1

    def narrow(self, lanes: np.ndarray | slice, begin: np.ndarray, size: np.ndarray, bits: int) -> None:
        step = self.width[lanes] >> UNIT(bits)
        low, width = self.low[lanes] + begin.astype(UNIT) * step, size.astype(UNIT) * step
        self.low[lanes], self.width[lanes] = low, width
        left = np.flatnonzero(_unsettled(low, width))
        low, width = low[left], width[left]
        left = left if isinstance(lanes, slice) else lanes[left]
        while left.size:
            self._emit(left, low)
            low, width = _shifted(low, width)
            self.low[left], self.width[left] = low, width
            more = _unsettled(low, width)
            left, low, width = left[more], low[more], width[more]

    def finish(self) -> list[bytes]:
        lanes = np.arange(len(self.low))
        for _ in range(4):
            self._emit(lanes, self.low)
            self.low = self.low << SHIFT
        return [self.words[i * self.room: end].tobytes() for i, end in enumerate(self.at.tolist())]


class _Decoder:
    def __init__(self, blocks: list[bytes]):
        self.low, self.width = np.zeros(len(blocks), UNIT), np.full(len(blocks), ~UNIT(0))
        self.words = np.frombuffer(b"".join(blocks), "<u2")
        self.at = np.cumsum([0, *[len(b) // 2 for b in blocks[:-1]]])
        self.code = np.zeros(len(blocks), UNIT)
        for _ in range(4):
            self.code = self.code << SHIFT | self.words[self.at].astype(UNIT)
            self.at += 1

    def value(self, lanes: np.ndarray | slice, bits: int) -> np.ndarray:
        found = (self.code[lanes] - self.low[lanes]) // (self.width[lanes] >> UNIT(bits))
        return found.astype(np.int64)

    def narrow(self, lanes: np.ndarray | slice, begin: np.ndarray, size: np.ndarray, bits: int) -> None:
        step = self.width[lanes] >> UNIT(bits)
        low, width = self.low[lanes] + begin.astype(UNIT) * step, size.astype(UNIT) * step
        self.low[lanes], self.width[lanes] = low, width
        left = np.flatnonzero(_unsettled(low, width))
        low, width = low[left], width[left]
        left = left if isinstance(lanes, slice) else lanes[left]
        while left.size:
            self.code[left] = self.code[left] << SHIFT | self.words[self.at[left]].astype(UNIT)
            self.at[left] += 1
            low, width = _shifted(low, width)
            self.low[left], self.width[left] = low, width
            more = _unsettled(low, width)
            left, low, width = left[more], low[more], width[more]


ALL = slice(None)


def encode(ids: np.ndarray) -> list[tuple[int, bytes]]:
    """Blocks of up to 2048 ids below 65536, each with the checksum of its ids (padded with zeros)."""
    if ids.size and int(ids.max()) >= ONE:
        raise ValueError("ids must be below 65536")
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint16)
    blocks.ravel()[: len(ids)] = ids
    coded = []
    for first in range(0, len(blocks), LANES):
        part = blocks[first: first + LANES]
        columns = np.ascontiguousarray(part.T)
        model, coder = _Model(len(part)), _Encoder(len(part))
        for ids_now in columns:
            model.predict()
            hit_two = ids_now == model.two
            hit_one = (ids_now == model.one) & ~hit_two
            two, one = model.width_two, model.width_one
            begin = np.where(hit_two, 0, np.where(hit_one, two, two + one))
            size = np.where(hit_two, two, np.where(hit_one, one, ONE - two - one))
            coder.narrow(ALL, begin, size, 16)
            left = np.flatnonzero(~(hit_two | hit_one))
            if left.size:
                missed = ids_now.take(left)
                at = left * 257 + (missed >> 8)
                begin = model.begins.take(at)
                size = model.begins.take(at + 1) - begin
                coder.narrow(left, (begin << 8) + (missed & 255) * size, size, 24)
            model.learn(ids_now, hit_two, hit_one)
        checks = [zlib.crc32(row) for row in part.astype("<u4")]
        coded += list(zip(checks, coder.finish()))
    return coded


def decode(blocks: list[tuple[int, bytes]], count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks; a block that does not match its checksum is an error."""
    found = []
    for first in range(0, len(blocks), LANES):
        part = blocks[first: first + LANES]
        model, coder = _Model(len(part)), _Decoder([data for _, data in part])
        columns = np.empty((BLOCK, len(part)), np.uint16)
        for step in range(BLOCK):
            model.predict()
            two, one = model.width_two, model.width_one
            value = coder.value(ALL, 16)
            hit_two = value < two
            hit_one = (value < two + one) & ~hit_two
            begin = np.where(hit_two, 0, np.where(hit_one, two, two + one))
            size = np.where(hit_two, two, np.where(hit_one, one, ONE - two - one))
            coder.narrow(ALL, begin, size, 16)
            ids_now = np.where(hit_two, model.two, model.one)
            left = np.flatnonzero(~(hit_two | hit_one))
            if left.size:
                value = coder.value(left, 24)
                row, top = left * 257, value >> 8
                at = row.copy()
                for bit in (128, 64, 32, 16, 8, 4, 2, 1):
                    at += bit * (model.begins.take(at + bit) <= top)
                begin = model.begins.take(at)
                size = model.begins.take(at + 1) - begin
                low = (value - (begin << 8)) // size
                coder.narrow(left, (begin << 8) + low * size, size, 24)
                ids_now[left] = (at - row << 8) + low
            columns[step] = ids_now
            model.learn(ids_now, hit_two, hit_one)
        rows = np.ascontiguousarray(columns.T.astype("<u4"))
        for row, (check, _) in zip(rows, part):
            if zlib.crc32(row) != check:
                raise ValueError("a block of token ids is damaged")
        found.append(rows.ravel())
    return np.concatenate(found)[:count] if found else np.zeros(0, "<u4")
