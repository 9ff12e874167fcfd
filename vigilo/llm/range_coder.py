"""Adaptive range coder for token ids that mixes three predictions.

In its context, an id is predicted in three ways: order 2 expects the id that last followed
the two ids before it, order 1 the id that last followed the one before it, and order 0 knows
how often each id occurs in the file. The mixer gives order 2 and order 1 a share of the range
that follows how often they were right so far, separately for each number of hits in a row, and
leaves the rest to order 0. The coder then narrows the range to the share that holds the id.

Blocks are independent: each begins with empty predictions. All blocks are coded side by side,
one id of each at a time, with numpy operations over the blocks. The encoder knows all ids from the
start, so it finds what each context expects by sorting instead; only trust and range go id by id.
"""

from __future__ import annotations

import numpy as np

SCALE = 20  # shares are counted in 2**-20
TOTAL = 1 << SCALE
DIGIT = np.uint64(20)  # bits that leave the range at a time
LOW = np.uint64((1 << 40) - 1)
LEVELS = 4
MOST_SHARE = TOTAL // 2
ORDER_1, ORDER_2 = 1 << 9, 1 << 10  # contexts told apart by each order
TRUST_1, TRUST_2 = [0.05, 0.2, 0.4, 0.6], [0.1, 0.4, 0.6, 0.8]  # after so many hits in a row, at the start
PACE = np.float32(0.06)
MIX = 0x9E3779B1
#: Blocks whose predictions the encoder makes at a time.
TILE = 512


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and shares of 2**20 that sum up to it, 4 at least each."""
    counts = np.bincount(ids)  # as long as the tokenizer's vocabulary at most
    values = np.flatnonzero(counts)
    counts = counts[values]
    if 4 * len(values) > TOTAL // 2:
        raise ValueError(f"{len(values)} distinct ids are too many for one file")
    shares = 4 + (counts * (TOTAL - 4 * len(values)) // max(counts.sum(), 1)).astype(np.int64)
    shares[counts.argmax()] += TOTAL - shares.sum()
    return values.astype(np.uint32), shares.astype(np.uint32)


def sums(shares: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(shares, dtype=np.int64)))


def contexts(last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the order-1 and order-2 contexts, from the mixed last id and the one before it."""
    return last >> 12, (last + before) >> 13


def ends(trust_2: np.ndarray, trust_1: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the shares of order 2 and order 1 end; order 1 gets none if both expect the same id."""
    end_2 = (trust_2 * MOST_SHARE).astype(np.int64) + 1
    return end_2, end_2 + ((trust_1 * (MOST_SHARE // 2)).astype(np.int64) + 1) * differ


def common(below: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the shares that order 0 gives these ids begin and end, after the other orders' shares."""
    rest = TOTAL - ends
    return ends + (below.take(ids) * rest >> SCALE), ends + (below.take(ids + 1) * rest >> SCALE)


class Order:
    """What followed each context of one order in every block, and how often that was right."""

    def __init__(self, blocks: int, slots: int, right: list[float]):
        self.slots, self.base = slots, np.arange(blocks) * slots
        self.levels = np.arange(blocks) * LEVELS
        self.held = np.zeros(blocks * slots, np.int32)  # an id, and in the last two bits its hits in a row
        self.right = np.tile(np.array(right, np.float32), blocks)

    def expect(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id that each block expects, and how often such an expectation held."""
        self.at = self.base + (context & (self.slots - 1))
        held = self.held.take(self.at)
        self.hits = held & 3
        self.level = self.levels + self.hits
        self.next = held >> 2
        self.trust = self.right.take(self.level)
        return self.next, self.trust

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        self.right[self.level] = self.trust + (hit - self.trust) * PACE
        self.held[self.at] = (ids << 2) | np.minimum(self.hits + 1, 3) * hit


class Mixer:
    """Shares of the three predictions in all blocks. Ids are places in the file's list of ids."""

    def __init__(self, blocks: int, shares: np.ndarray):
        self.row = np.arange(blocks)
        self.order_1 = Order(blocks, ORDER_1, TRUST_1)
        self.order_2 = Order(blocks, ORDER_2, TRUST_2)
        self.below = sums(shares)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect, and the end of the share that each gets."""
        one, two = contexts(self.last, self.before)
        next_2, trust_2 = self.order_2.expect(two)
        next_1, trust_1 = self.order_1.expect(one)
        return next_2, next_1, *ends(trust_2, trust_1, next_1 != next_2)

    def common(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares that order 0 gives these ids begin and end."""
        return common(self.below, ids, ends)

    def update(self, ids: np.ndarray) -> None:
        self.order_1.learn(ids, self.order_1.next == ids)
        self.order_2.learn(ids, self.order_2.next == ids)
        self.before, self.last = self.last * 5, ids * MIX


def followers(context: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What an :class:`Order` expects at each place of each row, and its hits in a row there."""
    order = np.argsort(context, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    order = order.ravel()
    here, sorted_ids = context.ravel()[order], ids.ravel()[order]
    same = np.zeros(len(order), bool)
    same[1:] = here[1:] == here[:-1]
    same[:: ids.shape[1]] = False
    expected = np.zeros(len(order), ids.dtype)
    expected[1:] = sorted_ids[:-1]
    expected *= same
    once = same.copy()
    once[1:] &= (expected == sorted_ids)[:-1]
    twice, thrice = once.copy(), once.copy()
    twice[1:] &= once[:-1]
    thrice[1:] &= twice[:-1]
    out, hits = np.empty_like(expected), np.empty(len(order), np.uint8)
    out[order], hits[order] = expected, once.view(np.uint8) + twice + thrice
    return out.reshape(ids.shape), hits.reshape(ids.shape)


def trusts(hits: np.ndarray, right: np.ndarray, start: list[float]) -> np.ndarray:
    """How often expectations held so far after as many hits in a row; a row per step, a column per block."""
    level = hits + np.arange(hits.shape[1]) * LEVELS
    held, out = np.tile(np.array(start, np.float32), hits.shape[1]), np.empty(hits.shape, np.float32)
    for at, hit, trust in zip(level, right, out, strict=True):
        held.take(at, out=trust, mode="clip")
        held[at] = trust + (hit - trust) * PACE
    return out


def ranges(ids: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the share of each id begins, and its size; a row per step, a column per block."""
    mixed = np.zeros((len(ids), ids.shape[1] + 2), np.int64)
    mixed[:, 2:] = ids * np.int64(MIX)
    one, two = contexts(mixed[:, 1:-1], mixed[:, :-2] * 5)
    next_1, hits_1 = followers((one & (ORDER_1 - 1)).astype(np.uint16), ids)
    next_2, hits_2 = followers((two & (ORDER_2 - 1)).astype(np.uint16), ids)
    ids, next_1, next_2 = ids.T, next_1.T, next_2.T
    in_1, in_2 = np.ascontiguousarray(next_1 == ids), np.ascontiguousarray(next_2 == ids)
    end_2, end_1 = ends(trusts(hits_2.T, in_2, TRUST_2), trusts(hits_1.T, in_1, TRUST_1), next_1 != next_2)
    first, end = np.where(in_2, 0, end_2), np.where(in_2, end_2, end_1)
    rare = ~(in_1 | in_2)
    first[rare], end[rare] = common(below, ids[rare], end_1[rare])
    return first, end - first


def encode(places: np.ndarray, lengths: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code blocks of ids: ``places`` has a row per block, filled up to its length. Lengths must not increase."""
    steps, below = int(lengths[0]), sums(shares)
    firsts, sizes = np.empty((steps, len(lengths)), np.uint32), np.empty((steps, len(lengths)), np.uint32)
    for at in range(0, len(lengths), TILE):
        tile = slice(at, at + TILE)
        firsts[:, tile], sizes[:, tile] = ranges(places[tile, :steps].astype(np.int32), below)
    low, span = np.zeros(len(lengths), np.uint64), np.full(len(lengths), 1 << 60, np.uint64)
    digits = np.zeros((len(lengths), steps + 3), np.uint32)
    written, last = np.zeros(len(lengths), np.int64), set(lengths.tolist())
    for step in range(steps):
        unit = span >> np.uint64(SCALE)
        low += unit * firsts[step]
        span = unit * sizes[step]
        small = np.flatnonzero(span <= LOW)
        full = low[small]
        digits[small, written[small]] = full >> np.uint64(40)
        written[small] += step < lengths[small]
        low[small] = (full & LOW) << DIGIT
        span[small] <<= DIGIT
        ended = np.flatnonzero(lengths == step + 1) if step + 1 in last else ()
        for _ in range(3 if len(ended) else 0):
            digits[ended, written[ended]] = low[ended] >> np.uint64(40)
            low[ended] = (low[ended] & LOW) << DIGIT
            written[ended] += 1
    while (carry := digits >> 20).any():  # what exceeds a digit belongs to the one before it
        digits &= TOTAL - 1
        digits[:, :-1] += carry[:, 1:]
    return [to_bytes(row[:n]) for row, n in zip(digits, written, strict=True)]


def to_bytes(digits: np.ndarray) -> bytes:
    """Two 20-bit digits in five bytes."""
    pairs = np.append(digits, np.zeros(len(digits) % 2, np.uint32)).astype(np.uint64).reshape(-1, 2)
    return ((pairs[:, 0] << DIGIT) | pairs[:, 1]).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def to_digits(data: bytes) -> np.ndarray:
    pairs = np.zeros((len(data) // 5, 8), np.uint8)
    pairs[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    pairs = pairs.view(">u8").astype(np.uint64)[:, 0]
    return np.stack((pairs >> DIGIT, pairs & np.uint64(TOTAL - 1)), axis=1).ravel()


def decode(blocks: list[bytes], lengths: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The ids that :func:`encode` got; what lies beyond a block's length has no meaning."""
    mixer = Mixer(len(lengths), shares)
    sizes = [len(b) // 5 * 2 for b in blocks]
    digits = np.zeros((len(blocks), max(sizes) + int(lengths[0]) + 3), np.uint32)
    for row, block, n in zip(digits, blocks, sizes, strict=True):
        row[:n] = to_digits(block)
    code = (digits[:, 0].astype(np.uint64) << np.uint64(40)) | (digits[:, 1].astype(np.uint64) << DIGIT) | digits[:, 2]
    span, read = np.full(len(blocks), 1 << 60, np.uint64), np.arange(len(blocks)) * digits.shape[1] + 3  # places in all digits
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    out = np.zeros((len(blocks), int(lengths[0])), np.uint32)
    for step in range(int(lengths[0])):
        next_2, next_1, end_2, end_1 = mixer.predict()
        unit = span >> np.uint64(SCALE)
        at = np.minimum(code // unit, np.uint64(TOTAL - 1)).view(np.int64)
        in_2 = at < end_2
        ids = np.where(in_2, next_2, next_1).astype(np.int64)
        first, end = np.where(in_2, 0, end_2), np.where(in_2, end_2, end_1)
        rare = np.flatnonzero(at >= end_1)
        ends = end_1.take(rare)
        ids[rare] = found = owner.take((((at.take(rare) - ends + 1) << SCALE) - 1) // (TOTAL - ends))
        first[rare], end[rare] = mixer.common(found, ends)
        code -= unit * first.view(np.uint64)
        span = unit * (end - first).view(np.uint64)
        small = np.flatnonzero(span <= LOW)
        code[small] = (code.take(small) << DIGIT) | digits.take(read.take(small))
        span[small] <<= DIGIT
        read[small] += 1
        mixer.update(ids)
        out[:, step] = ids
    return out
