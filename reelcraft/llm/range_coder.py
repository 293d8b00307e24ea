"""Adaptive range coder for token ids, many independent blocks at a time.

Three predictions are mixed for every id: how frequent it is (order 0), the id
that last followed the previous id (order 1), and the one that last followed the
previous two (order 2). How much of the probability each gets follows from how
often it was right lately. The mixture drives a range coder. Every block starts
from empty predictions and is coded by itself; blocks advance side by side, one
id each per step, so that a step is a few array operations over all of them.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 4096
SHARES = 1 << 16  # what the frequencies of all ids add up to
_SLOTS = 1024  # successors that a block remembers per order
_WORD, _MIX = np.uint64(32), np.uint64(24)
_LEAST, _LOWER = np.uint64(1 << 32), np.uint64((1 << 32) - 1)
_TRUST = np.array([[80], [170]], np.int32)  # the most that orders 1 and 2 can weigh, of 256
_STEPS = 16  # that the encoder prepares at once


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts of at most 50,000 ids to shares of at least one each."""
    shares = 1 + (counts * (SHARES - len(counts)) // max(1, counts.sum())).astype(np.int64)
    shares[counts.argmax()] += SHARES - shares.sum()
    return shares


class _Mixture:
    """How the three predictions share out 2**24 among the ids.

    Arrays end in one axis for the blocks, those for orders 1 and 2 in two axes, so
    that the encoder, which knows all ids, can ask for many steps at once. Operands
    have equal widths, because numpy is several times slower at mixed ones.
    """

    def __init__(self, shares: np.ndarray, blocks: int):
        self.ends, self.shares = np.cumsum(shares).astype(np.int32), shares.astype(np.int32)
        self.owner = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)
        self.base = np.arange(2 * blocks).reshape(2, blocks) * _SLOTS

    def slots(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the successors of the last id and of the last two are remembered."""
        slots = np.empty((*last.shape[:-1], *self.base.shape), np.int32)
        first, second = slots[..., 0, :], slots[..., 1, :]
        np.multiply(last, 40503, out=first)
        np.add(first, before, out=second)
        second *= 52711
        slots >>= 7
        slots &= _SLOTS - 1
        places = slots.astype(np.int64)
        places += self.base
        return places

    def weights(self, skill: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of order 0, of 2**8, and of orders 1 and 2, of 2**24."""
        weight = skill * _TRUST
        weight >>= 8
        base_weight = 256 - weight[..., 0, :]
        base_weight -= weight[..., 1, :]
        weight <<= 16
        return base_weight, weight

    def span(self, ids: np.ndarray, guess: np.ndarray, right: np.ndarray, base_weight: np.ndarray,
             weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' shares of 2**24; ``right`` is 1 where a guess is right."""
        places = ids.astype(np.int64)
        size, start = self.shares.take(places), self.ends.take(places)
        start -= size
        start *= base_weight
        size *= base_weight
        below, same = (guess < ids[..., None, :]).astype(np.int32), right * weight
        below *= weight
        for order in (0, 1):
            start += below[..., order, :]
            size += same[..., order, :]
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, at: np.ndarray, guess: np.ndarray, base_weight: np.ndarray,
             weight: np.ndarray) -> np.ndarray:
        """The ids whose shares of 2**24 hold the places ``at``.

        A guess's weight follows its share by frequency. Taking off what lies there,
        the lower guess first, leaves a place among the shares by frequency.
        """
        pairs = guess << 8
        pairs |= weight >> 16
        one, two = pairs
        ordered = np.empty_like(pairs)
        np.minimum(one, two, out=ordered[0])
        np.maximum(one, two, out=ordered[1])
        lasts = self.ends.take(ordered >> 8)
        lasts *= base_weight
        lasts -= 1
        ordered &= 255
        ordered <<= 16
        for last, extra in zip(lasts, ordered):
            np.subtract(at, extra, out=extra)
            np.minimum(at, last, out=at)
            np.maximum(at, extra, out=at)
        # Exact for numbers this small, and faster than dividing integers.
        place = (at.astype(np.float64) / base_weight.astype(np.float64)).astype(np.int32)
        return self.owner.take(place, mode="clip").astype(np.int32)


def _narrow(low: np.ndarray, size: np.ndarray, start: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Narrow every block's range in place; returns the blocks that have a word to move."""
    size >>= _MIX
    low += size * start
    size *= share
    moving = (size < _LEAST).nonzero()[0]
    # A range across a word's border is cut at the border, so that no carry can follow.
    room = _LEAST - (low[moving] & _LOWER)
    size[moving] = np.minimum(size[moving], room) << _WORD
    return moving


def encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code every row of a matrix of ids as one block."""
    blocks, steps = ids.shape
    mixture, by_step = _Mixture(shares, blocks), np.zeros((steps + 2, blocks), np.uint16)
    by_step[2:] = ids.T
    known, skill = np.zeros(2 * blocks * _SLOTS, np.uint16), np.zeros((2, blocks), np.int32)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    begin = np.arange(blocks) * (steps + 2)
    out, used = np.zeros(blocks * (steps + 2), "<u4"), begin.copy()
    for first in range(0, steps, _STEPS):
        part = by_step[first:first + _STEPS + 2].astype(np.int32)
        now = part[2:]
        slots = mixture.slots(part[1:-1], part[:-2])
        guess, skills = np.empty((2, *slots.shape), np.int32)
        follows = np.repeat(by_step[first + 2:first + 2 + len(now), None], 2, 1)
        for slot, guessed, follow in zip(*(a.reshape(len(now), -1) for a in (slots, guess, follows))):
            guessed[:] = known[slot]
            known[slot] = follow
        right = (guess == now[:, None]).astype(np.int32)
        for before, gain in zip(skills, right * 255):
            before[:] = skill
            gain -= skill
            gain >>= 4
            skill += gain
        for start, share in zip(*mixture.span(now, guess, right, *mixture.weights(skills))):
            moving = _narrow(low, size, start, share)
            words, places = low[moving], used[moving]
            out[places] = words >> _WORD
            used[moving] = places + 1
            low[moving] = words << _WORD
    for word in (low >> _WORD, low & _LOWER):
        out[used] = word
        used += 1
    return [out[start:end].tobytes() for start, end in zip(begin.tolist(), used.tolist())]


def decode_blocks(coded: list[bytes], steps: int, shares: np.ndarray) -> np.ndarray:
    """The matrix of ids that :func:`encode_blocks` has coded; ``steps`` is its width."""
    blocks = len(coded)
    mixture = _Mixture(shares, blocks)
    known, skill = np.zeros(2 * blocks * _SLOTS, np.uint16), np.zeros((2, blocks), np.int32)
    # Zeros at the end: a damaged block may ask for more words than there are.
    data = np.frombuffer(b"".join((*coded, bytes(4 * steps + 8))), "<u4")
    used = np.cumsum([0, *map(len, coded)])[:-1] // 4
    code = data[used].astype(np.uint64) << _WORD | data[used + 1]
    used += 2
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    ids, last, before = np.zeros((steps, blocks), np.uint16), *np.zeros((2, blocks), np.int32)
    for row in ids:
        slot = mixture.slots(last, before).ravel()
        guess = known[slot].astype(np.int32).reshape(2, blocks)
        weights = mixture.weights(skill)
        at = code - low
        at //= size >> _MIX
        now = mixture.find(at.astype(np.int32), guess, *weights)
        right = (guess == now).astype(np.int32)
        moving = _narrow(low, size, *mixture.span(now, guess, right, *weights))
        places = used[moving]
        code[moving] = code[moving] << _WORD | data[places]
        used[moving] = places + 1
        low[moving] <<= _WORD
        right *= 255
        right -= skill
        right >>= 4
        skill += right
        row[:] = now
        known[slot[:blocks]] = row
        known[slot[blocks:]] = row
        last, before = now, last
    return np.ascontiguousarray(ids.T)
