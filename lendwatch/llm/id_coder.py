"""Compressed blocks of token ids: a range coder over mixed predictions.

Three models predict each id: the id that followed the last two ids before
(order 2), the one that followed the last id (order 1), and how often each id
came up so far (order 0).  Their shares in the mixed distribution follow how often
each was right when it was as sure as now.  The range coder spends on an id what
that distribution asks for.

The ids of a block are cut into lanes that are coded side by side, so every step
is a few numpy operations on all lanes.  All lanes share the models.  A block
starts with fresh models and depends on no other one.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MOST_LANES = 4096
#: Ids in a lane at least, unless the block has fewer.
LANE_IDS = 64
TOTAL_BITS = 26
TOTAL = 1 << TOTAL_BITS
#: The order-0 model's counts add up to this, which is also its least share.
COUNT_BITS = 21
COUNT_STEP = 16
CELL = 32
PAIR_BITS = 18
MOST_SURE = 7
#: Count, alphabet, lanes, words, checksum of the ids as little-endian 32-bit numbers.
HEADER = struct.Struct("<5I")
WORD_BITS = np.uint64(32)
WORD = np.uint64(1 << 32)


class _Memory:
    """The id last seen in each context, and in the lowest three bits how often
    in a row."""

    def __init__(self, contexts: int):
        self.table = np.zeros(contexts, np.int32)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.context, self.found = context, self.table[context]
        return self.found >> 3, self.found & MOST_SURE

    def learn(self, ids: np.ndarray, right: np.ndarray, sure: np.ndarray) -> None:
        n = len(ids)
        self.table[self.context[:n]] = np.where(right, self.found[:n] + (sure[:n] < MOST_SURE), ids << 3)


class _Models:
    """The mixed distribution of the next id in each lane.

    Of TOTAL values, the first w2 stand for the order-2 guess and the next w1 for
    the order-1 guess; the rest is dealt to all ids by their counts.
    """

    def __init__(self, lanes: int, alphabet: int):
        if alphabet > 1 << COUNT_BITS - 1:
            raise ValueError("the alphabet is too large")
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.pairs, self.singles = _Memory(1 << PAIR_BITS), _Memory(alphabet)
        self.counts = np.ones(alphabet, np.int64)
        self.below = np.zeros(alphabet + 1, np.int64)
        kinds = 2 * (MOST_SURE + 1) ** 2
        self.outcomes = np.tile([6, 1, 1], (kinds, 1))  # neither guess right, the first, only the second
        self.fresh: list[np.ndarray] = []
        self.step = 0
        self._refresh()

    def _refresh(self) -> None:
        while self.counts.sum() > 1 << COUNT_BITS:
            self.counts = (self.counts + 1) >> 1
        np.cumsum(self.counts, out=self.below[1:])
        self.below = (self.below << COUNT_BITS) // self.below[-1]
        # The id at the start of every CELL counts: mostly the one that is looked for.
        cells = (self.below[1:] + (CELL - 1)) // CELL
        self.near = np.cumsum(np.bincount(cells, minlength=(1 << COUNT_BITS) // CELL + 1))
        free = TOTAL - (1 << COUNT_BITS)
        self.weights = free * self.outcomes[:, 1:].T // self.outcomes.sum(axis=1)

    def predict(self) -> None:
        key = (self.before * 0x1E3779B97F4A7C15 + self.last) * 0x56E8FEB86659FD93
        self.g2, self.sure2 = self.pairs.look((key.view(np.uint64) >> np.uint64(64 - PAIR_BITS)).view(np.int64))
        self.g1, self.sure1 = self.singles.look(self.last.copy())
        self.kind = (self.sure2 * (MOST_SURE + 1) + self.sure1) * 2 + (self.g2 == self.g1)
        self.w2 = self.weights[0][self.kind]
        self.guessed = self.w2 + self.weights[1][self.kind]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the interval of each lane's id begins, and where it ends."""
        n = len(ids)
        w2, guessed = self.w2[:n], self.guessed[:n]
        rest = TOTAL - guessed
        start = guessed + (self.below[ids] * rest >> COUNT_BITS)
        end = guessed + (self.below[ids + 1] * rest >> COUNT_BITS)
        self.right2, self.right1 = self.g2[:n] == ids, self.g1[:n] == ids
        for right, low, high in ((self.right1, w2, guessed), (self.right2, 0, w2)):
            right = right & (high > low)
            start, end = np.where(right, low, start), np.where(right, high, end)
        return start, end

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's value."""
        n = len(value)
        ids = np.where(value < self.w2[:n], self.g2[:n], self.g1[:n])
        other = np.flatnonzero(value >= self.guessed[:n])
        guessed = self.guessed[other]
        count = (((value[other] - guessed + 1) << COUNT_BITS) - 1) // (TOTAL - guessed)
        near = self.near[count // CELL]
        far = np.flatnonzero(self.below[near + 1] <= count)
        near[far] = np.searchsorted(self.below, count[far], side="right") - 1
        ids[other] = near
        return ids

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.pairs.learn(ids, self.right2, self.sure2)
        self.singles.learn(ids, self.right1, self.sure1)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        self.fresh.append(ids)
        self.step += 1
        if self.step < 8 or self.step % 8 == 0:
            self.counts += COUNT_STEP * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            self.fresh = []
            outcome = self.kind[:n] * 3 + np.where(self.right2, 1, self.right1 * 2)
            self.outcomes = self.outcomes + np.bincount(outcome, minlength=self.outcomes.size).reshape(self.outcomes.shape)
            self._refresh()


class _Lanes:
    """The range coder's state in each lane: an interval of 64-bit numbers."""

    def __init__(self, lanes: int):
        self.low, self.size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)

    def unit(self, n: int) -> np.ndarray:
        return self.size[:n] >> np.uint64(TOTAL_BITS)

    def narrow(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on to a part of each interval; lanes whose upper 32 bits are
        settled thereby, and these bits."""
        n = len(start)
        unit = self.unit(n)
        self.low[:n] += unit * start.view(np.uint64)
        self.size[:n] = unit * (end - start).view(np.uint64)
        full = np.flatnonzero(self.size[:n] < WORD)
        low = self.low[full]
        # Cut off what lies beyond the next change of the upper bits.
        room = np.minimum(self.size[full], WORD - (low & (WORD - np.uint64(1))))
        self.low[full], self.size[full] = low << WORD_BITS, room << WORD_BITS
        return full, low >> WORD_BITS


def _shape(n: int) -> tuple[int, int, int]:
    """Lanes, steps, and lanes that take part in the last step."""
    lanes = min(MOST_LANES, max(1, n // LANE_IDS))
    steps = -(-n // lanes)
    return lanes, steps, n - (steps - 1) * lanes


def encode(ids: np.ndarray) -> bytes:
    """One block from up to 2^32 - 1 ids below 2^20."""
    ids = np.asarray(ids, np.int64)
    n, checksum = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
    if not n:
        return HEADER.pack(0, 0, 0, 0, checksum)
    lanes, steps, last = _shape(n)
    # The first lanes are one id longer than the others.
    table = np.zeros((lanes, steps), np.int64)
    table[:last] = ids[: last * steps].reshape(last, steps)
    table[last:, : steps - 1] = ids[last * steps :].reshape(lanes - last, steps - 1)
    table = np.ascontiguousarray(table.T)
    models, state = _Models(lanes, int(ids.max()) + 1), _Lanes(lanes)
    owners, words = [], []
    for step in range(steps):
        now = table[step, : lanes if step < steps - 1 else last]
        models.predict()
        full, settled = state.narrow(*models.interval(now))
        owners.append(full)
        words.append(settled.astype("<u4"))
        models.learn(now)
    owners.append(np.arange(lanes))  # one more word tells where in its interval a lane ends
    words.append(((state.low + (WORD - np.uint64(1))) >> WORD_BITS).astype("<u4"))
    owner = np.concatenate(owners)
    payload = np.concatenate(words)[np.argsort(owner.astype(np.uint16), kind="stable")]
    per_lane = np.bincount(owner, minlength=lanes).astype("<u4")
    return HEADER.pack(n, len(models.counts), lanes, len(payload), checksum) + per_lane.tobytes() + payload.tobytes()


def decode(block: bytes | memoryview) -> np.ndarray:
    """The ids of a block; a damaged one raises ValueError."""
    n, alphabet, lanes, n_words, checksum = HEADER.unpack_from(block)
    if n and (len(block) != HEADER.size + 4 * (lanes + n_words) or lanes != _shape(n)[0]):
        raise ValueError("damaged block: wrong length")
    ids = _decode(block, n, alphabet, lanes, n_words) if n else np.zeros(0, np.int64)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block: wrong checksum")
    return ids


def _decode(block, n: int, alphabet: int, lanes: int, n_words: int) -> np.ndarray:
    per_lane = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    # A lane that has read all its words goes on with zeros.
    ends = np.cumsum(per_lane + 2)
    payload = np.zeros(n_words + 2 * lanes, np.uint64)
    payload[np.arange(n_words) + np.repeat(2 * np.arange(lanes), per_lane)] = np.frombuffer(block, "<u4", n_words, HEADER.size + 4 * lanes)
    at = ends - per_lane - 2
    code = payload[at] << WORD_BITS | payload[at + 1]
    at += 2
    _, steps, last = _shape(n)
    models, state = _Models(lanes, alphabet), _Lanes(lanes)
    table = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        k = lanes if step < steps - 1 else last
        models.predict()
        value = ((code[:k] - state.low[:k]) // state.unit(k)).view(np.int64)
        now = models.find(np.clip(value, 0, TOTAL - 1))
        full, _ = state.narrow(*models.interval(now))
        code[full] = code[full] << WORD_BITS | payload[np.minimum(at[full], len(payload) - 1)]
        at[full] += 1
        table[step, :k] = now
        models.learn(now)
    table = np.ascontiguousarray(table.T)
    return np.concatenate([table[:last].ravel(), table[last:, : steps - 1].ravel()])
