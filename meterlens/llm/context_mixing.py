"""A bit predictor for text: hashed contexts vote on every bit, and gated weights that adapt to the text mix them.

Bytes are spelled with a prefix code, in which frequent bytes take few bits.
Texts are handled in pieces of ``PIECE`` bytes side by side; each knows the
bytes before it and starts with the same weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

PIECE, BEFORE = 1024, 6  # bytes of a piece, and bytes before it that count as context
ORDERS = (2, 3, 4, 6)  # context lengths in bytes; the letters of the current word so far are one more
CONTEXTS = len(ORDERS) + 1
SLOTS = 1 << 21  # hash values of each context
SCALE = 16.0  # stored votes are log odds times this
GATES = 3
RATE, ROUND = 0.005, 128  # weights are refined after every so many bits
START = np.array([0.2, 0.2, 0.25, 0.3, 0.4], np.float32)

FREQUENT = " eianrtosldhu\u00e9cmpgfbv\nwy.,kzxjq".encode()  # the most frequent bytes of European languages, in about this order


def prefix_code() -> tuple[np.ndarray, ...]:
    """Per byte the number of its bits and where they begin; then the node and the value of each bit."""
    weight = [1 / (FREQUENT.index(b) + 6) if b in FREQUENT else 0.002 for b in range(256)]
    heap = [(w, b, b) for b, w in enumerate(weight)]
    heapq.heapify(heap)
    codes: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    members, node = {b: [b] for b in range(256)}, 256
    while len(heap) > 1:
        (low, _, zero), (high, _, one) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in enumerate((zero, one)):
            for b in members[side]:
                codes[b].append((node, bit))
        members[node] = members.pop(zero) + members.pop(one)
        heapq.heappush(heap, (low + high, node, node))
        node += 1
    size = np.array(list(map(len, codes)))
    flat = np.array([step for code in codes for step in reversed(code)])
    return size.astype(np.int32), (np.cumsum(size) - size).astype(np.int32), flat[:, 0].astype(np.uint32), flat[:, 1].astype(np.uint8)


SIZE, FIRST, NODE, BIT = prefix_code()
PLACE = (NODE.max() - NODE).astype(np.int64)  # frequent nodes of the code lie next to each other, from 0


def pieces(text: bytes) -> Iterator[bytes]:
    """The text and its end (a zero byte) in pieces, each after the bytes before it."""
    whole = bytes(BEFORE) + text + b"\0"
    for at in range(0, len(whole) - BEFORE, PIECE):
        yield whole[at:at + PIECE + BEFORE]


def spell(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all bits of some pieces in the tables (a column per context), the bits, and the number of bits of each piece."""
    width = max(map(len, rows))
    data = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(len(rows), width)
    here = data[:, BEFORE:]
    real = np.arange(here.shape[1]) < np.array(list(map(len, rows)))[:, None] - BEFORE
    found = here[real]
    hashes, h = np.empty((len(found), CONTEXTS), np.int64), np.zeros(here.shape, np.uint32)
    # A context's bits share a stretch of its table, which other contexts may overlap.
    keep = lambda k, h: np.add(mixed(h[real]) % np.uint32(SLOTS - 256), k * SLOTS, out=hashes[:, k], dtype=np.int64)
    for back in range(1, BEFORE + 1):
        h = (h + data[:, BEFORE - back:width - back] + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if back in ORDERS:
            keep(ORDERS.index(back), h)
    letters, word = np.empty(here.shape[::-1], np.uint32), np.zeros(len(rows), np.uint32)
    columns = np.ascontiguousarray(here.T)
    for i, (column, inside) in enumerate(zip(columns + np.uint32(1), np.where(columns > 64, np.uint32(0x85EBCA6B), np.uint32(0)))):
        letters[i] = word
        word = (word + column) * inside  # 0 after anything but a letter
        word ^= word >> np.uint32(15)
    keep(CONTEXTS - 1, letters.T)
    size = SIZE[found]
    ends = np.cumsum(size, dtype=np.int32)
    step = np.repeat(FIRST[found] - (ends - size), size) + np.arange(ends[-1], dtype=np.int32)
    places = np.repeat(hashes, size, axis=0)
    places += PLACE[step][:, None]
    return places, BIT[step], np.where(real, SIZE[here], 0).sum(axis=1)


def mixed(h: np.ndarray) -> np.ndarray:
    h = h * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


class Counts:
    """How often each bit value came after each context."""

    def __init__(self):
        self.table = np.zeros((CONTEXTS, 2 * SLOTS), np.uint32)

    def add(self, rows: list[bytes]) -> None:
        places, bits, _ = spell(rows)
        table = self.table.reshape(-1)
        for column in places.T:  # one context's table fits the processor's cache better than all
            np.add.at(table, 2 * column + bits, np.uint32(1))


def votes(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one for pairs of counts, as small integers; 0 for a context never met."""
    zero, one = counts.reshape(-1, 2).T.astype(np.float64)
    return np.clip(np.rint(SCALE * np.log((one + 0.4) / (zero + 0.4))), -127, 127).astype(np.int8)


def log_probability(rows: list[bytes], table: np.ndarray) -> np.ndarray:
    """Natural logarithm of each piece's probability, for votes by context."""
    places, bits, size = spell(rows)
    # Eight small numbers a bit, fetched at once: the votes, how many of the longest contexts are known, and the bit's sign.
    facts = np.zeros((len(places) + ROUND, 8), np.int8)
    known = facts[:-ROUND]
    known[:, :CONTEXTS] = table.reshape(-1)[places]
    known[:, 5] = (known[:, CONTEXTS - 1] != 0).astype(np.int8) + (known[:, CONTEXTS - 2] != 0)
    known[:, 6] = 2 * bits.astype(np.int8) - 1
    facts = facts.view(np.int64)[:, 0]
    order = np.argsort(-size, kind="stable")
    start, size = (np.cumsum(size) - size)[order], size[order]
    weights = np.tile(START / np.float32(SCALE), (len(rows), GATES, 1))
    total = np.zeros(len(rows))
    for done in range(0, size[0], ROUND):
        live = int(np.searchsorted(-size, -done, "left"))
        here = facts[start[:live, None] + np.arange(done, done + ROUND)].view(np.int8).reshape(live, ROUND, 8)
        gates = here[:, None, :, 5] == np.arange(GATES, dtype=np.int8)[:, None]
        here, signs = here[..., :CONTEXTS].astype(np.float32), here[..., 6].astype(np.float32)
        ends = np.flatnonzero(size[:live] < done + ROUND)
        signs[ends] *= np.arange(done, done + ROUND) < size[ends, None]
        z = weights[:live] @ here.transpose(0, 2, 1)
        z *= gates
        unlikely = np.exp(-np.maximum((z[:, 0] + z[:, 1] + z[:, 2]) * signs, -60))
        total[:live] -= np.log1p(unlikely).sum(axis=1)
        total[ends] += np.log(2) * (done + ROUND - size[ends])  # bits after the end count as even odds above
        wrong = gates * (signs * (unlikely / (1 + unlikely)))[:, None]
        weights[:live] += np.float32(RATE / SCALE ** 2) * (wrong @ here)
    out = np.empty(len(rows))
    out[order] = total
    return out
