"""Static range asymmetric numeral system (rANS) for token ids, with interleaved lanes.

A frequency table gives each id its share of 2**SCALE_BITS slots; an id of share f costs
SCALE_BITS - log2(f) bits. Id i of a block belongs to lane i mod LANES. Each lane has its own
state and all lanes share one stream of 32-bit words, so numpy codes a row of lanes at a time.
The coder runs from the last id to the first and the decoder forwards. Every CHECKPOINT_IDS ids
the coder keeps the lanes' states and the place in the stream: decoding can begin there.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 512
CHECKPOINT_IDS = 1 << 17
#: Lane states stay between this and 2**63.
LOW = np.uint64(1 << 31)
_SCALE, _WORD = np.uint64(SCALE_BITS), np.uint64(32)
_SLOT, _WORD_MASK = np.uint64((1 << SCALE_BITS) - 1), np.uint64((1 << 32) - 1)


def slot_shares(counts: np.ndarray) -> np.ndarray:
    """Slots for each id, in proportion to its count; every id that occurs has one at least."""
    seen = counts > 0
    if seen.sum() > 1 << SCALE_BITS:
        raise ValueError(f"more than {1 << SCALE_BITS} different ids")
    if not seen.any():
        return np.zeros(len(counts), dtype=np.int64)
    rest = (1 << SCALE_BITS) - int(seen.sum())
    shares = seen + np.floor(counts / counts.sum() * rest).astype(np.int64)
    shares[counts.argmax()] += (1 << SCALE_BITS) - shares.sum()
    return shares


class FrequencyTable:
    """``shares[i]`` slots belong to id ``i``."""

    def __init__(self, shares: np.ndarray):
        self.share = shares.astype(np.uint64)
        self.first = (np.cumsum(shares) - shares).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


@dataclass
class Block:
    """Coded ids: the shared stream, and at each checkpoint the lanes' states, the place in the stream and the crc32 of the ids from there to the next."""

    size: int
    stream: np.ndarray
    states: np.ndarray
    places: np.ndarray
    checks: np.ndarray


def _spans(size: int) -> list[tuple[int, int]]:
    return [(at, min(at + CHECKPOINT_IDS, size)) for at in range(0, size, CHECKPOINT_IDS)]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    share, first = table.share[ids], table.first[ids]
    limit = share << np.uint64(63 - SCALE_BITS)
    lanes = np.full(LANES, LOW)
    words, written, states, places = [], 0, [], []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        row = slice(at, at + LANES)
        f = share[row]
        x = lanes[: len(f)]
        full = x >= limit[row]
        out = x[full]
        words.append((out & _WORD_MASK).astype("<u4"))
        written += len(out)
        x[full] = out >> _WORD
        turns = x // f
        x += turns * ((np.uint64(1) << _SCALE) - f) + first[row]
        if at % CHECKPOINT_IDS == 0:
            states.append(lanes.copy())
            places.append(written)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, dtype="<u4")
    checks = np.array([_checksum(ids[a:b]) for a, b in _spans(len(ids))], dtype=np.int64)
    return Block(len(ids), stream, np.array(states[::-1], dtype="<u8").reshape(-1, LANES), written - np.array(places[::-1], dtype=np.int64), checks)


def decode_from(block: Block, checkpoint: int, table: FrequencyTable) -> np.ndarray:
    """The ids from a checkpoint to the next one; raises ``ValueError`` where their checksum differs."""
    start, end = _spans(block.size)[checkpoint]
    ids = np.empty(end - start, dtype="<u4")
    lanes, at = block.states[checkpoint].astype(np.uint64), int(block.places[checkpoint])
    for row in range(0, len(ids), LANES):
        x = lanes[: len(ids) - row]
        slot = x & _SLOT
        found = table.owner[slot]
        ids[row : row + LANES] = found
        x[:] = table.share[found] * (x >> _SCALE) + slot - table.first[found]
        short = x < LOW
        read = np.count_nonzero(short)
        if at + read > len(block.stream):
            raise ValueError(f"damaged block: the stream ends early after checkpoint {checkpoint}")
        x[short] = (x[short] << _WORD) | block.stream[at : at + read]
        at += read
    if _checksum(ids) != block.checks[checkpoint]:
        raise ValueError(f"damaged block: wrong checksum after checkpoint {checkpoint}")
    return ids


def decode(block: Block, table: FrequencyTable) -> np.ndarray:
    parts = [decode_from(block, i, table) for i in range(len(block.places))]
    return np.concatenate(parts) if parts else np.zeros(0, dtype="<u4")
