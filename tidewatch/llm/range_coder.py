"""Static range asymmetric numeral coding of token ids, many lanes at a time.

One shared frequency table serves all blocks. Within a block, token ``i`` belongs
to lane ``i % lanes``; the lanes advance together as numpy vectors and share one
stream of 32-bit words. Checkpoints hold all lane states and the place in the
stream, so a block can be decoded from several places at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies add up to two to this power.
SCALE_BITS = 20
LANES = 1024
#: Steps of all lanes between two checkpoints.
CHECKPOINT_STEPS = 256
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to the table's total; every token that occurs keeps at least 1."""
    room = 1 << SCALE_BITS
    if not counts.any():
        return np.zeros(len(counts), np.uint64)
    if np.count_nonzero(counts) > room:
        raise ValueError(f"more than {room} different tokens")
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / counts.sum() * room)), 0).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    excess = scaled.sum() - room
    if excess > 0:
        spare = np.cumsum(scaled[order] - (scaled[order] > 0))
        scaled[order] -= np.diff(np.minimum(spare, excess), prepend=0)
    else:
        scaled[order[0]] -= excess
    return scaled.astype(np.uint64)


@dataclass
class Block:
    """An encoded run of tokens: lane states at each checkpoint and the shared words."""

    n_tokens: int
    lanes: int
    word_offsets: list[int]
    states: bytes
    words: bytes
    crc32: int


class RangeCoder:
    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.first = np.cumsum(self.frequency) - self.frequency
        self.token_of_slot = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> Block:
        """Encode tokens, last step first, so that they decode in order."""
        lanes = int(min(LANES, max(1, len(ids) // 64)))
        steps = -(-len(ids) // lanes)
        state = np.full(lanes, LOWEST, np.uint64)
        words, saved = [], []
        for step in reversed(range(steps)):
            now = ids[step * lanes : (step + 1) * lanes]
            f, x = self.frequency[now], state[: len(now)]
            full = x >= f << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            q = x // f
            state[: len(now)] = (q << SCALE) + (x - q * f) + self.first[now]
            if step % CHECKPOINT_STEPS == 0:
                saved.append((len(words), state.astype("<u8").tobytes()))
        words.reverse()
        ends = np.cumsum([0] + [len(w) for w in words])
        offsets = [int(ends[steps - n]) for n, _ in reversed(saved)]
        return Block(len(ids), lanes, offsets, b"".join(s for _, s in reversed(saved)), b"".join(w.tobytes() for w in words), zlib.crc32(ids.astype("<u4")))

    def decode(self, block: Block, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens ``start`` to ``stop``, read from the last checkpoint before ``start``.

        Decoding the whole block also compares its checksum.
        """
        stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
        if start >= stop:
            return np.zeros(0, np.uint32)
        saved = start // block.lanes // CHECKPOINT_STEPS
        state = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[saved].copy()
        words, at = np.frombuffer(block.words, "<u4"), block.word_offsets[saved]
        begin = saved * CHECKPOINT_STEPS * block.lanes
        out = np.empty(stop - begin, np.uint32)
        for i in range(begin, stop, block.lanes):
            n = min(block.lanes, block.n_tokens - i)
            x = state[:n]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            token = self.token_of_slot[slot]
            x = self.frequency[token] * (x >> SCALE) + slot - self.first[token]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << WORD) | words[at : at + len(low)]
            at += len(low)
            state[:n] = x
            out[i - begin : i - begin + n] = token[: stop - i]
        if (start, stop) == (0, block.n_tokens) and zlib.crc32(out) != block.crc32:
            raise ValueError("a token block does not match its checksum")
        return out[start - begin :]
