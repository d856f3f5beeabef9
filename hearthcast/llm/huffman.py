"""Canonical Huffman codes of limited length, encoded and decoded with NumPy.

Bits are written from the highest down into big-endian 32-bit words. Decoding
looks up ``max_bits`` bits at a time in one table, and works on many
checkpoints of a block at once.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
# A decoder can start at every so many ids.
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` bits; 0 for ids that never occur.

    Package-merge: in each of ``max_bits`` rounds the cheapest pairs of the last
    round join the ids, and an id's code gets one bit for each round in which
    it is among the chosen items.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    single, items = [], weights
    rounds = [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        rounds.append(rank < len(weights))
    chosen = 2 * len(weights) - 2
    for is_single in reversed(rounds):
        single.append(int(is_single[:chosen].sum()))
        chosen = 2 * (chosen - single[-1])
    lengths[order] = (np.arange(len(order))[:, None] < np.array(single)).sum(axis=1)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order].astype(np.uint64))
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
    bits = lengths[ids].astype(np.int64)
    starts = np.cumsum(bits) - bits
    word, within = starts >> 5, starts & 31
    value = codes[ids] << (64 - within - bits).astype(np.uint64)
    n_words = int(word[-1]) + 2 if len(ids) else 0
    # No two ids share a bit, so sums below 2**32 put their bits together exactly.
    words = (np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n_words)
             + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words))
    return words.astype(">u4").tobytes(), starts[::CHECKPOINT_IDS]


def decoding_table(lengths: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each value of the next ``max_bits`` bits: the id, shifted by five, and its code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    entries = (order.astype(np.uint32) << np.uint32(5)) | lengths[order]
    table = np.zeros(1 << max_bits, np.uint32)
    filled = np.repeat(entries, 1 << (max_bits - lengths[order].astype(np.int64)))
    table[:len(filled)] = filled
    return table


def decode(data: bytes, checkpoints: np.ndarray, n_ids: int, table: np.ndarray,
           max_bits: int = MAX_BITS) -> np.ndarray:
    """The ids of one block; all its checkpoints advance together."""
    padded = data + bytes(8)
    # The 32 bits from every byte on.
    windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
    at = checkpoints.astype(np.int64)
    out = np.empty((CHECKPOINT_IDS, len(at)), np.uint32)
    last = 8 * len(data)
    for row in out:
        window = windows[at >> 3].astype(np.uint32) >> (32 - max_bits - (at & 7)).astype(np.uint32)
        entry = table[window & np.uint32((1 << max_bits) - 1)]
        row[:] = entry >> np.uint32(5)
        at = np.minimum(at + (entry & np.uint32(31)), last)
    return out.T.reshape(-1)[:n_ids]
