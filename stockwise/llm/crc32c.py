"""CRC-32C of many byte strings at once, in numpy.

Strings are cut into blocks of equal length that advance side by side, four
bytes a step; block sums are then joined in order. Leading zero bytes do not
change a sum that starts at zero, so the first block is padded in front.
"""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = np.uint32(0x82F63B78)  # CRC-32C (Castagnoli), bits reversed
_BLOCK = 64  # words of four bytes
_MASK_DELTA = np.uint32(0xA282EAD8)  # added to a rotated sum when it is stored


def _table() -> tuple[np.ndarray, np.ndarray]:
    """What the low and the high half of a sum become after four zero bytes."""
    out = []
    for shift in (0, 16):
        value = np.arange(65536, dtype=np.uint32) << np.uint32(shift)
        for _ in range(32):
            value = (value >> np.uint32(1)) ^ (_POLYNOMIAL * (value & np.uint32(1)))
        out.append(value)
    return out[0], out[1]


_LOW, _HIGH = _table()


def _after_word(value: np.ndarray) -> np.ndarray:
    return _LOW[value & np.uint32(0xFFFF)] ^ _HIGH[value >> np.uint32(16)]


def _after_block() -> tuple[np.ndarray, np.ndarray]:
    low = np.arange(65536, dtype=np.uint32)
    high = low << np.uint32(16)
    for _ in range(_BLOCK):
        low, high = _after_word(low), _after_word(high)
    return low, high


_BLOCK_LOW, _BLOCK_HIGH = _after_block()


def crc32c_words(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of consecutive runs of ``words`` (little-endian, four bytes);
    ``lengths`` counts each run's words and is at least 1."""
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return np.zeros(0, np.uint32)
    words = np.array(words, np.uint32)
    starts = np.cumsum(lengths) - lengths
    words[starts] ^= np.uint32(0xFFFFFFFF)
    blocks = -(-lengths // _BLOCK)
    last = np.cumsum(blocks)
    padded = np.zeros(int(last[-1]) * _BLOCK, np.uint32)
    padded[np.arange(len(words)) + np.repeat(last * _BLOCK - np.cumsum(lengths), lengths)] = words
    sums = np.zeros(int(last[-1]), np.uint32)
    for column in padded.reshape(-1, _BLOCK).T:
        sums = _after_word(sums ^ column)
    total = np.zeros(len(lengths), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    # Joined from each run's first block on; the runs still open come first.
    for step in range(int(blocks.max())):
        open_runs = order[: np.searchsorted(-blocks[order], -step, "left")]
        value = total[open_runs]
        total[open_runs] = (
            _BLOCK_LOW[value & np.uint32(0xFFFF)]
            ^ _BLOCK_HIGH[value >> np.uint32(16)]
            ^ sums[(last - blocks)[open_runs] + step]
        )
    return total ^ np.uint32(0xFFFFFFFF)


def masked(sums: np.ndarray) -> np.ndarray:
    """Sums as stored beside data: rotated right by 15 bits plus a constant,
    so that summing data that holds sums stays sound."""
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + _MASK_DELTA
