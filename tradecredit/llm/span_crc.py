"""CRC-32 of many spans of a byte string at once.

CRC-32 is linear but for a constant: a byte adds the same bits wherever it
stands, given its distance from the end. A table holds what each byte adds at
each distance, a span's checksum is the XOR of what its bytes add, and a
constant for its length completes it.
"""

from __future__ import annotations

import zlib

import numpy as np

# Distances in the table. Longer spans are folded in blocks of this many bytes.
REACH = 64


def _contributions() -> np.ndarray:
    """What byte ``b`` adds at distance ``d`` from the end, at ``[d, b]``."""
    zero = zlib.crc32(b"\0")
    last = np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], np.uint32)
    rows = [last]
    for _ in range(REACH - 1):
        rows.append(rows[-1] >> np.uint32(8) ^ last[rows[-1] & np.uint32(255)])
    return np.array(rows)


TABLE = _contributions()
FLAT = TABLE.ravel()
CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _sums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span add; spans have 1 to ``REACH`` bytes."""
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum())
    byte = data[np.repeat(starts - begins, sizes) + place]
    distance = np.repeat(begins + sizes - 1, sizes) - place
    return np.bitwise_xor.reduceat(FLAT[distance << 8 | byte], begins) if len(sizes) else np.empty(0, np.uint32)


def _folded(data: np.ndarray, start: int, size: int) -> int:
    """The checksum of one long span, block by block."""
    first = size % REACH or REACH
    starts = np.append(start, np.arange(start + first, start + size, REACH))
    blocks = _sums(data, starts, np.append(first, np.full(len(starts) - 1, REACH))).tolist()
    # Moving a sum on by a block is like reading its four bytes at the block's first places.
    a, b, c, d = (TABLE[REACH - i].tolist() for i in (1, 2, 3, 4))
    total = 0
    for block in blocks:
        total = a[total & 255] ^ b[total >> 8 & 255] ^ c[total >> 16 & 255] ^ d[total >> 24] ^ block
    return total ^ zlib.crc32(bytes(size))


def span_crc32(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:start + size]`` for each span; ``data`` holds bytes, sizes are 1 or more."""
    found, short = np.empty(len(starts), np.uint32), sizes <= REACH
    found[short] = _sums(data, starts[short], sizes[short]) ^ CONSTANTS[sizes[short]]
    for i in np.flatnonzero(~short):
        found[i] = _folded(data, int(starts[i]), int(sizes[i]))
    return found
