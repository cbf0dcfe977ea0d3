"""Vectorised word, line and substring hashing over Arrow text columns.

Tasks receive Arrow batches.  A batch is processed in blocks of whole texts,
about a megabyte each, so that the NumPy arrays stay small whatever the batch
size.  Within a block every substring's 64-bit hash comes from one prefix sum:
a polynomial over random byte values, so equal bytes give equal hashes at any
position.  Two different strings share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C13
_tables: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte values, and powers of the base and of its inverse up to n."""
    if "bytes" not in _tables:
        _tables["bytes"] = mix(np.arange(1, 257, dtype=np.uint64))
    if len(_tables.get("up", ())) < n:
        size = 1 << max(20, int(n).bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["bytes"], _tables["up"], _tables["down"]


class Block:
    """Consecutive texts as one byte array; ``bounds[i]:bounds[i+1]`` is text i.

    ``first`` is the row of text 0 in the batch.  Null texts are empty.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case; other letters stay."""
        upper = (self.data >= 65) & (self.data <= 90)
        return Block(self.data + upper.astype(np.uint8) * np.uint8(32), self.bounds, self.first)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range ``start:end``."""
        values, up, down = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(values[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def spaces(self) -> np.ndarray:
        """True at the bytes 0x20 and 0x09 to 0x0D."""
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of non-space bytes, and its text."""
        return self.runs(~self.spaces())

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of bytes marked ``inside``, and its text."""
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return start, end, self.owner(start)

    def strings(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The bytes of ascending ranges that do not overlap."""
        steps = np.zeros(len(self.data) + 1, dtype=np.int8)
        np.add.at(steps, start, 1)
        np.subtract.at(steps, end, 1)
        kept = self.data[np.cumsum(steps[:-1], dtype=np.int8).view(bool)]
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line between newlines, and its text; an
        empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        end = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        owner = np.sort(np.concatenate([np.arange(len(self)), self.owner(breaks)]), kind="stable")
        return start, end, owner

    def owner(self, position: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES):
    """The texts of an Arrow string or binary column as blocks of whole rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        upto = min(max(upto, row + 1), len(column))
        yield Block(data[bounds[row]: bounds[upto]], bounds[row: upto + 1] - bounds[row], row)
        row = upto


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values; the last n - 1 starts are dropped."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(BASE) + hashes[k: k + size])
    return out


def per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of whole-number weights, for each of n texts."""
    sums = np.bincount(owner, weights=weights, minlength=n)
    return sums.astype(np.int64) if weights is None or weights.dtype.kind in "biu" else sums
