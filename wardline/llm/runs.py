"""Sorted runs of 64-bit numbers, packed for a shuffle.

Tasks count what they see, sort it and send it in a few large rows.  Sorted numbers are
stored as steps and all numbers as byte planes, so that the many equal high bytes
take next to no room.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(first: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns of equal length as bytes; ``first`` is sorted."""
    steps = np.diff(first.view(np.uint64), prepend=np.uint64(0))
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in (steps, *others)]
    return len(first).to_bytes(8, "little") + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(run: bytes, columns: int) -> list[np.ndarray]:
    """The ``columns`` of a packed run as unsigned numbers, the first one sorted."""
    rows = int.from_bytes(run[:8], "little")
    planes = np.frombuffer(pa.decompress(run[8:], decompressed_size=8 * rows * columns, codec="zstd"), np.uint8)
    out = [np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes.reshape(columns, 8, rows)]
    out[0] = np.cumsum(out[0], dtype=np.uint64)
    return out
