"""Arrays of small numbers as few bytes, for tables that a job writes and reads again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheaf.llm.words import from_planes, planes


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed; the length of the plain bytes comes first."""
    plain = planes(numbers.astype("<u4"))
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def unsqueezed(packed: bytes) -> np.ndarray:
    """The numbers that :func:`squeezed` packed."""
    size = int.from_bytes(packed[:8], "little")
    return from_planes(pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b"", "<u4").astype(np.int64)
