"""Arrow string columns as flat byte arrays, for work on all texts of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def byte_slices(texts: pa.Array, most: int = 8_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, UTF-8 bytes, text borders) for runs of rows of about ``most`` bytes in all.

    Text i of a run is ``bytes[borders[i]:borders[i + 1]]``; a null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(borders, borders[row] + most, side="right")) - 1)
        yield row, content[borders[row]:borders[end]], borders[row:end + 1] - borders[row]
        row = end
