"""Embedding vectors as exact whole numbers, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LIMIT = 2**31  # scaled components of this magnitude or more don't fit the exact arithmetic


def whole_vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in a column of number lists, and ``floor(scale * component)`` of each.

    A vector is usable if it has ``width`` components, none of them null, not
    finite, or as large as :data:`LIMIT` after scaling.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    scaled = np.floor(values * scale)
    usable = (np.abs(scaled) < LIMIT).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[usable], scaled[usable].astype(np.int64)
