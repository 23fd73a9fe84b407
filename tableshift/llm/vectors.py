"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(name: str) -> Column:
    """Whether a column holds a vector with nothing but finite numbers."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def padded_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of ``width``, with zeros after shorter ones."""
    lengths = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows
