"""Fixed-point vectors: components floored to integers, so that sums and products over them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(rows: DataFrame, scale: int) -> DataFrame:
    """Rows ``(id, vector)`` with each component ``x`` as the long ``floor(scale * x)``.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.coalesce(finite, F.lit(False))).select(
        "id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of an Arrow column as one matrix for each length, with the rows that they come from."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]
