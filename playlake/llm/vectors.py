"""Vector columns: which rows count, and their values inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, id_: str, vector: str, *others: str) -> DataFrame:
    """``id``, ``v`` (doubles) and the columns ``others`` of the rows that have
    an id and a vector without null, NaN or infinite components."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_).alias("id"), F.col(vector).cast("array<double>").alias("v"), *others) \
        .filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))


def matrix(column: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
