"""Embedding tables: which vectors take part, and arrays of them in tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the vectors that can be compared.

    Left out are rows with a null vec_id or vector, vectors that hold null or
    non-finite components or only zeros, and those of another than the most
    common length.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)))
    length = sound.agg(F.mode(F.size(x), True)).first()[0]
    return sound.where(F.size(x) == F.lit(length))


def stack(column: pd.Series, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.stack(column.to_numpy()).astype(dtype, copy=False) if len(column) else np.zeros((0, 0), dtype)
