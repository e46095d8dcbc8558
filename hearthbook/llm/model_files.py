"""Save and load fitted models for scoring in later jobs.

Model weights are a few named arrays of bounded size. They are written and read as Parquet through
Spark, so any Spark-supported file system works, and nothing is ever unpickled.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Save a model's ``arrays`` and ``kind`` to ``path``, which must not already exist."""
    archive = BytesIO()
    np.savez_compressed(archive, **arrays)
    spark.createDataFrame(
        pa.table({"kind": [kind], "arrays": [archive.getvalue()]})
    ).write.parquet(str(path))


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Raise ``ValueError`` if there is no model of the given ``kind``."""
    row = spark.read.schema("kind string, arrays binary").parquet(str(path)).first()
    if row is None or row.kind != kind:
        raise ValueError(f"{path} holds no model of the kind {kind!r}")
    with np.load(BytesIO(row.arrays), allow_pickle=False) as archive:
        return dict(archive)
