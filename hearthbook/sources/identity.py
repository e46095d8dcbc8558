"""Input fingerprinting to detect reruns on unchanged input without scanning the data."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROCESS_ID = re.compile(r'"jvmId":"[^"]*"')


def compute_fingerprint(spark: SparkSession, value: object) -> object:
    """Return a fingerprint whose ``repr`` changes when ``value`` or its underlying data changes.

    A path is fingerprinted by the names, sizes and modification times of its table files, and a
    DataFrame by its query plan and input file metadata. DataFrames from other sources, such as
    memory or an external database, can't be compared reliably and always get a unique fingerprint.
    """
    if isinstance(value, DataFrame):
        return _fingerprint_dataframe(value)
    if isinstance(value, str | os.PathLike):
        return str(value), _fingerprint_files(
            spark, [f"{value}/*.parquet"]
        ) or _fingerprint_files(spark, [str(value)])
    if isinstance(value, Mapping):
        return sorted(
            (name, compute_fingerprint(spark, item)) for name, item in value.items()
        )
    if isinstance(value, Sequence):
        return [compute_fingerprint(spark, item) for item in value]
    return value


def _fingerprint_dataframe(df: DataFrame) -> object:
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    reads_only_files = all(
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        for leaf in map(leaves.apply, range(leaves.size()))
    )
    if not (reads_only_files and plan.deterministic()):
        return uuid.uuid4()
    files_fingerprint = _fingerprint_files(
        df.sparkSession, list(map(unquote, df.inputFiles()))
    )
    return _PROCESS_ID.sub("", plan.canonicalized().toJSON()), files_fingerprint


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> tuple | None:
    """Return the count and metadata hash of the files under ``paths``, or None if a path doesn't exist."""
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return tuple(
        files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )
