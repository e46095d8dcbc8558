"""Job output and intermediate tables on shared storage.

Existing data is never overwritten. Each table is committed atomically by writing to a staging
path and then renaming it, so a job that is rerun on the same folder resumes by writing only the
missing tables. Like Spark's streaming checkpoints, this requires a file system with atomic
renames and a single writer per folder.
"""

from __future__ import annotations

import atexit
import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook.sources.identity import compute_fingerprint

Item = TypeVar("Item")
Result = TypeVar("Result")

_RUN_MARKER_PREFIX = "_run-"
_scratch_path: ContextVar[str | None] = ContextVar("scratch_path", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage so they are computed once and survive executor loss.

    This truncates lineage like ``checkpoint()``, but downstream steps get column pruning and accurate
    sizes for join planning. A checkpoint keeps the old size estimate, whose number of digits
    multiplies with each loop iteration until planning takes longer than execution.

    The table is read back using ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    scratch_dir = (
        _scratch_path.get()
        or _get_session_scratch(spark, get_shared_folder(spark)).path
    )
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised within the block when it exits.

    A job's result may depend on those tables, so it must be written or collected within the block.
    Tables materialised outside any such block are deleted when Python exits.
    """
    scratch = ScratchFolder.of(spark)
    try:
        with scratch.in_use():
            yield
    finally:
        scratch.remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, so small jobs can share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


class Folder:
    """A folder of write-once entries on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._exists(self.path):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        return sorted(status.getPath().getName() for status in statuses)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has been committed."""
        return self._exists(f"{self.path}/{name}.parquet")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table ``name`` with the given ``schema``."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the table ``name`` unless it already exists, and return the stored table."""
        self.create(f"{name}.parquet", rows.write.parquet)
        return self.read(name, rows.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently using :meth:`write`."""
        written_tables = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_tables))

    def create(self, entry_name: str, write_fn: Callable[[str], object]) -> str:
        """Create a missing entry atomically by calling ``write_fn`` on a staging path. Return the final path."""
        target_path = f"{self.path}/{entry_name}"
        if not self._exists(target_path):
            staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
            write_fn(staging_path)
            if not self._files.rename(
                self._hadoop_path(staging_path), self._hadoop_path(target_path)
            ):
                raise OSError(f"could not publish {staging_path} as {target_path}")
        return target_path

    def reserve(self, run_id: str) -> None:
        """Mark the folder as the output of ``run_id``, or raise if it contains files from elsewhere."""
        marker = _RUN_MARKER_PREFIX + run_id
        other_entries = [
            name
            for name in self.entries()
            if name != marker and not name.startswith(".")
        ]
        if other_entries and not self._exists(f"{self.path}/{marker}"):
            raise FileExistsError(
                f"{self.path} holds files that this job, input and parameters did not produce"
            )
        self._files.mkdirs(self._hadoop_path(f"{self.path}/{marker}"))

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))


class ScratchFolder(Folder):
    """A temporary folder under ``parent``, randomly named so that only this process writes to it."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    @classmethod
    def of(cls, spark: SparkSession) -> ScratchFolder:
        """Return a new scratch folder that is deleted when Python exits, unless removed earlier."""
        return cls(spark, _get_session_scratch(spark, get_shared_folder(spark)).path)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Use this folder for tables materialised within the block."""
        token = _scratch_path.set(self.path)
        try:
            yield
        finally:
            _scratch_path.reset(token)

    def remove(self) -> None:
        """Delete the folder, suppressing errors (e.g. if Spark has stopped) that would mask the job's outcome."""
        with suppress(Py4JError, OSError):
            self._files.delete(self._hadoop_path(self.path), True)


@cache
def _get_session_scratch(spark: SparkSession, shared: str) -> ScratchFolder:
    scratch = ScratchFolder(spark, f"{shared}/hearthbook")
    atexit.register(scratch.remove)
    return scratch


def prepare_job_folder(
    spark: SparkSession,
    path: str | None,
    job_name: str,
    *inputs: object,
    live: bool = False,
) -> Folder:
    """Return the output folder for a job run, or a new folder on shared storage if ``path`` is None.

    An explicit path is reserved for the job name and the fingerprint of its ``inputs`` (source and
    parameters; see :func:`compute_fingerprint`). A rerun with the same inputs resumes there; any
    other run is rejected so it can't reuse mismatched results. A ``live`` (streaming) job keeps
    running as its source changes, so its folder is keyed on the inputs' ``repr`` only.
    """
    if path is None:
        return Folder(
            spark,
            f"{get_shared_folder(spark)}/hearthbook/{job_name}-{uuid.uuid4().hex}",
        )
    fingerprint = repr(inputs if live else compute_fingerprint(spark, inputs))
    folder = Folder(spark, path)
    folder.reserve(
        f"{job_name}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    return folder
