"""Intermediate data, kept in the shared folder ``spark.checkpoint.dir`` to outlive executors."""

import tempfile
import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from hangarcast.sources.storage import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="hangarcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def pinned(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputing them on each use."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


class Scratch:
    """A temporary folder for one step's intermediate tables, deleted when the step succeeds.

    Steps that repeat indefinitely, such as micro-batches, use this instead of ``pinned``, whose
    checkpoint files remain for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self.name = f"scratch-{uuid.uuid4().hex}"
        self.folder = f"{parent or get_checkpoint_folder(spark)}/{self.name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back in this instance's Spark session."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            file_system, hadoop_path = resolve_hadoop_path(self._spark, self.folder)
            file_system.delete(hadoop_path, True)
