"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Paths written by ``stage`` in this thread's innermost ``temporary_stages`` block.
_temporary_stages: ContextVar[list[str]] = ContextVar("temporary_stages")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civitome-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/civitome/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the scratch directory and read it back.

    This truncates lineage like a checkpoint, but also allows column pruning downstream and lets
    Spark plan joins from the table's actual size.
    """
    spark = df.sparkSession
    path = new_folder(spark, prefix)
    df.write.parquet(path)
    _temporary_stages.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``stage`` wrote within the block.

    Results built in the block may depend on those tables, so write or collect them before it exits.
    """
    staged_paths: list[str] = []
    token = _temporary_stages.set(staged_paths)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), staged_paths):
            path.getFileSystem(hadoop_conf).delete(path, True)


@contextmanager
def checkpoints_in(
    spark: SparkSession, checkpoint_dir: str | None = None
) -> Iterator[None]:
    """Write checkpoints made within the block to ``checkpoint_dir``, which defaults to the session's.

    The previous checkpoint directory, if any, is restored on exit. The setting is application-wide,
    so blocks with different directories must not run concurrently.
    """
    sc = spark.sparkContext
    previous_dir = sc.getCheckpointDir()
    if checkpoint_dir or not previous_dir:
        sc.setCheckpointDir(str(checkpoint_dir or get_scratch_dir(spark)))
    try:
        yield
    finally:
        if checkpoint_dir and previous_dir:
            # Spark returns a generated subdirectory of the configured directory, so restore its parent.
            sc.setCheckpointDir(previous_dir.rpartition("/")[0])
