"""Working folders in the shared location that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so losing an executor never loses them, and
the planner learns their real size before it chooses between a broadcast and a shuffle.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brewline.filesystem import FileSystem, OwnFolder, escape_glob
from brewline.session import is_single_machine


def shared_root(spark: SparkSession) -> str:
    """Return the shared root. Only single-machine sessions may fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _create_owned_folder(spark: SparkSession, label: str) -> OwnFolder:
    root = f"{shared_root(spark)}/brewline"
    return FileSystem(spark, root).own_folder(root, label)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for output that must stay readable by a returned DataFrame."""
    return _create_owned_folder(spark, label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    folder = _create_owned_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and snapshot its contents."""
    spark = df.sparkSession
    path = f"{parent_dir}/{label}" if parent_dir else new_scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
