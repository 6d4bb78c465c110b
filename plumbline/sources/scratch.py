"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import shuffle_partitions
from plumbline.sources.files import (
    make_temporary_folder,
    qualify_path,
    remove_temporary_folder,
)

# Results are read only after the write returns, so no `_SUCCESS` marker is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# On mounted file systems, Hadoop writes a checksum file per file and, without its native library,
# spawns a `chmod` process for each. These options rely on Parquet's page checksums instead.
MOUNTED_FOLDER_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

# DataFrames materialized in the innermost `passing_results` block, keyed by scratch directory.
_scoped_materializations: ContextVar[dict[str, DataFrame] | None] = ContextVar(
    "passing", default=None
)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plumbline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the Spark application."""
    path = f"{_checkpoint_dir(spark).rstrip('/')}/plumbline-{uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch Parquet files and return a DataFrame that reads them.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so the result is broadcast in a join only if it is actually small.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark)
    writer = rows.write.options(**WRITE_OPTIONS)
    if qualify_path(spark, scratch_dir).startswith("file:"):
        writer = writer.options(**MOUNTED_FOLDER_OPTIONS)
    writer.parquet(f"{scratch_dir}/rows")
    result = (
        spark.read.schema(rows.schema)
        .options(**READ_OPTIONS)
        .parquet(f"{scratch_dir}/rows")
    )
    if (scope := _scoped_materializations.get()) is not None:
        scope[scratch_dir] = result
    return result


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize `rows` bucketed by `keys`, with one bucket per shuffle partition.

    The rows are shuffled once here, so later joins on `keys` need not reshuffle them. Spark reads
    bucketing metadata only from the catalog, so an external table is registered in the current
    schema and dropped immediately.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark)
    table = f"plumbline_{uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    options = WRITE_OPTIONS | READ_OPTIONS
    if qualify_path(spark, scratch_dir).startswith("file:"):
        options |= MOUNTED_FOLDER_OPTIONS
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table, "parquet", path=qualify_path(spark, f"{scratch_dir}/rows"), **options
    )
    result = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    if (scope := _scoped_materializations.get()) is not None:
        scope[scratch_dir] = result
    return result


@contextmanager
def passing_results() -> Iterator[list[DataFrame]]:
    """Track the results this thread materializes within the block and delete them on exit.

    Results added to the yielded list are retained until an enclosing block or the application ends.
    """
    outer_scope = _scoped_materializations.get()
    scope = {}
    retained = []
    token = _scoped_materializations.set(scope)
    try:
        yield retained
    finally:
        _scoped_materializations.reset(token)
        for scratch_dir, result in scope.items():
            if not any(result is df for df in retained):
                remove_temporary_folder(result.sparkSession, scratch_dir)
            elif outer_scope is not None:
                outer_scope[scratch_dir] = result
