"""Read source tables as streams and write micro-batches to stored tables exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import borrowed_defaults
from plumbline.settings import Settings
from plumbline.sources.files import count_files, file_size, is_folder, qualify_path
from plumbline.sources.reader import read_table, table_path
from plumbline.sources.schemas import SCHEMAS, to_ddl
from plumbline.sources.scratch import passing_results
from plumbline.sources.warehouse import LogTable, Warehouse, make_load_id

MAX_FILES_PER_BATCH = 10_000

# State grows with key cardinality, so keep it off-heap unless the deployment overrides this.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk a plain rename is atomic, and the default manager spawns a process per rename.
LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamRun:
    """A single run of the streaming job `name`, checkpointed in the warehouse."""

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings, name: str
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.batches = settings.stream_batches
        self.name = name
        self.warehouse = Warehouse(spark, settings.warehouse_dir)

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a file stream using its declared schema."""
        path = table_path(self.source_dir, table_name)
        folder = (
            path if is_folder(self.spark, path) else self._in_parts(table_name, path)
        )
        file_count = count_files(self.spark, folder)
        files_per_batch = min(max(file_count // self.batches, 1), MAX_FILES_PER_BATCH)
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        tables: Sequence[LogTable],
    ) -> None:
        """Pass each available micro-batch to `write_batch`, with one load id for all `tables`.

        On restart, Spark replays the last batch with the same id, so the tables skip the write.
        A replayed batch is still evaluated, because Spark commits state only as rows are consumed.
        """

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"batch-{batch_id}"
            if all(table.has_load(load_id) for table in tables):
                batch_df.write.format("noop").mode("append").save()
            else:
                with passing_results():
                    write_batch(batch_df, load_id)

        writer = (
            stream_df.writeStream.foreachBatch(write_idempotently)
            .outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(availableNow=True)
        )
        with borrowed_defaults(self.spark, self._defaults()):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _in_parts(self, table_name: str, path: str) -> str:
        """Split a single source file into several, preserving row order, and return their folder.

        The split is done only once. Without it, the file would be a single micro-batch with no
        intermediate checkpoint to resume from.
        """
        landing_table = self.warehouse.snapshot(f"landing.{table_name}")
        file_id = make_load_id(
            qualify_path(self.spark, path), file_size(self.spark, path)
        )
        if not landing_table.exists():
            df = read_table(self.spark, self.source_dir, table_name)
            landing_table.replace(
                df, file_id, maxRecordsPerFile=math.ceil(df.count() / self.batches)
            )
        if landing_table.current_load().load_id != file_id:
            raise ValueError(
                f"{path} is not the file first streamed; a growing table is a folder"
            )
        return landing_table.folder(landing_table.current_load())

    def _defaults(self) -> dict[str, str]:
        """Return the config defaults captured at query start. Session settings take precedence."""
        sc = self.spark.sparkContext
        options = dict(STATE_STORE_OPTIONS)
        if sc.master.startswith("local"):
            # State partitions are never coalesced, so more than one per core only adds overhead.
            options["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        if self.warehouse.root.startswith("file:"):
            options |= LOCAL_CHECKPOINT_OPTIONS
        return options
