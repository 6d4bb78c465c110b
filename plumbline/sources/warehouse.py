"""Parquet output tables with atomic, idempotent writes, so jobs can be safely restarted.

Each write (a load) goes to a new folder under the table path and is committed only once Spark has
written its `_SUCCESS` marker. Nothing is overwritten or deleted, so readers never see a partial
load, and a table can be rewritten from its own contents. The folder name includes the caller's
load id, which is used to detect and skip retried writes.

Tables are also registered in the Spark catalog for SQL users, but the folders are the source of
truth, so a restart needs no metastore. Concurrent writers to a table are not supported.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, equal_null, isnull, lit, rank

from plumbline.functions.columns import quote_names
from plumbline.session import shuffle_partitions
from plumbline.sources.files import (
    list_completed_folders,
    make_folder,
    partition_values,
    qualify_path,
)
from plumbline.sources.layout import PARTITION_COLUMN, Partitioning
from plumbline.sources.schemas import Schema, to_ddl
from plumbline.sources.scratch import create_scratch_folder

SCHEMA_PREFIX_OPTION = "spark.plumbline.schemaPrefix"


class TableExists(RuntimeError):
    """Raised when creating a table that already exists."""


class TableMissing(RuntimeError):
    """Raised when reading a table that has no committed load."""


def make_load_id(*parts: object) -> str:
    """Return a deterministic load id by hashing `parts`."""
    return hashlib.sha256(repr([str(part) for part in parts]).encode()).hexdigest()[:16]


class Load(NamedTuple):
    """Metadata for a single table write, as encoded in its folder name."""

    number: int
    token: str
    whole: bool
    load_id: str

    @property
    def label(self) -> str:
        """Unique label for the load that sorts in write order."""
        return f"{self.number:08d}_{self.token}_{'whole' if self.whole else 'part'}_{self.load_id}"

    @classmethod
    def of_folder(cls, name: str) -> "Load":
        """Parse a load from its folder name."""
        number, token, load_type, load_id = name.removeprefix("load=").split("_", 3)
        return cls(int(number), token, load_type == "whole", load_id)


class StoredTable:
    """Read-only base class for a table stored as a folder of loads.

    If `layout` is set, `schema` is required and each load is partitioned and sorted by the layout's
    column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        layout: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = dict(schema or {})
        self.layout = layout

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, if any. Later writes don't affect the result.

        If `touched_by` is given, prune to the partitions that its rows map to.
        """
        return self._read(self.live_loads(), touched_by).drop("load")

    def find(self, values: Sequence[object]) -> DataFrame:
        """Return the rows whose layout column is in `values`, using partition pruning."""
        name, values = self.layout.column, list(values)
        values_df = self.spark.tvf.explode(lit(values)).toDF(name)
        is_match = col(name).isin(values) | (isnull(name) & (None in values))
        return self.read(values_df).filter(is_match)

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        return [
            Load.of_folder(name)
            for name in list_completed_folders(self.spark, self.path)
        ]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.loads())

    def folder(self, load: Load) -> str:
        """Return the path of a load's folder."""
        return f"{self.path}/load={load.label}"

    def live_loads(self) -> list[Load]:
        """List the loads that make up the current table: the last full load and any after it."""
        loads = self.loads()
        return loads[
            max((i for i, load in enumerate(loads) if load.whole), default=0) :
        ]

    def superseded_folders(self) -> list[str]:
        """List folders whose Parquet files no new reader needs, for a retention job to clean up."""
        live_loads = self.live_loads()
        return [
            self.folder(load)
            for load in self.loads()
            if load.number < live_loads[0].number
        ]

    def _next_load(self, load_id: str | None, *, whole: bool) -> Load:
        if load_id is not None and not re.fullmatch(r"[A-Za-z0-9.-]+", load_id):
            raise ValueError(
                f"a load id has only letters, digits, '.' and '-': {load_id!r}"
            )
        number = max((load.number for load in self.loads()), default=0) + 1
        token = uuid4().hex[:8]
        return Load(number, token, whole, load_id or token)

    def _writer(self, df: DataFrame, load: Load) -> DataFrameWriter:
        writer = df.write
        if self.layout:
            partitioned_df = df.withColumn(
                PARTITION_COLUMN, self.layout.part(self.spark)
            )
            writer = partitioned_df.sortWithinPartitions(
                PARTITION_COLUMN, self.layout.column
            ).write.partitionBy(PARTITION_COLUMN)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        return writer.format("parquet").options(path=self.folder(load), **options)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column, splitting large partitions across tasks."""
        if not self.layout:
            return df
        return df.withColumn(PARTITION_COLUMN, self.layout.part(self.spark)).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _read(
        self, loads: Sequence[Load], touched_by: DataFrame | None = None
    ) -> DataFrame:
        schema = {**self.schema, "load": "string"}
        if not loads:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        schema |= {PARTITION_COLUMN: "bigint"} if self.layout else {}
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        df = reader.parquet(*[self.folder(load) for load in loads])
        if self.layout and touched_by is not None:
            column = self.layout.column
            values_df = touched_by.select(col(column).cast(self.schema[column]))
            df = df.filter(self.layout.touched_by(values_df))
        return df if PARTITION_COLUMN in self.schema else df.drop(PARTITION_COLUMN)


class SnapshotTable(StoredTable):
    """A table that is fully replaced on every write.

    If `bucket_by` is given instead of a layout, the table is hash-bucketed and sorted on those
    columns, so joins on them avoid a shuffle as long as the table remains in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        bucket_by: Sequence[str],
        schema: Schema | None,
        layout: Partitioning | None,
    ):
        super().__init__(spark, path, schema, layout)
        self.name = name
        self.bucket_by = list(bucket_by)

    def current_load(self) -> Load:
        """Return the load currently visible to readers."""
        loads = self.loads()
        if not loads:
            raise TableMissing(f"no finished table at {self.path}")
        return loads[-1]

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Like `StoredTable.read`, but raise `TableMissing` if the snapshot was never written."""
        load = self.current_load()
        if self.layout:
            return super().read(touched_by)
        if self.spark.catalog.tableExists(self._entry(load)):
            return self.spark.table(self._entry(load))
        return self.spark.read.parquet(self.folder(load))

    def create(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot and return the stored rows."""
        if self.exists():
            raise TableExists(f"there is a table at {self.path} already")
        return self.replace(df)

    def replace(
        self, df: DataFrame, load_id: str | None = None, **write_options: object
    ) -> DataFrame:
        """Replace the table, unless its current load has `load_id`, and return the stored rows."""
        df = df.repartition(*self.bucket_by) if self.bucket_by else self._gathered(df)
        return self._swap_in(df, load_id, write_options)

    def update(self, assignments: Mapping[str, Column]) -> DataFrame:
        """Atomically update columns in all rows and return the stored rows.

        Rows are not shuffled, so partitioning and bucketing columns can't be updated.
        """
        layout_columns = [self.layout.column] if self.layout else self.bucket_by
        if set(assignments) & set(layout_columns):
            raise ValueError(f"replace the table to change one of {layout_columns}")
        return self._swap_in(self.read().withColumns(dict(assignments)), None, {})

    def _swap_in(
        self, df: DataFrame, load_id: str | None, write_options: Mapping
    ) -> DataFrame:
        previous_loads = self.live_loads()
        if previous_loads and previous_loads[0].load_id == load_id:
            load = previous_loads.pop()
        else:
            load = self._next_load(load_id, whole=True)
            writer = self._writer(df, load)
            if self.bucket_by:
                writer = writer.bucketBy(shuffle_partitions(self.spark), self.bucket_by)
                writer = writer.sortBy(self.bucket_by)
            if self.layout:
                writer.save(**write_options)
            else:
                writer.saveAsTable(self._entry(load), **write_options)
        if not self.spark.catalog.tableExists(self._entry(load)):
            columns = f"({to_ddl(self.schema)})" if self.schema else ""
            self.spark.sql(
                f"CREATE TABLE {self._entry(load)} {columns} USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_sql_string_literal(self.folder(load))}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {self._entry(load)}"
        )
        for previous_load in previous_loads:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(previous_load)}")
        return self.read()

    def _entry(self, load: Load) -> str:
        """Return the name of a load's external table. Dropping it does not delete the files."""
        return f"{self.name}_{load.token}"


class LogTable(StoredTable):
    """An append-only table, exposed as a view over `<name>_loads`, which is partitioned by load."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        layout: Partitioning | None,
    ):
        super().__init__(spark, path, schema, layout)
        self.name = name
        make_folder(spark, path)
        # Detect existing partitions so that only writers need to specify the layout.
        self._has_parts = bool(
            layout or partition_values(spark, f"{path}/*", PARTITION_COLUMN)
        )
        partition_schema = {"load": "string"} | (
            {PARTITION_COLUMN: "bigint"} if self._has_parts else {}
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_loads ({to_ddl(schema)}) USING parquet "
            f"PARTITIONED BY ({to_ddl(partition_schema)}) LOCATION {_sql_string_literal(path)}"
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {self._view()}")
        self._publish(self.live_loads())

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with `load_id` has been committed."""
        return any(load.load_id == load_id for load in self.loads())

    def read_load(self, *load_ids: str) -> DataFrame:
        """Return the rows written by the given loads."""
        return self._read(
            [load for load in self.loads() if load.load_id in load_ids]
        ).drop("load")

    def read_others(self, load_id: str) -> DataFrame:
        """Return the rows written by all loads except `load_id`."""
        return self._read(
            [load for load in self.loads() if load.load_id != load_id]
        ).drop("load")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df`, unless `load_id` has already been committed."""
        if not self.has_load(load_id):
            self._write(df, load_id, whole=False)

    def _write(self, df: DataFrame, load_id: str | None, *, whole: bool) -> None:
        load = self._next_load(load_id, whole=whole)
        typed_df = df.selectExpr(
            [f"CAST(`{name}` AS {dtype})" for name, dtype in self.schema.items()]
        )
        self._writer(self._gathered(typed_df), load).save()
        self._publish([load])

    def _publish(self, loads: Sequence[Load]) -> None:
        if partition_specs := " ".join(self._partitions(loads)):
            self.spark.sql(
                f"ALTER TABLE {self.name}_loads ADD IF NOT EXISTS {partition_specs}"
            )

    def _partitions(self, loads: Sequence[Load]) -> list[str]:
        if not self._has_parts:
            return [f"PARTITION (load = '{load.label}')" for load in loads]
        return [
            f"PARTITION (load = '{load.label}', {PARTITION_COLUMN} = {value})"
            for load in loads
            for value in partition_values(
                self.spark, self.folder(load), PARTITION_COLUMN
            )
        ]

    def _view(self) -> str:
        return f"SELECT {', '.join(quote_names(self.schema))} FROM {self.name}_loads"


class KeyedTable(LogTable):
    """A merge-on-read table in which each load replaces all rows for the keys it contains.

    A load writes only the upserted rows, so its cost scales with the change rather than the table.
    Once there are `MAX_LIVE_LOADS` live loads, the next upsert compacts them into a full load.
    """

    MAX_LIVE_LOADS = 32

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        layout: Partitioning | None,
    ):
        if layout and layout.column not in keys:
            raise ValueError("a keyed table can be partitioned only by one of its keys")
        self.keys = list(keys)
        super().__init__(spark, name, path, schema, layout)

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the latest rows for each key. Later writes don't affect the result.

        If `touched_by` is given, return only the keys it contains. Partitions are pruned and keys
        are filtered before the loads are merged.
        """
        live_loads = self.live_loads()
        changes_df = self._read(live_loads, touched_by)
        if touched_by is not None:
            keys_df = (
                touched_by.select(self.keys)
                .distinct()
                .toDF(*[f"_{k}" for k in self.keys])
            )
            join_condition = [equal_null(key, f"_{key}") for key in self.keys]
            changes_df = changes_df.join(keys_df, join_condition, "left_semi")
        return (
            self._newest(changes_df) if len(live_loads) > 1 else changes_df.drop("load")
        )

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Insert or replace the rows for each key in `df`, unless `load_id` is already committed."""
        if load_id is not None and self.has_load(load_id):
            return
        live_loads = self.live_loads()
        if len(live_loads) < self.MAX_LIVE_LOADS:
            self._write(df, load_id, whole=False)
            return
        incoming_df = df.withColumn(
            "load", lit(self._next_load(load_id, whole=True).label)
        )
        self._write(
            self._newest(incoming_df.unionByName(self._read(live_loads))),
            load_id,
            whole=True,
        )
        if partition_specs := ", ".join(self._partitions(live_loads)):
            self.spark.sql(
                f"ALTER TABLE {self.name}_loads DROP IF EXISTS {partition_specs}"
            )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        load_rank = rank().over(Window.partitionBy(self.keys).orderBy(desc("load")))
        return (
            changes_df.withColumn("_age", load_rank)
            .filter(col("_age") == 1)
            .drop("load", "_age")
        )

    def _view(self) -> str:
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY load DESC)"
        )
        ranked_query = f"SELECT *, {rank_expr} AS _age FROM {self.name}_loads"
        return f"SELECT {', '.join(quote_names(self.schema))} FROM ({ranked_query}) WHERE _age = 1"


class Warehouse:
    """The root folder for a job's output tables, laid out as `<root>/<schema>/<table>`.

    Schema names in the catalog get a prefix derived from the root to avoid collisions between
    warehouses; set `spark.plumbline.schemaPrefix` to override or disable it. If no root is given, a
    scratch folder is used and the prefix always marks the schemas as belonging to a trial run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root or create_scratch_folder(spark))
        default_prefix = f"w{make_load_id(self.root)[:10]}_"
        self.prefix = (
            spark.conf.get(SCHEMA_PREFIX_OPTION, default_prefix)
            if root
            else f"trial_{default_prefix}"
        )

    def ensure_schema(self, schema: str) -> str:
        """Create the schema if it doesn't exist and return its name in the catalog."""
        name = _validate_identifier(self.prefix + schema)
        location = _sql_string_literal(f"{self.root}/{schema}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        return name

    def snapshot(
        self,
        name: str,
        bucket_by: Sequence[str] = (),
        *,
        schema: Schema | None = None,
        layout: Partitioning | None = None,
    ) -> SnapshotTable:
        """Return the snapshot table `schema.table`."""
        return SnapshotTable(self.spark, *self._place(name), bucket_by, schema, layout)

    def log(
        self, name: str, schema: Schema, layout: Partitioning | None = None
    ) -> LogTable:
        """Return the append-only table `schema.table`, creating it if needed."""
        return LogTable(self.spark, *self._place(name), schema, layout)

    def keyed(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        layout: Partitioning | None = None,
    ) -> KeyedTable:
        """Return the table `schema.table` for upserts by key, creating it if needed."""
        return KeyedTable(self.spark, *self._place(name), schema, keys, layout)

    def location(self, name: str) -> str:
        """Return the storage path of the table `schema.table`."""
        return "/".join([self.root, *map(_validate_identifier, name.split("."))])

    def _place(self, name: str) -> tuple[str, str]:
        schema, table = name.split(".")
        return (
            f"{self.ensure_schema(schema)}.{_validate_identifier(table)}",
            self.location(name),
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a usable schema or table name: {name!r}")
    return name


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
