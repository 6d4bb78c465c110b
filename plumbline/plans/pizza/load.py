"""Load the raw pizza rows, enforcing all declared constraints."""

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from plumbline.functions.columns import alias_columns, total
from plumbline.operators.constraints import (
    REJECT_REASONS,
    TableRules,
    assign_serial_ids,
    flag_duplicate_ids,
    validate_rows,
    validate_multi_table_rows,
)
from plumbline.operators.rows import (
    count_row_occurrences,
    union_all,
    fill_missing_labels,
)
from plumbline.plans.pizza.tables import (
    ACTIVITY,
    MASTER,
    RAW_TABLES,
    tables_in,
    with_row_id,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

SCHEMA_NAME = "pizza_factory"


class PizzaSource:
    """Reads, deduplicates and validates the pizza rows in a source directory.

    Reports read accepted rows from here, so they are consistent with the load without running it.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings
        self._master: DataFrame | None = None
        self._storing_master = Lock()

    def accepted(self, table: TableRules, *, with_ids: bool = True) -> DataFrame:
        """Return a table's valid rows, cast to its declared types.

        `with_ids=False` drops the id column and skips the sort that assigns missing batch or sale ids.
        """
        if self.settings.reuse_stored:
            warehouse = Warehouse(self.spark, self.settings.warehouse_dir)
            valid_df = warehouse.snapshot(f"{SCHEMA_NAME}.{table.name}").read()
        elif RAW_TABLES[table] == MASTER:
            valid_df = _select_valid_rows(
                _with_reject_reason(self.master, table, self.parents), table
            )
        else:
            read_activity = partial(
                self.identified, ACTIVITY, [table], fill_ids=with_ids
            )
            activity_df, parents = run_concurrently(
                self.spark, [read_activity, lambda: self.parents]
            )
            valid_df = _select_valid_rows(
                _with_reject_reason(activity_df, table, parents), table
            )
        return valid_df if with_ids else valid_df.drop(table.key)

    def screened(self, raw_table: str) -> DataFrame:
        """Return all deduplicated rows of a raw table with their ids and `reject_reason`."""
        tables = tables_in(raw_table)
        keyed_df = (
            self.master if raw_table == MASTER else self.identified(raw_table, tables)
        )
        return validate_multi_table_rows(
            keyed_df, "entity", tables, self.parents, col("shares_id")
        )

    @property
    def master(self) -> DataFrame:
        """Master rows with ids, materialized because every other table is checked against them."""
        with self._storing_master:
            if self._master is None:
                self._master = materialize(self.identified(MASTER, tables_in(MASTER)))
        return self._master

    @property
    def parents(self) -> dict[str, DataFrame]:
        """The valid rows of the tables that foreign keys reference, keyed by table name."""
        parent_tables = [table for table in RAW_TABLES if not table.foreign_keys]
        return {
            t.name: _select_valid_rows(_with_reject_reason(self.master, t, {}), t)
            for t in parent_tables
        }

    def identified(
        self, raw_table: str, tables: Sequence[TableRules], *, fill_ids: bool = True
    ) -> DataFrame:
        """Return the tables' deduplicated raw rows with `copies`, `row_id` and `shares_id`.

        Generated ids never collide, so only ids from the source are checked for duplicates.
        """
        raw_df = with_row_id(read_table(self.spark, self.source_dir, raw_table), tables)
        if fill_ids:
            without_source_id_df = _assign_row_ids(raw_df, tables)
        else:
            without_source_id_df = count_row_occurrences(
                raw_df.filter(isnull("row_id"))
            )
        with_source_id_df = flag_duplicate_ids(raw_df, ["row_id", "entity"])
        return with_source_id_df.unionByName(
            without_source_id_df.withColumn("shares_id", lit(False))
        )


def _assign_row_ids(raw_df: DataFrame, tables: Sequence[TableRules]) -> DataFrame:
    return assign_serial_ids(
        raw_df, "entity", [table.name for table in tables], "row_id"
    )


def _with_reject_reason(
    keyed_df: DataFrame, table: TableRules, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter `keyed_df` to one table's rows and add their `reject_reason`."""
    table_df = keyed_df.filter(col("entity") == table.name)
    return validate_rows(table_df, table, parents, col("shares_id"))


def _select_valid_rows(validated_df: DataFrame, table: TableRules) -> DataFrame:
    """Select the rows without a reject reason and cast them to the table's schema.

    Uses `TRY_CAST` because Spark may push a later filter down and evaluate it on rejected rows too.
    """
    valid_df = validated_df.filter(isnull("reject_reason")).withColumn(
        table.key, col("row_id")
    )
    return valid_df.selectExpr(
        [f"TRY_CAST({name} AS {data_type})" for name, data_type in table.schema.items()]
    )


@job
def load_pizza_tables(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create the five pizza tables and load the raw rows that meet all declared constraints.

    Exact duplicates are removed and missing ids are assigned. Rejections cascade to child rows.
    The tables in the `pizza_factory` schema are overwritten, parents first; rejected rows are
    written unchanged, with their reject reason, to the `quarantine` schema. Returns each table's
    row counts by outcome.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    source = PizzaSource(spark, source_dir)

    def materialize_validated(raw_table: str) -> DataFrame:
        return materialize(source.screened(raw_table))

    raw_table_names = (MASTER, ACTIVITY)
    validated_dfs = run_concurrently(
        spark, [partial(materialize_validated, name) for name in raw_table_names]
    )
    validated_by_raw_table = dict(zip(raw_table_names, validated_dfs, strict=True))

    def load_table(table: TableRules) -> None:
        table_df = validated_by_raw_table[RAW_TABLES[table]].filter(
            col("entity") == table.name
        )
        warehouse.snapshot(f"{SCHEMA_NAME}.{table.name}").replace(
            _select_valid_rows(table_df, table)
        )

    def quarantine_rejected(raw_table: str) -> None:
        rejected_df = validated_by_raw_table[raw_table].filter(
            isnotnull("reject_reason")
        )
        table = warehouse.snapshot(f"quarantine.{raw_table}")
        table.replace(rejected_df.select(*SCHEMAS[raw_table], "reject_reason"))

    run_concurrently(
        spark,
        [partial(load_table, table) for table in RAW_TABLES if not table.foreign_keys],
    )
    child_loads = [
        partial(load_table, table) for table in RAW_TABLES if table.foreign_keys
    ]
    run_concurrently(
        spark,
        child_loads + [partial(quarantine_rejected, name) for name in raw_table_names],
    )

    reject_reason = col("reject_reason")
    metrics = {
        "rows_read": total("copies"),
        "repeats": total(col("copies") - 1),
        **{name: count_if(reject_reason == name) for name in REJECT_REASONS},
        "accepted": count_if(reject_reason.isNull()),
    }
    outcomes_df = union_all(
        df.select("entity", "copies", reject_reason) for df in validated_dfs
    )
    entities = [{"entity": table.name} for table in RAW_TABLES]
    return fill_missing_labels(
        outcomes_df.groupBy("entity").agg(*alias_columns(metrics)),
        entities,
        list(metrics),
    )


@job
def assign_serial_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign sequential ids to batches and sales without one, starting after the maximum id.

    Exact duplicates are removed. The ids are deterministic regardless of input order.
    """
    tables = tables_in(ACTIVITY)
    raw_df = with_row_id(read_table(spark, source_dir, ACTIVITY), tables)
    key_columns = {
        t.key: when(col("entity") == t.name, col("row_id")).otherwise(col(t.key))
        for t in tables
    }
    with_source_id_df = raw_df.filter(isnotnull("row_id")).drop("row_id").distinct()
    with_assigned_id_df = _assign_row_ids(raw_df, tables).withColumns(key_columns)
    return union_all(
        df.select(*SCHEMAS[ACTIVITY], lit(is_assigned).alias("key_assigned"))
        for df, is_assigned in ((with_source_id_df, False), (with_assigned_id_df, True))
    )
