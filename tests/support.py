"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plumbline.expected import expected_sql
from plumbline.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
# Simulate large-scale execution on small data: disable broadcast joins and split skewed partitions.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def get_generated_source_dir(scale_factor: str) -> str:
    """Return the directory of generated source tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A small frame with columns given like "k int, v string"."""
    fields = [column.split() for column in schema_ddl.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), schema_ddl)


def make_timestamp(seconds: int) -> datetime:
    """Return the timestamp the given number of seconds after 2024-01-01 00:00."""
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def nulls_first(row: tuple) -> list:
    """Return a sort key that orders rows column by column, with nulls first."""
    return [(value is not None, value) for value in row]


def group_by_first_column(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group rows by the value of their first column."""
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    return groups


def find_connected_components(edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its component using naive label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Missing columns default to null."""
    records = list(records)
    assert all(set(record) <= set(SCHEMAS[table_name]) for record in records)
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(records, schema)


def write_sources(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def add_source_file(
    source_dir: Path, table_name: str, file_stem: str, records: Iterable[Mapping]
) -> str:
    """Add a Parquet file to a source table's directory and return the source directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records), table_dir / f"{file_stem}.parquet"
    )
    return str(source_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt Parquet files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def list_table_files(
    warehouse_dir: str, table_name: str, without: str = "false"
) -> list[Path]:
    """List a table's files in partitions where no row matches the SQL predicate `without`."""
    files = list(Path(warehouse_dir, *table_name.split(".")).rglob("*.parquet"))
    excluded_partitions = {
        f.parent.name
        for f in files
        if duckdb.sql(f"FROM '{f}' WHERE {without}").fetchall()
    }
    return [file for file in files if file.parent.name not in excluded_partitions]


def read_source_records(source_dir: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(
    source_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the source tables in DuckDB and return the schema (as Spark dtypes) and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = conn.sql(sql)
        spark_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = [tuple(row) for row in expected]
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_make_sort_key)
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_make_sort_key
    )
    message = f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, source_dir: str, query_name: str, check_order: bool = False
) -> None:
    """Assert that a DataFrame's schema and rows match the named reference SQL query."""
    expected_dtypes, expected = run_duckdb_query(source_dir, expected_sql(query_name))
    assert df.dtypes == expected_dtypes
    actual = collect_rows(df)
    assert_rows(actual, expected)
    if check_order:
        assert list(map(_make_sort_key, actual)) == list(map(_make_sort_key, expected))


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _make_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
