"""Read source tables with their declared schemas."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from plumbline.sources.schemas import SCHEMAS, to_ddl

FILE_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "modified_micros": "bigint",
}


class SchemaMismatch(ValueError):
    """Raised when a source table's files don't match its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    """Return a source table's path, which may be a single Parquet file or a directory."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        table_path(source_dir, name)
    )


def list_source_files(df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each file that contributes rows to `df`.

    `df` must come directly from a file read. A rewritten file counts as a new file.
    """
    modified_micros = unix_micros("_metadata.file_modification_time")
    files = df.select("_metadata.file_path", "_metadata.file_size", modified_micros)
    return files.distinct().toDF(*FILE_SCHEMA)


def read_files(spark: SparkSession, name: str, file_paths: Sequence[str]) -> DataFrame:
    """Read `file_paths`, as returned by `list_source_files`, with the table's declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(*map(unquote, file_paths))


def check_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise `SchemaMismatch` unless the table's files have exactly the declared columns and types.

    Reading with a declared schema silently fills missing columns with nulls and ignores new ones,
    so tables owned by other teams are checked for schema drift first.
    """
    expected = SCHEMAS[name]
    df = spark.read.option("mergeSchema", True).parquet(table_path(source_dir, name))
    actual = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, should be {expected.get(column, 'absent')}"
        for column in {**expected, **actual}
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
