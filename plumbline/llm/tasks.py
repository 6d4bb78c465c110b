"""Helpers for running Arrow code on executors in bounded chunks and materializing the results."""

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import plumbline
from plumbline.llm.arrays import lengths_to_offsets, run_offsets, chunk_row_ranges
from plumbline.sources.files import write_new_file
from plumbline.sources.scratch import (
    materialize,
    materialize_bucketed,
    create_scratch_folder,
)

# Bytes of text converted to arrays per chunk. The arrays use roughly 20x as much memory.
CHUNK_BYTES = 2 << 20
# Spark configs applied while a step is materialized, unless the session already sets them.
STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}

Batches = Iterator[pa.RecordBatch]

_lock = Lock()
_shipped_to: WeakSet = WeakSet()
_option_ref_counts: Counter = Counter()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    with _lock:
        if spark.sparkContext in _shipped_to:
            return
        root = Path(plumbline.__file__).parent
        archive = io.BytesIO()
        # If the package was imported from an archive, `--py-files` has already distributed it.
        if root.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for source in sorted(root.rglob("*.py")):
                    name = source.relative_to(root.parent).as_posix()
                    zip_file.writestr(name, source.read_bytes())
            path = f"{create_scratch_folder(spark)}/plumbline-{uuid4().hex}.zip"
            spark.sparkContext.addPyFile(
                write_new_file(spark, path, archive.getvalue())
            )
        _shipped_to.add(spark.sparkContext)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its shuffles at once. The step also runs with small Arrow batches to
    limit off-heap memory use on executors.
    """
    with _step_options(rows.sparkSession):
        return materialize(rows)


def store_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `store`, but bucket by `keys` so that repeated joins shuffle wide rows only once."""
    with _step_options(rows.sparkSession):
        return materialize_bucketed(rows, keys)


@contextmanager
def _step_options(spark: SparkSession) -> Iterator[None]:
    """Apply any unset `STEP_OPTIONS`, and unset them when the last thread using them exits."""
    with _lock:
        unset = [name for name in STEP_OPTIONS if spark.conf.get(name, None) is None]
        acquired = [
            name
            for name in STEP_OPTIONS
            if name in unset or _option_ref_counts[spark, name]
        ]
        for name in acquired:
            _option_ref_counts[spark, name] += 1
            spark.conf.set(name, STEP_OPTIONS[name])
    try:
        yield
    finally:
        with _lock:
            for name in acquired:
                _option_ref_counts[spark, name] -= 1
                if not _option_ref_counts[spark, name]:
                    del _option_ref_counts[spark, name]
                    spark.conf.unset(name)


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def with_computed(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, pa.Array]],
    schema: Mapping[str, str],
) -> DataFrame:
    """Apply `compute` to chunks of `source` and add the output columns described by `schema`.

    Only `source`, a binary or array column, is sent to the Python workers. Existing columns with
    the same names are replaced.
    """
    ship_library(rows.sparkSession)

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in schema.items()))
    def compute_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start, stop in chunk_row_ranges(_offsets(array), CHUNK_BYTES):
                fields = compute(array[start:stop])
                yield pa.StructArray.from_arrays(
                    [fields[name] for name in schema], list(schema)
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    result_col = unused_column_name(rows, "computed")
    rows = rows.withColumn(result_col, compute_udf.asNondeterministic()(source))
    return rows.withColumns({name: col(result_col)[name] for name in schema}).drop(
        result_col
    )


def chunk_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with at most `max_bytes` in `column`, or one oversized row."""
    for batch in batches:
        for start, stop in chunk_row_ranges(_offsets(batch[column]), max_bytes):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer `key` so that no group spans multiple batches.

    Yields each batch with its group offsets, which avoids a separate call per small group.
    The caller must ensure that no group is large.
    """
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or pending and pending[-1][key][-1].as_py() != keys[0]:
            combined = pa.concat_batches([*pending, batch[:last_group_start]])
            yield combined, run_offsets(combined[key].to_numpy())
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        combined = pa.concat_batches(pending)
        yield combined, np.array([0, len(combined)])


def _offsets(array: pa.Array) -> np.ndarray:
    is_nested = pa.types.is_nested(array.type)
    lengths = pc.list_value_length(array) if is_nested else pc.binary_length(array)
    return lengths_to_offsets(lengths.fill_null(0).to_numpy())
