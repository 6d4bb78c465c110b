"""Helpers for writing corpus tables to test source directories."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.llm.tables import SCHEMAS
from tests.support import ARROW_TYPES


def write_corpus(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    types = ARROW_TYPES | {"array<float>": pa.list_(pa.float32())}
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, types[dtype]) for column, dtype in columns.items()]
        )
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)
