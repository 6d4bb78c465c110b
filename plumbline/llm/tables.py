"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.files import file_size, is_folder
from plumbline.sources.reader import table_path
from plumbline.sources.schemas import to_ddl

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}
# A file in this size range is worth parallelizing, but may be a single row group read by one task.
SINGLE_ROW_GROUP_BYTES = range(1 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A table stored as a single small file is repartitioned across all cores.
    """
    path = table_path(source_dir, name)
    df = spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)
    if not is_folder(spark, path) and file_size(spark, path) in SINGLE_ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
