"""Conform DataFrames to a target schema and map source codes through crosswalks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from plumbline.functions.columns import any_null, first_matching_label, quote_names
from plumbline.operators.skew import lookup_join
from plumbline.sources.schemas import Schema


def conform_to_schema(
    df: DataFrame, schema: Schema, null_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in order, filling `null_cols` with typed nulls."""
    casts = [
        f"CAST({'NULL' if name in null_cols else column} AS {schema[name]}) AS {column}"
        for name, column in zip(schema, quote_names(schema), strict=True)
    ]
    return df.selectExpr(*casts)


def summarize_crosswalk(crosswalk: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target_count`, `first_target` and `last_target` for each crosswalk key.

    Counts distinct `target_code` values, so duplicate entries have no effect. Entries with a
    null key or target are ignored.
    """
    valid_df = crosswalk.filter(~any_null([*keys, "target_code"]))
    return valid_df.groupBy(*keys).agg(
        count_distinct("target_code").alias("target_count"),
        F.min("target_code").alias("first_target"),
        F.max("target_code").alias("last_target"),
    )


def translate_codes(
    df: DataFrame, code_col: str, crosswalk_summary: DataFrame
) -> DataFrame:
    """Add `target_code` and `mapping_status` from `summarize_crosswalk` keyed by `source_code`.

    A code is 'mapped' with one target, 'ambiguous' with several and 'unmapped' with none. Only
    mapped codes are translated, and no rows are added or dropped.
    """
    lookup_df = crosswalk_summary.select(
        col("source_code").alias(code_col), "target_count", "first_target"
    )
    target_count = col("target_count")
    status = first_matching_label(
        {"mapped": target_count == 1, "ambiguous": target_count > 1}, "unmapped"
    )
    return lookup_join(df, lookup_df, [code_col]).select(
        *df.columns,
        when(target_count == 1, col("first_target")).alias("target_code"),
        status.alias("mapping_status"),
    )
