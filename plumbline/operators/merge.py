"""Change detection for incremental loads into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from plumbline.functions.aggregates import latest_row
from plumbline.functions.columns import pack_struct
from plumbline.operators.rows import union_all


def find_new_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the distinct source rows that are not in the target, using null-safe equality.

    Duplicates are combined before the shuffle, so a heavily repeated row doesn't cause skew.
    """
    target_rows, source_rows = (
        df.select(pack_struct(source.columns).alias("_row")) for df in (target, source)
    )
    return (
        source_rows.distinct().join(target_rows, "_row", "left_anti").select("_row.*")
    )


def find_upserts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest source row per key if the key is new or the row supersedes the target's.

    `was_stored` distinguishes updates from inserts. Rows are ranked as in `deduplicate_by_key`,
    and a target row takes precedence over an identical source row. Loads are therefore idempotent
    and can be applied in any order.
    """
    value_cols = source.drop(*keys).columns
    combined = union_all(
        [
            target.select(*source.columns, lit(False).alias("_is_new")),
            source.withColumn("_is_new", lit(True)),
        ]
    )
    latest_per_key = combined.groupBy(*keys).agg(
        latest_row(time_col, [*value_cols, "_is_new"]).alias("_row"),
        bool_or(~col("_is_new")).alias("was_stored"),
    )
    upserts = latest_per_key.select(*keys, "_row.*", "was_stored").filter("_is_new")
    return upserts.select(*source.columns, "was_stored")
