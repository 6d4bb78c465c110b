"""Reconciliation of a rebuilt table (QA) against a delivered table (DEV).

The two sides are unioned and aggregated rather than joined or intersected. This scans each side
once, treats nulls as equal, and pre-aggregates duplicate rows and keys before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    when,
    zip_with,
)
from pyspark.sql.types import TimestampNTZType

from plumbline.functions.aggregates import fingerprint, row_digest
from plumbline.functions.casts import text_array, pad_microseconds
from plumbline.functions.columns import (
    first_matching_label,
    alias_columns,
    pack_struct,
    quote_names,
    total,
)
from plumbline.functions.text import normalize_for_comparison
from plumbline.operators.rows import count_by_key, union_labelled, fill_missing_labels

MATCH_COUNTS = ("qa_count", "dev_count", "bk_matched_count", "matched_records")
CELL_OUTCOMES = (
    "equal_values",
    "null_in_qa",
    "null_in_dev",
    "cosmetic",
    "other_difference",
)


@dataclass(frozen=True)
class Comparison:
    """A comparison of two tables that are expected to contain the same rows.

    Attributes:
        qa: The independently rebuilt table.
        dev: The delivered table under test.
        keys: The business key columns. Keys may be duplicated or null.
        columns: The columns to compare, including the key columns.
    """

    qa: DataFrame
    dev: DataFrame
    keys: Sequence[str]
    columns: Sequence[str]

    def stacked(self, columns: Sequence[str]) -> DataFrame:
        """Union `columns` from both sides, with a leading `side` column of 'QA' or 'DEV'."""
        qa_df, dev_df = (
            df.selectExpr(quote_names(columns)) for df in (self.qa, self.dev)
        )
        return union_labelled({"QA": qa_df, "DEV": dev_df}, "side")

    def row_tally(self, extra_dfs: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return each distinct compared row with its `qa_rows` and `dev_rows` counts.

        `extra_dfs` maps count column names to additional tables to count in the same shuffle.
        """
        row_struct = pack_struct(self.columns).alias("_row")
        dfs = {"qa_rows": self.qa, "dev_rows": self.dev, **(extra_dfs or {})}
        packed_dfs = {name: df.select(row_struct) for name, df in dfs.items()}
        return count_by_key(packed_dfs, ["_row"]).select("_row.*", *packed_dfs)

    def key_tally(self) -> DataFrame:
        """Return each key with its `qa_rows` and `dev_rows` counts and its `key_status`."""
        status_conditions = {
            "qa_only": col("dev_rows") == 0,
            "dev_only": col("qa_rows") == 0,
        }
        counts_df = count_by_key({"qa_rows": self.qa, "dev_rows": self.dev}, self.keys)
        return counts_df.withColumn(
            "key_status", first_matching_label(status_conditions, "both")
        )

    def key_agreement(self, tally: DataFrame | None = None) -> DataFrame:
        """Return each key with its `qa_rows` and `dev_rows` counts and match statistics.

        `shared_rows` counts the distinct rows present on both sides, and `is_same` is true if both
        have the same rows with the same counts. Pass `tally` to reuse a precomputed `row_tally`;
        only its key and count columns are required.
        """
        return (
            (self.row_tally() if tally is None else tally)
            .groupBy(*self.keys)
            .agg(
                F.sum("qa_rows").alias("qa_rows"),
                F.sum("dev_rows").alias("dev_rows"),
                count_if(_on_both_sides()).alias("shared_rows"),
                bool_and(col("qa_rows") == col("dev_rows")).alias("is_same"),
            )
        )

    def match_counts(
        self,
        by: Mapping[str, Column] | None = None,
        more: Mapping[str, Column] | None = None,
        tally: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `MATCH_COUNTS`: rows per side, and distinct keys and rows present on both sides.

        Returns a single row, or one row per `by` group. The `by` expressions may reference only key
        columns, so group counts sum to the overall counts. `more` defines additional aggregates
        over `key_agreement`, to which `tally` is forwarded.
        """
        return (
            self.key_agreement(tally)
            .groupBy(*alias_columns(by or {}))
            .agg(
                total("qa_rows").alias("qa_count"),
                total("dev_rows").alias("dev_count"),
                count_if(_on_both_sides()).alias("bk_matched_count"),
                total("shared_rows").alias("matched_records"),
                *alias_columns(more or {}),
            )
        )

    def merge_actions(self) -> DataFrame:
        """Return each key with its row counts and the `merge_action` that makes DEV match QA."""
        action_conditions = {
            "inserted": col("dev_rows") == 0,
            "deleted": col("qa_rows") == 0,
            "unchanged": col("is_same"),
        }
        action = first_matching_label(action_conditions, "replaced").alias(
            "merge_action"
        )
        return self.key_agreement().select(*self.keys, "qa_rows", "dev_rows", action)

    def unmatched_rows(self) -> DataFrame:
        """Return the distinct compared rows present on only one `side`."""
        side = when(col("qa_rows") > 0, "QA").otherwise("DEV")
        return (
            self.row_tally()
            .filter(~_on_both_sides())
            .select(side.alias("side"), *self.columns)
        )

    def pairs(self, keys: Sequence[str]) -> DataFrame:
        """Return `qa` and `dev` row structs for the `keys` with exactly one distinct row per side.

        A side has one distinct row if its min and max rows are equal. This check needs a single
        shuffle and never pairs the rows of an ambiguous key.
        """
        row_struct = pack_struct(name for name in self.columns if name not in keys)
        combined_df = self.stacked(self.columns).select(
            *keys, "side", row_struct.alias("_row")
        )
        qa, dev = (when(col("side") == side, col("_row")) for side in ("QA", "DEV"))
        min_max_aggs = {
            "qa": F.min(qa),
            "dev": F.min(dev),
            "_qa": F.max(qa),
            "_dev": F.max(dev),
        }
        return (
            combined_df.groupBy(*keys)
            .agg(*alias_columns(min_max_aggs))
            .filter((col("qa") == col("_qa")) & (col("dev") == col("_dev")))
            .drop("_qa", "_dev")
        )

    def fingerprints(self, group_col: str) -> DataFrame:
        """Return each side's row count and fingerprint per group, and whether they match.

        Only digest sums are shuffled, never full rows. A side with no rows has a null fingerprint.
        """
        per_side_df = (
            self.stacked(self.columns)
            .select(group_col, "side", row_digest(self.columns).alias("_digest"))
            .groupBy(group_col, "side")
            .agg(count("*").alias("_rows"), fingerprint("_digest").alias("_print"))
        )
        is_qa = col("side") == "QA"
        pivoted_df = per_side_df.groupBy(group_col).agg(
            total(when(is_qa, col("_rows"))).alias("qa_rows"),
            total(when(~is_qa, col("_rows"))).alias("dev_rows"),
            F.max(when(is_qa, col("_print"))).alias("qa_fingerprint"),
            F.max(when(~is_qa, col("_print"))).alias("dev_fingerprint"),
        )
        return pivoted_df.withColumn(
            "is_same", equal_null("qa_fingerprint", "dev_fingerprint")
        )


def _on_both_sides() -> Column:
    return (col("qa_rows") > 0) & (col("dev_rows") > 0)


def build_validation_report(counts_df: DataFrame) -> DataFrame:
    """Build the three-step validation report from `match_counts`, with any extra columns first.

    Step 1 passes if both sides have the same row count. Step 2 passes if the QA row count equals
    the matched key count, so a duplicate key in QA fails it but a DEV-only key does not.
    Step 3 passes if each side's row count equals the number of matched distinct rows.
    """
    qa_count, dev_count, matched_keys, matched_rows = (
        col(name) for name in MATCH_COUNTS
    )

    def to_status(passed: Column) -> Column:
        return when(passed, "PASS").otherwise("FAIL")

    return counts_df.select(
        *counts_df.drop(*MATCH_COUNTS).columns,
        qa_count,
        dev_count,
        to_status(qa_count == dev_count).alias("step_1_count_validation"),
        matched_keys,
        (qa_count - matched_keys).alias("bk_not_matched_count"),
        to_status(qa_count == matched_keys).alias("step_2_bk_validation"),
        matched_rows,
        (qa_count - matched_rows).alias("not_matched_records"),
        to_status((qa_count == matched_rows) & (dev_count == matched_rows)).alias(
            "step_3_data_validation"
        ),
    )


def cell_differences(pairs_df: DataFrame) -> DataFrame:
    """Return one row per mismatched cell, with the key, `column_name` and both values as strings."""
    keys = pairs_df.drop("qa", "dev").columns
    fields = pairs_df.schema["qa"].dataType
    timestamp_cols = [
        field.name for field in fields if field.dataType == TimestampNTZType()
    ]
    is_timestamp = col("column_name").isin(timestamp_cols)
    formatted_values = {
        value_col: when(is_timestamp, pad_microseconds(value_col)).otherwise(
            col(value_col)
        )
        for value_col in ("qa_value", "dev_value")
    }
    return (
        pairs_df.filter(col("qa") != col("dev"))
        .select(*keys, *_cell_arrays(pairs_df))
        .select(*keys, inline(arrays_zip("column_name", "qa_value", "dev_value")))
        .filter(~equal_null("qa_value", "dev_value"))
        .withColumns(formatted_values)
    )


def summarize_column_differences(pairs_df: DataFrame) -> DataFrame:
    """Count the pairs in each `CELL_OUTCOMES` category for every compared column.

    A difference is cosmetic if the strings match ignoring ASCII case and trailing spaces. Pairs
    are pre-aggregated by outcome pattern, since most share one of a few patterns.
    """

    def classify_cell(qa: Column, dev: Column) -> Column:
        conditions = [
            qa.eqNullSafe(dev),
            qa.isNull(),
            dev.isNull(),
            normalize_for_comparison(qa) == normalize_for_comparison(dev),
            lit(True),
        ]
        return coalesce(
            *[when(condition, code) for code, condition in enumerate(conditions)]
        )

    column_names, qa_values, dev_values = _cell_arrays(pairs_df)
    count_aggs = {"pair_count": F.sum("count")} | {
        name: total(when(col("_outcome") == code, col("count")))
        for code, name in enumerate(CELL_OUTCOMES)
    }
    summary_df = (
        pairs_df.select(
            zip_with(qa_values, dev_values, classify_cell).alias("_outcome")
        )
        .groupBy("_outcome")
        .count()
        .select("count", inline(arrays_zip(column_names, "_outcome")))
        .groupBy("column_name")
        .agg(*alias_columns(count_aggs))
    )
    labels = [{"column_name": name} for name in pairs_df.schema["qa"].dataType.names]
    return fill_missing_labels(summary_df, labels, list(count_aggs))


def _cell_arrays(pairs_df: DataFrame) -> list[Column]:
    """Return three parallel string arrays: compared column names, QA values and DEV values."""
    column_names = pairs_df.schema["qa"].dataType.names
    value_arrays = [
        text_array(f"{side}.{name}" for name in quote_names(column_names)).alias(
            f"{side}_value"
        )
        for side in ("qa", "dev")
    ]
    return [lit(column_names).alias("column_name"), *value_arrays]
