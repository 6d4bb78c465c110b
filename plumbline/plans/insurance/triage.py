"""Triage of failed validations: mismatch prediction, root cause analysis and record linkage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from plumbline.functions.casts import parse_int
from plumbline.functions.columns import (
    all_of,
    any_null,
    any_of,
    first_matching_label,
    alias_columns,
    pack_struct,
    total,
)
from plumbline.functions.dates import in_period, month_start, week_start
from plumbline.functions.text import is_blank
from plumbline.operators.linkage import Linker
from plumbline.operators.ranking import add_row_numbers
from plumbline.operators.reconcile import Comparison
from plumbline.operators.rows import constant_rows, count_by_key, repeat_rows
from plumbline.operators.skew import lookup_join
from plumbline.operators.subgroups import explain_failures
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.tables import (
    BUSINESS_KEY,
    COMPARED_COLUMNS,
    ITEM_TYPE,
    MATCH_KEY,
    PAIR_KEY,
    VERSION_TIME,
)
from plumbline.plans.insurance.validation import compare_items
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

RISK_MODEL_TABLE = "models.mismatch_risk"
# Prior weights, in rows, for smoothing the symptom and item type rates towards their parent level.
SYMPTOM_PRIOR_ROWS = 2
TYPE_PRIOR_ROWS = 20

LINK_ID_COLUMNS = [*BUSINESS_KEY, "quote_line_coverage_id"]
LINK_COLUMNS = [
    name
    for name in COMPARED_COLUMNS
    if name
    not in {
        *BUSINESS_KEY,
        *mapping.PLACEHOLDER_COLUMNS,
        "source_system_code",
        "quote_version_id",
    }
]
# Blocking keys: a row is identified by its coverage, its position in the policy's schedule or its
# description. The expiry date distinguishes an item's versions, and the model name its units.
_SCHEDULE_POSITION_KEY = [
    "quote_policy_number",
    "schedule_number",
    "schedule_sequence_number",
]
_COVERAGE = "quote_line_coverage_id"
_EXPIRY = "policy_transaction_expiry_date"
LINK_SIGNATURES = [
    [_COVERAGE],
    [*_SCHEDULE_POSITION_KEY, _EXPIRY],
    [*_SCHEDULE_POSITION_KEY, _EXPIRY, _COVERAGE, "model_name"],
    ["quote_policy_number", ITEM_TYPE, _EXPIRY],
    ["schedule_item_description1", "address_id", _EXPIRY, _COVERAGE],
    LINK_COLUMNS,
]


def symptom(start_date: date) -> Column:
    """Label a scheduled item row with its highest-priority data quality symptom, or 'none'.

    Each check uses only the row itself. Values that the mapping could never produce take priority
    over merely suspicious ones. The risk of each symptom is learned from the data.
    """
    parsed_horsepower = parse_int("engine_unit_source_code")
    description_col = "schedule_item_description1"
    rule_violations = {
        rule: any_of(
            condition
            for name, condition in conditions.items()
            if name in COMPARED_COLUMNS
        )
        for rule, conditions in mapping.rule_violation_conditions().items()
    }
    horsepower = col("horsepower_number")
    symptom_conditions = {
        "null_key": any_null([*MATCH_KEY, "quote_policy_number", "schedule_number"]),
        "out_of_scope": ~in_period(VERSION_TIME, start_date)
        | (col("schedule_number") <= 0),
        **rule_violations,
        "make_against_year": ~parse_int("make_name").eqNullSafe(
            col("make_year_number")
        ),
        "engine_against_horsepower": horsepower.isNotNull()
        & ~parsed_horsepower.eqNullSafe(horsepower),
        "description_in_capitals": col(description_col).rlike(
            r"\A[^a-zA-Z]*[A-Z][^a-z]*\z"
        ),
        "odd_deductible": col("deductible_source_code").rlike(r"\.|\A[1-9]\z"),
        "padded_description": col(description_col).endswith(" "),
        "blank_description": any_of(map(is_blank, mapping.DESCRIPTION_MAPPING)),
        "coverage_without_limit": isnotnull(_COVERAGE) & isnull("limit_amount"),
        "no_expiry": isnull(_EXPIRY),
    }
    return first_matching_label(symptom_conditions, "none")


def fit_mismatch_risk(train_df: DataFrame) -> DataFrame:
    """Fit mismatch rates per symptom and item type, smoothing each towards its parent level.

    `train_df` has `symptom`, the item type, `is_mismatch` and the sample weight `dev_rows`. The
    result has a `risk` at each `level`: 'type', 'symptom' and a single 'overall' row.
    """
    aggregations = [total("rows").alias("rows"), total("wrong").alias("wrong")]
    weighted_df = train_df.withColumns(
        {"rows": col("dev_rows"), "wrong": when(col("is_mismatch"), col("dev_rows"))}
    )
    counts_df = materialize(
        weighted_df.groupBy("symptom", ITEM_TYPE).agg(*aggregations)
    )

    def smooth_risk(
        level: str, prior_rate: Column | float, prior_rows: int
    ) -> dict[str, Column]:
        risk = (col("wrong") + prior_rate * prior_rows) / (col("rows") + prior_rows)
        return {"level": lit(level), "risk": risk}

    overall_risk_df = counts_df.agg(*aggregations).withColumns(
        smooth_risk("overall", 0.5, 1)
    )
    symptom_risk_df = (
        counts_df.groupBy("symptom")
        .agg(*aggregations)
        .withColumns(
            smooth_risk("symptom", overall_risk_df.first().risk, SYMPTOM_PRIOR_ROWS)
        )
    )
    type_risk_df = counts_df.join(
        symptom_risk_df.select("symptom", "risk"), "symptom"
    ).withColumns(smooth_risk("type", col("risk"), TYPE_PRIOR_ROWS))
    fallback_risk_df = symptom_risk_df.unionByName(
        overall_risk_df, allowMissingColumns=True
    )
    return type_risk_df.unionByName(fallback_risk_df, allowMissingColumns=True)


def score_mismatch_risk(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add `mismatch_risk` to rows with a `symptom`, using the most specific matching level."""

    def select_risks(level: str, *keys: str) -> DataFrame:
        return model_df.filter(col("level") == level).select(
            *keys, col("risk").alias(f"_{level}")
        )

    (overall_risk,) = select_risks("overall").first()
    join_keys = ["symptom", ITEM_TYPE]
    with_type_risk_df = lookup_join(
        df, select_risks("type", *join_keys), join_keys, nulls_match=True
    )
    return lookup_join(
        with_type_risk_df, select_risks("symptom", "symptom"), ["symptom"]
    ).select(
        *df.columns,
        coalesce("_type", "_symptom", lit(overall_risk)).alias("mismatch_risk"),
    )


@job
def predict_delivery_mismatch(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    train_until: date = date(2024, 10, 1),
) -> DataFrame:
    """Train on reconciled periods and predict the mismatch risk of newly delivered rows.

    The risk per symptom and item type is fitted on delivered versions before `train_until`.
    Returns every later row with its predicted risk and its actual mismatch label.
    Overwrites `models.mismatch_risk`, which can score new deliveries without a rebuild, and
    `models.mismatch_risk_error`, which holds the mean squared error on the holdout rows.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    row_counts_df = compare_items(spark, source_dir, settings).row_tally()
    labelled_df = materialize(
        row_counts_df.filter(col("dev_rows") > 0).select(
            *PAIR_KEY,
            ITEM_TYPE,
            symptom(settings.start_date).alias("symptom"),
            (col("qa_rows") == 0).alias("is_mismatch"),
            "dev_rows",
        )
    )
    train_df = labelled_df.filter(in_period(VERSION_TIME, end=train_until))
    model_df = warehouse.snapshot(RISK_MODEL_TABLE).replace(fit_mismatch_risk(train_df))

    scored_df = score_mismatch_risk(
        labelled_df.filter(in_period(VERSION_TIME, train_until)), model_df
    )
    error = col("mismatch_risk") - col("is_mismatch").cast("int")
    metrics_df = scored_df.agg(
        total("dev_rows").alias("scored_rows"),
        (F.sum(error * error * col("dev_rows")) / F.sum("dev_rows")).alias(
            "mean_squared_error"
        ),
    )
    warehouse.snapshot(f"{RISK_MODEL_TABLE}_error").replace(metrics_df)
    return repeat_rows(scored_df.drop(ITEM_TYPE, "symptom"), "dev_rows")


@job
def explain_reconcile_failures(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    max_rules: int = 10,
) -> DataFrame:
    """Find a few readable rules that explain most mismatches in a failed validation.

    A failure is a delivered row with no identical rebuilt row, or a rebuilt row missing from the
    delivery. Within each item version and coverage, unmatched rebuilt rows count as missing only
    in excess of the mismatched delivered rows. Rules filter on item type, period, schedule and kind
    of row. Each is returned with its row count, failure rate, share of all failures and most
    frequent failure symptom.
    """
    is_delivered = col("dev_rows") > 0
    symptom_label = when(is_delivered, symptom(settings.start_date)).otherwise(
        "never_delivered"
    )
    attributes = {
        "item_type": col(ITEM_TYPE),
        "version_month": month_start(VERSION_TIME),
        "version_week": week_start(VERSION_TIME),
        "from_start_date": in_period(VERSION_TIME, settings.start_date),
        "schedule_number": col("schedule_number"),
        "deductible": col("deductible_source_code"),
        "has_business_key": ~any_null(BUSINESS_KEY),
        "has_coverage": isnotnull(_COVERAGE),
        "has_unit": coalesce("make_name", "model_name").isNotNull(),
    }
    row_counts_df = materialize(
        compare_items(spark, source_dir, settings)
        .row_tally()
        .select(
            pack_struct(PAIR_KEY).alias("pair_key"),
            *alias_columns(attributes),
            is_delivered.alias("came"),
            (least("qa_rows", "dev_rows") == 0).alias("failed"),
            when(is_delivered, col("dev_rows"))
            .otherwise(col("qa_rows"))
            .alias("row_count"),
            symptom_label.alias("symptom"),
        )
    )
    delivered_df = row_counts_df.filter("came")
    mismatch_counts_df = (
        delivered_df.filter("failed")
        .groupBy("pair_key")
        .agg(count("*").alias("wrong_rows"))
    )
    unmatched_df = add_row_numbers(
        row_counts_df.filter("NOT came"), ["pair_key"], list(attributes), "place"
    )
    missing_df = lookup_join(unmatched_df, mismatch_counts_df, ["pair_key"]).filter(
        "place > zeroifnull(wrong_rows)"
    )
    labelled_df = delivered_df.union(missing_df.select(*row_counts_df.columns)).select(
        *attributes,
        "row_count",
        when(col("failed"), col("row_count")).alias("failed_rows"),
        "symptom",
    )
    return explain_failures(labelled_df, list(attributes), max_rules)


@job
def link_unmatched_rows(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Link rebuilt and delivered rows with a null or incorrect business key by non-key columns.

    Column agreement weights are learned from the rows that match by key, and overwrite
    `models.row_similarity`. Rows without an exact match under the same non-null key are then linked
    one-to-one. A link within the same business key is only a value mismatch: its two rows are
    excluded from further matching, but it is not reported. Returns both keys, the match probability
    and the differing non-key columns of each remaining link.
    """
    linker = Linker(LINK_COLUMNS, LINK_SIGNATURES)
    content_hash = xxhash64(
        to_json(pack_struct(c for c in COMPARED_COLUMNS if c not in BUSINESS_KEY))
    )
    fields = {
        "id": struct(*LINK_ID_COLUMNS),
        "cells": linker.cells(),
        "content": content_hash,
    }
    record = struct(*alias_columns(fields))
    stacked_df = compare_items(spark, source_dir, settings).stacked(COMPARED_COLUMNS)
    records_df = stacked_df.select("side", record.alias("record"))
    records_by_side = {
        side: records_df.filter(col("side") == side) for side in ("QA", "DEV")
    }
    record_counts_df = materialize(count_by_key(records_by_side, ["record"])).select(
        "*", "record.id.*"
    )
    qa_df, dev_df = (record_counts_df.filter(col(side) > 0) for side in records_by_side)
    comparison = Comparison(qa_df, dev_df, BUSINESS_KEY, [*LINK_ID_COLUMNS, "record"])

    known_pairs_df = (
        comparison.pairs(LINK_ID_COLUMNS)
        .select("qa.record", "dev.record")
        .toDF("left", "right")
    )
    similarity_model = linker.learn(materialize(known_pairs_df))
    coefficients = {
        "(bias)": similarity_model.bias,
        **dict(zip(LINK_COLUMNS, similarity_model.weights, strict=True)),
    }
    weight_rows = [
        {"column_name": name, "weight": weight} for name, weight in coefficients.items()
    ]
    model_table = Warehouse(spark, settings.warehouse_dir).snapshot(
        "models.row_similarity"
    )
    model_table.replace(constant_rows(spark, weight_rows))

    is_unmatched = (least(*records_by_side) == 0) | any_null(BUSINESS_KEY)
    left_df, right_df = (
        df.filter(is_unmatched).select("record").toDF(name)
        for name, df in (("left", qa_df), ("right", dev_df))
    )
    has_same_key = all_of(
        col(f"left.id.{name}") == col(f"right.id.{name}") for name in BUSINESS_KEY
    )
    links_df = linker.link(left_df, right_df, similarity_model, min_probability)
    return links_df.filter(~has_same_key.eqNullSafe(True)).select(
        *[col(f"left.id.{name}").alias(f"qa_{name}") for name in LINK_ID_COLUMNS],
        *[col(f"right.id.{name}").alias(f"dev_{name}") for name in LINK_ID_COLUMNS],
        col("probability").alias("match_probability"),
        array_join("differing", ",").alias("differing_columns"),
    )
