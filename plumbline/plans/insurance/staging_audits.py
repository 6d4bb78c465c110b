"""Audit staging for data loss, fan-out and errors caused by deduplication, joins and casts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    length,
    when,
)

from plumbline.functions.aggregates import earliest_row, latest_row
from plumbline.functions.casts import parse_int
from plumbline.functions.columns import first_matching_label, total
from plumbline.functions.dates import is_open_ended, month_start, seconds_between
from plumbline.operators.checks import measure_join_fanout, find_orphan_keys
from plumbline.operators.profile import count_cast_losses
from plumbline.operators.ranking import exact_quantiles
from plumbline.operators.rows import (
    count_by_key,
    union_all,
    union_labelled,
    fill_missing_labels,
)
from plumbline.operators.skew import lookup_join, aggregate_by_key
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.tables import (
    COVERAGE_KEY,
    ITEM_KEY,
    LOAD_TIME,
    LOCATION_KEY,
    DEDUP_RULES,
    STAGING_TABLES,
    VERSION_KEY,
    read_integration_records,
    read_deduplicated_staging,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.scratch import materialize

# Foreign key relationships between staging tables: (child table, parent table, join key).
RELATIONS = {
    "item_version": ("pol_item_ins", "pol_ver", VERSION_KEY),
    "item_location": ("pol_item_ins", "pol_ver_planloc", LOCATION_KEY),
    "coding_item": ("pol_cov_coding", "pol_item_ins", ITEM_KEY),
    "unit_item": ("ii_rec", "pol_item_ins", ITEM_KEY),
    "amount_coding": ("pol_cov_amts", "pol_cov_coding", COVERAGE_KEY),
}
ITEM_RECORD_KEY = DEDUP_RULES["pol_item_ins"].key


@job
def dedup_key_collisions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find record keys shared by several policies, where deduplication silently drops a record."""
    records = {
        name: filter_from_start_date(
            read_table(spark, source_dir, name), settings.start_date
        ).select(
            "pol_ver_dt",
            col(rule.record_no).cast("string").alias("record_no"),
            "pol_no",
        )
        for name, rule in DEDUP_RULES.items()
    }
    group_keys = ["table_name", "pol_ver_dt", "record_no"]

    def count_policies(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            count_distinct("pol_no").alias("policy_count"),
            F.min("pol_no").alias("first_pol_no"),
            F.max("pol_no").alias("last_pol_no"),
            count("*").alias("row_count"),
        )

    policy_counts = aggregate_by_key(
        union_labelled(records, "table_name"), group_keys, count_policies
    )
    return policy_counts.filter(col("policy_count") > 1)


@job
def item_corrections_lost(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find item corrections that are lost when deduplication keeps the earliest staged row.

    Returns one row per item version whose earliest and latest rows differ, ignoring load time.
    """
    staged_df = filter_from_start_date(
        read_table(spark, source_dir, "pol_item_ins"), settings.start_date
    )
    value_columns = staged_df.drop(*ITEM_RECORD_KEY).columns

    def get_earliest_and_latest(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*ITEM_RECORD_KEY)
            .agg(
                earliest_row(LOAD_TIME, value_columns).alias("first"),
                latest_row(LOAD_TIME, value_columns).alias("last"),
                count("*").alias("sends"),
            )
        )

    first_last_df = aggregate_by_key(
        staged_df.filter(isnotnull("pol_item_ins_no")),
        ITEM_RECORD_KEY,
        get_earliest_and_latest,
    )
    changed_columns = [
        when(~equal_null(f"first.{name}", f"last.{name}"), name)
        for name in value_columns
        if name != LOAD_TIME
    ]
    return first_last_df.select(
        *ITEM_RECORD_KEY,
        col(f"first.{LOAD_TIME}").alias("first_loaded"),
        col(f"last.{LOAD_TIME}").alias("last_loaded"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
        "sends",
    ).filter(col("changed_columns") != "")


@job
def staging_arrival_lag(
    spark: SparkSession, source_dir: str, *, late_after_seconds: int = 172_800
) -> DataFrame:
    """Measure staging ingestion lag to determine when a period is safe to validate.

    Lag is the time in whole seconds from the policy version timestamp to the load time. Returns the
    row count, late row count and exact median, p95 and maximum lag per table and version month.
    """
    group_keys = ["table_name", "version_month"]
    lags = {
        name: read_table(spark, source_dir, name)
        .filter(isnotnull("pol_ver_dt") & isnotnull(LOAD_TIME))
        .select(
            month_start("pol_ver_dt").alias("version_month"),
            seconds_between("pol_ver_dt", LOAD_TIME).alias("lag"),
        )
        for name in STAGING_TABLES
    }
    histogram = materialize(
        union_labelled(lags, "table_name").groupBy(*group_keys, "lag").count()
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        total(when(col("lag") > late_after_seconds, col("count"))).alias("late_rows"),
        F.max("lag").alias("max_lag"),
    )
    probabilities = {"median_lag": Fraction(50, 100), "p95_lag": Fraction(95, 100)}
    quantiles = exact_quantiles(
        histogram, group_keys, "lag", probabilities, block_width=86_400
    )
    return totals.join(quantiles, group_keys).select(
        *group_keys, "row_count", "late_rows", *probabilities, "max_lag"
    )


@job
def staging_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count staged rows with no matching parent record, by relationship and policy version."""
    orphans = {
        relation: find_orphan_keys(
            read_table(spark, source_dir, child),
            read_table(spark, source_dir, parent),
            join_keys,
        ).select(*VERSION_KEY, "orphan_rows")
        for relation, (child, parent, join_keys) in RELATIONS.items()
    }
    return (
        union_labelled(orphans, "relation_name")
        .groupBy("relation_name", *VERSION_KEY)
        .agg(F.sum("orphan_rows").alias("orphan_rows"))
    )


@job
def item_join_attrition(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each staged item reaches the rebuilt table, or which step drops it."""
    items = read_deduplicated_staging(
        spark, source_dir, "pol_item_ins", settings.start_date, ["sch_no"]
    )
    headers = read_integration_records(
        spark, source_dir, "quote_header", settings.source_system
    )
    lines = read_integration_records(
        spark, source_dir, "quote_line", settings.source_system
    )
    versions = read_table(spark, source_dir, "pol_ver")
    counts_by_version = count_by_key(
        {"versions": versions, "headers": headers}, VERSION_KEY
    )
    match_counts = (
        lookup_join(items, counts_by_version, VERSION_KEY)
        .join(count_by_key({"lines": lines}, ITEM_KEY), ITEM_KEY, "left")
        .fillna(0, subset=["sch_no", "versions", "headers", "lines"])
    )
    drop_conditions = {
        "not_scheduled": col("sch_no") <= 0,
        "no_version": col("versions") == 0,
        "no_header": col("headers") == 0,
        "no_line": col("lines") == 0,
    }
    return match_counts.select(
        *ITEM_RECORD_KEY,
        "pol_no",
        first_matching_label(drop_conditions, "built").alias("outcome"),
    )


@job
def join_fanout_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure fan-out and unmatched rows for each rebuild join, using the raw item rows."""

    def read_staging_tables(*names: str) -> dict[str, DataFrame]:
        return {name: read_table(spark, source_dir, name) for name in names}

    def read_quote_entity(entity: str) -> dict[str, DataFrame]:
        return {
            entity: read_integration_records(
                spark, source_dir, entity, settings.source_system
            )
        }

    items = read_table(spark, source_dir, "pol_item_ins")
    item_tables = read_staging_tables(
        "pol_cov_coding", "pol_cov_amts", "ii_rec"
    ) | read_quote_entity("quote_line")
    return union_all(
        [
            measure_join_fanout(
                items,
                read_staging_tables("pol_ver") | read_quote_entity("quote_header"),
                VERSION_KEY,
            ),
            measure_join_fanout(
                items, read_staging_tables("pol_ver_planloc"), LOCATION_KEY
            ),
            measure_join_fanout(items, item_tables, ITEM_KEY),
        ]
    )


@job
def cast_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the staged values that would be truncated or fail to cast to the target types."""
    description_checks = {
        name: length(name) > mapping.TEXT_WIDTH
        for name in mapping.DESCRIPTION_MAPPING.values()
    }
    model_check = {"rec_model": length("rec_model") > mapping.TEXT_WIDTH}
    integer_checks = {
        name: parse_int(name).isNull() for name in mapping.UNIT_NUMERIC_MAPPING.values()
    }
    losses = union_all(
        [
            count_cast_losses(
                read_table(spark, source_dir, "pol_item_ins"), description_checks
            ),
            count_cast_losses(
                read_table(spark, source_dir, "ii_rec"), model_check | integer_checks
            ),
        ]
    )
    labels = [
        {
            "column_name": name,
            "loss_kind": "not_integer" if name in integer_checks else "truncated",
        }
        for name in description_checks | model_check | integer_checks
    ]
    return fill_missing_labels(
        losses, labels, ["filled_values", "lost_values", "distinct_lost"]
    )


@job
def open_record_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find policies and addresses in the integration zone without exactly one open record."""
    records = {
        entity: read_integration_records(
            spark, source_dir, entity, settings.source_system
        )
        .filter(isnotnull(id_column))
        .select(col(id_column).alias("record_id"), "record_expiry_date")
        for entity, id_column in (
            ("quote_header", "pol_no"),
            ("geographical_location", "loc_no"),
        )
    }
    is_open = is_open_ended("record_expiry_date")
    return (
        union_labelled(records, "entity")
        .groupBy("entity", "record_id")
        .agg(
            count("*").alias("record_count"),
            count_if(is_open).alias("open_records"),
            F.max(when(~is_open, col("record_expiry_date"))).alias("last_expiry"),
        )
        .filter(col("open_records") != 1)
    )


@job
def coverage_limit_outliers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    fence: int = 3,
) -> DataFrame:
    """Find coverage limit outliers per item type, such as those caused by misplaced decimals.

    A limit is an outlier if it lies more than `fence` interquartile ranges beyond the exact
    quartiles of its item type.
    """
    amounts = read_deduplicated_staging(
        spark, source_dir, "pol_cov_amts", settings.start_date
    )
    items = read_deduplicated_staging(
        spark, source_dir, "pol_item_ins", settings.start_date, ["item_ins_typ"]
    )
    limits = materialize(
        amounts.filter(isnotnull("cov_amt"))
        .join(items, ITEM_KEY)
        .select("pol_ver_dt", "pol_cov_no", "pol_no", "item_ins_typ", "cov_amt")
    )
    histogram = limits.groupBy("item_ins_typ", "cov_amt").count()
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize(
        exact_quantiles(
            histogram, ["item_ins_typ"], "cov_amt", probabilities, block_width=10_000
        )
    )
    q1, q3 = col("q1"), col("q3")
    within_bounds = col("cov_amt").between(
        q1 - (q3 - q1) * fence, q3 + (q3 - q1) * fence
    )
    return lookup_join(
        limits, quartiles, ["item_ins_typ"], "inner", nulls_match=True
    ).filter(~within_bounds)
