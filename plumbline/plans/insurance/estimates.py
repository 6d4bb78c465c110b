"""Cheap estimates from mergeable sketches: one scan, and no shuffle that scales with row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from plumbline.functions.dates import month_start
from plumbline.operators.rows import union_labelled
from plumbline.plans.insurance.tables import (
    MATCH_KEY,
    DEDUP_RULES,
    STAGING_TABLES,
    read_delivered_items,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
# Tracking this many policies bounds the error of each count to 0.1% of the table's rows.
TRACKED_POLICIES = 3_000
# Each scan task builds its own sketches, merged into this many buckets before the final merge.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return spark_partition_id() % MERGE_BUCKETS


@job
def approx_staging_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct policies and record keys per staging table and month, to size a rebuild.

    The row with a null `version_month` is the table-level rollup of the monthly sketches.
    """
    hashed_keys = {
        name: read_table(spark, source_dir, name)
        .filter(isnotnull("pol_ver_dt"))
        .select(
            month_start("pol_ver_dt").alias("version_month"),
            when(isnotnull("pol_no"), xxhash64("pol_no")).alias("policy"),
            xxhash64(*rule.key).alias("record"),
        )
        for name, rule in DEDUP_RULES.items()
    }
    return (
        union_labelled(hashed_keys, "table_name")
        .withColumn("lane", _merge_bucket())
        .groupBy("table_name", "version_month", "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("policy", SKETCH_BITS).alias("policies"),
            hll_sketch_agg("record", SKETCH_BITS).alias("records"),
        )
        .rollup("table_name", "version_month")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("policies")).alias("approx_policies"),
            hll_sketch_estimate(hll_union_agg("records")).alias("approx_keys"),
        )
        .filter(isnotnull("table_name"))
    )


@job
def approx_key_overlap(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate per month how many staged item keys were delivered, as an early warning."""
    key = ["pol_item_ins_no", "pol_ver_dt"]
    staged = read_table(spark, source_dir, "pol_item_ins").filter(col("sch_no") > 0)
    delivered = read_delivered_items(spark, source_dir, settings.source_system)
    sides = {
        "staged": staged.select(*key),
        "delivered": delivered.select(*MATCH_KEY).toDF(*key),
    }
    item_keys = filter_from_start_date(
        union_labelled(sides, "side"), settings.start_date
    ).filter(isnotnull(key[0]))
    sketch_aggs = [
        theta_sketch_agg(when(col("side") == side, xxhash64(*key)), SKETCH_BITS).alias(
            side
        )
        for side in sides
    ]
    sketches = {
        "approx_staged": col("staged"),
        "approx_delivered": col("delivered"),
        "approx_shared": theta_intersection("staged", "delivered"),
    }
    estimates = {
        name: theta_sketch_estimate(sketch).cast("bigint")
        for name, sketch in sketches.items()
    }
    return (
        item_keys.withColumn("lane", _merge_bucket())
        .groupBy(month_start("pol_ver_dt").alias("version_month"), "lane")
        .agg(*sketch_aggs)
        .groupBy("version_month")
        .agg(*[theta_union_agg(side, SKETCH_BITS).alias(side) for side in sides])
        .withColumns(estimates)
        .withColumn("approx_shared", least(*estimates))
        .drop(*sides)
    )


@job
def heavy_policies(
    spark: SparkSession, source_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter policies in each staging table that would cause join skew.

    Every policy with at least `share` of the rows is reported, and none with less than half that.
    """
    if not 0.004 <= share <= 1:
        raise ValueError("the sketch can tell shares from 0.004 to 1")
    policies = {
        name: read_table(spark, source_dir, name)
        .select("pol_no")
        .filter(isnotnull("pol_no"))
        for name in STAGING_TABLES
    }
    sketch = expr(f"approx_top_k_accumulate(pol_no, {TRACKED_POLICIES})")
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_POLICIES})"
    top_k = expr(f"approx_top_k_estimate({combine_sql}, {int(2 / share)})")
    return (
        union_labelled(policies, "table_name")
        .withColumn("lane", _merge_bucket())
        .groupBy("table_name", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("table_name")
        .agg(top_k.alias("most"), F.sum("rows").alias("table_rows"))
        .select(
            "table_name", inline("most").alias("pol_no", "approx_rows"), "table_rows"
        )
        .filter(col("approx_rows") >= col("table_rows") * (0.75 * share))
    )
