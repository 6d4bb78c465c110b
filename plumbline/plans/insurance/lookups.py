"""Individual steps for conforming staging records, exposed as jobs to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from plumbline.functions.casts import indicator
from plumbline.functions.dates import is_open_ended
from plumbline.operators.conform import summarize_crosswalk, translate_codes
from plumbline.operators.rows import union_labelled
from plumbline.operators.skew import lookup_join
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.tables import (
    DEDUP_RULES,
    read_integration_records,
    read_deduplicated_staging,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

# Maps each code column to its staging table.
CODED_COLUMNS = {
    "pol_tx_typ": "pol_ver",
    "item_ins_typ": "pol_item_ins",
    "rec_max_speed_unit": "ii_rec",
    "rec_len_unit": "ii_rec",
}


@job
def conform_recreational_units(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast the free-text fields of recreational units to the target column types.

    Unparseable numbers become null; `failed_casts` counts them per row.
    """
    units = read_deduplicated_staging(spark, source_dir, "ii_rec", settings.start_date)
    failed_cast_flags = [
        (isnotnull(source) & isnull(target)).cast("int")
        for target, source in mapping.UNIT_NUMERIC_MAPPING.items()
    ]
    return units.withColumns(mapping.unit_columns()).select(
        *DEDUP_RULES["ii_rec"].key,
        "pol_no",
        "pol_item_ins_no",
        "make_year_number",
        "make_name",
        "model_name",
        "horsepower_number",
        "maximum_speed_number",
        "length_number",
        "engine_number",
        "engine_unit_source_code",
        sum(failed_cast_flags).alias("failed_casts"),
    )


@job
def open_location_lookup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each policy location's address has an open-ended record in the dimension.

    The dimension is aggregated by address first, so the join never duplicates or drops a location.
    """
    locations = read_deduplicated_staging(
        spark, source_dir, "pol_ver_planloc", settings.start_date
    )
    location_dim = read_integration_records(
        spark, source_dir, "geographical_location", settings.source_system
    )
    is_open = is_open_ended("record_expiry_date")
    address_counts = location_dim.groupBy("loc_no").agg(
        count_if(is_open).alias("open_records"),
        count_if(~is_open).alias("closed_records"),
    )
    location_keys = locations.select(
        *DEDUP_RULES["pol_ver_planloc"].key, "pol_no", "loc_no"
    )
    return (
        lookup_join(location_keys, address_counts, ["loc_no"])
        .fillna(0, subset=["open_records", "closed_records"])
        .withColumn("has_open_record", indicator(col("open_records") > 0))
    )


@job
def translate_item_codes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Translate item type codes to master codes using the crosswalk.

    A code with multiple targets is flagged instead of fanning out its items. All ambiguous
    crosswalk entries, for any attribute, overwrite `findings.ambiguous_codes`.
    """
    crosswalk = _cross_walk_targets(spark, source_dir, settings.source_system)
    ambiguous_codes = crosswalk.filter(col("target_count") > 1)
    Warehouse(spark, settings.warehouse_dir).snapshot(
        "findings.ambiguous_codes"
    ).replace(ambiguous_codes)

    items = read_deduplicated_staging(
        spark, source_dir, "pol_item_ins", settings.start_date, ["item_ins_typ"]
    )
    return translate_codes(
        items.select(*DEDUP_RULES["pol_item_ins"].key, "pol_no", "item_ins_typ"),
        "item_ins_typ",
        crosswalk.filter(col("attribute_name") == "item_ins_typ"),
    )


@job
def cross_walk_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each code in raw staging with its row count and translation, to find unmapped codes."""
    crosswalk = _cross_walk_targets(spark, source_dir, settings.source_system)
    coverage = {}
    for attribute, table in CODED_COLUMNS.items():
        code_counts = (
            read_table(spark, source_dir, table)
            .filter(isnotnull(attribute))
            .groupBy(col(attribute).alias("source_code"))
            .agg(count("*").alias("staged_rows"))
        )
        entries = crosswalk.filter(col("attribute_name") == attribute)
        coverage[attribute] = translate_codes(code_counts, "source_code", entries)
    return union_labelled(coverage, "attribute_name")


def _cross_walk_targets(
    spark: SparkSession, source_dir: str, source_system: str
) -> DataFrame:
    """Materialize the crosswalk summary so Spark plans on its size, not the integration zone's."""
    entries = read_integration_records(
        spark, source_dir, "reference_cross_walk", source_system
    )
    keys = ["source_system_code", "attribute_name", "source_code"]
    return materialize(summarize_crosswalk(entries, keys))
