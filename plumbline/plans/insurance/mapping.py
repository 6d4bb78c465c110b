"""The source-to-target mapping of the scheduled item table, by source table."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit

from plumbline.functions.casts import truncate_text, indicator, parse_int
from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.functions.dates import to_date_key, is_open_ended

# Maps target item description columns to their source columns.
DESCRIPTION_MAPPING = {
    f"schedule_item_description{n}": f"pol_item_desc{n}" for n in (1, 2, 3, 4)
}

# Maps target columns to their source columns in the insured item table.
ITEM_COLUMN_MAPPING = {
    "quote_line_scheduled_item_unique_key": "pol_item_ins_no",
    "quote_policy_number": "pol_no",
    "record_effective_date": "pol_ver_dt",
    "location_id": "pol_ver_planloc_no",
    "schedule_number": "sch_no",
    "schedule_sequence_number": "sch_seq_no",
    "schedule_item_type_source_code": "item_ins_typ",
    **DESCRIPTION_MAPPING,
    "appraised_date": "appraisal_dt",
}

# Maximum length, in code points, of each mapped string column in the target.
TEXT_WIDTH = 256
COLUMN_WIDTHS = {
    "quote_policy_number": TEXT_WIDTH,
    "quote_line_coverage_id": 100,
    "address_id": TEXT_WIDTH,
    "location_id": 100,
    "schedule_item_type_source_code": 255,
    "deductible_source_code": 255,
    **dict.fromkeys(DESCRIPTION_MAPPING, TEXT_WIDTH),
    "make_name": TEXT_WIDTH,
    "model_name": TEXT_WIDTH,
    "maximum_speed_unit_source_code": 255,
    "engine_unit_source_code": 255,
    "recreational_inboard_indicator": 100,
    "recreational_length_unit_source_code": 255,
    "recreational_cooking_facility_indicator": 100,
    "recreational_engine_cc_number": 100,
}

# Target columns that hold the same value in every row.
CONSTANT_VALUES = {"audit_is_delete_record": "0", "quote_version_id": "-1"}

# Maps a recreational unit's numeric target columns to their free-text source columns.
UNIT_NUMERIC_MAPPING = {
    "make_year_number": "rec_yr",
    "horsepower_number": "rec_hp",
    "maximum_speed_number": "rec_max_speed",
    "length_number": "rec_len",
    "engine_number": "rec_engine_cc",
}

# Target columns that have no source yet and stay null.
PLACEHOLDER_COLUMNS = (
    "coverable_type_id",
    "limit_source_code",
    "additional_interest_name",
    "schedule_item_address",
    "schedule_item_postal_code",
    "form_source_code",
    "occupancy_source_code",
    "condition_id",
    "exclusion_id_id",
    "named_insured_id",
    "quote_insured_party_surrogate_key",
    "last_valid_quote_date",
    "quote_owning_coverable_id",
    "policy_line_scheduled_item_id",
    "policy_line_scheduled_item_surrogate_key",
)


def item_columns(target_columns: Collection[str]) -> dict[str, Column]:
    """Return expressions for the requested target columns sourced from the insured item."""
    return _truncate_to_widths(
        **{
            name: source
            for name, source in ITEM_COLUMN_MAPPING.items()
            if name in target_columns
        }
    )


def header_columns() -> dict[str, Column]:
    """Return expressions for the target columns sourced from the quote header."""
    return _truncate_to_widths(
        policy_transaction_effective_date=to_date_key(
            "policy_transaction_effective_date"
        ),
        policy_transaction_expiry_date="record_expiry_date",
        audit_is_active_record=indicator(is_open_ended("record_expiry_date")),
    )


def location_columns() -> dict[str, Column]:
    """Return expressions for the target columns sourced from the policy location."""
    return _truncate_to_widths(address_id="loc_no")


def coverage_columns() -> dict[str, Column]:
    """Return expressions for the target columns sourced from the coverage and its amounts."""
    return _truncate_to_widths(
        quote_line_coverage_id="pol_cov_no",
        limit_amount="cov_amt",
        deductible_source_code="deduct_amt",
    )


def unit_columns() -> dict[str, Column]:
    """Return expressions for the target columns sourced from the recreational unit.

    Two mappings look wrong but follow the target specification: `make_name` is the model year as
    text, and `engine_unit_source_code` is the horsepower, falling back to the engine size.
    """
    return _truncate_to_widths(
        **{
            target: parse_int(source) for target, source in UNIT_NUMERIC_MAPPING.items()
        },
        make_name="rec_yr",
        model_name="rec_model",
        maximum_speed_unit_source_code="rec_max_speed_unit",
        engine_unit_source_code=coalesce("rec_hp", "rec_engine_cc"),
        recreational_inboard_indicator="rec_inboard_ind",
        recreational_length_unit_source_code="rec_len_unit",
        recreational_cooking_facility_indicator="rec_cooking_fac_ind",
        recreational_engine_cc_number="rec_engine_cc",
    )


def constant_columns(source_system: str) -> dict[str, Column]:
    """Return literals for the target columns that are the same in every row."""
    values = {"source_system_code": source_system, **CONSTANT_VALUES}
    return {name: lit(value) for name, value in values.items()}


def rule_violation_conditions() -> dict[str, dict[str, Column]]:
    """Return conditions that flag target rows violating this mapping, keyed by rule and column."""
    expected_flag = indicator(is_open_ended("policy_transaction_expiry_date"))
    flag_column = "audit_is_active_record"
    return {
        "filled_placeholder": {name: isnotnull(name) for name in PLACEHOLDER_COLUMNS},
        "too_long": {
            name: length(name) > width for name, width in COLUMN_WIDTHS.items()
        },
        "wrong_constant": {
            name: ~col(name).eqNullSafe(v) for name, v in CONSTANT_VALUES.items()
        },
        "flag_against_expiry": {
            flag_column: ~col(flag_column).eqNullSafe(expected_flag)
        },
    }


def _truncate_to_widths(**sources: ColumnOrName) -> dict[str, Column]:
    """Return each target column's source expression, truncated to its width if one is defined."""
    return {
        target: (
            truncate_text(source, COLUMN_WIDTHS[target])
            if target in COLUMN_WIDTHS
            else as_column(source)
        )
        for target, source in sources.items()
    }
