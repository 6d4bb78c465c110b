"""Source table schemas, mapping column names to Spark SQL types in column order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

TIMESTAMP = "timestamp_ntz"
RAW_AMOUNT_TYPE = "decimal(18,4)"


def _staging_schema(**columns: str) -> Schema:
    return {
        "pol_no": "string",
        "pol_ver_dt": TIMESTAMP,
        **columns,
        "audit_stage_insert_time": TIMESTAMP,
    }


_POST_SCHEMA = {
    "user_id": "bigint",
    "username": "string",
    "follower_count": "bigint",
    "like_count": "bigint",
    "comments_count": "bigint",
    "post_timestamp": TIMESTAMP,
    "profile_url": "string",
    "post_media_url": "string",
}

SCHEMAS: dict[str, Schema] = {
    "pol_ver": _staging_schema(pol_tx_typ="string"),
    "pol_ver_planloc": _staging_schema(
        planloc_no="bigint", pol_ver_planloc_no="string", loc_no="string"
    ),
    "pol_item_ins": _staging_schema(
        pol_item_ins_no="bigint",
        pol_ver_planloc_no="string",
        sch_no="int",
        sch_seq_no="int",
        item_ins_typ="string",
        pol_item_desc1="string",
        pol_item_desc2="string",
        pol_item_desc3="string",
        pol_item_desc4="string",
        appraisal_dt="date",
    ),
    "pol_cov_coding": _staging_schema(pol_item_ins_no="bigint", pol_cov_no="string"),
    "pol_cov_amts": _staging_schema(
        pol_item_ins_no="bigint",
        pol_cov_no="string",
        cov_amt="decimal(15,2)",
        deduct_amt="string",
    ),
    "ii_rec": _staging_schema(
        pol_item_ins_no="bigint",
        rec_serial_no="string",
        rec_yr="string",
        rec_model="string",
        rec_hp="string",
        rec_max_speed="string",
        rec_max_speed_unit="string",
        rec_len="string",
        rec_len_unit="string",
        rec_engine_cc="string",
        rec_inboard_ind="string",
        rec_cooking_fac_ind="string",
    ),
    "intg_record": {
        "entity": "string",
        "source_system_code": "string",
        "quote_policy_number": "string",
        "policy_version_date": TIMESTAMP,
        "quote_coverable_id": "bigint",
        "policy_transaction_effective_date": TIMESTAMP,
        "record_expiry_date": TIMESTAMP,
        "geographical_location_id": "string",
        "attribute_name": "string",
        "source_code": "string",
        "target_code": "string",
    },
    "quote_line_schedule_item": {
        "quote_line_scheduled_item_unique_key": "bigint",
        "policy_transaction_effective_date": "bigint",
        "policy_transaction_expiry_date": TIMESTAMP,
        "quote_policy_number": "string",
        "record_effective_date": TIMESTAMP,
        "quote_line_coverage_id": "string",
        "address_id": "string",
        "location_id": "string",
        "coverable_type_id": "string",
        "schedule_number": "int",
        "schedule_sequence_number": "int",
        "schedule_item_type_source_code": "string",
        "limit_amount": "decimal(15,2)",
        "limit_source_code": "string",
        "deductible_source_code": "string",
        "schedule_item_description1": "string",
        "schedule_item_description2": "string",
        "schedule_item_description3": "string",
        "schedule_item_description4": "string",
        "make_year_number": "int",
        "make_name": "string",
        "model_name": "string",
        "appraised_date": TIMESTAMP,
        "additional_interest_name": "string",
        "horsepower_number": "int",
        "maximum_speed_number": "int",
        "maximum_speed_unit_source_code": "string",
        "length_number": "int",
        "engine_number": "int",
        "engine_unit_source_code": "string",
        "schedule_item_address": "string",
        "schedule_item_postal_code": "string",
        "form_source_code": "string",
        "occupancy_source_code": "string",
        "recreational_inboard_indicator": "string",
        "condition_id": "string",
        "exclusion_id_id": "string",
        "named_insured_id": "string",
        "recreational_length_unit_source_code": "string",
        "recreational_cooking_facility_indicator": "string",
        "recreational_engine_cc_number": "string",
        "quote_insured_party_surrogate_key": "bigint",
        "source_system_code": "string",
        "audit_is_active_record": "string",
        "audit_is_delete_record": "string",
        "last_valid_quote_date": TIMESTAMP,
        "quote_version_id": "string",
        "quote_owning_coverable_id": "string",
        "policy_line_scheduled_item_id": "string",
        "policy_line_scheduled_item_surrogate_key": "bigint",
    },
    "influencer_instagram": _POST_SCHEMA,
    "influencer_post_collection": {**_POST_SCHEMA, "collected_at": TIMESTAMP},
    "influencer_youtube": {
        "username": "string",
        "subscriber_count": "bigint",
        "total_view_count": "bigint",
    },
    "pizza_master": {
        "entity": "string",
        "recipe_id": "bigint",
        "pizza_type_id": "bigint",
        "ingredient_id": "bigint",
        "ingredient_name": "string",
        "unit_cost": RAW_AMOUNT_TYPE,
        "unit": "string",
        "pizza_name": "string",
        "base_price": RAW_AMOUNT_TYPE,
        "pizza_size": "string",
        "category": "string",
        "quantity_used": RAW_AMOUNT_TYPE,
    },
    "pizza_activity": {
        "entity": "string",
        "batch_id": "bigint",
        "sale_id": "bigint",
        "pizza_type_id": "bigint",
        "batch_date": "date",
        "quantity_produced": "bigint",
        "labor_cost": RAW_AMOUNT_TYPE,
        "energy_cost": RAW_AMOUNT_TYPE,
        "sale_date": "date",
        "quantity_sold": "bigint",
        "sale_price": RAW_AMOUNT_TYPE,
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL column list for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
