"""The smallest generated source tables, extended with nulls, duplicates and boundary values.

All rows, including the deliberately invalid values, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from plumbline.sources.schemas import SCHEMAS
from tests.support import get_generated_source_dir, read_source_records, write_sources

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
# This timestamp falls in a daylight saving gap in the test session's time zone.
VERSION_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120)
TIMESTAMP_BOUNDS = (datetime.min, datetime.max)
LONG_POLICY_NUMBER = "P" * 300
LONG_TEXT = "é" * 255 + "🍕🍕"
NUMERIC_STRINGS = [
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "000000000000012",
        " +7 ",
        "-0",
    ],
    *["\t5", "5\n", "٣", "+", "", " ", "1e3", "5.0", "1 2", "0x10", "1_000"],
]


def write_edge_case_sources(source_dir: Path) -> str:
    rng = random.Random(7)
    edge_cases = (
        _make_insurance_edge_cases()
        | _make_influencer_edge_cases()
        | _make_pizza_edge_cases()
    )
    tables = {}
    for name in SCHEMAS:
        records = read_source_records(get_generated_source_dir("sf0.001"), name)
        records_with_nulls = [
            {
                **record,
                rng.choice([column for column in record if column != "entity"]): None,
            }
            for record in rng.sample(records, len(records) // 10)
        ]
        records += records_with_nulls + edge_cases[name]
        records += rng.choices(records, k=len(records) // 10)
        rng.shuffle(records)
        tables[name] = records
    return write_sources(source_dir, **tables)


def _make_staging_record(
    loaded: datetime | None = VERSION_TIMESTAMP, **columns
) -> dict:
    return {
        "pol_no": LONG_POLICY_NUMBER,
        "pol_ver_dt": VERSION_TIMESTAMP,
        "audit_stage_insert_time": loaded,
        **columns,
    }


def _make_integration_record(entity: str, **columns) -> dict:
    keys = {
        "quote_policy_number": LONG_POLICY_NUMBER,
        "policy_version_date": VERSION_TIMESTAMP,
    }
    return {"entity": entity, "source_system_code": "GIS", **keys, **columns}


def _make_insurance_edge_cases() -> dict[str, list[dict]]:
    start = datetime(2024, 3, 15)
    high_date = datetime(9999, 12, 31, 12)
    item = {"sch_no": 1, "pol_ver_planloc_no": "001", "item_ins_typ": "TWO"}
    coverages = [
        (1, "C" * 100 + "a"),
        (1, "C" * 100 + "b"),
        (1, None),
        (2, "CV"),
        (3, "MOVED"),
    ]
    coverage_key = {"pol_item_ins_no": 2, "pol_cov_no": "CV"}
    delivered_item = {
        "source_system_code": "GIS",
        "quote_line_scheduled_item_unique_key": 2,
        "record_effective_date": VERSION_TIMESTAMP,
        "quote_line_coverage_id": "CV",
    }
    return {
        "pol_ver": [
            _make_staging_record(pol_tx_typ="22"),
            _make_staging_record(VERSION_TIMESTAMP + HOUR, pol_tx_typ="22 "),
            _make_staging_record(
                VERSION_TIMESTAMP - MICROSECOND, pol_no="EARLY", pol_tx_typ="23"
            ),
            _make_staging_record(
                VERSION_TIMESTAMP + 48 * HOUR + MICROSECOND, pol_no="ON TIME"
            ),
        ],
        "pol_ver_planloc": [
            _make_staging_record(
                planloc_no=number,
                pol_ver_planloc_no="001",
                loc_no=LONG_TEXT + str(number),
            )
            for number in (1, 2)
        ],
        "pol_item_ins": [
            _make_staging_record(pol_item_ins_no=1, pol_item_desc1=LONG_TEXT, **item),
            _make_staging_record(
                pol_item_ins_no=2, pol_item_desc1="￿", pol_item_desc2="École", **item
            ),
            _make_staging_record(pol_item_ins_no=2, pol_item_desc1="🍕", **item),
            _make_staging_record(
                None, pol_item_ins_no=3, appraisal_dt=date(1969, 12, 31), **item
            ),
            _make_staging_record(
                VERSION_TIMESTAMP + HOUR / 2, pol_item_ins_no=3, sch_no=0
            ),
            _make_staging_record(
                VERSION_TIMESTAMP + HOUR + MICROSECOND, pol_item_ins_no=4, sch_no=-1
            ),
            _make_staging_record(
                datetime(2024, 7, 1), pol_ver_dt=start, pol_item_ins_no=1, **item
            ),
            _make_staging_record(
                datetime(2011, 1, 1),
                pol_ver_dt=start - MICROSECOND,
                pol_item_ins_no=1,
                **item,
            ),
            _make_staging_record(pol_ver_dt=start + HOUR, pol_item_ins_no=2, **item),
        ],
        "pol_cov_coding": [
            _make_staging_record(pol_item_ins_no=n, pol_cov_no=code)
            for n, code in coverages
        ],
        "pol_cov_amts": [
            *[
                _make_staging_record(
                    VERSION_TIMESTAMP + offset,
                    cov_amt=limit and Decimal(limit),
                    **coverage_key,
                )
                for offset, limit in [
                    (-24 * HOUR - MICROSECOND, "1"),
                    (-24 * HOUR, None),
                    (-MICROSECOND, None),
                    (0 * MICROSECOND, "3"),
                    (0 * MICROSECOND, "2"),
                    (24 * HOUR, "1"),
                    (24 * HOUR + MICROSECOND, "9999999999999.99"),
                ]
            ],
            _make_staging_record(
                datetime(2024, 10, 3),
                pol_item_ins_no=9,
                pol_cov_no="MOVED",
                deduct_amt="5",
            ),
            _make_staging_record(pol_item_ins_no=1, deduct_amt="no coverage"),
            *[
                _make_staging_record(bound, pol_item_ins_no=9, pol_cov_no="ENDS")
                for bound in TIMESTAMP_BOUNDS
            ],
        ],
        "ii_rec": [
            _make_staging_record(
                pol_item_ins_no=1,
                rec_serial_no=f"S{n}",
                rec_hp=text,
                rec_engine_cc="50",
            )
            for n, text in enumerate([*NUMERIC_STRINGS, None, None])
        ],
        "intg_record": [
            *[
                _make_integration_record(
                    "quote_header",
                    policy_transaction_effective_date=t,
                    record_expiry_date=high_date,
                )
                for t in (VERSION_TIMESTAMP, VERSION_TIMESTAMP + HOUR)
            ],
            *[
                _make_integration_record("quote_line", quote_coverable_id=number)
                for number in (1, 2, 3, 4)
            ],
            *[
                _make_integration_record(
                    "reference_cross_walk",
                    attribute_name="item_ins_typ",
                    source_code="TWO",
                    target_code=target,
                )
                for target in ("A", "a", None)
            ],
        ],
        "quote_line_schedule_item": [
            delivered_item
            | {
                "appraised_date": VERSION_TIMESTAMP,
                "schedule_item_description2": "ÉCOLE  ",
            },
            delivered_item
            | {
                "record_effective_date": VERSION_TIMESTAMP + MICROSECOND,
                "model_name": "  ",
            },
            delivered_item | {"source_system_code": "gIs ", "model_name": "\t"},
            *[{"source_system_code": "GIS"}] * 5,
            {},
        ],
    }


def _make_influencer_edge_cases() -> dict[str, list[dict]]:
    def make_post(
        user_id, username, posted_at=datetime(2024, 3, 10, 2, 30), likes=5, followers=10
    ):
        counts = {"follower_count": followers, "like_count": likes, "comments_count": 1}
        return {
            "user_id": user_id,
            "username": username,
            "post_timestamp": posted_at,
            **counts,
        }

    recent_ts = datetime(2024, 12, 1)
    username_variants = [
        "zoébell🍕",
        "zoebell🍕",
        "oébell🍕",
        "ZOÉBELL",
        "zoébel🍕l",
        "abcd",
        "isa",
    ]
    return {
        "influencer_instagram": [
            *[
                make_post(1, name)
                for name in ("isa", "Isa", " isa", None, "@Zoé_Bell.🍕", "ab_cd")
            ],
            *[make_post(None, "nobody")] * 2,
            make_post(2, "is unliked", likes=None, followers=None),
            make_post(3, "!first", recent_ts, likes=10**9),
            make_post(3, "!first", recent_ts - MICROSECOND, likes=10**9 + 1),
            make_post(3, "renamed", recent_ts, likes=10**9, followers=9),
            make_post(4, "late", datetime(2025, 1, 1), likes=10**10),
            make_post(5, "early", datetime(1969, 12, 31, 23, 59), likes=-1),
            make_post(5, "early", datetime(2023, 12, 2)),
            make_post(5, "on the cut", datetime(2024, 7, 1)),
        ],
        "influencer_post_collection": [
            make_post(6, "again", recent_ts, likes)
            | {"post_media_url": url, "collected_at": recent_ts + age}
            for url in ("u", "U", "")
            for age, likes in [
                (-MICROSECOND, 9),
                (24 * HOUR, 3),
                (24 * HOUR, 4),
                (168 * HOUR - MICROSECOND, 0),
            ]
        ],
        "influencer_youtube": [
            *[
                {"username": "!first", "subscriber_count": count}
                for count in (100, 50, 50, None)
            ],
            *[{"username": name, "subscriber_count": 0} for name in username_variants],
        ],
    }


def _make_pizza_edge_cases() -> dict[str, list[dict]]:
    max_amount = Decimal("99999999.9949")
    activity_date = date(2024, 12, 30)
    pizza = {
        "entity": "pizza_type",
        "pizza_name": "🍕" * 100,
        "base_price": Decimal("1.005"),
    }
    recipe = {"entity": "pizza_recipe", "pizza_type_id": 5000, "ingredient_id": 5000}
    batch = {
        "entity": "production_batch",
        "pizza_type_id": 5000,
        "batch_date": activity_date,
    }
    sale = {
        "entity": "pizza_sales",
        "pizza_type_id": 5000,
        "sale_date": activity_date,
        "quantity_sold": 1,
    }
    fixed_costs = {
        "pizza_type_id": 4999,
        "labor_cost": Decimal("0.1"),
        "energy_cost": Decimal("0.2"),
    }
    ingredient = {
        "entity": "ingredient",
        "ingredient_name": "",
        "unit": "u" * 10,
        "unit_cost": max_amount,
    }
    return {
        "pizza_master": [
            *[pizza | {"pizza_type_id": type_id} for type_id in (4999, 5000, None)],
            pizza | {"pizza_type_id": 4998, "pizza_size": " " * 21},
            ingredient | {"ingredient_id": 5000},
            *[
                recipe | {"recipe_id": recipe_id, "quantity_used": max_amount}
                for recipe_id in (5000, 5001)
            ],
            {"entity": "pizza_sales", "pizza_type_id": 1},
        ],
        "pizza_activity": [
            batch | {"quantity_produced": 2**31 - 1, "labor_cost": -max_amount},
            batch | {"quantity_produced": 2**31},
            batch | {"quantity_produced": 0, "sale_id": 3, "quantity_sold": 2**62},
            *[
                batch | fixed_costs | {"quantity_produced": quantity}
                for quantity in (1, 2, 7)
            ],
            *[
                sale | {"pizza_type_id": type_id}
                for type_id in (None, 4998, *range(5001, 5012))
            ],
            sale | {"quantity_sold": -(2**31), "sale_price": max_amount},
            sale | {"quantity_sold": -(2**63)},
            sale | {"sale_price": Decimal("-99999999.995")},
            {"entity": "ingredient", "sale_id": 1},
        ],
    }
