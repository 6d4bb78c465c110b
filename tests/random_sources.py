"""Random low-cardinality source tables with frequent duplicate keys, timestamp ties and nulls.

All rows are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from plumbline.expected import expected_sql
from plumbline.sources.schemas import SCHEMAS
from tests.support import run_duckdb_query, write_sources

SCHEDULE_ITEM_ENTITY = "quote_line_schedule_item"
VERSION_TIMESTAMPS = [
    datetime(2024, month, 15, hour) for month in (2, 3, 7, 10) for hour in (0, 23)
]
POLICY_NUMBERS = ["A", "a", "A "]
NAMES = [
    "isabel",
    "Isabel",
    "isa.bel",
    "isabél",
    "is",
    "@sabel",
    "isabella",
    "isabe",
    "",
]
VALUES_BY_TYPE = {
    "string": ["", "x", "X", "x ", "é"],
    "int": [-1, 0, 1, 1, 1, 2],
    "bigint": [-1, 0, 1, 2, 3, 7],
    "date": [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 12, 30),
    ],
    "timestamp_ntz": [
        datetime(2024, month, day) + timedelta(minutes=minutes)
        for month, day in [(4, 1), (10, 2), (10, 3), (12, 1)]
        for minutes in (-31, -30, 0, 0.001)
    ],
    "decimal(15,2)": [
        Decimal(text) for text in ("-900", "1", "1.01", "1.5", "2", "2", "3", "900")
    ],
    "decimal(18,4)": [
        Decimal(text) for text in ("-0.005", "0", "1.0049", "2.675", "3", "1e8")
    ],
}
VALUES_BY_COLUMN = {
    "pol_no": POLICY_NUMBERS,
    "quote_policy_number": POLICY_NUMBERS,
    "pol_ver_dt": VERSION_TIMESTAMPS,
    "policy_version_date": VERSION_TIMESTAMPS,
    "record_effective_date": VERSION_TIMESTAMPS,
    "record_expiry_date": [datetime(2024, 5, 1), datetime(9999, 12, 31, 1)],
    "pol_tx_typ": ["22", "23", "24 ", "10"],
    "planloc_no": range(20),
    "pol_cov_no": [f"C{n}" for n in range(25)],
    "rec_serial_no": ["", "UNKNOWN", *map(str, range(20))],
    "rec_hp": ["1", " 1", "1.0", ""],
    "rec_yr": ["2020", "+2020", "n/a"],
    "source_system_code": ["GIS"] * 6 + ["gis", "GIS "],
    "attribute_name": ["item_ins_typ", "rec_len_unit", *"abcdefgh"],
    "username": NAMES,
    "recipe_id": range(900),
    "batch_id": range(-900, 0),
    "sale_id": range(900),
    "pizza_type_id": range(120),
    "ingredient_id": range(120),
}
ENTITIES_BY_TABLE = {
    "intg_record": ["quote_header", "geographical_location", "reference_cross_walk"]
    + ["quote_line"] * 4,
    "pizza_master": ["ingredient", "pizza_type", "pizza_sales"] + ["pizza_recipe"] * 4,
    "pizza_activity": ["production_batch", "pizza_sales"] * 4 + ["pizza_type"],
}


def write_random_sources(source_dir: Path, seed: int, num_rows: int = 800) -> str:
    rng = random.Random(seed)

    def sample_value(table_name: str, column: str) -> object:
        if column == "entity":
            return rng.choice(ENTITIES_BY_TABLE[table_name])
        values = (
            VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[SCHEMAS[table_name][column]]
        )
        return None if rng.random() < 0.08 else rng.choice(values)

    tables = {}
    for name, schema in SCHEMAS.items():
        records = [
            {column: sample_value(name, column) for column in schema}
            for _ in range(num_rows)
        ]
        tables[name] = records + rng.choices(records, k=num_rows // 10)

    # Fully random delivered rows would never match, so copy most from rebuilt rows and mutate some.
    rebuild_sql = f"FROM ({expected_sql('build_schedule_items')}) ORDER BY ALL"
    _, rebuilt_rows = run_duckdb_query(write_sources(source_dir, **tables), rebuild_sql)
    tables[SCHEDULE_ITEM_ENTITY] = tables[SCHEDULE_ITEM_ENTITY][:40]
    for row in rng.choices(rebuilt_rows, k=2 * len(rebuilt_rows)):
        record = dict(zip(SCHEMAS[SCHEDULE_ITEM_ENTITY], row, strict=True))
        for column in rng.sample(list(record), rng.choice([0, 0, 0, 4])):
            record[column] = sample_value(SCHEDULE_ITEM_ENTITY, column)
        tables[SCHEDULE_ITEM_ENTITY].append(record)
    return write_sources(source_dir, **tables)
