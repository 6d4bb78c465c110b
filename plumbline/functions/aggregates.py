"""Whole-row aggregates. Partial aggregation reduces large groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    sha2,
    struct,
    substring,
    to_json,
)

from plumbline.functions.columns import pack_struct
from plumbline.functions.dates import epoch_micros

MAX_BIGINT = 2**63 - 1
# Row digests are summed in lanes of 15 hex digits, the widest slice that always fits in a bigint.
LANES = 3
LANE_DIGITS = 15


def earliest_row(timestamp_col: str, columns: Sequence[str]) -> Column:
    """Return a struct with the `columns` of the group's earliest row.

    Null timestamps count as oldest. Ties are broken by `columns` in order, ascending, nulls first.
    """
    return F.min(struct(col(timestamp_col).alias("_age"), *columns))


def latest_row(timestamp_col: str, columns: Sequence[str]) -> Column:
    """Return a struct with the `columns` of the group's latest row.

    Nulls and ties are handled as in `earliest_row`.
    """
    sort_key = coalesce(-epoch_micros(timestamp_col), lit(MAX_BIGINT))
    return F.min(struct(sort_key.alias("_age"), *columns))


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of a row serialized as JSON.

    JSON distinguishes nulls from empty strings and preserves column boundaries.
    """
    row_json = to_json(
        pack_struct(columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return sha2(row_json, 256)


def fingerprint(digest_col: str) -> Column:
    """Aggregate a column of `row_digest` values into a 64-character checksum for the group.

    Digests are summed exactly, so the result ignores row order but is sensitive to duplicates.
    """
    lanes = [
        substring(digest_col, 1 + lane * LANE_DIGITS, LANE_DIGITS)
        for lane in range(LANES)
    ]
    sums = [
        F.sum(conv(lane, 16, 10).cast("bigint").cast("decimal(28,0)")) for lane in lanes
    ]
    return sha2(concat_ws(":", count("*"), *sums), 256)
