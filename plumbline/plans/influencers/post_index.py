"""A persisted copy of the posts for fast account lookups from any later session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull

from plumbline.plans.influencers.exploration import most_followed
from plumbline.plans.influencers.tables import (
    ACCOUNT_PARTITIONING,
    POSTS_TABLE,
    read_posts,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.warehouse import StoredTable, TableMissing, Warehouse

INDEXED_POSTS_TABLE = "influencers.posts_by_account"
# Sentinel user id for any posts whose account is unknown.
UNKNOWN_ACCOUNT_ID = -1


def store_posts(warehouse: Warehouse, posts: DataFrame) -> str:
    """Overwrite the stored copy, partitioned and sorted by user id, and return its location."""
    table = warehouse.snapshot(
        INDEXED_POSTS_TABLE, schema=SCHEMAS[POSTS_TABLE], layout=ACCOUNT_PARTITIONING
    )
    table.replace(posts)
    return table.path


def find_posts(
    spark: SparkSession, location: str, user_ids: Sequence[int | None]
) -> DataFrame:
    """Return the stored rows for `user_ids`, including duplicates. Null ids are ignored.

    The lookup is read-only. It prunes to the ids' partitions and skips row groups whose min/max
    range contains none of the ids.
    """
    table = StoredTable(spark, location, SCHEMAS[POSTS_TABLE], ACCOUNT_PARTITIONING)
    if not table.exists():
        raise TableMissing(f"no finished table at {location}")
    return table.find([user_id for user_id in user_ids if user_id is not None])


@job
def lookup_account_posts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    user_ids: tuple[int, ...] = (),
) -> DataFrame:
    """Store the posts partitioned by account and look up `user_ids` without a full scan.

    With `reuse_stored`, `influencers.posts_by_account` is read without being rewritten. The ids
    default to the most followed accounts, the account with the most rows, and the unknown account.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    location = warehouse.location(INDEXED_POSTS_TABLE)
    if not settings.reuse_stored:
        store_posts(warehouse, read_posts(spark, source_dir))
    lookup_ids = user_ids or _example_account_ids(
        StoredTable(spark, location, SCHEMAS[POSTS_TABLE], ACCOUNT_PARTITIONING)
    )
    return find_posts(spark, location, lookup_ids)


def _example_account_ids(table: StoredTable) -> list[int | None]:
    posts = table.read()
    row_counts = posts.filter(isnotnull("user_id")).groupBy("user_id").count()
    top_accounts = [
        *most_followed(posts).collect(),
        *row_counts.orderBy(desc("count"), "user_id").take(1),
    ]
    return [*(account.user_id for account in top_accounts), UNKNOWN_ACCOUNT_ID]
