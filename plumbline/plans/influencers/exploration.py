"""Exploratory analysis: top accounts, duplicates, recent top posts and cross-platform totals.

Descending sorts put nulls first, as PostgreSQL does, so rows with missing values stand out.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
)

from plumbline.functions.columns import total
from plumbline.functions.dates import in_period, day_start
from plumbline.operators.checks import duplicate_keys
from plumbline.operators.dedup import surplus_rows
from plumbline.operators.rows import union_all
from plumbline.plans.influencers.tables import (
    ACCOUNT_PARTITIONING,
    POSTS_TABLE,
    filter_engaged_posts,
    read_channels,
    read_posts,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.warehouse import SnapshotTable, Warehouse

ACCOUNT_COLUMNS = ["user_id", "username"]
AS_OF = date(2024, 12, 31)
TOP_ACCOUNTS = 2
RECENT_DAYS = 30
TOP_POSTS = 5
NAME_PREFIX = "is"
USERNAME_LIMIT = 5


def most_followed(posts: DataFrame, limit: int = TOP_ACCOUNTS) -> DataFrame:
    """Return the (user_id, username) pairs with the highest follower counts."""
    accounts = posts.groupBy(*ACCOUNT_COLUMNS).agg(
        F.max("follower_count").alias("max_followers")
    )
    sort_order = [
        desc_nulls_first("max_followers"),
        *map(asc_nulls_last, ACCOUNT_COLUMNS),
    ]
    return accounts.orderBy(*sort_order).limit(limit)


def repeated(posts: DataFrame) -> DataFrame:
    """Return the duplicated (user_id, username) pairs, ignoring rows with a null user id."""
    return duplicate_keys(posts.filter(isnotnull("user_id")), ACCOUNT_COLUMNS).select(
        *ACCOUNT_COLUMNS
    )


def duplicate_account_rows(posts: DataFrame) -> DataFrame:
    """Return the user id and username of all but one row per user id."""
    return surplus_rows(posts.select(*ACCOUNT_COLUMNS), ["user_id"])


def get_distinct_usernames(posts: DataFrame) -> DataFrame:
    """Return the distinct usernames, including null."""
    return posts.select("username").distinct()


def most_liked(
    posts: DataFrame, as_of: date, days: int = RECENT_DAYS, limit: int = TOP_POSTS
) -> DataFrame:
    """Return the most liked posts since midnight `days` before `as_of`, newest first on ties."""
    recent_posts = posts.filter(
        in_period("post_timestamp", as_of - timedelta(days=days))
    ).select(
        "username", "like_count", "post_timestamp", "profile_url", "post_media_url"
    )
    tiebreakers = map(asc_nulls_last, ["username", "profile_url", "post_media_url"])
    sort_order = [desc_nulls_first("like_count"), desc("post_timestamp"), *tiebreakers]
    return recent_posts.orderBy(*sort_order).limit(limit)


def likes_by_name(posts: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Sum the likes of each username starting with `prefix` (case-sensitive), highest first."""
    return (
        posts.filter(col("username").startswith(prefix))
        .groupBy("username")
        .agg(F.sum("like_count").alias("total_likes"))
        .orderBy(desc_nulls_first("total_likes"), "username")
    )


def joined_totals(
    posts: DataFrame, channels: DataFrame, limit: int = USERNAME_LIMIT
) -> DataFrame:
    """Return totals over the join of posts and channels for the first `limit` usernames.

    To avoid the many-to-many fan-out, each side's sum is multiplied by the other side's row count.
    """
    username_asc = asc_nulls_last("username")
    post_totals = (
        filter_engaged_posts(posts)
        .groupBy("username")
        .agg(count("*").alias("posts"), F.sum("like_count").alias("likes"))
        .orderBy(username_asc)
        .limit(limit)
    )
    channel_totals = channels.groupBy("username").agg(
        count("*").alias("channels"),
        total("subscriber_count").alias("subscribers"),
        total("total_view_count").alias("views"),
    )
    return (
        post_totals.join(channel_totals, "username", "left")
        .fillna({"channels": 1, "subscribers": 0, "views": 0})
        .select(
            "username",
            (col("likes") * col("channels")).alias("total_insta_likes"),
            (col("subscribers") * col("posts")).alias("total_subscriber"),
            (col("views") * col("posts")).alias("total_youtube_view"),
        )
        .orderBy(username_asc)
    )


def working_posts_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the working copy of the posts table, partitioned for fast lookups by user id."""
    return warehouse.snapshot(
        "influencers.posts", schema=SCHEMAS[POSTS_TABLE], layout=ACCOUNT_PARTITIONING
    )


def truncate_post_times_to_day(table: SnapshotTable) -> DataFrame:
    """Atomically update a stored posts table, truncating each post timestamp to midnight."""
    return table.update({"post_timestamp": day_start("post_timestamp")})


@job
def top_followed_accounts(
    spark: SparkSession, source_dir: str, *, limit: int = TOP_ACCOUNTS
) -> DataFrame:
    """Find the accounts with the most followers. A renamed account counts once per username."""
    return most_followed(read_posts(spark, source_dir), limit)


@job
def repeated_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the (user_id, username) pairs that occur in more than one row of the posts table."""
    return repeated(read_posts(spark, source_dir))


@job
def surplus_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every row beyond the first for each user id, as candidates for removal."""
    return duplicate_account_rows(read_posts(spark, source_dir))


@job
def distinct_usernames(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct usernames in the posts table."""
    return get_distinct_usernames(read_posts(spark, source_dir))


@job
def recent_top_posts(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = RECENT_DAYS,
    limit: int = TOP_POSTS,
) -> DataFrame:
    """Find the most liked recent posts. The as-of date is a parameter, so runs are reproducible."""
    return most_liked(read_posts(spark, source_dir), as_of, days, limit)


@job
def prefix_like_totals(
    spark: SparkSession, source_dir: str, *, prefix: str = NAME_PREFIX
) -> DataFrame:
    """Sum the likes of every username that starts with a prefix, highest first."""
    return likes_by_name(read_posts(spark, source_dir), prefix)


@job
def cross_platform_totals(
    spark: SparkSession, source_dir: str, *, limit: int = USERNAME_LIMIT
) -> DataFrame:
    """Sum likes, subscribers and views for the first `limit` usernames, including join fan-out.

    Likes count once per channel and channel metrics once per post, so the sums are inflated.
    `cross_platform_engagement` avoids this double counting.
    """
    return joined_totals(
        read_posts(spark, source_dir), read_channels(spark, source_dir), limit
    )


@job
def truncate_post_timestamps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Truncate every post timestamp in the stored posts table to midnight.

    `influencers.posts` is first copied from the source if it doesn't exist.
    """
    table = working_posts_table(Warehouse(spark, settings.warehouse_dir))
    if not table.exists():
        table.create(read_posts(spark, source_dir))
    return truncate_post_times_to_day(table)


@job
def explore_influencers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run all exploration steps on a fresh working copy of the posts and save every result.

    Five steps read the original timestamps, the sixth truncates them to midnight, and two more read
    the updated copy. Each result overwrites the table named after its step in the `exploration`
    schema, except the sixth, which updates `influencers.posts`. Returns each step's row count.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)

    def write_results(steps: dict[str, DataFrame]) -> dict[str, DataFrame]:
        writes = [
            partial(warehouse.snapshot(f"exploration.{name}").replace, df)
            for name, df in steps.items()
        ]
        return dict(zip(steps, run_concurrently(spark, writes), strict=True))

    table = working_posts_table(warehouse)
    posts = table.replace(read_posts(spark, source_dir))
    results = write_results(
        {
            "top_followed_accounts": most_followed(posts),
            "repeated_accounts": repeated(posts),
            "surplus_posts": duplicate_account_rows(posts),
            "distinct_usernames": get_distinct_usernames(posts),
            "recent_top_posts": most_liked(posts, as_of),
        }
    )
    results["truncate_post_timestamps"] = updated_posts = truncate_post_times_to_day(
        table
    )
    results |= write_results(
        {
            "prefix_like_totals": likes_by_name(updated_posts),
            "cross_platform_totals": joined_totals(
                updated_posts, read_channels(spark, source_dir)
            ),
        }
    )
    return union_all(
        df.agg(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            count("*").alias("row_count"),
        )
        for step_no, (name, df) in enumerate(results.items(), start=1)
    )
