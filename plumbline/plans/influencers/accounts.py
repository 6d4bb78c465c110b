"""Identity resolution: account profiles, renamed accounts and cross-platform username matching."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, length, lit

from plumbline.functions.aggregates import latest_row, row_digest
from plumbline.functions.columns import any_null, total
from plumbline.functions.dates import in_period
from plumbline.functions.text import ascii_lower
from plumbline.operators.clusters import cluster_members
from plumbline.operators.merge import find_new_rows
from plumbline.operators.skew import lookup_join
from plumbline.operators.spelling import join_within_one_edit
from plumbline.plans.influencers.tables import (
    ACCOUNT_PARTITIONING,
    POSTS_TABLE,
    read_channels,
    read_posts,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import WeeklyPartitioning
from plumbline.sources.reader import FILE_SCHEMA, list_source_files, read_files
from plumbline.sources.schemas import TIMESTAMP
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import KeyedTable, Warehouse, make_load_id

# Characters that users add or omit when reusing a username on another platform.
USERNAME_TRIM_CHARS = "@_. "

PROFILE_SCHEMA = {
    "user_id": "bigint",
    "username": "string",
    "follower_count": "bigint",
    "post_rows": "bigint",
    "total_likes": "bigint",
    "first_post_at": TIMESTAMP,
    "last_post_at": TIMESTAMP,
}
# Columns stored for each merged post: the profile inputs, plus a digest for deduplication.
MERGED_POST_SCHEMA = {
    "user_id": "bigint",
    "username": "string",
    "follower_count": "bigint",
    "like_count": "bigint",
    "post_timestamp": TIMESTAMP,
    "row_digest": "string",
}


def profile_table(warehouse: Warehouse) -> KeyedTable:
    """Return the target table with one profile per account, creating it if it does not exist."""
    return warehouse.keyed(
        "analytics.account_profiles", PROFILE_SCHEMA, ["user_id"], ACCOUNT_PARTITIONING
    )


def merge_posts(profiles: KeyedTable, posts_df: DataFrame, load_id: str) -> None:
    """Upsert profiles from distinct posts not seen in earlier batches. Idempotent per `load_id`.

    Each post is mapped to a single-post profile and aggregated with the account's stored profile.
    """
    post_profiles_df = posts_df.select(
        "user_id",
        "username",
        "follower_count",
        lit(1).alias("post_rows"),
        col("like_count").alias("total_likes"),
        col("post_timestamp").alias("first_post_at"),
        col("post_timestamp").alias("last_post_at"),
    )
    merged_df = (
        post_profiles_df.unionByName(profiles.read(touched_by=posts_df))
        .groupBy("user_id")
        .agg(
            latest_row("last_post_at", ["username", "follower_count"]).alias("latest"),
            F.sum("post_rows").alias("post_rows"),
            total("total_likes").alias("total_likes"),
            F.min("first_post_at").alias("first_post_at"),
            F.max("last_post_at").alias("last_post_at"),
        )
    )
    profiles.upsert(merged_df.select("*", "latest.*").select(*PROFILE_SCHEMA), load_id)


@job
def merge_account_profiles(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batch_cuts: tuple[datetime, ...] = (datetime(2024, 7, 1), datetime(2024, 10, 1)),
) -> DataFrame:
    """Maintain one profile row per influencer by incrementally merging batches of posts.

    Each run reads the source files not yet fully processed, splits their posts into batches by
    timestamp, and merges them into `analytics.account_profiles`. `analytics.merged_posts` records
    every merged post, so posts are deduplicated across files, batches and restarts.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    profiles = profile_table(warehouse)
    post_log = warehouse.log(
        "analytics.merged_posts",
        MERGED_POST_SCHEMA,
        WeeklyPartitioning("post_timestamp"),
    )
    file_log = warehouse.log("analytics.merged_post_files", FILE_SCHEMA)
    pending_files_df = materialize(
        list_source_files(read_posts(spark, source_dir)).subtract(file_log.read())
    )
    pending_files = sorted(pending_files_df.collect())
    if pending_files:
        posts_df = read_files(
            spark, POSTS_TABLE, [file.file_path for file in pending_files]
        )
        valid_df = posts_df.filter(~any_null(["user_id", "post_timestamp"]))
        valid_df = valid_df.withColumn(
            "row_digest", row_digest(posts_df.columns)
        ).select(*post_log.schema)
        for period in pairwise([None, *sorted(batch_cuts), None]):
            batch_df = valid_df.filter(in_period("post_timestamp", *period))
            new_posts_df = find_new_rows(post_log.read(touched_by=batch_df), batch_df)
            post_log.append(new_posts_df, make_load_id(*period, *pending_files))

    applied_load_ids = {load.load_id for load in profiles.loads()}
    for load_id in [
        load.load_id
        for load in post_log.loads()
        if load.load_id not in applied_load_ids
    ]:
        merge_posts(profiles, post_log.read_load(load_id), load_id)
    if pending_files:
        file_log.append(pending_files_df, make_load_id(*pending_files))
    return profiles.read()


@job
def match_channel_usernames(
    spark: SparkSession, source_dir: str, *, min_length: int = 5
) -> DataFrame:
    """Fuzzy match post and channel usernames that an exact join would miss.

    Usernames match within one edit, ignoring ASCII case, '@', '_', '.' and spaces. Normalized
    names shorter than `min_length` are excluded because they would match by chance.
    """

    def normalize_usernames(df: DataFrame, side: str) -> DataFrame:
        normalized = ascii_lower("username", remove=USERNAME_TRIM_CHARS)
        return (
            df.select("username")
            .distinct()
            .select(col("username").alias(f"{side}_username"), normalized.alias(side))
            .filter(length(side) >= min_length)
        )

    post_names_df = normalize_usernames(read_posts(spark, source_dir), "post")
    channel_names_df = normalize_usernames(read_channels(spark, source_dir), "channel")
    return (
        join_within_one_edit(post_names_df, channel_names_df, "post", "channel")
        .filter(col("post_username") != col("channel_username"))
        .select("post_username", "channel_username", "edit_distance")
    )


@job
def link_renamed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster user IDs that are transitively linked by shared usernames across renames.

    Aggregating by username conflates these accounts. Each cluster's ID is its smallest user ID.
    """
    posts_df = read_posts(spark, source_dir).filter(isnotnull("user_id"))
    usernames_df = materialize(posts_df.select("user_id", "username").distinct())
    members_df = materialize(cluster_members(usernames_df, "user_id", ["username"]))
    cluster_sizes_df = (
        usernames_df.join(members_df, "user_id")
        .groupBy("cluster")
        .agg(
            count_distinct("user_id").alias("cluster_accounts"),
            count_distinct("username").alias("cluster_usernames"),
        )
    )
    return lookup_join(
        members_df, cluster_sizes_df, ["cluster"], "inner"
    ).withColumnRenamed("cluster", "cluster_id")
