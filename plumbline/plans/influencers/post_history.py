"""History of repeatedly collected posts: latest counts and likes by post age."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from plumbline.functions.aggregates import latest_row
from plumbline.functions.dates import epoch_micros
from plumbline.operators.skew import aggregate_by_key
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.warehouse import Warehouse

COLLECTIONS_TABLE = "influencer_post_collection"
# The business key of a post.
POST_URL = "post_media_url"
MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


@job
def latest_post_counts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each post's latest observation unchanged, with the number of times it was collected.

    Overwrites `influencers.latest_posts`. Rows with a null or empty URL cannot be matched to a post
    and overwrite `quarantine.posts_without_url`.
    """
    observations = read_table(spark, source_dir, COLLECTIONS_TABLE)

    def aggregate_latest(df: DataFrame) -> DataFrame:
        latest = latest_row("collected_at", df.drop(POST_URL).columns).alias("latest")
        deduplicated = df.groupBy(POST_URL, "collected_at").agg(latest)
        return deduplicated.groupBy(POST_URL).agg(
            F.min("latest").alias("latest"),
            count("collected_at").alias("times_collected"),
            F.min("collected_at").alias("first_collected_at"),
        )

    posts = aggregate_by_key(
        observations.filter(_has_url()), [POST_URL], aggregate_latest
    ).select("*", "latest.*")
    warehouse = Warehouse(spark, settings.warehouse_dir)
    warehouse.snapshot("quarantine.posts_without_url").replace(
        observations.filter(~_has_url())
    )
    return warehouse.snapshot("influencers.latest_posts").replace(
        posts.select(*observations.columns, "times_collected", "first_collected_at")
    )


@job
def post_likes_at_age(
    spark: SparkSession, source_dir: str, *, ages_in_days: tuple[int, ...] = (1, 3, 7)
) -> DataFrame:
    """Estimate each post's likes at fixed ages, so that posts can be compared at the same age.

    Interpolates linearly between the nearest observations before and after each age, omitting ages
    that lack either. Ties on age use the highest like count. The neighbours are found by
    aggregation, so a post with many observations is never sorted in a single task.
    """
    age = epoch_micros("collected_at") - epoch_micros("post_timestamp")
    likes = col("like_count")
    is_valid = _has_url() & (likes >= 0) & (age >= 0)
    observations = read_table(spark, source_dir, COLLECTIONS_TABLE).filter(is_valid)

    def find_neighbours(days: int) -> Column:
        offset = age - days * MICROS_PER_DAY

        def find_nearest(condition: Column) -> Column:
            return F.max(
                when(condition, struct((-F.abs(offset)).alias("nearness"), likes))
            )

        bounds = [
            find_nearest(offset <= 0).alias("before"),
            find_nearest(offset >= 0).alias("after"),
        ]
        return struct(lit(days).alias("age_days"), *bounds)

    before, after = col("before"), col("after")
    weight = zeroifnull(
        try_divide(before["nearness"], before["nearness"] + after["nearness"])
    )
    estimate = (
        before["like_count"] + (after["like_count"] - before["like_count"]) * weight
    )
    return (
        observations.groupBy(POST_URL)
        .agg(array(*map(find_neighbours, sorted(set(ages_in_days)))).alias("ages"))
        .select(POST_URL, inline("ages"))
        .filter(before.isNotNull() & after.isNotNull())
        .select(POST_URL, "age_days", estimate.alias("likes_at_age"))
    )


def _has_url() -> Column:
    return isnotnull(POST_URL) & (col(POST_URL) != "")
