"""Reports on account posting activity and audience engagement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from plumbline.functions.columns import any_null, total
from plumbline.functions.dates import day_of, in_period, month_start
from plumbline.operators.dedup import top_n_distinct_per_key, top_n_per_key
from plumbline.plans.influencers.exploration import AS_OF, RECENT_DAYS, TOP_POSTS
from plumbline.plans.influencers.tables import (
    filter_engaged_posts,
    read_channels,
    read_posts,
    filter_positive_counts,
)
from plumbline.registry import job

LIKE_QUANTILES = {"p50_likes": 0.5, "p90_likes": 0.9, "p99_likes": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


@job
def keep_last_two_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep only the two most recent distinct rows of each account; `recency` 1 is the latest."""
    latest_first = desc_nulls_last("post_timestamp")
    return top_n_distinct_per_key(
        read_posts(spark, source_dir), ["user_id"], latest_first, 2, "recency"
    )


@job
def cross_platform_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank influencers present on both platforms by engagement: likes and comments per follower.

    Each platform is aggregated before the join, so every distinct post and channel counts once.
    """
    interactions = col("like_count").cast("decimal(20,0)") + col("comments_count")
    followers = col("follower_count").cast("decimal(20,0)")
    post_totals = (
        filter_engaged_posts(read_posts(spark, source_dir))
        .distinct()
        .groupBy("username")
        .agg(
            count("*").alias("post_rows"),
            F.sum("like_count").alias("total_likes"),
            (F.sum(interactions).cast("double") / F.sum(followers)).alias(
                "engagement_rate"
            ),
        )
    )
    channel_totals = (
        read_channels(spark, source_dir)
        .distinct()
        .groupBy("username")
        .agg(
            count("*").alias("channel_rows"),
            total("subscriber_count").alias("total_subscribers"),
            total("total_view_count").alias("total_views"),
        )
    )
    subscribers = col("total_subscribers")
    views_per_subscriber = when(subscribers > 0, col("total_views") / subscribers)
    return (
        post_totals.join(channel_totals, "username")
        .select(
            "username",
            "post_rows",
            "channel_rows",
            "total_likes",
            "total_subscribers",
            "total_views",
            "engagement_rate",
            views_per_subscriber.alias("views_per_subscriber"),
        )
        .orderBy(desc("engagement_rate"), "username")
    )


@job
def daily_top_posts_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = AS_OF,
    days: int = RECENT_DAYS,
    limit: int = TOP_POSTS,
) -> DataFrame:
    """Backfill the ranking of most liked recent posts for every day in a date range.

    Each ranking covers the distinct posts from that day and the preceding `days` days. A post can
    only rank if it is in the top `limit` of its own day, so only those are exploded to later days.
    """
    in_date_range = in_period(
        "post_timestamp", first_day - timedelta(days=days), last_day + timedelta(days=1)
    )
    posts = read_posts(spark, source_dir).filter(
        in_date_range & isnotnull("like_count")
    )
    posts = posts.withColumn("post_day", day_of("post_timestamp"))
    likes_desc = desc("like_count")

    # Compute each day's top-N like threshold from two narrow columns, so that deduplication
    # shuffles few full rows. The broadcast table has one row per day in the range.
    like_counts = posts.select("post_day", "like_count").distinct()
    daily_thresholds = (
        top_n_per_key(like_counts, ["post_day"], likes_desc, limit, "place")
        .groupBy("post_day")
        .agg(F.min("like_count").alias("needed"))
    )
    qualifying_posts = (
        posts.join(broadcast(daily_thresholds), "post_day")
        .filter(col("like_count") >= col("needed"))
        .select(*posts.columns)
        .distinct()
    )
    as_of_dates = sequence(
        greatest("post_day", lit(first_day)),
        least(date_add("post_day", days), lit(last_day)),
    )
    candidates = (
        top_n_per_key(qualifying_posts, ["post_day"], likes_desc, limit, "place")
        .withColumn("as_of_date", explode(as_of_dates))
        .drop("post_day", "place")
    )
    return top_n_per_key(candidates, ["as_of_date"], likes_desc, limit, "place").select(
        "as_of_date",
        "place",
        "username",
        "like_count",
        "post_timestamp",
        "post_media_url",
    )


@job
def follower_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track each account's monthly follower count, with its change and running maximum.

    Each month uses the count from its latest post. Months without a valid post are omitted.
    """
    posts = filter_positive_counts(read_posts(spark, source_dir), "follower_count")
    latest = F.max(struct("post_timestamp", "follower_count"))
    monthly_followers = (
        posts.filter(~any_null(["user_id", "post_timestamp"]))
        .groupBy("user_id", month_start("post_timestamp").alias("post_month"))
        .agg(
            latest["follower_count"].alias("followers"),
            F.max("follower_count").alias("peak"),
        )
    )
    account_window = Window.partitionBy("user_id").orderBy("post_month")
    return monthly_followers.select(
        "user_id",
        "post_month",
        "followers",
        (col("followers") - lag("followers").over(account_window)).alias(
            "follower_change"
        ),
        F.max("peak").over(account_window).alias("peak_followers"),
    )


@job
def approx_like_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each account's median and upper percentiles of likes, to benchmark top posts."""
    quantiles = percentile_approx(
        "like_count", list(LIKE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_posts(spark, source_dir)
        .filter(~any_null(["user_id", "like_count"]))
        .groupBy("user_id")
        .agg(
            count("*").alias("post_rows"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(LIKE_QUANTILES)
            ],
        )
    )
