"""The influencer source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.columns import all_of
from plumbline.sources.layout import HashPartitioning
from plumbline.sources.reader import read_table

POSTS_TABLE = "influencer_instagram"
CHANNELS_TABLE = "influencer_youtube"
ACCOUNT_PARTITIONING = HashPartitioning("user_id")


def read_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the posts table. A post has one row for each time it was collected."""
    return read_table(spark, source_dir, POSTS_TABLE)


def read_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the channels table: one row per video channel. A username may have several channels."""
    return read_table(spark, source_dir, CHANNELS_TABLE)


def filter_positive_counts(posts: DataFrame, *count_columns: str) -> DataFrame:
    """Keep posts where all `count_columns` are positive. Null, 0 and -1 mean a missing count."""
    return posts.filter(all_of(col(name) > 0 for name in count_columns))


def filter_engaged_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with positive like, comment and follower counts."""
    return filter_positive_counts(
        posts, "like_count", "comments_count", "follower_count"
    )
