"""Streaming aggregations over influencer posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from plumbline.functions.columns import any_null
from plumbline.plans.influencers.tables import POSTS_TABLE
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.streaming.runner import StreamRun


@job
def stream_rolling_likes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    window_days: int = 30,
    slide_days: int = 10,
) -> DataFrame:
    """Aggregate post and like counts per account over sliding windows as posts stream in.

    Windows start at midnight every `slide_days` days, aligned to the Unix epoch.
    `live.rolling_likes` holds only the windows that contain posts.
    """
    run = StreamRun(spark, source_dir, settings, "rolling_likes")
    windowed_df = (
        run.read(POSTS_TABLE)
        .filter(~any_null(["user_id", "post_timestamp"]))
        .groupBy(
            "user_id",
            window("post_timestamp", f"{window_days} days", f"{slide_days} days"),
        )
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("post_rows"),
            F.sum("like_count").alias("total_likes"),
            F.max("like_count").alias("max_likes"),
        )
        .drop("window")
    )
    table = run.warehouse.keyed(
        "live.rolling_likes", dict(windowed_df.dtypes), ["user_id", "window_start"]
    )
    run.drain(windowed_df, table.upsert, [table])
    return table.read()
