"""Influencer audience models: account segmentation and post like prediction."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    regr_slope,
    try_divide,
    var_pop,
    when,
    width_bucket,
)

from plumbline.functions.columns import any_null
from plumbline.functions.dates import in_period
from plumbline.operators.ranking import add_row_numbers_by_range
from plumbline.operators.rows import constant_rows
from plumbline.operators.segments import refine_segments
from plumbline.operators.skew import lookup_join
from plumbline.plans.influencers.tables import read_posts, filter_positive_counts
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

LIKES_MODEL_TABLE = "models.post_likes"
# Upper bound on the natural log of a like count; the lower bound is 0.
MAX_LOG_LIKES = 44.0
# Further decimals of a fitted parameter are floating-point noise from the summation order.
MODEL_DECIMALS = 7


@job
def segment_accounts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    tiers: int = 4,
) -> DataFrame:
    """Cluster influencers into tiers by log follower count and log average likes.

    k-means runs from two initializations, equal-frequency and equal-width bins of log followers,
    and keeps the better result. It is deterministic and needs no seed. Tier 1 has the fewest
    followers. Overwrites `models.segment_centres` with the centroids.
    """
    features = ["log_followers", "log_likes"]
    posts = filter_positive_counts(
        read_posts(spark, source_dir), "follower_count", "like_count"
    )
    accounts = (
        posts.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            ln(F.max("follower_count")).alias("log_followers"),
            ln(avg("like_count")).alias("log_likes"),
        )
    )
    ranked = materialize(
        add_row_numbers_by_range(accounts, [], ["log_followers", "user_id"], "rank")
    )
    log_followers = col("log_followers")
    count, low, high = ranked.agg(
        F.count("*"), F.min(log_followers), F.max(log_followers)
    ).first()
    bin_size, remainder = divmod(count, tiers)
    boundaries = [tier * bin_size + min(tier, remainder) for tier in range(tiers)]
    equal_frequency = sum(
        (col("rank") > boundary).cast("int") for boundary in boundaries
    )
    equal_width = least(
        width_bucket(log_followers, lit(low), lit(high), tiers), lit(tiers)
    )
    segments = refine_segments(ranked, features, [equal_frequency, equal_width]).drop(
        "rank"
    )

    centroids = segments.groupBy("segment").agg(
        F.count("*").alias("accounts"), *[avg(name).alias(name) for name in features]
    )
    Warehouse(spark, settings.warehouse_dir).snapshot("models.segment_centres").replace(
        centroids
    )
    return segments


def fit_likes_model(posts: DataFrame) -> DataFrame:
    """Regress log likes on log followers, with a shared `slope` and an `intercept` per `user_id`.

    The row with a null id is the global least-squares fit, used for unseen accounts. Each account's
    intercept is offset by its mean residual, shrunk to allow for sampling noise (a random
    intercept). `posts` is scanned twice and should be materialized.
    """
    x, y = ln("follower_count"), ln("like_count")
    slope, mean_x, mean_y = (
        posts.agg(regr_slope(y, x), avg(x), avg(y)).fillna(0.0).first()
    )
    intercept = mean_y - slope * mean_x

    residual = y - intercept - slope * x
    residual_stats = materialize(
        posts.groupBy("user_id").agg(
            F.count("*").alias("posts"),
            avg(residual).alias("offset"),
            var_pop(residual).alias("scatter"),
        )
    )
    post_count = col("posts")
    offset = col("offset")
    within_var = try_divide(F.sum(post_count * col("scatter")), F.sum(post_count - 1))
    between_var = avg(offset * offset) - within_var * avg(1 / post_count)
    (prior_strength,) = residual_stats.agg(
        when(between_var > 0, within_var / between_var)
    ).first()
    weight = (
        lit(0.0)
        if prior_strength is None
        else post_count / (post_count + prior_strength)
    )

    account_fits = residual_stats.select(
        "user_id", (intercept + weight * offset).alias("intercept")
    )
    global_fit = constant_rows(posts.sparkSession, [{"intercept": intercept}])
    return account_fits.unionByName(global_fit, allowMissingColumns=True).select(
        "user_id",
        F.round("intercept", MODEL_DECIMALS).alias("intercept"),
        F.round(lit(slope), MODEL_DECIMALS).alias("slope"),
    )


def score_likes(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_likes` to posts with a `user_id` and a positive `follower_count`."""
    global_fit = model.filter(isnull("user_id")).first()
    intercept = coalesce("intercept", lit(global_fit.intercept))
    log_likes = intercept + global_fit.slope * ln("follower_count")
    clamped_log_likes = least(greatest(log_likes, lit(0.0)), lit(MAX_LOG_LIKES))
    joined = lookup_join(posts, model, ["user_id"])
    return joined.select(
        *posts.columns, exp(clamped_log_likes).alias("predicted_likes")
    )


@job
def predict_post_likes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    train_until: date = date(2024, 11, 1),
) -> DataFrame:
    """Train a model on earlier posts and predict the likes of later ones.

    Distinct posts before `train_until` form the training set; the rest form the test set and are
    returned with predictions. Overwrites `models.post_likes`, which can score new posts without
    retraining, and `models.post_likes_error` with the mean squared log error on the test set.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    posts = (
        filter_positive_counts(
            read_posts(spark, source_dir), "follower_count", "like_count"
        )
        .filter(~any_null(["user_id", "post_timestamp"]))
        .distinct()
        .select("user_id", "post_timestamp", "follower_count", "like_count")
    )
    is_test = in_period("post_timestamp", train_until)
    train_posts, test_posts = run_concurrently(
        spark,
        [
            partial(materialize, posts.filter(condition))
            for condition in (~is_test, is_test)
        ],
    )
    model = warehouse.snapshot(LIKES_MODEL_TABLE).replace(fit_likes_model(train_posts))

    scored = score_likes(test_posts, model)
    log_error = ln("predicted_likes") - ln("like_count")
    metrics = scored.agg(
        F.count("*").alias("scored_rows"),
        avg(log_error * log_error).alias("mean_squared_log_error"),
    )
    warehouse.snapshot(f"{LIKES_MODEL_TABLE}_error").replace(metrics)
    return scored
