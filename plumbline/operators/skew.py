"""Hot key detection and skew-aware aggregations and joins."""

import math
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from plumbline.functions.columns import any_null, quote_names
from plumbline.operators.rows import union_all
from plumbline.session import shuffle_partitions

# Sets an explicit row threshold for hot keys instead of deriving it from the partition size.
HOT_KEY_ROWS_OPTION = "spark.plumbline.hotKeyRows"
MIN_HOT_KEY_ROWS = 10_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Expected sample count for the smallest hot key, which keeps its estimate within about 10%.
HOT_KEY_SAMPLE_HITS = 100
# Number of salt buckets per hot key.
NUM_SALTS = 1_000

Work = Callable[[DataFrame], DataFrame]


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return a predicate matching keys too large for a single task, or None if there are none.

    A key is hot if it has at least `MIN_HOT_KEY_ROWS` rows and would fill half a shuffle partition.
    Detection runs one job that counts key hashes in a small random sample. Callers use the result
    only to distribute work, so a misclassified key affects performance but never correctness.
    `partitions` defaults to the session's shuffle partition count.
    """
    return detect_hot_keys_batch([(df, keys)], partitions)[0]


def detect_hot_keys_batch(
    inputs: Sequence[tuple[DataFrame, Sequence[str]]], partitions: int | None = None
) -> list[Column | None]:
    """Return the `detect_hot_keys` predicate for each (DataFrame, keys) pair, using one job."""
    spark = inputs[0][0].sparkSession
    threshold_override = spark.conf.get(HOT_KEY_ROWS_OPTION, None)
    min_rows = int(threshold_override or MIN_HOT_KEY_ROWS)
    min_hits = min(HOT_KEY_SAMPLE_HITS, min_rows)
    key_hashes = [xxhash64(lit(0), *keys) for _, keys in inputs]
    hashed_df = union_all(
        df.select(lit(index).alias("input"), key_hashes[index].alias("key_hash"))
        for index, (df, _) in enumerate(inputs)
    )
    sample_df = hashed_df.sample(min_hits / min_rows, seed=0)
    counts_df = sample_df.groupingSets(
        [["input", "key_hash"], ["input"]], "input", "key_hash"
    ).count()
    frequent_df = counts_df.filter(col("count") >= min_hits).orderBy(
        desc("count"), "key_hash"
    )
    top_counts = frequent_df.take(MAX_HOT_KEYS + len(inputs))
    predicates = []
    for index, key_hash in enumerate(key_hashes):
        hits_by_hash = {
            value: count
            for input_index, value, count in top_counts
            if input_index == index
        }
        half_partition_hits = (
            hits_by_hash.pop(None, 0) / (partitions or shuffle_partitions(spark)) / 2
        )
        hot_hashes = [
            value
            for value, count in hits_by_hash.items()
            if threshold_override or count >= half_partition_hits
        ]
        predicates.append(key_hash.isin(hot_hashes) if hot_hashes else None)
    return predicates


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Work,
    hot_agg_fn: Work | None = None,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Apply `agg_fn`, a chain of groupings that all include `keys`, minimizing shuffles safely.

    Non-hot keys are repartitioned once and need no further shuffle. Hot keys stay distributed, so
    each step partially aggregates them before its own shuffle; they use `hot_agg_fn` if provided.
    If `agg_fn` multiplies its input rows, set `partitions` so that Spark does not coalesce the
    partitions based on their shuffle size.
    """
    is_hot = detect_hot_keys(df, keys, partitions)
    repartition_args = [partitions, *keys] if partitions else keys
    if is_hot is None:
        return agg_fn(df.repartition(*repartition_args))
    non_hot_df = agg_fn(df.filter(~is_hot).repartition(*repartition_args))
    return non_hot_df.unionByName((hot_agg_fn or agg_fn)(df.filter(is_hot)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only when both join sides come directly
    from a shuffle. A side just grouped or joined on the same keys skips that shuffle, silently
    disabling the split. To force it, the join also compares a key hash, seeded by this lookup's
    column names, that no upstream step is partitioned by. This also makes the join's sort cheaper.

    Materialize `lookup_df` first if it has very few keys. Spark then knows it is small and
    broadcasts it up front, instead of shuffling `df` into only a few partitions.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(~any_null(keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = zlib.crc32(repr([df.columns, lookup_df.columns]).encode())
    join_key_exprs = [
        [f"xxhash64({seed}, {', '.join(names)})", *names]
        for names in (quote_names(keys), quote_names(key_aliases.values()))
    ]
    join_condition = expr(" AND ".join(map("{} <=> {}".format, *join_key_exprs)))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Run a null-safe `lookup_join` on input that may contain very many exact duplicates.

    AQE measures partitions in compressed bytes, and duplicates compress to almost nothing. Rows
    matching `is_hot` are therefore salted by input partition ID, which is stable across task
    retries, and their lookup rows are replicated for every salt.
    """
    if is_hot is None:
        return lookup_join(df, lookup_df, keys, how, nulls_match=True)
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % NUM_SALTS).otherwise(0)
    )
    all_salts = sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(all_salts))
    return lookup_join(
        salted_df, replicated_df, [*keys, "_salt"], how, nulls_match=True
    ).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    combined_df: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each side of a hot key is salted into buckets, and each bucket pair is joined separately. If the
    sides are subsets of one table, pass it as `combined_df` to detect hot keys in a single scan.
    """
    is_hot = detect_hot_keys(
        (
            left.select(*keys).union(right.select(*keys))
            if combined_df is None
            else combined_df
        ),
        keys,
    )
    if is_hot is None:
        return left.join(right, list(keys))
    num_buckets = when(is_hot, math.isqrt(NUM_SALTS)).otherwise(1)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        df = df.withColumn(salt_col, pmod(xxhash64(*df.columns), num_buckets))
        return df.withColumn(
            other_salt_col, explode(sequence(lit(0), num_buckets.cast("bigint") - 1))
        )

    salt_cols = ["_left_salt", "_right_salt"]
    return (
        add_salts(left, *salt_cols)
        .join(add_salts(right, *salt_cols[::-1]), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Left join parents to their distinct children, which may be skewed on keys matching `is_hot`.

    AQE never splits the nullable side of an outer join. A hot key's children are therefore salted,
    and its parents are replicated only for the salts in use, so parents without children are not
    duplicated. Without hot keys, deduplicating and joining the children share one shuffle.
    """
    children = children.filter(~any_null(keys))
    if is_hot is None:
        return parents.join(children.repartition(*keys).distinct(), list(keys), "left")
    salt = when(is_hot, pmod(xxhash64(*children.columns), lit(NUM_SALTS))).otherwise(0)
    salted_df = children.distinct().withColumn("_salt", salt)
    used_salts_df = salted_df.filter(is_hot).select(*keys, "_salt").distinct()
    replicated_df = lookup_join(parents, used_salts_df, keys).fillna({"_salt": 0})
    return lookup_join(replicated_df, salted_df, [*keys, "_salt"]).drop("_salt")
