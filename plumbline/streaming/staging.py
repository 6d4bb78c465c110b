"""Streaming jobs over the insurance staging tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from plumbline.functions.aggregates import latest_row
from plumbline.functions.columns import any_null
from plumbline.functions.dates import timestamp_literal
from plumbline.operators.rows import count_row_occurrences, repeat_rows, union_labelled
from plumbline.operators.skew import lookup_join
from plumbline.operators.timeline import join_within
from plumbline.plans.insurance.tables import (
    COVERAGE_KEY,
    ITEM_KEY,
    LOAD_TIME,
    DEDUP_RULES,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import HashPartitioning, WeeklyPartitioning
from plumbline.sources.schemas import SCHEMAS, TIMESTAMP
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import LogTable, SnapshotTable
from plumbline.streaming.runner import StreamRun
from plumbline.streaming.state import append_unseen, extend_sessions

NO_BATCH = "no-batch"
CODING_KEY = [*COVERAGE_KEY, "coding_loaded"]
PAIR_SCHEMA = {
    **{name: SCHEMAS["pol_cov_coding"][name] for name in COVERAGE_KEY},
    "coding_loaded": TIMESTAMP,
    "amount_loaded": TIMESTAMP,
    "cov_amt": SCHEMAS["pol_cov_amts"]["cov_amt"],
}
SESSION_SCHEMA = {
    "pol_no": "string",
    "first_loaded": TIMESTAMP,
    "last_loaded": TIMESTAMP,
    "row_count": "bigint",
}


@job
def stream_latest_coverage_amounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the deduplicated coverage amounts as staging rows stream in.

    `live.coverage_amounts` holds the latest record and the number of rows seen for each key. A
    late-arriving older record never overwrites a newer one.
    """
    run = StreamRun(spark, source_dir, settings, "latest_coverage_amounts")
    dedup_key = DEDUP_RULES["pol_cov_amts"].key
    schema = {**SCHEMAS["pol_cov_amts"], "rows_seen": "bigint"}
    table = run.warehouse.keyed("live.coverage_amounts", schema, dedup_key)
    amounts_df = filter_from_start_date(run.read("pol_cov_amts"), settings.start_date)
    latest_df = amounts_df.groupBy(*dedup_key).agg(
        latest_row(LOAD_TIME, amounts_df.drop(*dedup_key).columns).alias("latest"),
        count("*").alias("rows_seen"),
    )
    run.drain(latest_df.select("*", "latest.*").select(*schema), table.upsert, [table])
    return table.read()


@job
def stream_distinct_items(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each distinct item row exactly once, no matter how late a duplicate arrives.

    Rows are appended to `live.items`, or to `quarantine.items` if any key column is null.
    """
    run = StreamRun(spark, source_dir, settings, "distinct_items")
    # A duplicate has the same load time as its original, so both map to the same partition.
    items_table = run.warehouse.log(
        "live.items", SCHEMAS["pol_item_ins"], WeeklyPartitioning(LOAD_TIME)
    )
    quarantine_table = run.warehouse.log(
        "quarantine.items", SCHEMAS["pol_item_ins"], WeeklyPartitioning(LOAD_TIME)
    )

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        routes = {
            items_table: ~any_null(ITEM_KEY),
            quarantine_table: any_null(ITEM_KEY),
        }
        run_concurrently(
            spark,
            [
                partial(append_unseen, target, batch_df.filter(routes[target]), load_id)
                for target in routes
            ],
        )

    run.drain(run.read("pol_item_ins"), route_batch, [items_table, quarantine_table])
    return items_table.read()


@job
def stream_coverage_pairing(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    within_hours: int = 24
) -> DataFrame:
    """Interval-join the coverage and amount streams and report unmatched coverages.

    Each coverage row matches every amount row with the same key loaded up to `within_hours` before
    or after it; pairs are appended to `live.coverage_pairs`. A match can arrive at any time, so
    `live.unpaired_coverages` is replaced with the remaining unmatched rows at the end of every run.
    Returns the union of both tables.

    Without a watermark, a stream-stream join would retain both streams in the state store
    indefinitely. They are stored in `live.coverage_loads` instead, with duplicates within each batch
    collapsed into a count.
    """
    run = StreamRun(spark, source_dir, settings, "coverage_pairing")
    tolerance = timedelta(hours=within_hours)
    streams_by_side = {
        "coding": run.read("pol_cov_coding").withColumn("cov_amt", lit(None)),
        "amount": run.read("pol_cov_amts").drop("deduct_amt"),
    }
    stream_df = union_labelled(streams_by_side, "side").filter(
        ~any_null([*COVERAGE_KEY, LOAD_TIME])
    )
    history_table = run.warehouse.log(
        "live.coverage_loads", dict(stream_df.dtypes, copies="bigint")
    )
    pairs_table = run.warehouse.log("live.coverage_pairs", PAIR_SCHEMA)

    def join_batch(batch_df: DataFrame, load_id: str) -> None:
        time_bounds = _append_batch(history_table, batch_df, load_id)
        new_df = history_table.read_load(load_id)
        history_df = history_table.read_others(load_id)
        pairs_table.append(
            _new_pairs(new_df, history_df, tolerance, **time_bounds), load_id
        )

    run.drain(stream_df, join_batch, [history_table, pairs_table])
    unpaired_df = _update_unpaired(
        run.warehouse.snapshot("live.unpaired_coverages"), history_table, pairs_table
    )
    return pairs_table.read().unionByName(unpaired_df, allowMissingColumns=True)


def _append_batch(
    history_table: LogTable, batch_df: DataFrame, load_id: str
) -> dict[str, datetime | None]:
    """Append a batch idempotently and return its `first` and `last` load times."""
    bound_exprs = F.min(LOAD_TIME).alias("first"), F.max(LOAD_TIME).alias("last")
    if history_table.has_load(load_id):
        return history_table.read_load(load_id).agg(*bound_exprs).first().asDict()
    observation = Observation()
    history_table.append(
        count_row_occurrences(batch_df).observe(observation, *bound_exprs), load_id
    )
    return observation.get


def _update_unpaired(
    table: SnapshotTable, history_table: LogTable, pairs_table: LogTable
) -> DataFrame:
    """Incrementally update the unpaired codings from the batches since the last snapshot."""
    load_ids = [NO_BATCH, *(load.load_id for load in pairs_table.loads())]
    new_load_ids = load_ids[
        load_ids.index(table.current_load().load_id if table.exists() else NO_BATCH)
        + 1 :
    ]
    candidates_df = _select_codings(history_table.read_load(*new_load_ids))
    if table.exists():
        candidates_df = candidates_df.unionByName(count_row_occurrences(table.read()))
    paired_keys_df = pairs_table.read_load(*new_load_ids).select(*CODING_KEY).distinct()
    unpaired_df = lookup_join(candidates_df, paired_keys_df, CODING_KEY, "left_anti")
    return table.replace(repeat_rows(unpaired_df, "copies"), load_ids[-1])


def _select_codings(df: DataFrame) -> DataFrame:
    codings_df = df.filter(col("side") == "coding").drop("side", "cov_amt")
    return codings_df.withColumnRenamed(LOAD_TIME, "coding_loaded")


def _new_pairs(
    new_df: DataFrame,
    history_df: DataFrame,
    tolerance: timedelta,
    first: datetime | None,
    last: datetime | None,
) -> DataFrame:
    """Return pairs with at least one new row, reading only the history within `tolerance`."""
    candidates_df = new_df.withColumn("is_new", lit(True))
    if first is not None:
        in_range = col(LOAD_TIME).between(
            timestamp_literal(first) - lit(tolerance),
            timestamp_literal(last) + lit(tolerance),
        )
        new_keys_df = new_df.select(*COVERAGE_KEY).distinct()
        # Materialize so that hot key detection and both join sides don't each rescan the history.
        matching_history_df = materialize(
            lookup_join(
                history_df.filter(in_range), new_keys_df, COVERAGE_KEY, "left_semi"
            )
        )
        candidates_df = candidates_df.unionByName(
            matching_history_df.withColumn("is_new", lit(False))
        )
    amounts_df = candidates_df.filter(col("side") == "amount").withColumnsRenamed(
        {
            LOAD_TIME: "amount_loaded",
            "is_new": "amount_is_new",
            "copies": "amount_copies",
        }
    )
    time_columns = ("coding_loaded", "amount_loaded")
    coding_time = when(col("side") == "coding", col(LOAD_TIME))
    both_sides_df = candidates_df.withColumns(
        {"coding_loaded": coding_time, "amount_loaded": col(LOAD_TIME)}
    )
    pairs_df = (
        join_within(
            _select_codings(candidates_df),
            amounts_df,
            COVERAGE_KEY,
            time_columns,
            tolerance,
            both_sides_df,
        )
        .filter(col("is_new") | col("amount_is_new"))
        .select(*PAIR_SCHEMA, (col("copies") * col("amount_copies")).alias("copies"))
    )
    return repeat_rows(pairs_df, "copies")


@job
def stream_policy_load_sessions(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    gap_minutes: int = 30
) -> DataFrame:
    """Sessionize streamed item loads by policy to identify gaps in each policy's load activity.

    Each batch replaces its policies' sessions in `live.policy_load_sessions`, so a late-arriving
    row can still merge two sessions.
    """
    run = StreamRun(spark, source_dir, settings, "policy_load_sessions")
    table = run.warehouse.keyed(
        "live.policy_load_sessions",
        SESSION_SCHEMA,
        ["pol_no"],
        HashPartitioning("pol_no"),
    )
    gap = timedelta(minutes=gap_minutes)

    def upsert_sessions(batch_df: DataFrame, load_id: str) -> None:
        sessions_df = table.read(touched_by=batch_df)
        table.upsert(
            extend_sessions(sessions_df, batch_df, table.keys, LOAD_TIME, gap), load_id
        )

    events_df = run.read("pol_item_ins").select("pol_no", LOAD_TIME)
    run.drain(events_df.filter(~any_null(events_df.columns)), upsert_sessions, [table])
    return table.read()
