"""Incremental extracts and upserts that apply new staging loads without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from plumbline.functions.columns import total
from plumbline.functions.dates import in_period, timestamp_literal
from plumbline.operators.dedup import deduplicate_by_key
from plumbline.operators.merge import find_upserts
from plumbline.plans.insurance.tables import (
    LOAD_TIME,
    DEDUP_RULES,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import WeeklyPartitioning
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS, TIMESTAMP
from plumbline.sources.warehouse import KeyedTable, LogTable, Warehouse, make_load_id

DEFAULT_ZONE = "integration"
# The watermark of a job that has never run.
INITIAL_WATERMARK = datetime(2011, 1, 1)
QUARTERLY_EXTRACTS = (
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
)
# An extract's load id is its end time in this format, which links each stored load to its run.
EXTRACT_ID_FORMAT = "%Y%m%dT%H%M%S.%f"

CONTROL_SCHEMA = {
    "job_name": "string",
    "zone": "string",
    "extract_end": TIMESTAMP,
    "extract_start": TIMESTAMP,
    "rows_extracted": "bigint",
    "rows_in_target": "bigint",
}


class JobControl:
    """One job's runs in one zone, as the shared table `job_config.job_last_run` records them."""

    def __init__(self, warehouse: Warehouse, job_name: str, zone: str):
        self.table = warehouse.log("job_config.job_last_run", CONTROL_SCHEMA)
        self.job_name = job_name
        self.zone = zone

    def runs(self) -> DataFrame:
        """Return one row per completed run."""
        job_filter = (col("job_name") == self.job_name) & (col("zone") == self.zone)
        return self.table.read().filter(job_filter).drop("job_name", "zone")

    def progress(self) -> tuple[datetime, int]:
        """Return the watermark (the latest extract end) and the number of rows extracted so far."""
        if not self.table.exists():
            return INITIAL_WATERMARK, 0
        watermark, row_count = (
            self.runs().agg(F.max("extract_end"), total("rows_extracted")).first()
        )
        return watermark or INITIAL_WATERMARK, row_count

    def record(
        self, batch_df: DataFrame, start: datetime, end: datetime, prior_row_count: int
    ) -> None:
        """Record the run that wrote `batch_df`, advancing the watermark to `end`."""
        run_df = batch_df.agg(count("*").alias("rows_extracted")).withColumns(
            {
                "job_name": lit(self.job_name),
                "zone": lit(self.zone),
                "extract_end": timestamp_literal(end),
                "extract_start": timestamp_literal(start),
                "rows_in_target": col("rows_extracted") + prior_row_count,
            }
        )
        self.table.append(run_df, make_load_id(self.job_name, self.zone, end))


def extract_until(
    source: DataFrame, target: LogTable, control: JobControl, end: datetime
) -> None:
    """Append the rows loaded after the watermark and up to `end`, then advance the watermark.

    A run interrupted between writing its rows and advancing the watermark is recovered first, so
    its rows are not extracted again even if the restart uses a different `end`.
    """
    stored_ends = [
        datetime.strptime(load.load_id, EXTRACT_ID_FORMAT) for load in target.loads()
    ]
    start, prior_row_count = control.progress()
    if stored_ends and stored_ends[-1] > start:
        interrupted_batch = target.read_load(
            stored_ends[-1].strftime(EXTRACT_ID_FORMAT)
        )
        control.record(interrupted_batch, start, stored_ends[-1], prior_row_count)
        start, prior_row_count = control.progress()
    if end <= start:
        return
    load_time = col(LOAD_TIME)
    load_id = end.strftime(EXTRACT_ID_FORMAT)
    is_new = (load_time > timestamp_literal(start)) & (
        load_time <= timestamp_literal(end)
    )
    target.append(source.filter(is_new), load_id)
    control.record(target.read_load(load_id), start, end, prior_row_count)


@job
def incremental_item_extract(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    extract_ends: tuple[datetime, ...] = QUARTERLY_EXTRACTS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Incrementally extract staged items, using the watermark in the job control table.

    Rows are appended unchanged to `<zone>.extracted_items`. Those with a null load time cannot be
    extracted and overwrite `findings.items_without_load_time`. Returns the job's run history.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    items = read_table(spark, source_dir, "pol_item_ins")
    control = JobControl(warehouse, "incremental_item_extract", zone)
    target = warehouse.log(f"{zone}.extracted_items", SCHEMAS["pol_item_ins"])
    for end in sorted(extract_ends):
        extract_until(items, target, control, end)
    warehouse.snapshot("findings.items_without_load_time").replace(
        items.filter(isnull(LOAD_TIME))
    )
    return control.runs()


def merge_amounts(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of coverage amounts, creating the table on the initial load.

    Only the weekly partitions that the batch touches are read, and only changed rows are written.
    """
    if table.exists():
        changes = find_upserts(
            table.read(touched_by=batch_df), batch_df, table.keys, LOAD_TIME
        )
        action = when(col("was_stored"), "updated").otherwise("inserted")
    else:
        changes = deduplicate_by_key(batch_df, table.keys, LOAD_TIME, latest=True)
        action = lit("unchanged")
    table.upsert(changes.select(*batch_df.columns, action.alias("merge_action")))


@job
def upsert_coverage_amounts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    loaded_since: datetime = datetime(2024, 10, 3),
) -> DataFrame:
    """Upsert newly staged coverage amounts into the deduplicated target table.

    Rows loaded at or after `loaded_since` are merged into `qa.current_coverage_amounts`, which is
    initialized from all other rows if it doesn't exist. An older row never overwrites a newer one.
    `merge_action` records whether a row was last 'inserted' or 'updated' by a merge, or is
    'unchanged' since the initial load.
    """
    amounts = filter_from_start_date(
        read_table(spark, source_dir, "pol_cov_amts"), settings.start_date
    )
    table = Warehouse(spark, settings.warehouse_dir).keyed(
        "qa.current_coverage_amounts",
        {**SCHEMAS["pol_cov_amts"], "merge_action": "string"},
        DEDUP_RULES["pol_cov_amts"].key,
        WeeklyPartitioning("pol_ver_dt"),
    )
    is_new = in_period(LOAD_TIME, loaded_since)
    if not table.exists():
        merge_amounts(table, amounts.filter(~is_new))
    merge_amounts(table, amounts.filter(is_new))
    return table.read()
