"""Linking of policies through shared insured assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from plumbline.operators.clusters import cluster_members
from plumbline.operators.rows import union_labelled
from plumbline.operators.skew import lookup_join
from plumbline.registry import job
from plumbline.sources.reader import read_table
from plumbline.sources.scratch import materialize

# Maps each staging table that references an asset to its asset id column.
ASSET_COLUMNS = {"pol_ver_planloc": "loc_no", "ii_rec": "rec_serial_no"}
# Placeholder values entered when an asset id is unknown.
UNKNOWN_ASSETS = ("", "UNKNOWN")


@job
def link_policies_by_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group policies into connected components by shared addresses or unit serial numbers.

    Resold or doubly insured assets can then be reviewed together. A cluster's id is its minimum
    policy number; a policy with no shared assets forms a singleton cluster.
    """
    assets_by_table = {
        table: read_table(spark, source_dir, table).select(
            "pol_no",
            when(~col(column).isin(*UNKNOWN_ASSETS), col(column)).alias("asset"),
        )
        for table, column in ASSET_COLUMNS.items()
    }
    policy_assets = materialize(union_labelled(assets_by_table, "kind").distinct())
    members = materialize(cluster_members(policy_assets, "pol_no", ["asset", "kind"]))
    cluster_sizes = members.groupBy("cluster").agg(count("*").alias("cluster_size"))
    linked_policies = lookup_join(members, cluster_sizes, ["cluster"], "inner")
    return linked_policies.withColumnRenamed("cluster", "cluster_pol_no")
