from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, raise_error, upper, when

from plumbline.sources.files import make_temporary_folder, remove_temporary_folder
from plumbline.sources.layout import HashPartitioning
from plumbline.sources.reader import SchemaMismatch, check_schema
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import (
    materialize,
    passing_results,
    create_scratch_folder,
)
from plumbline.sources.warehouse import (
    SCHEMA_PREFIX_OPTION,
    KeyedTable,
    TableExists,
    TableMissing,
    Warehouse,
)
from tests.support import (
    make_arrow_table,
    assert_rows,
    configured,
    get_executed_plan,
    get_generated_source_dir,
    list_table_files,
    table,
    unreadable,
)

KEY_VALUE_SCHEMA = {"k": "int", "v": "string"}


def pairs(spark, *rows):
    return table(spark, "k int, v string", rows)


def make_failing_df(spark):
    value = when(col("id") == 7, raise_error("stopped for the test")).otherwise("new")
    return (
        spark.range(8, numPartitions=8)
        .select(col("id").cast("int"), value)
        .toDF(*KEY_VALUE_SCHEMA)
    )


def parquet_files(folder):
    return list(Path(urlparse(folder).path).rglob("*.parquet"))


def test_declared_schemas_match_generated_tables(spark):
    for table_name in SCHEMAS:
        check_schema(spark, get_generated_source_dir("sf0.001"), table_name)


def test_schema_mismatch_reports_missing_extra_and_mistyped_columns(spark, tmp_path):
    invalid_table = make_arrow_table("influencer_youtube", []).drop_columns(
        ["username", "subscriber_count"]
    )
    for column_name in ("subscriber_count", "country"):
        invalid_table = invalid_table.append_column(
            column_name, pa.array([], pa.string())
        )
    pq.write_table(invalid_table, tmp_path / "influencer_youtube.parquet")
    error_pattern = "username is missing.*subscriber_count is string.*country is string"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        check_schema(spark, str(tmp_path), "influencer_youtube")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        urlparse(f).path.startswith(urlparse(checkpoint_dir).path)
        for f in materialized_df.inputFiles()
    )


def test_materialized_result_has_no_sidecar_files_and_corruption_is_detected(spark):
    with configured(spark, {"spark.sql.parquet.compression.codec": "none"}):
        materialized_df = materialize(spark.range(10_000, numPartitions=1))
    (file,) = Path(urlparse(materialized_df.inputFiles()[0]).path).parent.iterdir()
    # Simulate data corruption by flipping one bit of a value.
    content = bytearray(file.read_bytes())
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        materialized_df.collect()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_existing_folder_is_not_reused_or_removed_as_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))
    remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_intermediate_results_are_deleted_on_scope_exit_unless_retained(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with passing_results():
        with passing_results() as retained_dfs:
            intermediate_df = materialize(unscoped_df)
            retained_dfs.append(materialize(intermediate_df))
        assert exists_on_disk(retained_dfs[0]) and not exists_on_disk(intermediate_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(retained_dfs[0])


def test_snapshot_can_be_replaced_from_itself_without_affecting_readers(
    spark, warehouse
):
    snapshot = warehouse.snapshot("s.t")
    original_df = snapshot.create(pairs(spark, (1, "a")))
    snapshot.replace(original_df.withColumn("v", upper("v")))
    assert_rows(original_df, [(1, "a")])
    assert_rows(snapshot.read(), [(1, "A")])
    assert_rows(spark.table(snapshot.name), [(1, "A")])
    (superseded_folder,) = snapshot.superseded_folders()
    assert parquet_files(superseded_folder)


def test_snapshot_create_fails_if_exists_and_replace_is_idempotent_per_load(
    spark, warehouse
):
    snapshot = warehouse.snapshot("s.t")
    snapshot.replace(pairs(spark, (1, "a")), "monday")
    with pytest.raises(TableExists):
        snapshot.create(pairs(spark, (2, "b")))
    assert_rows(snapshot.replace(pairs(spark, (3, "c")), "monday"), [(1, "a")])
    assert_rows(snapshot.replace(pairs(spark), "tuesday"), [])


def test_snapshot_update_preserves_partitioning(spark, warehouse):
    snapshot = warehouse.snapshot(
        "s.t", schema=KEY_VALUE_SCHEMA, layout=HashPartitioning("k")
    )
    snapshot.create(pairs(spark, (1, "a"), (2, "b"), (None, "c")))
    snapshot.update({"v": upper("v")})
    assert_rows(snapshot.find([2]), [(2, "B")])
    assert_rows(snapshot.find([None]), [(None, "C")])
    with pytest.raises(ValueError):
        snapshot.update({"k": lit(0)})


def test_failed_write_exposes_no_partial_data(spark, warehouse):
    snapshot = warehouse.snapshot("s.t")
    log = warehouse.log("s.log", KEY_VALUE_SCHEMA)
    for write in (snapshot.replace, log.append):
        with pytest.raises(Exception, match="stopped for the test"):
            write(make_failing_df(spark), "first")
    with pytest.raises(TableMissing):
        snapshot.read()
    for write in (snapshot.replace, log.append):
        write(pairs(spark, (1, "old")), "first")
        with pytest.raises(Exception, match="stopped for the test"):
            write(make_failing_df(spark), "second")
    for target_table in (snapshot, log):
        assert_rows(target_table.read(), [(1, "old")])
        assert_rows(spark.table(target_table.name), [(1, "old")])


def test_log_append_is_idempotent_per_load(spark, warehouse):
    log = warehouse.log("s.log", KEY_VALUE_SCHEMA)
    assert_rows(log.read(), [])
    for load_id, value in [("1", "a"), ("1", "again"), ("2", "a")]:
        log.append(pairs(spark, (1, value)), load_id)
    assert_rows(log.read(), [(1, "a"), (1, "a")])
    assert_rows(log.read_load("2"), [(1, "a")])


@pytest.mark.parametrize("layout", [None, HashPartitioning("k")])
def test_keyed_table_keeps_latest_rows_per_key_after_compaction(
    spark, warehouse, monkeypatch, layout
):
    monkeypatch.setattr(KeyedTable, "MAX_LIVE_LOADS", 2)
    keyed_table = warehouse.keyed("s.t", KEY_VALUE_SCHEMA, ["k"], layout)
    loads = [
        [(1, "a"), (1, "b"), (None, "c"), (2, "d")],
        [(1, "e")],
        [(None, "f")],
        [(3, "g")] * 2,
    ]
    expected = []
    for load_index, load in enumerate(loads):
        keyed_table.upsert(pairs(spark, *load), str(load_index))
        expected = [row for row in expected if row[0] not in dict(load)] + load
        assert_rows(keyed_table.read(), expected)
    keyed_table.upsert(pairs(spark, *loads[0]), "0")
    assert_rows(keyed_table.read(), expected)
    assert_rows(spark.table(keyed_table.name), expected)
    assert len(keyed_table.live_loads()) == len(keyed_table.superseded_folders()) == 2
    assert all(map(parquet_files, keyed_table.superseded_folders()))


def test_keyed_read_applies_semi_join_before_shuffle(spark, warehouse):
    keyed_table = warehouse.keyed("s.t", KEY_VALUE_SCHEMA, ["k"])
    for value in "ab":
        keyed_table.upsert(pairs(spark, (1, value), (2, value)))
    matched_df = keyed_table.read(touched_by=pairs(spark, (1, "c")))
    assert_rows(matched_df, [(1, "b")])
    assert (
        "LeftSemi"
        in get_executed_plan(matched_df).split("Exchange hashpartitioning")[1]
    )


def test_tables_are_recoverable_after_catalog_loss(spark, settings, warehouse):
    warehouse.snapshot("s.t").replace(pairs(spark, (1, "a")), "run")
    warehouse.log("s.log", KEY_VALUE_SCHEMA).append(pairs(spark, (2, "b")), "run")
    with configured(spark, {SCHEMA_PREFIX_OPTION: "restarted_"}):
        reopened = Warehouse(spark, settings.warehouse_dir)
    assert_rows(reopened.snapshot("s.t").read(), [(1, "a")])
    reopened.snapshot("s.t").replace(pairs(spark), "run")
    reopened.log("s.log", KEY_VALUE_SCHEMA).append(pairs(spark, (2, "b")), "run")
    assert_rows(spark.table("restarted_s.t"), [(1, "a")])
    assert_rows(spark.table("restarted_s.log"), [(2, "b")])


def test_lookup_prunes_to_one_partition_without_catalog(spark, settings, warehouse):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"),
        F.hash("id").alias("v"),
    )
    table_options = {"schema": dict(skewed_df.dtypes), "layout": HashPartitioning("k")}
    snapshot = warehouse.snapshot("s.t", **table_options)
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        snapshot.replace(skewed_df)
    assert spark.table(snapshot.name).count() == 60_000

    other_partition_files = list_table_files(
        settings.warehouse_dir, "s.t", without="k = 0"
    )
    new_session_config = {
        SCHEMA_PREFIX_OPTION: "forgetful_",
        "spark.sql.shuffle.partitions": 50,
    }
    with unreadable(other_partition_files), configured(spark, new_session_config):
        hot_key_df = (
            Warehouse(spark, settings.warehouse_dir)
            .snapshot("s.t", **table_options)
            .find([0])
        )
        assert (
            hot_key_df.count() == 20_000
            and len({file.parent for file in other_partition_files}) == 7
        )
        assert hot_key_df.select(input_file_name()).distinct().count() > 1


def test_rejects_path_separators_in_table_names_and_load_ids(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.snapshot("s/x.t")
    with pytest.raises(ValueError):
        warehouse.log("s.log", KEY_VALUE_SCHEMA).append(pairs(spark), "a/b")
