from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from plumbline.llm import jobs
from plumbline.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_executed_plan,
    get_generated_source_dir,
    nulls_first,
    read_source_records,
    collect_rows,
)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000])
def test_feistel_permutation_covers_range_and_is_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=4)
    permuted_df = spark.range(-1, size + 1).select(
        "id", permutation.forward(col("id")).alias("position")
    )
    below_range, *rows, above_range = collect_rows(
        permuted_df.withColumn("back", permutation.backward(col("position")))
    )
    assert sorted(position for _, position, _ in rows) == list(range(size))
    assert all(original_id == restored_id for original_id, _, restored_id in rows)
    assert below_range[1:] == above_range[1:] == (None, None)


def test_permutes_large_range_without_overflow(spark):
    permutation = FeistelPermutation(10**12 + 1)
    ids_df = spark.range(0, permutation.size, 10**9)
    assert (
        ids_df.filter(
            permutation.backward(permutation.forward(col("id"))) == col("id")
        ).count()
        == 1001
    )


def test_permutation_is_pseudorandom_and_depends_on_seed(spark):
    positions = (FeistelPermutation(5000, seed).forward(col("id")) for seed in (0, 1))
    ids, first, second = np.array(
        collect_rows(spark.range(5000).select("id", *positions))
    ).T
    correlations = np.corrcoef([ids, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_shards_edge_case_rows_evenly_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(None, "same"), (3, "tied")] * 15,
    ]

    def build_shards(num_partitions):
        docs_df = with_conflicting_columns(
            documents(spark, rows, num_partitions), "Shard", "row", "copy", "_block"
        )
        return assign_shards(docs_df, ["doc_id", "odd.name"], 7, seed=5)

    sharded_df = build_shards(1)
    assert sharded_df.columns[2:] == [
        "row",
        "copy",
        "_block",
        "odd.name",
        "row_number",
        "shard",
        "slot",
    ]
    assert_rows(sharded_df, collect_rows(build_shards(5)))
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_rows(
        sharded_df.select("slot", "shard"), [divmod(n, 7) for n in range(len(rows))]
    )
    ids = collect_rows(sharded_df.orderBy("row_number").select("doc_id"))
    assert ids == sorted(ids, key=nulls_first)
    computed_row_number = row_number_at(col("shard"), col("slot"), len(rows), 7, seed=5)
    assert sharded_df.filter(computed_row_number == col("row_number")).count() == len(
        rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), ["doc_id"], 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["doc_id"], 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(50), ["id"], 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            n for file in files for n in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(25)]


def test_job_shards_every_document_without_python_udfs(spark):
    source_dir = get_generated_source_dir("sf0.001")
    sharded_df = jobs.shard_documents(spark, source_dir)
    docs = read_source_records(source_dir, "documents")
    expected = [
        (doc["doc_id"], len(doc["text"].encode()) + 1, "rows", None) for doc in docs
    ]
    assert_rows(sharded_df.select("doc_id", "size", "law", "grown_shard"), expected)
    assert_rows(
        sharded_df.select("slot", "shard"), [divmod(n, 16) for n in range(len(docs))]
    )
    assert "Python" not in get_executed_plan(sharded_df)
