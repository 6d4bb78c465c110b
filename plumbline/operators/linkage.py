"""Probabilistic record linkage for two tables with no usable join key, trained on known matches.

A record is a struct with an `id` and a `cells` array of column hashes built by `Linker.cells`.
Any additional fields distinguish exact duplicates from records that only match on every hash.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    exp,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from plumbline.functions.casts import text_array
from plumbline.functions.columns import all_of, alias_columns, quote_names
from plumbline.functions.text import normalize_for_comparison
from plumbline.operators.ranking import add_row_numbers
from plumbline.operators.rows import constant_rows, union_all, union_labelled
from plumbline.operators.skew import join_many_to_many, lookup_join, aggregate_by_key
from plumbline.session import borrowed_defaults
from plumbline.sources.scratch import materialize

RIDGE_PENALTY = 0.001
# Blocks with more than this many records on both sides are split before comparison.
NEIGHBOURS = 16
BLOCK_BUCKETS = 256
# Subtracted from the probability threshold so that rounding never excludes a borderline pair.
FLOAT_TOLERANCE = 1e-9
# Number of scored pairs a task buffers, beyond twice the number retained, before pruning again.
PENDING_PAIRS = 200_000
# Makes Spark split the generated scoring code if it exceeds the JVM's JIT compilation limit.
SCORING_OPTIONS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SIDES = ("left", "right")


class Similarity(NamedTuple):
    """A model of the log-odds of a match: `bias` plus the weight of each agreeing column."""

    bias: float
    weights: list[float]

    def probability(self, agreement: Sequence[Column]) -> Column:
        """Return the match probability given the per-column agreement flags."""
        terms = [
            agrees.cast("int") * w
            for agrees, w in zip(agreement, self.weights, strict=True)
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))

    def slack(self, min_probability: float) -> float:
        """Return the maximum positive weight a pair can lose and still reach `min_probability`."""
        threshold = min(min_probability, 1) - FLOAT_TOLERANCE
        min_log_odds = (
            math.log(threshold / (1 - threshold)) if threshold > 0 else -math.inf
        )
        return self.bias + sum(max(weight, 0) for weight in self.weights) - min_log_odds


@dataclass(frozen=True)
class Linker:
    """Links records using the given comparison columns and blocking keys.

    Attributes:
        columns: The columns to compare, ignoring ASCII case and trailing spaces.
        signatures: Blocking keys: coarse and fine groups of those columns used to find candidates.
    """

    columns: Sequence[str]
    signatures: Sequence[Sequence[str]]

    def cells(self) -> Column:
        """Hash each normalized comparison value, so records only need to carry the hashes."""
        return transform(
            text_array(quote_names(self.columns)),
            lambda value: xxhash64(normalize_for_comparison(value)),
        )

    def learn(self, known_matches: DataFrame) -> Similarity:
        """Fit a logistic regression to pairs of `left` and `right` records that share a unique id.

        Negative examples are plausible false matches: where several known pairs share a blocking
        key, the first pair's left record is combined with the last pair's right record. Large
        blocks are more prone to false matches and contribute another example per hash bucket,
        weighted by the comparisons it represents. Examples are aggregated by agreement pattern,
        so the training set stays small at any scale.
        """
        negative_pairs = self._mixed_up(known_matches)
        examples = union_all(
            pairs.select(
                _agreement_vector().alias("agreement"),
                lit(label).alias("label"),
                "count",
            )
            for label, pairs in enumerate(
                [negative_pairs, known_matches.withColumn("count", lit(1))]
            )
        )
        # Add one synthetic example per class so that there is always data to fit.
        prior = [
            {"agreement": [n] * len(self.columns), "label": n, "count": 1}
            for n in (0, 1)
        ]
        patterns = examples.groupBy("agreement", "label").agg(
            F.sum("count").alias("count")
        )
        training_data = materialize(
            patterns.union(constant_rows(known_matches.sparkSession, prior))
        )
        model = LogisticRegression(
            weightCol="count", regParam=RIDGE_PENALTY, standardization=False, tol=1e-4
        ).fit(training_data.withColumn("features", array_to_vector("agreement")))
        return Similarity(model.intercept, model.coefficients.toArray().tolist())

    def link(
        self,
        left: DataFrame,
        right: DataFrame,
        similarity: Similarity,
        min_probability: float,
    ) -> DataFrame:
        """Match `left` and `right` records one-to-one, adding `probability` and `differing`.

        Every pair that shares a blocking key and reaches `min_probability` is considered. Matching
        is greedy: the best pairs are linked first, and a record whose best candidate is taken
        falls back to its next best. Probability ties go to the pair with more matching id fields.

        Each iteration links all mutual best matches, then compares the remaining records that had
        a candidate again. Qualifying pairs can far outnumber the records, so they are never
        materialized or shuffled.
        """
        unmatched, matched_dfs = _assign_record_ids(left, right), []
        while True:
            sides = [
                unmatched.where(col("side") == side).select("record") for side in SIDES
            ]
            candidates = self._candidates(*sides, similarity, min_probability)
            best_matches = _best_matches(candidates, similarity, min_probability)
            with borrowed_defaults(left.sparkSession, SCORING_OPTIONS):
                scored = materialize(
                    unmatched.join(best_matches, expr("record._number = chooser"))
                )
            matched_dfs.append(scored.where("is_made"))
            unmatched = scored.where("NOT is_made").select("side", "record")
            if unmatched.select("side").distinct().count() < len(SIDES):
                break

        def get_matched_records(side: str) -> DataFrame:
            side_records = union_all(matched_dfs).where(col("side") == side)
            return side_records.select(
                "left_number", _drop_id_fields("record").alias(side), "probability"
            )

        links = (
            get_matched_records("left")
            .drop("probability")
            .join(get_matched_records("right"), "left_number")
        )
        differing_cols = F.filter(
            lit(list(self.columns)), lambda _, i: _agreement_vector()[i] == 0
        )
        return links.drop("left_number").withColumn("differing", differing_cols)

    def _mixed_up(self, known_matches: DataFrame) -> DataFrame:
        """Build negative examples weighted by `count`, pairing ids before joining in the hashes."""
        buckets = explode(array(lit(None), pmod(xxhash64("id"), lit(BLOCK_BUCKETS))))
        num_comparisons = count("*") * least(count("*") - 1, lit(2 * NEIGHBOURS))

        def pair_min_max_ids(df: DataFrame) -> DataFrame:
            by_bucket = df.withColumn("_lot", buckets).groupBy("_signature", "_lot")
            return by_bucket.agg(
                F.min("id").alias("left_id"),
                F.max("id").alias("right_id"),
                when(isnull("_lot"), 1).otherwise(num_comparisons).alias("count"),
            )

        blocks = array(*self._blocks("left", self.signatures))
        blocked_ids = known_matches.select(
            "left.id", explode(blocks).alias("_signature")
        )
        pairs = aggregate_by_key(blocked_ids, ["_signature"], pair_min_max_ids).where(
            "left_id != right_id"
        )
        for side in SIDES:
            hashes = known_matches.select(f"{side}.id", struct(f"{side}.cells")).toDF(
                f"{side}_id", side
            )
            pairs = pairs.join(hashes, f"{side}_id")
        return pairs

    def _candidates(
        self,
        left: DataFrame,
        right: DataFrame,
        similarity: Similarity,
        min_probability: float,
    ) -> DataFrame:
        """Generate candidate pairs from the distinct `left` and `right` records.

        Small blocks yield all their pairs. Large blocks are first split by `_split_blocks`, which
        preserves every pair that reaches `min_probability`. A pair appears once per shared block.
        Its hashes are also flattened into the columns `left_0`, `right_0` and so on, which Spark
        compares much faster than array elements.
        """
        blocks = self._blocks(
            "record", self._narrowed_signatures(similarity, min_probability)
        )
        blocked = union_all(
            _union_sides(left, right).withColumn("block", block) for block in blocks
        )
        large_blocks = materialize(
            _block_sizes(blocked).where(least("lefts", "rights") > NEIGHBOURS)
        )
        if not large_blocks.isEmpty():
            large_block_rows, small_block_rows = (
                lookup_join(blocked, large_blocks, ["block"], how)
                for how in ("semi", "anti")
            )
            sub_block_rows = _split_blocks(
                materialize(large_block_rows), similarity, min_probability
            )
            blocked = small_block_rows.union(materialize(sub_block_rows))

        def select_side(side: str) -> DataFrame:
            hash_exprs = [
                f"ifnull(record.cells[{i}], 0) {side}_{i}"
                for i in range(len(self.columns))
            ]
            side_records = blocked.where(col("side") == side)
            return side_records.selectExpr("block", f"record AS {side}", *hash_exprs)

        return join_many_to_many(
            select_side("left"), select_side("right"), ["block"]
        ).drop("block")

    def _narrowed_signatures(
        self, similarity: Similarity, min_probability: float
    ) -> list[list[str]]:
        """Return fewer, more selective blocking keys that find the same qualifying pairs.

        A column whose weight exceeds the slack must agree in every qualifying pair, so it is added
        to each key. Any key that is then a superset of another is redundant and is dropped.
        """
        slack = max(similarity.slack(min_probability), 0)
        required_cols = {
            name
            for name, w in zip(self.columns, similarity.weights, strict=True)
            if w > slack
        }
        refined_keys = {frozenset(required_cols.union(key)) for key in self.signatures}
        return sorted(
            sorted(key)
            for key in refined_keys
            if not any(other < key for other in refined_keys)
        )

    def _blocks(
        self, record_col: str, blocking_keys: Sequence[Sequence[str]]
    ) -> list[Column]:
        """Return the record's block hash for each blocking key."""
        hashes = col(f"{record_col}.cells")
        return [
            xxhash64(lit(i), *[hashes[self.columns.index(name)] for name in key])
            for i, key in enumerate(blocking_keys)
        ]


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_labelled(
        {"left": left.toDF("record"), "right": right.toDF("record")}, "side"
    )


def _assign_record_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Materialize each `side`'s distinct records, adding a unique `_number` and a `_twin` rank.

    `_twin` ranks records that agree on all comparison columns, so that they pair up by rank
    instead of competing for the same match.
    """
    records = _union_sides(left, right).select("*", "record.id", "record.cells")
    ranked = add_row_numbers(records, ["side", "cells"], ["id"], "twin")
    distinct_records = ranked.groupBy("side", "cells", "record").agg(
        F.min("twin").alias("twin")
    )
    numbered = distinct_records.withColumn("number", monotonically_increasing_id())
    record = (
        col("record")
        .withField("_number", col("number"))
        .withField("_twin", col("twin"))
    )
    return materialize(numbered.select("side", record.alias("record")))


def _drop_id_fields(record_col: str) -> Column:
    return col(record_col).dropFields("_number", "_twin")


def _block_sizes(records: DataFrame) -> DataFrame:
    """Count the records on each side of each `block`, as `lefts` and `rights`."""
    counts = [count_if(col("side") == side).alias(f"{side}s") for side in SIDES]
    return records.groupBy("block").agg(*counts)


def _split_blocks(
    records: DataFrame, similarity: Similarity, min_probability: float
) -> DataFrame:
    """Split each `block` by single column values so that qualifying pairs still share a sub-block.

    This is a weighted prefix filter with column hashes as tokens. Each record's tokens are sorted
    by the number of pairs they generate in the block per unit of weight. The record is assigned to
    each token's sub-block until the weight of the preceding tokens exceeds the slack. Two records
    differ on all tokens before the first one they share, so if the pair qualifies, both prefixes
    include that token. A final sentinel token, common to all records, covers pairs that agree on
    no column.
    """
    weights = [*enumerate(similarity.weights), (len(similarity.weights), math.inf)]
    tokens = [
        struct(
            xxhash64("whole", lit(i), get("record.cells", i)).alias("block"),
            lit(i).alias("at"),
            lit(float(weight)).alias("weight"),
        )
        for i, weight in weights
        if weight > 0
    ]
    record_key = ["whole", "side", "identity"]
    keyed = records.withColumnRenamed("block", "whole")
    keyed = keyed.withColumn("identity", xxhash64("record"))
    token_rows = keyed.select(*record_key, inline(array(*tokens)))
    cost = col("lefts") * col("rights") / col("weight")
    cost_window = Window.partitionBy(*record_key).orderBy(
        col("weight") == math.inf, cost, "at"
    )
    preceding_weight = F.sum("weight").over(
        cost_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_tokens = (
        lookup_join(token_rows, materialize(_block_sizes(token_rows)), ["block"])
        .withColumn("passed", zeroifnull(preceding_weight))
        .where(col("passed") <= similarity.slack(min_probability))
        .where(least("lefts", "rights") > 0)
    )
    return keyed.join(prefix_tokens.select(*record_key, "block"), record_key).select(
        "side", "record", "block"
    )


def _best_matches(
    candidates: DataFrame, similarity: Similarity, min_probability: float
) -> DataFrame:
    """Return each record's best pair that reaches `min_probability`.

    `chooser` holds the record's number, and `is_made` is true for mutual best matches.
    """
    agreement = [expr(f"left_{i} = right_{i}") for i in range(len(similarity.weights))]
    record_schema = candidates.select(_drop_id_fields("left")).schema[0].dataType
    id_field_matches = [
        equal_null(f"left.id.{name}", f"right.id.{name}").cast("int")
        for name in record_schema["id"].dataType.names
    ]
    content_fields = [name for name in record_schema.names if name != "id"]
    number_cols = {f"{side}_number": col(f"{side}._number") for side in SIDES}
    ranking_cols = {
        "is_copy": all_of(
            equal_null(f"left.{name}", f"right.{name}") for name in content_fields
        ),
        "probability": similarity.probability(agreement),
        "same_fields": sum(id_field_matches),
        "twin_nearness": -F.abs(col("left._twin") - col("right._twin")),
        "luck": xxhash64(
            *[f"{side}.{name}" for side in SIDES for name in record_schema.names]
        ),
        **number_cols,
    }
    qualifying_pairs = candidates.select(*alias_columns(ranking_cols)).where(
        col("probability") >= min_probability
    )
    best_pairs = (
        _best_pairs_per_partition(qualifying_pairs, list(number_cols))
        .select(
            explode(array(*number_cols)).alias("chooser"),
            struct(*ranking_cols).alias("pair"),
        )
        .groupBy("chooser")
        .agg(F.max("pair").alias("pair"))
        .select("chooser", *[f"pair.{name}" for name in (*number_cols, "probability")])
    )
    return best_pairs.withColumn(
        "is_made", count("*").over(Window.partitionBy(*number_cols)) == len(SIDES)
    )


def _best_pairs_per_partition(pairs: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Keep the pairs that rank highest in their partition for either of the two `id_cols`.

    Pairs are compared column by column. This uses pandas because Spark would compute the maximum
    of a struct by sorting, and therefore spilling, all pairs in the partition.
    """
    order_by = pairs.columns

    def select_best_pairs(buffer: list[pd.DataFrame]) -> pd.DataFrame:
        ranked = pd.concat(buffer, ignore_index=True).sort_values(
            order_by, ascending=False
        )
        return ranked[~(ranked.duplicated(id_cols[0]) & ranked.duplicated(id_cols[1]))]

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * len(buffer[0]) + PENDING_PAIRS:
                buffer = [select_best_pairs(buffer)]
        if buffer:
            yield select_best_pairs(buffer)

    return pairs.mapInPandas(prune_batches, pairs.schema)


def _agreement_vector() -> Column:
    return zip_with("left.cells", "right.cells", lambda a, b: (a == b).cast("int"))
