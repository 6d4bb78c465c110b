"""Subgroup discovery: interpretable conditions with unusually high failure rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from plumbline.functions.columns import all_of, any_of, total
from plumbline.sources.scratch import materialize

# A condition's failure rate must exceed that of the other rows by this many standard errors.
# Thousands are tested, so a conventional significance level would admit false positives.
MIN_Z_SCORE = 4.0
REMAINDER_LABEL = "all other rows"


def explain_failures(
    df: DataFrame, attributes: Sequence[str], max_rules: int
) -> DataFrame:
    """Return a short ordered list of one- or two-attribute rules where failures are concentrated.

    `df` must contain the attributes, `row_count`, `failed_rows` and `symptom`. Each rule is the
    most significant condition among rows not matched by an earlier rule, and a final catch-all
    covers the rest, so the counts add up. `main_symptom` is a rule's most common failure symptom.
    The input is scanned once; the search runs on counts per combination of attribute values.
    """
    sum_aggs = [total(name).alias(name) for name in ("row_count", "failed_rows")]
    attribute_values = [col(name).cast("string") for name in attributes]
    counts_df = materialize(df.groupBy(*attribute_values, "symptom").agg(*sum_aggs))
    total_rows, total_failures = remaining_rows, remaining_failures = counts_df.agg(
        *sum_aggs
    ).first()

    rules: list[Mapping[str, str | None]] = []
    while len(rules) < max_rules and 0 < remaining_failures < remaining_rows:
        unmatched_df = counts_df.filter(~any_of(map(_matches_rule, rules)))
        best = _best_condition(
            unmatched_df,
            attributes,
            sum_aggs,
            remaining_rows,
            remaining_failures / remaining_rows,
        )
        if best is None:
            break
        rules.append({attributes[best.i]: best.at_i, attributes[best.j]: best.at_j})
        remaining_rows = remaining_rows - best.row_count
        remaining_failures = remaining_failures - best.failed_rows

    rules.append({})
    rule_no = coalesce(
        *[when(_matches_rule(rule), index) for index, rule in enumerate(rules, start=1)]
    )
    condition = element_at(lit([_text(rule) for rule in rules]), col("rule_no"))
    failure_rate = col("failed_rows") / col("row_count")
    main_symptom = F.max(when(failure_rate > 0, struct("failed_rows", "symptom")))[
        "symptom"
    ]
    return (
        counts_df.groupBy(rule_no.alias("rule_no"), "symptom")
        .agg(*sum_aggs)
        .groupBy("rule_no")
        .agg(main_symptom.alias("main_symptom"), *sum_aggs)
        .select(
            "rule_no",
            condition.alias("condition"),
            "row_count",
            "failed_rows",
            failure_rate.alias("failure_rate"),
            try_divide(failure_rate * total_rows, lit(total_failures)).alias("lift"),
            try_divide("failed_rows", lit(total_failures)).alias("share_of_failures"),
            "main_symptom",
        )
        .orderBy("rule_no")
    )


def _best_condition(
    counts_df: DataFrame,
    attributes: Sequence[str],
    sum_aggs: Sequence[Column],
    total_rows: int,
    base_rate: float,
) -> Row | None:
    """Return the condition with the highest failure rate z-score, or None if none is significant.

    `i` and `j` are the indices of its attributes, and are equal for a single-attribute condition.
    """
    attribute_values = array(*attributes)
    last_index = lit(len(attributes) - 1)
    group_size = col("row_count")
    std_error = sqrt(
        group_size * (1 - group_size / total_rows) * (base_rate * (1 - base_rate))
    )
    return (
        counts_df.select("row_count", "failed_rows", attribute_values.alias("values"))
        .withColumn("i", explode(sequence(lit(0), last_index)))
        .withColumn("j", explode(sequence("i", last_index)))
        .groupBy(
            "i", "j", get("values", "i").alias("at_i"), get("values", "j").alias("at_j")
        )
        .agg(*sum_aggs)
        .withColumn(
            "z_score",
            try_divide(col("failed_rows") - group_size * base_rate, std_error),
        )
        .filter(col("z_score") >= MIN_Z_SCORE)
        .orderBy(desc("z_score"), col("i") != col("j"), "i", "j", "at_i", "at_j")
        .first()
    )


def _matches_rule(rule: Mapping[str, str | None]) -> Column:
    return all_of(col(name).eqNullSafe(value) for name, value in rule.items())


def _text(rule: Mapping[str, str | None]) -> str:
    terms = [
        f"{name} is null" if v is None else f"{name} = {v!r}"
        for name, v in rule.items()
    ]
    return " and ".join(terms) or REMAINDER_LABEL
