"""Detect and mask PII with weak supervision, using native Spark SQL expressions.

Regex patterns generate candidate spans. Labeling functions (labelers) based on regexes, gazetteers
and context vote on each candidate or abstain. Expectation-maximisation estimates each labeler's
reliability from their agreement across the corpus (Dawid and Skene, 1979; Ratner et al., "Data
programming", 2016). The resulting labels train a logistic regression span classifier, which also
uses hashed features (`traits`) that the labelers do not.

Only aggregated pattern counts are collected to the driver. Inference runs as a SQL expression.
"""

from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    exp,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    least,
    left,
    lit,
    log2,
    lower,
    make_valid_utf8,
    mask,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plumbline.functions.columns import alias_columns
from plumbline.llm.expressions import let, prefix_scan
from plumbline.llm.learning import fit_logistic, sigmoid
from plumbline.llm.pii_kinds import (
    COUNTER_CUES,
    KINDS,
    PLACEHOLDER,
    PiiKind,
    any_word_pattern,
)
from plumbline.sources.scratch import materialize

LABELERS = ("check", "layout", "placeholder", "gazetteer", "cue", "counter_cue")
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
EM_STEPS = 200
# Number of characters before a candidate to search for cue words.
CONTEXT_CHARACTERS = 32
# Number of buckets for feature hashing.
FEATURE_BUCKETS = 256
THRESHOLD = 0.6


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy when not abstaining, and the span classifier's weights."""

    reliabilities: dict[str, float]
    vote_weights: tuple[float, ...]
    trait_weights: tuple[float, ...]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        vote_terms = zip_with(
            candidate["votes"],
            _double_array_literal(self.vote_weights),
            lambda v, w: v * w,
        )
        feature_terms = transform(
            candidate["traits"],
            lambda bucket: _double_array_literal(self.trait_weights)[bucket],
        )
        logit = aggregate(
            concat(vote_terms, feature_terms), lit(0.0), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-logit))


def train_span_model(docs: DataFrame, *, max_patterns: int = 20_000) -> SpanModel:
    """Train a span model on the unlabeled candidates in the `text` column.

    Reliabilities are estimated from the counts of all vote patterns (at most 3 ** 6). The
    classifier is fitted to the `max_patterns` most frequent combinations of votes and features.
    If the corpus has no candidates, the model falls back to the prior, which is a majority vote.
    """
    candidates_df = docs.select(inline(_candidates(_valid_text())))
    pattern_counts_df = materialize(candidates_df.groupBy("votes", "traits").count())
    vote_counts = sorted(
        pattern_counts_df.groupBy("votes").agg(F.sum("count")).collect()
    )
    reliabilities = estimate_reliabilities(
        np.reshape([votes for votes, _ in vote_counts], (-1, len(LABELERS))),
        np.array([count for _, count in vote_counts]),
    )
    log_odds = np.log(reliabilities / (1 - reliabilities))

    top_patterns = pattern_counts_df.orderBy(desc("count"), "votes", "traits").take(
        max_patterns
    )
    features = np.zeros((len(top_patterns), len(LABELERS) + FEATURE_BUCKETS))
    for row, (votes, buckets, _) in zip(features, top_patterns, strict=True):
        row[:] = np.append(votes, np.bincount(buckets, minlength=FEATURE_BUCKETS))
    posterior = sigmoid(features[:, : len(LABELERS)] @ log_odds)
    # Tied votes carry no signal, so they get zero weight and are left to the classifier.
    sample_weights = np.abs(2 * posterior - 1) * [count for *_, count in top_patterns]
    prior = np.append(log_odds, np.zeros(FEATURE_BUCKETS))
    weights = fit_logistic(
        features, np.round(posterior), sample_weights, prior, ridge=1.0
    ).tolist()
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)),
        tuple(weights[: len(LABELERS)]),
        tuple(weights[len(LABELERS) :]),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with EM from vote patterns (1, -1 or 0) and their counts.

    Assumes that labeler errors are independent and that no labeler is worse than chance.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(EM_STEPS):
        posterior = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))[
            :, None
        ]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        reliabilities = np.maximum(
            (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes, 0.5
        )
    return reliabilities


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `spans` column with the PII in each full `text`, sorted by start, then `KINDS` order.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `probability`, and
    `is_base`. Base kinds are reported if and only if they pass their check; other kinds when their
    probability is at least `threshold`. Spans of different kinds may overlap.

    Rows are processed independently without a shuffle, so ids and duplicates have no effect. Null
    or empty text has no spans. An existing `spans` column is replaced; all others are preserved.
    """
    fields = ("kind", "start", "end", "probability", "is_base")
    spans = _detect_spans(_valid_text(), model, threshold)
    output_spans = transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    return docs.withColumn("spans", output_spans)


def mask_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag like `<EMAIL>`.

    Overlapping spans are merged and use the first span's tag. Text without spans is unchanged.
    """

    def mask_spans(text_bytes: Column, spans: Column) -> Column:
        def build_masked_text(max_ends: Column) -> Column:
            def format_segment(span: Column, index: Column) -> Column:
                gap_length = span["byte_start"] - max_ends[index]
                gap = substring(text_bytes, max_ends[index] + 1, gap_length).cast(
                    "string"
                )
                return when(gap_length >= 0, format_string("%s<%S>", gap, span["kind"]))

            tail = substring(
                text_bytes, element_at(max_ends, -1) + 1, F.length(text_bytes)
            )
            return concat(
                array_join(transform(spans, format_segment), ""), tail.cast("string")
            )

        return let(
            prefix_scan(array_prepend(spans["byte_end"], 0), greatest),
            build_masked_text,
        )

    def mask_if_detected(spans: Column) -> Column:
        masked_text = let(
            _valid_text().cast("binary"),
            lambda text_bytes: mask_spans(text_bytes, spans),
        )
        return when(size(spans) > 0, masked_text).otherwise(col("text"))

    return docs.withColumn(
        "text", let(_detect_spans(_valid_text(), model, threshold), mask_if_detected)
    )


def _valid_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _double_array_literal(values: tuple[float, ...]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _detect_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    def is_pii(span: Column) -> Column:
        passed_check = span["votes"][LABELERS.index("check")] > 0
        return when(span["is_base"], passed_check).otherwise(
            span["probability"] >= threshold
        )

    scored = transform(
        _candidates(text), lambda c: c.withField("probability", model.probability(c))
    )
    return sort_array(F.filter(scored, is_pii))


def _candidates(text: Column) -> Column:
    """Return candidate spans of all kinds, skipping patterns whose marker is not in the text."""

    def search(text: Column) -> Column:
        candidate_arrays = []
        for marker in dict.fromkeys(kind.marker for kind in KINDS):
            marker_candidates = [
                _find_candidates(kind, text) for kind in KINDS if kind.marker == marker
            ]
            candidate_arrays.append(
                when(text.rlike(marker), concat(*marker_candidates)).otherwise(array())
            )
        return concat(*candidate_arrays)

    return let(text, search)


def _find_candidates(kind: PiiKind, text: Column) -> Column:
    """Return candidate spans of one PII kind.

    Spark's regex extraction returns no offsets, so they are cumulative match and gap lengths.
    """

    def build_candidates(matches: Column, gaps: Column, text_bytes: Column) -> Column:
        def get_offset_deltas(value: Column, index: Column) -> Column:
            length_fns = (F.length, octet_length)
            return array(
                *(length_fn(gaps[index]) + length_fn(value) for length_fn in length_fns)
            )

        def build_candidate(end_offsets: Column, index: Column) -> Column:
            value = matches[index]
            byte_start = end_offsets[1] - octet_length(value)
            preceding_text = _preceding_context(text_bytes, byte_start)
            fields = {
                "start": end_offsets[0] - F.length(value),
                "rank": lit(KINDS.index(kind)),
                "end": end_offsets[0],
                "byte_start": byte_start,
                "byte_end": end_offsets[1],
                "kind": lit(kind.name),
                "is_base": lit(kind.is_base),
                "votes": let(
                    preceding_text, lambda context: _labeler_votes(kind, value, context)
                ),
                "traits": let(
                    preceding_text,
                    lambda context: _hashed_features(kind, value, context),
                ),
            }
            candidate = struct(*alias_columns(fields))
            return (
                when(kind.plausible(value), candidate) if kind.plausible else candidate
            )

        match_ends = prefix_scan(
            transform(matches, get_offset_deltas), lambda a, b: zip_with(a, b, add)
        )
        return array_compact(transform(match_ends, build_candidate))

    def build_if_matched(matches: Column) -> Column:
        candidates = let(
            split(text, kind.pattern),
            lambda gaps: let(
                text.cast("binary"),
                lambda text_bytes: build_candidates(matches, gaps, text_bytes),
            ),
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_if_matched)


def _preceding_context(text_bytes: Column, byte_start: Column) -> Column:
    """Return the context before a UTF-8 byte offset without scanning from the start of the text."""
    # A character is at most four bytes, so any truncated one falls outside the returned window.
    length = least(byte_start, lit(4 * CONTEXT_CHARACTERS))
    context = substring(text_bytes, byte_start - length + 1, length).cast("string")
    return right(make_valid_utf8(context), lit(CONTEXT_CHARACTERS))


def _labeler_votes(kind: PiiKind, value: Column, context: Column) -> Column:
    """Return each labeler's vote: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote(condition: Column | None, if_true: int, if_false: int = 0) -> Column:
        return (
            lit(0)
            if condition is None
            else when(condition, if_true).otherwise(if_false)
        )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}}){any_word_pattern(words)}(?!\p{{L}})")

    votes = {
        "check": vote(kind.check and kind.check(value), 1, -1),
        "layout": vote(kind.layout and value.rlike(kind.layout), 1),
        "placeholder": vote(value.rlike(PLACEHOLDER), -1),
        "gazetteer": vote(kind.gazetteer and value.rlike(kind.gazetteer), 1),
        "cue": vote(context_contains(kind.cues), 1, -1 if kind.needs_cue else 0),
        "counter_cue": vote(context_contains(COUNTER_CUES), -1),
    }
    return array(*(votes[labeler] for labeler in LABELERS))


def _hashed_features(kind: PiiKind, value: Column, context: Column) -> Column:
    """Hash the candidate's length, shape, preceding word and separators, namespaced by kind."""
    shape = regexp_replace(mask(left(value, lit(24))), r"(.)\1+", "$1")
    features = {
        "length": floor(2 * log2(F.length(value))),
        "shape": left(shape, lit(8)),
        "word": lower(regexp_extract(context, r"(\p{L}++)\P{L}*+$", 1)),
        "marks": regexp_extract(context, r"[^\p{L}\p{N}]*+$", 0),
    }
    hashes = (
        xxhash64(lit(f"{kind.name} {name}"), feature)
        for name, feature in features.items()
    )
    return array(*(pmod(value, lit(FEATURE_BUCKETS)).cast("int") for value in hashes))
