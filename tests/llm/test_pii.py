"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from plumbline.llm import jobs, pii
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_executed_plan,
    get_generated_source_dir,
    read_source_records,
)


def digits_of(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = digits_of(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits_of(text)) <= 15),
}
EXTRA_PII_CASES = [
    ("call me on {} today", "(212) 555-0187", "local_phone"),
    ("her SSN is {}.", "219-09-9999", "national_id"),
    ("pay to {} please", "GB82 WEST 1234 5698 7654 32", "iban"),
    ('api_token = "{}"', "9f86d081884c7d659a2feaa0c55ad015", "secret"),
    ("born on {} in Lyon", "1984-03-09", "birth_date"),
    ("she lives at {}, upstairs", "12 Old Mill Lane", "address"),
    ("write to {} now", "kim [at] example [dot] org", "spelled_email"),
    ("we asked {} about it", "Laura Quillfeather", "name"),
    ("thanks, Dr. {}!", "Quillfeather", "name"),
]
NON_PII_TEXTS = [
    "fixed in commit 9f86d081884c7d659a2feaa0c55ad015",
    "released on 2019-03-09 as version 300.1.2.3",
    "order 4111 1111 1111 1112 has 100 200 3000 parts",
    "the New York Times wrote about John Doe",
]


def find_reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(template.format(value) for template, value, _ in EXTRA_PII_CASES),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ] * 5
    return pii.train_span_model(
        with_conflicting_columns(documents(spark, enumerate(texts)), "votes", "count")
    )


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 5)) < reliabilities
    has_vote = rng.random((50_000, 5)) < 0.7
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    estimated = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert np.allclose(estimated, reliabilities, atol=0.02)


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    parts = [
        "a@b.co",
        "_",
        "@",
        ".",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (212) 555-0187",
    ]
    parts += ["+", "-", " ", " ", "0", "🍕", "é", "\n", "000000000000", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f"]),
        *[(None, "x@y.z")] * 2,
    ]
    results = pii.find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans"), model
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [span[:3] for span in row.spans if span.is_base] == find_reference_spans(
            row.text
        ), row.text


def test_model_detects_pii_beyond_base_patterns_without_false_positives(spark, model):
    texts = [
        *(template.format(value) for template, value, _ in EXTRA_PII_CASES),
        *NON_PII_TEXTS,
    ]
    docs_df = documents(spark, enumerate([*texts, prose(random.Random(3), 500)]))
    for span_model in (model, pii.train_span_model(docs_df.limit(0))):
        results = pii.find_personal_data(docs_df, span_model).collect()
        spans = [
            (row.text[span.start : span.end], span.kind)
            for row in results
            for span in row.spans
        ]
        assert_rows(spans, [(value, kind) for _, value, kind in EXTRA_PII_CASES])


def test_classifier_breaks_labeler_ties_using_training_corpus(spark):
    tied_df = documents(spark, [(0, "order hotline: 212-555-0187")])
    corpus_df = documents(
        spark, [(n, f"call our hotline: 212-555-{1000 + n}") for n in range(200)]
    )
    spans = (
        pii.find_personal_data(tied_df, pii.train_span_model(corpus_df)).first().spans
    )
    assert [span[:3] for span in spans] == [("local_phone", 15, 27)]
    assert (
        not pii.find_personal_data(tied_df, pii.train_span_model(tied_df)).first().spans
    )


def test_cue_applies_within_context_window_even_in_or_before_earlier_match(
    spark, model
):
    # A fake credential.
    secret = "q7Lm2Xv9Rt4Bn8Kc1Zp6Wd3Hs5Jf0Gy7Ua2Ne9Ti"
    cases = {
        f"AWS_SECRET_ACCESS_KEY = {secret}": "AWS_SECRET_ACCESS_KEY = <SECRET>",
        "born 1984-03-09 and 1986-11-02": "born <BIRTH_DATE> and <BIRTH_DATE>",
        f"{'日' * 50} born{'🍕' * 27} 1984-03-09": f"{'日' * 50} born{'🍕' * 27} <BIRTH_DATE>",
        f"born{'🍕' * 28} 1984-03-09": f"born{'🍕' * 28} 1984-03-09",
    }
    masked_df = pii.mask_personal_data(documents(spark, enumerate(cases)), model)
    assert_rows(masked_df, enumerate(cases.values()))


def test_masking_handles_long_runs_and_many_spans(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "é x@y.zz " * 5000,
    ]
    masked_df = pii.mask_personal_data(documents(spark, enumerate(texts)), model)
    assert_rows(masked_df, enumerate([*texts[:3], "<EMAIL>.", "é <EMAIL> " * 5000]))


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark, model):
    texts = [
        "🍕 to 10.0.0.1@example.org, +1 (212) 555-0187é",
        "1.2.3.4",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)), "spans")
    expected = enumerate(["🍕 to <EMAIL>, <PHONE>é", "<IP>", *EDGE_CASE_TEXTS])
    assert_rows(
        pii.mask_personal_data(docs_df, model),
        [(*row, "clutter", "clutter") for row in expected],
    )
    assert pii.mask_personal_data(docs_df.limit(0), model).count() == 0


def test_job_reports_base_spans_without_python_udfs_or_shuffle(spark):
    source_dir = get_generated_source_dir("sf0.001")
    expected = []
    for doc in read_source_records(source_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = jobs.locate_personal_data(spark, source_dir)
    assert_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Exchange", get_executed_plan(report_df))
