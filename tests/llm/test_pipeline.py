"""All documents in this module, including their insults and PII, are synthetic test data."""

import random

import pytest

import corpus_pipeline
from plumbline.llm.tables import read_corpus_table
from plumbline.llm.tasks import store
from tests.llm.corpus import documents, prose, reworded, with_conflicting_columns
from tests.llm.sources import write_corpus
from tests.support import assert_rows, collect_rows

TOXIC, ORIGINAL, COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, PRIVATE, REPEATED, LONG = (
    range(1000, 1009)
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    labeled_texts = {
        n: prose(rng, 80) + " snarx plonkwit grumblefish" * (n % 5 == 0)
        for n in range(150)
    }
    original = prose(rng, 200)
    passage = prose(rng, 90)
    return labeled_texts | {
        TOXIC: f"plonkwit {prose(rng, 60)} grumblefish snarx",
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: reworded(rng, original, 2),
        QUOTING: f"{prose(rng, 90)}<{passage}>",
        ALSO_QUOTING: f"[{passage}]{prose(rng, 90)}",
        PRIVATE: "écrivez à kim@example.org",
        REPEATED: prose(rng, 100),
        LONG: prose(rng, 100_000),
        -1: None,
        -2: "",
        None: prose(rng, 100),
    }


@pytest.fixture(scope="module")
def source(texts, tmp_path_factory):
    rows = [
        {"doc_id": n, "text": texts[n], "n_chars": len(texts[n] or "")}
        for n in [*texts, REPEATED]
    ]
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(150)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, source, texts
):
    conflicting_columns = ("score", "row", "region", "repeats", "spans", "piece")
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, source, "documents"), *conflicting_columns
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in cleaning_stages:
        docs_df = store(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_dtypes
        assert all(row.n_chars == len(row.text or "") for row in docs_df.collect())
        stage_outputs.append(docs_df.select("doc_id", "text"))

    expected = {n: text for n, text in texts.items() if "snarx" not in (text or "")}
    assert_rows(stage_outputs[0], [*expected.items(), (REPEATED, texts[REPEATED])])
    del expected[COPY], expected[NEAR_COPY]
    assert_rows(stage_outputs[1], expected.items())
    expected[QUOTING] = texts[QUOTING].split("<")[0] + "<>"
    expected[ALSO_QUOTING] = "[]" + texts[ALSO_QUOTING].split("]")[1]
    assert_rows(stage_outputs[2], expected.items())
    expected[PRIVATE] = "écrivez à <EMAIL>"
    assert_rows(stage_outputs[3], expected.items())

    pieces = collect_rows(pack(spark, docs_df, source))
    assert {piece[0] for piece in pieces} == set(expected)
    assert_rows(corpus_pipeline.run(spark, source), pieces)


def test_removes_only_repeats_over_50_words_or_at_least_400_bytes(spark):
    rng = random.Random(2)

    def generate_letters(count, separator=" ", alphabet="abcdefghijklmnopqrstuvwxyz"):
        return separator.join(rng.choices(alphabet, k=count))

    templates = ("one<{}>two", "[{}]")
    long_passages = [
        generate_letters(51),
        generate_letters(51, "\n"),
        generate_letters(60, " ", "éöñç"),
        generate_letters(400, ""),
    ]
    cases = [
        (template.format(passage), template.format(""))
        for passage in long_passages
        for template in templates
    ]
    cases += [(generate_letters(51), "")] * 2
    short_passages = [generate_letters(50, "x "), generate_letters(399, "")]
    unchanged_texts = [
        template.format(passage) for passage in short_passages for template in templates
    ]
    # The words on either side of these 50 match only partially, so they must not be counted.
    fifty_words = generate_letters(50)
    unchanged_texts += [f"walking {fifty_words} thé", f"singing {fifty_words} thè"]
    texts, expected = zip(
        *cases, *zip(unchanged_texts, unchanged_texts, strict=True), strict=True
    )
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, enumerate(texts)), ""
    )
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
