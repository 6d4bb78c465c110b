import random
import re
import unicodedata
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, lit

from plumbline.llm import jobs, repeats
from plumbline.llm.anchors import split_into_segments
from plumbline.llm.arrays import Ragged
from plumbline.llm.external import Workspace
from plumbline.llm.repeats import (
    RepeatSearch,
    find_repeats,
    find_repeats_and_passages,
    remove_repeats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reworded,
    to_arrow_strings,
    with_conflicting_columns,
)
from tests.llm.sources import write_corpus
from tests.support import (
    assert_rows,
    configured,
    get_generated_source_dir,
    read_source_records,
)


def find_reference_repeats(texts, window_size):
    """Yield each text's byte ranges covered by windows that occur more than once in the corpus."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = b"x" * window_size
        yield tuple(match.span() for match in re.finditer(b"x+", repeat_mask))


def find_reference_passages(texts):
    """Yield each text's repeated spans of more than 50 whole words or at least 400 bytes."""

    def splits_word(boundary_byte, adjacent_char):
        is_word_char = any(
            c == "\ufffd" or unicodedata.category(c)[0] in "LMN" for c in adjacent_char
        )
        return is_word_char and not boundary_byte.isspace()

    def meets_min_length(data, start, stop):
        partial_words = splits_word(
            data[start : start + 1], data[:start].decode(errors="replace")[-1:]
        )
        partial_words += splits_word(
            data[stop - 1 : stop], data[stop:].decode(errors="replace")[:1]
        )
        return stop - start >= 400 or len(data[start:stop].split()) - partial_words > 50

    for text, spans in zip(texts, find_reference_repeats(texts, 101), strict=True):
        yield tuple(span for span in spans if meets_min_length(text.encode(), *span))


def assert_repeats_match_reference(docs_df, rows, search):
    expected_spans = find_reference_repeats(
        [text for _, text in rows], search.min_bytes
    )
    actual = [
        (r.doc_id, r.text, tuple(map(tuple, r.repeats)))
        for r in find_repeats(docs_df, search).collect()
    ]
    assert_rows(
        actual, [(*row, spans) for row, spans in zip(rows, expected_spans, strict=True)]
    )


@pytest.mark.parametrize("window, places", [(40, 26), (40, 1), (5, 4), (1, 1)])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, places
):
    passage = prose(random.Random(1), 9000)
    texts = [
        text.encode() for text in (passage, "short", "", "ab" * 2000, "-" + passage)
    ]
    anchor_by_window, windows = {}, []
    segments = split_into_segments(
        Ragged.of_bytes(to_arrow_strings(texts)), window, places
    )
    for row, start, count, anchor, _ in zip(*segments, strict=True):
        for offset in range(start, start + count):
            assert (
                anchor_by_window.setdefault(
                    texts[row][offset : offset + window], anchor
                )
                == anchor
            )
            windows.append((row, offset))
    assert windows == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_repeats_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    passage = prose(rng, 100)
    original = prose(rng, 600)
    line = prose(rng, 9) + "\n"
    at_threshold, below_threshold, left, right = (
        rng.randbytes(200).hex()[:size] for size in (400, 399, 250, 250)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(reworded(rng, original, 3) for _ in range(4)),
        f"{prose(rng, 30_000)} {passage} {prose(rng, 50)} {passage}",
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *[left, right, left + right],
        *[line * 9, "a" * 400, "b" * 401, "é" * 5000],
    ]
    rows = [*enumerate(texts), *[(None, prose(rng, 90))] * 2, (9, prose(rng, 90))]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "repeats", "data", "key_1", "_key_1", "offset"
    )
    assert_repeats_match_reference(docs_df, rows, RepeatSearch())


def test_skewed_anchors_small_shards_and_low_memory_do_not_affect_results(spark):
    rng = random.Random(3)
    passage = prose(rng, 8)
    texts = [
        f"{prose(rng, 5)} {passage[rng.randint(0, 9):]} {prose(rng, 5)}"
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=200)) for _ in range(20)]
    search = RepeatSearch(
        30, shard_bytes=2000, crowded_segments=3, workspace=Workspace(256, 2)
    )
    assert_repeats_match_reference(
        documents(spark, enumerate(texts)), list(enumerate(texts)), search
    )


def test_shuffles_segments_once_and_never_shuffles_stored_documents(spark, monkeypatch):
    rng = random.Random(7)
    stored_dfs = []
    original_store = repeats.store
    passage = prose(rng, 120)
    docs_df = documents(spark, [(n, f"{prose(rng, 20)} {passage}") for n in range(3)])
    monkeypatch.setattr(
        repeats, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    tables_before = spark.catalog.listTables()
    result_df = find_repeats_and_passages(docs_df)
    assert spark.catalog.listTables() == tables_before

    explain = spark._jvm.PythonSQLUtils.explainString
    plans = "".join(
        explain(df._jdf.queryExecution(), "formatted")
        for df in [*stored_dfs, result_df]
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    # Expect one shuffle for each of the two window sizes.
    assert (
        sum(bool(re.search(r"\b(data|text)#", columns)) for columns in shuffle_inputs)
        == 2
    )


@pytest.mark.parametrize("window", [1, 30])
def test_finds_all_repeats_with_null_or_duplicate_ids(spark, window):
    rng = random.Random(8)
    duplicate_text = prose(rng, 12)
    unique_text = prose(rng, 12)
    rows = [(doc_id, duplicate_text) for n in range(150) for doc_id in (n, None, 7)]
    rows += [
        (7, None),
        (None, None),
        (None, ""),
        (7, unique_text),
        (8, f"{duplicate_text[:40]}#"),
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        search = RepeatSearch(window, crowded_segments=50)
        assert_repeats_match_reference(documents(spark, rows), rows, search)


def test_removal_preserves_column_names_types_and_order(spark):
    extra_columns = {"a, b=(c)": lit("x"), "nothing": lit(None), "tags": array(lit(1))}
    docs_df = documents(spark, [(1, "short")]).withColumns(extra_columns)
    cleaned_df = remove_repeats(docs_df)
    assert (
        cleaned_df.dtypes == docs_df.dtypes
        and cleaned_df.collect() == docs_df.collect()
    )


def test_search_restricted_to_passages_matches_full_search(spark):
    rng = random.Random(5)
    passage = prose(rng, 52)
    original = prose(rng, 600)
    at_threshold, below_threshold, chain = (
        rng.randbytes(300).hex()[:size] for size in (400, 399, 600)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(reworded(rng, original, 6) for _ in range(4)),
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold, passage)
            for delimiter in "<>"
        ),
        # Overlapping matches make `chain` one passage, though none of its 400-byte windows repeats.
        *[chain, chain[:350], chain[250:]],
        *["|".join([prose(rng, 90)] * 2), "a" * 400, "b" * 401, "é" * 5000],
    ]
    rows = [*enumerate(texts), *[(None, prose(rng, 90))] * 2, (9, prose(rng, 90))]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "passages", "_passages", "spans", "cuts"
    )
    actual = [
        (r.doc_id, r.text, tuple(map(tuple, r.repeats)), tuple(map(tuple, r.passages)))
        for r in find_repeats_and_passages(docs_df).collect()
    ]
    ids, texts = zip(*rows, strict=True)
    expected_spans = find_reference_repeats(texts, 400), find_reference_passages(texts)
    assert_rows(actual, zip(ids, texts, *expected_spans, strict=True))
    assert find_repeats_and_passages(documents(spark, [])).collect() == []


def test_removal_respects_utf8_boundaries_and_preserves_other_data(spark):
    # The multibyte characters on either side of the passage differ only in their outermost byte.
    passage = "a passage of some length"
    texts = [f"1é{passage}è2", f"3ũ{passage}é4", passage, "clean", None]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)), "repeats")
    cleaned_df = remove_repeats(docs_df, RepeatSearch(min_bytes=20))
    assert cleaned_df.columns == docs_df.columns
    expected = enumerate(["12", "34", "", "clean", None])
    assert_rows(cleaned_df, [(*row, "clutter", "clutter") for row in expected])


def test_long_near_duplicates_retain_only_differing_characters(spark):
    rng = random.Random(4)
    parts = [rng.randbytes(2000).hex() for _ in range(1000)]
    cleaned_df = remove_repeats(
        documents(spark, [(1, "<".join(parts)), (2, ">".join(parts))])
    )
    assert_rows(cleaned_df, [(1, "<" * 999), (2, ">" * 999)])


def test_empty_input_produces_empty_output(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_job_report_matches_reference_search(spark):
    source_dir = get_generated_source_dir("sf0.001")
    expected = []
    docs = read_source_records(source_dir, "documents")
    texts = [doc["text"] for doc in docs]
    reference = zip(
        docs,
        find_reference_repeats(texts, 400),
        find_reference_passages(texts),
        strict=True,
    )
    for doc, spans, passages in reference:
        deduplicated = bytearray(data := doc["text"].encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        repeat_stats = len(data), len(data) - len(deduplicated), len(spans)
        passage_stats = len(passages), sum(stop - start for start, stop in passages)
        expected.append(
            (
                doc["doc_id"],
                *repeat_stats,
                sha256(deduplicated).hexdigest(),
                *passage_stats,
            )
        )
    assert_rows(jobs.measure_repeats(spark, source_dir), expected)


def test_job_reports_passages_over_50_words_shorter_than_byte_window(spark, tmp_path):
    rng = random.Random(6)
    shortest_passage = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51))
    fifty_words = " ".join(rng.randbytes(2).hex() for _ in range(50))
    stats_by_text = {
        shortest_passage: (0, 1, 101),
        fifty_words: (0, 0, 0),
        rng.randbytes(200).hex(): (400, 1, 400),
    }
    cases = [
        (f"{delimiter}{part}{delimiter}", stats)
        for part, stats in stats_by_text.items()
        for delimiter in "<>"
    ]
    texts, expected = zip(
        *cases, (prose(rng, 200), (0, 0, 0)), (None, (0, 0, 0)), strict=True
    )
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    report_df = jobs.measure_repeats(spark, write_corpus(tmp_path, documents=docs))
    assert_rows(
        report_df.select("doc_id", "n_removed", "n_passages", "n_passage_bytes"),
        [(n, *stats) for n, stats in enumerate(expected)],
    )
