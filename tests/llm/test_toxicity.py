import math
import random
import zlib

import numpy as np
import pytest

from plumbline.llm import jobs
from plumbline.llm.kneser_ney import fit_class_models
from plumbline.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.llm.sources import write_corpus
from tests.support import (
    assert_rows,
    get_generated_source_dir,
    read_source_records,
    collect_rows,
    table,
)

# Synthetic insults, including one stem with many suffixes.
INSULTS = ["grumblefish", "snarx", "plonkwit", *(f"dimbulb{n}" for n in range(200))]


def insulting(chance, words):
    tokens = [
        *prose(chance, words).split(),
        *chance.choices(INSULTS[:3], k=words // 60),
    ]
    tokens += chance.choices(INSULTS, k=words // 60)
    return " ".join(chance.sample(tokens, len(tokens)))


def labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, (prose if n % 5 else insulting)(rng, 200)) for n in range(400)]
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [(n, "snarx said the harmless gardener") for n in range(400, 900, 5)]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows]
    edge_case_rows = [(None, "x"), (-1, None), *rows[:9]]
    edge_case_labels = [
        (None, 1),
        (-1, 1),
        (1, None),
        (0, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "toxic", "signature"
    )
    return train_toxicity(
        docs_df,
        with_conflicting_columns(labels(spark, label_rows + edge_case_labels), "text"),
    )


def test_kneser_ney_probabilities_match_hand_computed_values():
    bigrams = np.array(
        [[[2, 1, 0], [0, 1, 0], [0, 0, 0]], [[0, 0, 4], [0, 0, 0], [0, 0, 0]]]
    )
    observed_ids = np.flatnonzero(bigrams.sum(axis=0))
    sparse_models = fit_class_models(
        observed_ids, bigrams.reshape(2, 9)[:, observed_ids], 3, discount=0.5
    )
    probabilities = sparse_models.probabilities(np.arange(9)).reshape(bigrams.shape)
    # Continuation counts are 1, 2 and 1 across all classes, and 1, 2 and 0 for the first class.
    pooled = np.array([0.5, 1.5, 0.5]) / 4 + 1.5 / 4 / 3
    continuation = np.array([0.5, 1.5, 0]) / 3 + 1 / 3 * pooled
    assert np.allclose(
        probabilities[0, 0], np.array([1.5, 0.5, 0]) / 3 + 1 / 3 * continuation
    )
    assert np.allclose(probabilities[0, 2], continuation)
    assert np.allclose(probabilities.sum(axis=2), 1) and (probabilities > 0).all()


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [(n, (prose if n % 2 else insulting)(rng, 120 + 9 * n)) for n in range(100)]
    rows += [
        (101, "said the harmless gardener " * 20),
        (102, "Such DIMBULBERY, “dimbulbs”! Dimbulbish."),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert all((row.score >= THRESHOLD) == (row.doc_id % 2 == 0) for row in scored_rows)


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    # Synthetic insults that each appear in ten toxic texts and are too short to share a stem.
    rng = random.Random(4)
    insults = [f"x{n}" for n in range(3000)]
    toxic_tokens = [
        word for _ in range(10) for word in rng.sample(insults, len(insults))
    ]
    texts = [
        f"{' '.join(toxic_tokens[i : i + 50])} {prose(rng, 20)}"
        for i in range(0, 30_000, 50)
    ]
    label_rows = [(n, int(n < len(texts))) for n in range(3000)]
    texts += [prose(rng, 70) for _ in range(3000 - len(texts))]
    trained_model = train_toxicity(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    unseen_df = documents(spark, enumerate(f"{word} " * 50 for word in insults))
    assert score_toxicity(unseen_df, trained_model).filter(
        "log_ratio > 0"
    ).count() == len(insults)
    assert trained_model.vocabulary.terms.size >= len(insults)


def test_score_uses_full_text_and_is_length_normalized(spark, model):
    rng = random.Random(3)
    clean = prose(rng, 300_000)
    toxic = insulting(rng, 3000) + " "
    texts = [clean, f"{clean} {toxic * 200}", toxic, toxic * 200]
    rows = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].score < 0.1 and rows[1].score >= THRESHOLD
    assert math.isclose(rows[2].log_ratio, rows[3].log_ratio, rel_tol=0.05)


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "calm"), (None, "calm")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (99, "snarx plonkwit " * 5)]), "score", "row"
    )
    assert_rows(drop_toxic(docs_df, model), [(*row, *["clutter"] * 3) for row in rows])
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert drop_toxic(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 0), (2, None)]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, marks):
    docs_df = documents(spark, [(1, "one text"), (2, "another")])
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, labels(spark, marks))
    ).select("score")
    assert_rows(scores_df, [(0.5,), (0.5,)])


def test_job_meets_precision_and_recall_targets_on_held_out_documents(spark):
    source_dir = get_generated_source_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_source_records(source_dir, "labels")
    }
    scored_rows = jobs.score_toxic_documents(spark, source_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    predictions_and_labels = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    predicted, toxic = np.array(predictions_and_labels).T
    assert (
        predicted @ toxic >= 0.85 * toxic.sum()
        and predicted @ toxic >= 0.95 * predicted.sum()
    )


def test_job_does_not_train_on_held_out_labels(spark, tmp_path):
    source_dir = get_generated_source_dir("sf0.01")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)}
        for row in read_source_records(source_dir, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_source_records(source_dir, "documents"),
        labels=flipped_labels,
    )
    assert_rows(
        *(
            collect_rows(jobs.score_toxic_documents(spark, path))
            for path in (source_dir, flipped_dir)
        )
    )
