"""Toxicity scoring with Kneser-Ney language models of toxic and non-toxic text.

A logistic function converts a text's per-word log-likelihood ratio to a probability. The two models
share a vocabulary: terms significantly associated with the toxic label, plus the most frequent
words as context. An out-of-vocabulary word falls back to its stem if that is in the vocabulary, and
otherwise to the unknown token. Without this restriction, sampling noise in the counts of a hundred
thousand rare, harmless words would outweigh the few informative ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    log,
    lower,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.arrays import HashIndex, Ragged, run_start_mask
from plumbline.llm.kneser_ney import ClassModels, fit_class_models
from plumbline.llm.learning import bounded_sample, fit_logistic, sigmoid
from plumbline.llm.pretokenize import LETTER, NUMBER, byte_classes
from plumbline.llm.tasks import (
    Batches,
    map_batches,
    chunk_batches,
    store,
    with_computed,
)
from plumbline.llm.words import hash_spans, shingle_sets, word_spans

THRESHOLD = 0.7
STEM_BYTES = 6
# Minimum G statistic for a term to be associated with toxic text (one-sided p of about 1/20,000).
SIGNIFICANCE = 15.0
# A word is frequent enough to serve as context if the expected count of the bigram (word, word)
# in the minority class is at least this.
CONTEXT_BIGRAMS = 10
# Pseudocount added to each text's word count so that one word cannot dominate a very short text.
PRIOR_WORDS = 50
# Ratios beyond roughly this magnitude are log-scaled so that outliers do not dominate calibration.
RATIO_SCALE = 0.025


@dataclass(frozen=True)
class Vocabulary:
    """Index of word and stem hashes. The last two ids are the unknown and start-of-text tokens."""

    terms: HashIndex

    @property
    def size(self) -> int:
        """The number of token ids, including the two special tokens."""
        return self.terms.size + 2

    def bigrams(self, texts: Ragged) -> Ragged:
        """Encode each text's bigrams, one per word, as `previous_id * size + word_id`."""
        words, stems = _hash_terms(texts)
        ids = self.terms.find(words.values)
        oov_indices = np.flatnonzero(ids == self.terms.size)
        ids[oov_indices] = self.terms.find(stems[oov_indices])
        previous_ids = np.roll(ids, 1)
        previous_ids[words.offsets[:-1][words.lengths > 0]] = self.size - 1
        return Ragged(previous_ids * self.size + ids, words.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic language models with their logistic calibration parameters."""

    vocabulary: Vocabulary
    models: ClassModels
    slope: float = 0.0
    intercept: float = 0.0

    def ratio_per_word(self, texts: Ragged) -> np.ndarray:
        """Return each lowercased text's length-normalized toxic/non-toxic log-likelihood ratio."""
        bigrams = self.vocabulary.bigrams(texts)
        word_counts = bigrams.lengths
        p_non_toxic, p_toxic = self.models.probabilities(bigrams.values)
        log_ratios = np.bincount(
            bigrams.row_of_values(), np.log(p_toxic / p_non_toxic), len(word_counts)
        )
        return log_ratios / (word_counts + PRIOR_WORDS)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 500_000
) -> ToxicityModel:
    """Train both models on documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    `max_examples` caps the label sample, which is broadcast. The models retain every eligible term
    and every observed bigram of those terms. Duplicates and near-duplicates count as one example.
    Null ids and labels are ignored, and conflicting labels resolve to toxic. If either class has
    no words, nothing can be learned and the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("bigint")).alias("toxic"))
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, max_examples, "doc_id"))
    examples = _deduplicate_examples(
        docs.select("doc_id", _lowercase_bytes("text")).join(sampled_labels, "doc_id")
    )
    vocabulary = _choose_vocabulary(examples)
    if vocabulary is None:
        empty_vocab = Vocabulary(HashIndex(np.zeros(0)))
        uniform_models = fit_class_models(
            np.zeros(0, np.int64), np.zeros((2, 0)), empty_vocab.size
        )
        return ToxicityModel(empty_vocab, uniform_models)
    bigrams, counts = _count_bigrams(examples, vocabulary)
    models = fit_class_models(
        bigrams, counts, vocabulary.size, unknown=vocabulary.terms.size
    )
    calibration = _calibrate(
        score_toxicity(examples, ToxicityModel(vocabulary, models))
    )
    return ToxicityModel(vocabulary, models, *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add the per-word `log_ratio` and the toxicity probability `score` of each full text.

    Scores depend only on the text, so identical texts score the same and no shuffle is needed.
    Null or empty text has a ratio of 0, and a score can exceed 0.5 only if the ratio is positive.
    Existing `log_ratio` and `score` columns are replaced; all other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        ratios = broadcast_model.value.ratio_per_word(Ragged.of_bytes(texts))
        logits = (
            broadcast_model.value.slope * _scale_log_ratios(ratios)
            + broadcast_model.value.intercept
        )
        logits = np.where(ratios > 0, logits, np.minimum(logits, 0))
        return {"log_ratio": ratios, "score": sigmoid(logits)}

    return with_computed(
        docs,
        _lowercase_bytes(text),
        score_batch,
        {"log_ratio": "double", "score": "double"},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, with their columns unchanged."""
    scored_df = score_toxicity(
        docs.select(struct("*").alias("row")), model, text="row.text"
    )
    return scored_df.filter(col("score") < threshold).select("row.*")


def _scale_log_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.arcsinh(ratios / RATIO_SCALE)


def _lowercase_bytes(column: str) -> Column:
    return lower(col(column).cast("string")).cast("binary").alias("text")


def _hash_terms(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Tokenize each text into alphanumeric words and return the word and stem hashes."""
    classes = byte_classes(texts.values)
    starts, lengths = word_spans(texts, (classes == LETTER) | (classes == NUMBER))
    words = hash_spans(texts.values, starts.values, lengths)
    stems = words.copy()
    long_indices = np.flatnonzero(lengths > STEM_BYTES)
    stems[long_indices] = hash_spans(
        texts.values,
        starts.values[long_indices],
        np.full(len(long_indices), STEM_BYTES),
    )
    return Ragged(words, starts.offsets), stems


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Materialize one example per label and MinHash, which near-duplicates usually share."""

    def compute_signatures(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles = shingle_sets(Ragged.of_bytes(texts), 5)
        min_hashes = np.append(shingles.values.view(np.int64), 0)[shingles.offsets[:-1]]
        return {"signature": min_hashes * (shingles.lengths > 0)}

    hashed_df = with_computed(
        examples, col("text"), compute_signatures, {"signature": "bigint"}
    )
    window = Window.partitionBy("signature", "toxic")
    row_number = F.row_number().over(window.orderBy(xxhash64("text")))
    return store(
        hashed_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("toxic", "text")
    )


def _iter_texts_by_class(batches: Batches) -> Iterator[tuple[int, Ragged]]:
    for batch in chunk_batches(batches, "text"):
        for label in (0, 1):
            yield label, Ragged.of_bytes(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            )


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency and whole-word count per chunk and class.

    For a stem, a document is counted once for each of its distinct words with that stem.
    """
    for label, texts in _iter_texts_by_class(batches):
        words, stems = _hash_terms(texts)
        encoded = pa.array(
            np.append(words.values, stems).view(np.int64)
        ).dictionary_encode()
        word_codes, stem_codes = (
            encoded.indices.to_numpy().astype(np.int64).reshape(2, len(stems))
        )
        n_terms = len(encoded.dictionary)
        word_to_stem = np.arange(n_terms)
        word_to_stem[word_codes] = stem_codes
        doc_terms = np.sort(word_codes << 32 | words.row_of_values())
        doc_terms = doc_terms[run_start_mask(doc_terms)] >> 32
        doc_terms = np.append(
            doc_terms, word_to_stem[doc_terms][word_to_stem[doc_terms] != doc_terms]
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": np.full(n_terms, label),
                "documents": np.bincount(doc_terms, minlength=n_terms),
                "words": np.bincount(word_codes, minlength=n_terms),
            }
        )


def _choose_vocabulary(examples: DataFrame) -> Vocabulary | None:
    """Select frequent words and terms associated with toxicity. Return None if a class is empty."""
    schema = "term bigint, toxic bigint, documents bigint, words bigint"
    aggregations = {
        "documents": F.sum("documents"),
        "toxic_documents": F.sum(col("documents") * col("toxic")),
        "words": F.sum("words"),
        "toxic_words": F.sum(col("words") * col("toxic")),
    }
    by_term = map_batches(examples, _count_terms, schema).groupBy("term")
    term_counts = store(
        by_term.agg(*(column.alias(name) for name, column in aggregations.items()))
    )
    n_docs, n_toxic_docs, n_words, n_toxic_words = term_counts.agg(
        *map(F.sum, aggregations)
    ).first()
    if not n_toxic_words or n_toxic_words == n_words:
        return None

    def g_contribution(observed: Column, class_share: float) -> Column:
        expected = col("documents") * class_share
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    toxic_share = n_toxic_docs / n_docs
    toxic_count = col("toxic_documents")
    g_statistic = g_contribution(toxic_count, toxic_share) + g_contribution(
        col("documents") - toxic_count, 1 - toxic_share
    )
    is_toxic_term = (toxic_count > toxic_share * col("documents")) & (
        g_statistic >= SIGNIFICANCE
    )
    n_minority_words = min(n_toxic_words, n_words - n_toxic_words)
    is_frequent = (col("words") / n_words) ** 2 * n_minority_words >= CONTEXT_BIGRAMS
    eligible_terms = term_counts.filter(is_frequent | is_toxic_term).select("term")
    return Vocabulary(HashIndex(np.sort(eligible_terms.toArrow()["term"].to_numpy())))


def _count_bigrams(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed bigrams and a count matrix indexed by class and bigram."""

    def count_partition(batches: Batches) -> Batches:
        for label, texts in _iter_texts_by_class(batches):
            unique_bigrams, counts = np.unique(
                vocabulary.bigrams(texts).values, return_counts=True
            )
            class_counts = {"ordinary": counts * (1 - label), "toxic": counts * label}
            yield pa.record_batch({"bigram": unique_bigrams} | class_counts)

    partial_counts = map_batches(
        examples, count_partition, "bigram bigint, ordinary bigint, toxic bigint"
    )
    totals = (
        partial_counts.groupBy("bigram")
        .sum("ordinary", "toxic")
        .toArrow()
        .sort_by("bigram")
    )
    bigrams, *counts = (column.to_numpy() for column in totals.columns)
    return bigrams, np.array(counts)


def _calibrate(scored_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of the log ratios and return the slope and intercept."""
    histogram = scored_df.groupBy(
        F.round("log_ratio", 3).alias("ratio"), "toxic"
    ).count()
    sorted_bins = histogram.toArrow().sort_by(
        [("ratio", "ascending"), ("toxic", "ascending")]
    )
    ratios, labels, counts = (column.to_numpy() for column in sorted_bins.columns)
    targets = np.where(
        labels, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )
    features = np.column_stack([_scale_log_ratios(ratios), np.ones(len(ratios))])
    return tuple(
        fit_logistic(features, targets, counts, np.zeros(2), ridge=1e-6).tolist()
    )
