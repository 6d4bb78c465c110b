"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove long repeated passages, mask PII,
and tokenize and pack the result. Each stage writes its output as Parquet to the shared checkpoint
directory and the next stage reads it back, so losing an executor only reruns tasks of the current
stage. Only the final stage's files are retained after the run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from plumbline.llm import jaccard, jobs, pii, repeats, toxicity
from plumbline.llm.tables import read_corpus_table
from plumbline.llm.tasks import store
from plumbline.sources.scratch import passing_results


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with toxicity below 0.7, using models trained on the labelled data in `sf_dir`.

    Rows are scored independently and returned unchanged. Null and empty texts are kept. If the
    labels do not cover both classes, all rows are kept.
    """
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, unchanged.

    Rows with no words or no id are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage of over 50 words or at least 400 bytes.

    No rows are dropped, even if their text becomes empty, as it does for duplicate rows. Null text
    stays null.
    """
    return _with_n_chars(repeats.remove_passages(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags, using a span model trained on the input documents.

    No rows are dropped, and null text stays null.
    """
    return _with_n_chars(pii.mask_personal_data(docs, pii.train_span_model(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence.

    Null or empty text yields only the end token. Columns other than id and text are ignored.
    """
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with passing_results() as pipeline_outputs:
        for _, stage in STAGES:
            with passing_results() as stage_outputs:
                stage_outputs.append(docs := store(stage(spark, docs, sf_dir)))
        pipeline_outputs.append(docs)
    return docs


def _with_n_chars(docs: DataFrame) -> DataFrame:
    """Set `n_chars` to the length of the text, or 0 if the text is null."""
    return docs.withColumn("n_chars", coalesce(length("text"), lit(0)).cast("bigint"))
