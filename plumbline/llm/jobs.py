"""Jobs that each apply one corpus operator to a whole table with production settings.

When an operator's output is as large as the corpus, the job reports counts and digests instead, so
that runs or implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from plumbline.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    main_text,
    packing,
    pii,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from plumbline.llm.pii_kinds import KINDS
from plumbline.llm.tables import read_corpus_table
from plumbline.llm.tasks import store, utf8
from plumbline.operators.skew import lookup_join

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, source_dir, "pages")
    model = main_text.train_extractor(main_text.label_by_markup(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars
    )


def fingerprint_corpus(
    spark: SparkSession, source_dir: str, *, radius: int = 3
) -> DataFrame:
    """Compute each document's SimHash and count its neighbours within Hamming distance `radius`."""
    fingerprints = store(
        simhash.fingerprint_documents(read_corpus_table(spark, source_dir, "documents"))
    )
    neighbour_counts = simhash.count_neighbours(fingerprints, radius, blocks=radius + 3)
    return lookup_join(fingerprints, neighbour_counts, ["fingerprint"]).select(
        "doc_id", "fingerprint", "n_near"
    )


def group_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95, and flag one per group to keep."""
    return embedding_dedup.group_near_vectors(
        read_corpus_table(spark, source_dir, "embeddings")
    )


def measure_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all bytes covered by a repeated 400-byte substring, and report counts and a digest.

    Fifty words are often shorter than 400 bytes, so `n_passages` and `n_passage_bytes` measure all
    repeated passages of over 50 words or at least 400 bytes.
    """

    def sum_span_bytes(spans_col: str) -> Column:
        total = aggregate(
            spans_col, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        )
        return total.cast("bigint")

    with_repeats = repeats.find_repeats_and_passages(
        read_corpus_table(spark, source_dir, "documents")
    )
    return with_repeats.select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        sum_span_bytes("repeats").alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(repeats.remove_byte_spans(utf8("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
        size("passages").cast("bigint").alias("n_passages"),
        sum_span_bytes("passages").alias("n_passage_bytes"),
    )


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have Jaccard similarity >= 0.75."""
    return jaccard.group_near_duplicates(
        read_corpus_table(spark, source_dir, "documents")
    )


def tokenize_documents(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and decoded bytes."""
    tokenizer = bpe.load_tokenizer(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(
        read_corpus_table(spark, source_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit bin packing."""
    return pack_for_training(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_dir
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's placement, using the training vocabulary and sequence length."""
    tokenizer = bpe.load_tokenizer(TRAINING_VOCABULARY, tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer, END_OF_DOCUMENT_ID, packing.Capacity(1024)
    )


def shard_documents(
    spark: SparkSession, source_dir: str, *, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards with equal row counts, and return each one's shard and slot.

    `size` is the text's byte length plus a separator. `law` is the sharding strategy: equal row
    counts. With this strategy, adding a shard reassigns all rows, so `grown_shard` is null.
    """
    manifest = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, ["doc_id"], shards, seed=seed).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out from training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, source_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, source_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        read_corpus_table(spark, source_dir, "documents"), labels
    )


def locate_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the base PII kinds."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind_name: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind_name)
        return size(matching_spans).cast("bigint").alias(f"n_{kind_name}")

    docs = read_corpus_table(spark, source_dir, "documents")
    return pii.find_personal_data(docs, pii.train_span_model(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.is_base),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


JOBS = (
    extract_articles,
    fingerprint_corpus,
    group_similar_embeddings,
    measure_repeats,
    group_similar_documents,
    tokenize_documents,
    pack_sequences,
    shard_documents,
    score_toxic_documents,
    locate_personal_data,
)
