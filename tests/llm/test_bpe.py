import base64
import os
import random
import sys
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from plumbline.llm import bpe, jobs
from plumbline.llm.arrays import Ragged
from plumbline.llm.pretokenize import LETTER, NUMBER, SPACE, byte_classes, piece_starts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_arrow_strings,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    get_executed_plan,
    get_generated_source_dir,
    read_source_records,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("'''  \n\tstrevmldS1!é\xa0　\x85中🍕\x00", max_size=14), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(jobs.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def library():
    vocab_bytes = (
        Path(os.environ["TOKENIZER_DIR"]) / jobs.MULTILINGUAL_VOCABULARY
    ).read_bytes()
    ranks = {
        base64.b64decode(token): int(n)
        for token, n in map(bytes.split, vocab_bytes.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(tokenizer, texts):
    return (
        tokenizer.encode(Ragged.of_bytes(to_arrow_strings(texts)))
        .to_lists()
        .to_pylist()
    )


def adversarial_texts():
    rng = random.Random(1)
    runs = [
        unit * count
        for unit in ("a", " ", "é", "10", "-", "\n")
        for count in (63, 64, 65, 3000)
    ]
    noise = ["".join(rng.choices("abcdefgh", k=size)) for size in (2, 30, 64, 65, 5000)]
    return [*runs, *noise, "it's <|endoftext|> they'LL 'tis", prose(rng, 3000)]


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXTS)
def test_piece_starts_match_pretokenizer_regex(texts):
    lengths = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    starts = piece_starts(Ragged.of_bytes(to_arrow_strings(texts)))
    assert starts.tolist() == [0, *accumulate(lengths)][:-1]


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    text = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    data = Ragged.of_bytes(to_arrow_strings([text])).values
    assert data[byte_classes(data) == kind].tolist() == matcher.encode_ordinary(text)


def test_rank_file_encoding_matches_tiktoken_regardless_of_cache_state(
    tokenizer, library, monkeypatch
):
    texts = adversarial_texts()
    for capacity in (bpe.CACHED_PIECES, bpe.CACHED_PIECES, 50, 50):
        monkeypatch.setattr(bpe, "CACHED_PIECES", capacity)
        assert encode_texts(tokenizer, texts) == list(
            map(library.encode_ordinary, texts)
        )


def test_json_model_encoding_matches_huggingface_tokenizers():
    path = Path(os.environ["TOKENIZER_DIR"]) / jobs.TRAINING_VOCABULARY
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    hf_tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in hf_tokenizer.encode_batch(
            adversarial_texts(), add_special_tokens=False
        )
    ]
    assert (
        encode_texts(bpe.load_tokenizer(jobs.TRAINING_VOCABULARY), adversarial_texts())
        == expected
    )


def test_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer("word_bpe_49k.json")


def test_round_trips_edge_case_rows_and_long_text(spark, tokenizer, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(2), 400_000)]),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "IDS", "offsets", "decoded", "_computed"
    )
    actual = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert_rows([(row.doc_id, row.text) for row in actual], rows)
    for row in actual:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert (
            row.decoded == (row.text or "").encode() and row["_computed"] == "clutter"
        )
        token_lengths = map(len, library.decode_tokens_bytes(row.ids))
        assert row.offsets == [0, *accumulate(token_lengths)][:-1]


def test_offsets_support_decoding_a_byte_range(spark, tokenizer):
    encoded_df = bpe.encode(documents(spark, [(1, "one two three four")]), tokenizer)
    sliced_df = encoded_df.select(
        bpe.slice_ids_for_byte_range(lit(5), lit(10)).alias("ids")
    )
    assert bpe.decode(sliced_df, tokenizer).first().decoded == b" two three"


def test_handles_empty_input_and_rejects_unknown_token_id(spark, tokenizer):
    def decode_ids(*id_lists):
        ids_df = spark.createDataFrame(
            pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
        )
        return [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()]

    assert decode_ids(None, [], [None]) == [b""] * 3 and decode_ids() == []
    assert bpe.encode(documents(spark, []), tokenizer).count() == 0
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids([10**6])


def test_tokenize_job_matches_tiktoken_without_shuffle(spark, library):
    expected = []
    source = get_generated_source_dir("sf0.001")
    for doc in read_source_records(source, "documents"):
        ids = library.encode_ordinary(doc["text"])
        texts = [",".join(map(str, ids)), doc["text"]]
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    report_df = jobs.tokenize_documents(spark, source)
    assert_rows(report_df, expected)
    assert "Exchange" not in get_executed_plan(report_df)
