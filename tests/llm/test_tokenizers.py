"""Test byte-level BPE and token counts against the reference libraries, tiktoken and SentencePiece."""

import hashlib
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlgraph.llm import byte_bpe, queries, token_counts
from crawlgraph.llm.perfect_hash import PerfectHash
from crawlgraph.llm.piece_model import load_piece_model
from crawlgraph.llm.tables import tokenizer_path
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TRICKY_TEXTS_STRATEGY = st.lists(
    st.text("  \n\t''strevmld1é▁.\u00a0\u2003漢", max_size=24) | st.text(max_size=24),
    min_size=1,
    max_size=8,
)
LONG_TEXTS = [
    "a" * 30_000,
    " " * 30_000 + "x",
    "ab" * 700,
    "word " * 50_000,
    "".join(random.Random(0).choices("eth", k=9000)),
]
FAST_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_bpe._Encoder(vocabulary)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def counter():
    return token_counts._TokenCounter(
        load_piece_model(tokenizer_path(queries.PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def library_count():
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return lambda text: len(processor.encode(text or ""))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 2, 3000])
def test_hash_is_minimal_and_perfect(count):
    keys = pa.array(
        [b"\0" * (i % 3) + b"%d" % (i // 3) for i in range(count)], pa.large_binary()
    )
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(table.find(keys)) == list(range(count))
    assert set(table.find(pa.array([b"", b"x", b"0\0"], pa.large_binary()))) == {-1}


@FAST_SETTINGS
@given(TRICKY_TEXTS_STRATEGY)
def test_pre_tokenize_matches_split_pattern(texts):
    # The regex package recognizes letters that are newer than the tokenizer's Unicode tables.
    assume(all(unicodedata.category(character) != "Cn" for character in "".join(texts)))
    pieces, offsets = byte_bpe.pre_tokenize(pa.array(texts))
    actual = [
        [piece.decode() for piece in part]
        for part in np.split(np.array(pieces.to_pylist(), object), offsets[1:-1])
    ]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts]


@FAST_SETTINGS
@given(TRICKY_TEXTS_STRATEGY)
def test_ids_and_counts_match_reference_on_arbitrary_text(
    encoder, library_ids, counter, library_count, texts
):
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_ids_and_counts_match_reference_across_unicode(
    encoder, library_ids, counter, library_count
):
    texts = [
        f"a{chr(codepoint)}'s {chr(codepoint)}1"
        for codepoint in range(0, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_ids_do_not_depend_on_encoder_cache(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 50)
    for text in ("zorblat quuxify", "quuxify", "zorblat frobnitz", "frobnitz"):
        assert encoder(pa.array([text])).to_pylist() == [library_ids(text)]


def test_handles_edge_case_long_and_duplicate_texts(
    spark, vocabulary, library_ids, counter, library_count
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
    ids = byte_bpe.encode("text", vocabulary)
    columns = (
        ids,
        byte_bpe.decode(ids, vocabulary),
        token_counts.count_tokens("text", counter.model),
    )
    expected = [
        (library_ids(text), (text or "").encode(), library_count(text))
        for text in texts
    ]
    assert_same_rows(
        with_conflicting_columns(documents(spark, texts)).select(*columns), expected
    )
    assert documents(spark, []).select(*columns).collect() == []


def test_invalid_utf8_is_read_as_replacement_character(spark, vocabulary, library_ids):
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    assert spark.range(1).select(byte_bpe.encode(invalid_utf8, vocabulary)).first()[
        0
    ] == library_ids("a\ufffdb")


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    assert rows(ids_df.select(byte_bpe.decode("ids", vocabulary))) == [
        (b"ab",),
        (b"",),
        *[(None,)] * 4,
    ]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="is not BPE"):
        load_piece_model(str(tmp_path / "empty.model"))


def test_token_round_trip_matches_reference_on_corpus(spark, data_dir, library_ids):
    expected = [
        (
            row["doc_id"],
            len(ids := library_ids(row["text"])),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"] or ""),
        )
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


def test_document_sizes_match_reference_on_corpus(spark, data_dir, library_count):
    expected = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            (count := library_count(row["text"])),
            count > 4096,
        )
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(queries.document_sizes(spark, data_dir), expected)
