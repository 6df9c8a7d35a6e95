"""Encoding by chunks equals encoding whole texts, and decoding restores them."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlog.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD_TEXTS = [
    None, "", " ", "a", "it's we're  x", "  \n\n \t end ", "a" * 100 + " " * 90 + "b'll", "1234" * 30 + "'re" * 30,
    "née ß 漢字かな 🙂🙂‍! 　 x" * 9, "the same", "the same",
]


@pytest.fixture(scope="module")
def whole():
    return tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 '\n\tsrelv!é漢", max_size=120), st.integers(4, 30), st.integers(0, 12))
def test_stitched_pieces_are_those_of_the_whole_text(text, chunk, overlap):
    chunks = bpe.cut(text, chunk, overlap)
    lengths = [np.array([len(p) for p in bpe.pre_tokenise(c)], int) for c in chunks]
    assert bpe.stitch(chunks, lengths, chunk) == bpe.pre_tokenise(text)


@pytest.mark.parametrize("chunk", [16, bpe.CHUNK_CHARS])
def test_ids_equal_the_library_and_decode_to_the_text(spark, whole, chunk):
    rows = [(i, t, "kept", 7) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, text_no string, token_ids int")
    out = bpe.encode(docs, RANKS, chunk_chars=chunk, overlap_chars=4)
    assert out.columns == ["doc_id", "text", "text_no", "token_ids"]
    got = out.withColumn("bytes", bpe.decode("token_ids", RANKS)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.text_no == "kept"
        assert row.token_ids == whole.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert bpe.encode(docs, RANKS).count() == 0


def test_long_runs_without_a_boundary(spark):
    texts = [" " * 200_000 + "x", "a" * 150_000, " " * 65_535 + "x", "\n" * 65_000 + "b c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = bpe.encode(docs, RANKS).select("text", bpe.decode("token_ids", RANKS).alias("bytes")).collect()
    assert sorted(r.text for r in got) == sorted(texts)
    assert all(bytes(r.bytes).decode() == r.text for r in got)
