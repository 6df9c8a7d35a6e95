"""Counts equal the tokenizers' own, and known texts are not counted again."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from viewlog.llm import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
TEXTS = [None, "", "a<|endoftext|>b <|endoftext|>", " two  words\n", "née 漢字 🙂", "it's " * 30_000, "same", "same"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_and_cache(spark, scratch, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        own = lambda t: len(model.encode(t))
    else:
        model = Tokenizer.from_file(path)
        own = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, digest string")
    for part in (docs.where("doc_id < 4"), docs, docs):
        got = token_counts.count_tokens(part, path, scratch).collect()
        assert len(got) == part.count()
        assert all(r.n_tokens == own(r.text or "") and r.digest == "x" for r in got)
    assert spark.read.parquet(scratch).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(docs.limit(0), path, scratch).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 '\n\tsrelv!é漢<|>", max_size=60) | st.text(max_size=30))
def test_byte_level_counter_equals_the_library(text):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    for t in (text, text + "<|endoftext|>" + text):
        assert token_counts.counter(path)(t) == len(LIBRARY.encode(t, add_special_tokens=False).ids)
