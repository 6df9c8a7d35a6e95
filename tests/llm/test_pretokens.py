"""Texts are cut where the tokenizer libraries cut them, for every character there is."""

import os

import tiktoken
from tokenizers import Tokenizer

from viewlog.llm import bpe, pretokens, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def differing():
    """Characters on which the libraries and Python's ``regex`` disagree."""
    return pretokens._patterns()[2].findall(pretokens._every_character())


def cut_by_library(text):
    """Pieces from the offsets that the other library reports."""
    pieces = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").pre_tokenizer.pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]


def test_every_character_is_cut_as_by_the_library():
    everything = pretokens._every_character()
    for form in ("{}", "!{}", "a{}", "1{}", " {}"):
        text = " ".join(form.format(c) for c in everything[::7] + "".join(differing()))
        assert pretokens.pre_tokenise(text) == cut_by_library(text)


def test_ids_do_not_depend_on_the_length_of_a_text(spark):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    whole = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    odd = "".join(f"!{c}1{c}a{c} {c}{c}" for c in differing())
    texts = [odd[:900], odd[:60_000], odd]
    assert len(odd) > 2 * bpe.CHUNK_CHARS
    got = bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect()
    assert all(r.token_ids == whole.encode_ordinary(r.text) for r in got)


def test_counts_of_characters_that_are_seen_differently():
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for text in ("".join(f"!{c}1{c}a{c} {c}" for c in differing()), "!՘", "plain"):
        assert token_counts.counter(path)(text) == len(library.encode(text, add_special_tokens=False).ids)
