"""Token counts with a cache of texts that were counted before.

A count is stored under the digest of the text and that of the tokenizer's
file, so a new tokenizer never reads old counts.  Only texts that the cache
lacks are encoded, each distinct one once, and their counts are appended.

The text is counted as it is: normalising belongs to the tokenizer, and only
null is first made the empty text.
"""

from __future__ import annotations

import functools
import hashlib

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlog.llm.pretokens import pre_tokenise
from viewlog.sources.storage import path_exists

REMEMBERED_PIECES = 400_000
CACHE = "tokenizer string, digest string, n_tokens long"


class PieceCounts(dict):
    """Tokens of each piece of text, counted once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = count = len(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        return count


class ByteLevelCounter:
    """Counts for byte-level BPE: its pieces repeat so often that most are known already."""

    def __init__(self, tokenizer: Tokenizer):
        self._pieces = PieceCounts(tokenizer)
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __call__(self, text: str) -> int:
        parts = self._special.split(text) if self._special else [text]
        return len(parts) - 1 + sum(sum(map(self._pieces.__getitem__, pre_tokenise(part))) for part in parts)


def _pieces_are_separate(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer is plain byte-level BPE, without options that look beyond a piece."""
    before = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and type(before).__name__ == "ByteLevel" and before.use_regex and not before.add_prefix_space
        and not any(t.lstrip or t.rstrip or t.single_word for t in added)
    )


@functools.lru_cache(2)
def counter(path: str):
    """A function from a text to its number of tokens, without begin and end tokens."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text, num_threads=1))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _pieces_are_separate(tokenizer):
        return ByteLevelCounter(tokenizer)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version: one row per digest."""
    if path_exists(spark, cache_dir):
        stored = spark.read.schema(CACHE).parquet(cache_dir)
    else:
        stored = spark.createDataFrame([], CACHE)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``n_tokens``; counts new to ``cache_dir`` are added there first.

    Rows with the same text, nulls and empty texts among them, share one count.
    Two runs at once may both add a text; the counts are equal, and one is used.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(content, 256)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(tokenizer_path)).astype("int64")

    misses = (
        docs.select(digest.alias("digest"), content.alias("text"))
        .dropDuplicates(["digest"])
        .join(read_cache(spark, cache_dir, version), "digest", "left_anti")
    )
    misses.select(F.lit(version).alias("tokenizer"), "digest", tokens("text").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_dir)
    known = read_cache(spark, cache_dir, version).select(
        F.col("digest").alias("_text_digest"), F.col("n_tokens").alias("_text_tokens")
    )
    counted = docs.withColumn("_text_digest", digest).join(known, "_text_digest", "left")
    return counted.withColumn("n_tokens", F.col("_text_tokens")).drop("_text_digest", "_text_tokens")
