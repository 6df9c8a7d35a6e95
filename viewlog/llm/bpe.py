"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into overlapping chunks and pre-tokenised chunk by chunk.  Two
neighbouring chunks agree on where pre-tokens begin soon after the second one
starts; the chunks are stitched at the first such place, and the pieces between
pre-token boundaries are then encoded one by one.  The result equals encoding
the text in one go, but a very long text is pre-tokenised by many tasks.

Nulls and empty texts give an empty list of ids.  Repeated rows are each
encoded.  An existing column with the output's name is replaced.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.pretokens import PATTERN, pre_tokenise, splitter

#: A pre-token may depend on this many characters behind its end.
LOOKAHEAD = 3
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
#: Rows and bytes that a Python worker gets at a time; texts and ids of a batch are in memory together.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@functools.lru_cache(2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, with the start and length of each token."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    lengths = np.array([len(token) for token in table], np.int64)
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(lengths) - lengths, lengths


def join_bytes(ids: np.ndarray, path: str) -> bytes:
    """The bytes of the tokens ``ids``, one behind the other."""
    if not len(ids):
        return b""
    table, starts, lengths = _token_bytes(path)
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    return table[np.arange(ends[-1]) + np.repeat(starts[ids] - (ends - sizes), sizes)].tobytes()


def cut(text: str, chunk: int, overlap: int) -> list[str]:
    """Chunks that start every ``chunk`` characters and run ``overlap`` characters into the next."""
    return [text[at : at + chunk + overlap] for at in range(0, max(len(text), 1), chunk)]


def stitch(chunks: list[str], lengths: list[np.ndarray], chunk: int) -> list[str]:
    """Pre-tokens of the whole text from those of its overlapping chunks.

    ``lengths`` holds the lengths of each chunk's pre-tokens.  Where two chunks
    share no boundary in their overlap, the text is pre-tokenised onwards from
    the last certain boundary until it meets one of the next chunk's.
    """
    text = "".join(part[:chunk] for part in chunks)
    split, certain = splitter(text), np.zeros(1, np.int64)
    for number, (part, sizes) in enumerate(zip(chunks, lengths, strict=True)):
        start = number * chunk
        found = start + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        if start + len(part) < len(text):  # what touches the cut may look different in the whole text
            found = found[found <= start + len(part) - LOOKAHEAD]
        if number == 0:
            certain = found if len(found) else certain
            continue
        shared = np.intersect1d(certain[np.searchsorted(certain, start) :], found)
        if len(shared):
            meet, walked = shared[0], []
        else:
            meet, walked, known = int(certain[-1]), [], set(found.tolist())
            while meet not in known and len(found) and meet < found[-1]:
                meet = split.match(text, meet).end()
                walked.append(meet)
        certain = np.concatenate([certain[certain < meet], np.array(walked, np.int64), found[found >= meet]])
        certain = np.unique(certain)
    if certain[-1] < len(text):
        tail = int(certain[-1])
        while tail < len(text):
            tail = split.match(text, tail).end()
            certain = np.append(certain, tail)
    bounds = certain.tolist()
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    ids: str = "token_ids",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole text.

    A text of one chunk needs no stitching and is encoded where it lies.  The
    chunks of longer ones are spread over the cluster for pre-tokenising, then
    one row per text gathers them and encodes the pieces.

    Sets the session's Arrow batches to ``BATCH_ROWS`` and ``BATCH_BYTES``, so that
    memory stays bounded where texts are long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    @F.pandas_udf("array<int>")
    def encode_text(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks_path)
        return pd.Series([np.array(encoding.encode_ordinary(t or ""), np.int32) for t in texts], dtype=object)

    @F.pandas_udf("array<string>")
    def chunks_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut(t, chunk_chars, overlap_chars))

    @F.pandas_udf("array<int>")
    def piece_lengths(chunks: pd.Series) -> pd.Series:
        return chunks.map(lambda c: np.fromiter(map(len, pre_tokenise(c)), np.int32))

    @F.pandas_udf("array<int>")
    def encode_chunks(chunks: pd.Series, lengths: pd.Series) -> pd.Series:
        encoding = _encoding(ranks_path)
        pieces = (stitch(list(c), list(n), chunk_chars) for c, n in zip(chunks, lengths, strict=True))
        return pd.Series(
            [np.array([i for p in text for i in encoding._encode_single_piece(p)], np.int32) for text in pieces],
            dtype=object,
        )

    docs = docs.drop(ids)
    one_chunk = F.coalesce(F.length(text) <= chunk_chars, F.lit(True))
    short = docs.where(one_chunk).withColumn(ids, encode_text(text))
    pieces = (
        docs.where(~one_chunk)
        .select(F.monotonically_increasing_id().alias("text_no"), F.struct("*").alias("doc"), F.col(text).alias("text"))
        .select("text_no", "doc", F.posexplode(chunks_of("text")).alias("chunk_no", "chunk"))
        .withColumn("doc", F.when(F.col("chunk_no") == 0, F.col("doc")))
        .repartition("text_no", "chunk_no")
        .withColumn("lengths", piece_lengths("chunk"))
    )
    long = (
        pieces.groupBy("text_no")
        .agg(
            F.first("doc", ignorenulls=True).alias("doc"),
            F.sort_array(F.collect_list(F.struct("chunk_no", "chunk", "lengths"))).alias("parts"),
        )
        .select("doc.*", encode_chunks("parts.chunk", "parts.lengths").alias(ids))
    )
    return short.unionByName(long)


def decode(ids: str | Column, ranks_path: str) -> Column:
    """The bytes that a list of token ids stands for; null for null."""

    @F.pandas_udf("binary")
    def token_bytes(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: None if x is None else join_bytes(x, ranks_path))

    return token_bytes(ids)
