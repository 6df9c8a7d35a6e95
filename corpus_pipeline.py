"""From raw documents to token ids: the stages of the training corpus, in their order.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last one adds the token ids.
:func:`run` stores the result of every stage, so a lost executor or a failed
stage never costs more than that stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm import bpe, decontamination, near_duplicates, pii
from viewlog.llm.queries import quality_model, tokenizer_file
from viewlog.sources.workspace import new_work_dir

#: Documents with a lower probability of good quality are rejected.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score("text") >= LEAST_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``token_ids`` and ``n_tokens``; ``text`` is what the ids decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = bpe.encode(docs, ranks).withColumn("n_tokens", F.size("token_ids"))
    return tokens.withColumn("text", bpe.decode("token_ids", ranks).cast("string"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
