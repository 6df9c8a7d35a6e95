"""The corpus operations applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm import (
    bpe,
    decontamination,
    hamming,
    near_duplicates,
    pii,
    quality,
    sharding,
    token_counts,
    toxicity,
    urls,
    warc,
)
from viewlog.llm.network import bounded_sample
from viewlog.sources.workspace import new_work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, and where it stands (``kind:start:end``)."""
    base = ("email", "ip", "card", "phone")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = _table(spark, data_dir, "documents").select("doc_id", pii.spans("text").alias("found"))
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def _held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold whose labels no model sees; false without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model of a corpus, from the confirmed toxic texts outside the held-out quarter of the labels.

    All other texts count as unlabelled, whether they have a label or not.
    """
    known = labels.where("toxic is not null").where(~_held_out("doc_id", 4, 2))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    confirmed = known.where("toxic = 1").select("doc_id")
    # Only ids are joined; the texts stay where they are until it is known which few are needed.
    ids = docs.select("doc_id")
    toxic, other = ids.join(confirmed, "doc_id", "left_semi"), ids.join(confirmed, "doc_id", "left_anti")
    # Of the toxic texts that the whole corpus should hold, the confirmed ones are not among the others.
    share, rest, found = known.agg(F.avg("toxic")).first()[0] or 0.0, other.count(), toxic.count()
    prior = (share * (rest + found) - found) / max(rest, 1)
    chosen = (F.broadcast(bounded_sample(side, "doc_id", toxicity.SAMPLE_ROWS)) for side in (toxic, other))
    return toxicity.fit(*(docs.join(few, "doc_id") for few in chosen), min(max(prior, 0.001), 0.9))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned outside the held-out quarter of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    score = model.score("text")
    return docs.select("doc_id", _held_out("doc_id", 4, 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Quality model of a corpus, trained outside the held-out fifth of the labels."""
    known = labels.where("quality is not null").where(~_held_out("doc_id", 5, 0))
    known = bounded_sample(known.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", quality.SAMPLE_ROWS)
    return quality.fit(docs, docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned outside the held-out fifth of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_model(docs, _table(spark, data_dir, "labels")).score("text")
    return docs.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


#: Host, path and verdict of the rules that pages are judged by.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule for its host and path."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return urls.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    cache = new_work_dir(spark, "token-counts")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which documents that contaminates."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, _table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    found = near_duplicates.find_groups(_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives, in the order of url and capture.

    The table holds no capture times; page numbers stand in for them, one second each.
    """
    pages = _table(spark, data_dir, "pages").withColumn("captured", F.timestamp_seconds("page_id"))
    return warc.archive_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return hamming.nearest(vectors, vectors.where("vec_id % 50 = 0"))


#: Shards that documents are dealt to.
SHARDS = 8


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its slot there, and the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = sharding.place("doc_id", sharding.even_cluster(SHARDS + 1))["shard"]
    placed = sharding.write_shards(docs, "doc_id", sharding.even_cluster(SHARDS), new_work_dir(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        grown.cast("int").alias("grown_shard"), "region", "rack",
    )
