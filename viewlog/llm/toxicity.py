"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody has confirmed that an unlabelled text is clean, so it can't serve as a
negative example.  The share of toxic texts (the class prior) corrects for
that twice: word statistics of clean text are those of unlabelled text less
the toxic share, and the network minimises the non-negative risk estimate of
positive-unlabelled learning, in which the toxic part of the unlabelled rows'
loss is taken off again.

Training uses at most ``SAMPLE_ROWS`` texts of either kind; half of them give the
word statistics, the other half train the network on them.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.network import TwoLayerNet, bounded_sample, sigmoid

SAMPLE_ROWS = 8_000
#: Buckets into which words and word beginnings are hashed.
BUCKETS = 1 << 20
BEGINNINGS = (5, 6, 7)
#: A word counts against a text only if at least this many toxic texts use it.
LEAST_TEXTS = 3
TOP_WORDS = 8
REMEMBERED_WORDS = 400_000
_MARKS = ".,!?#$%&*|;:()[]\"'"


def word_buckets(word: str) -> list[int]:
    """Buckets of a word without outer punctuation, and of its beginnings."""
    word = word.strip(_MARKS).lower()
    forms = [word, *(word[:n] + "~" for n in BEGINNINGS if len(word) > n)]
    return [zlib.crc32(form.encode("utf-8", "replace")) % BUCKETS for form in forms]


def text_features(text: str, weight: Callable[[str], float]) -> np.ndarray:
    """The strongest word weights of a text, and how many and which share of its words have one."""
    weights = np.fromiter(map(weight, text.split()), np.float32)
    if not len(weights):
        weights = np.zeros(1, np.float32)
    count = min(TOP_WORDS, len(weights))
    top = np.zeros(TOP_WORDS)
    top[:count] = np.sort(np.partition(weights, len(weights) - count)[-count:])[::-1]
    over = [weights > level for level in (1, 2, 3)]
    return np.array([
        *top[[0, 1, 3, 7]], *(np.log1p(x.sum()) for x in over), *(100 * x.mean() for x in over),
        weights.mean(), np.log1p(len(weights)),
    ])


class WordWeights(dict):
    """Weight of each word from the bucket table, remembered."""

    def __init__(self, table: np.ndarray):
        super().__init__()
        self._table = table

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = max(self._table[b] for b in word_buckets(word))
        return weight


@dataclasses.dataclass
class ToxicityModel:
    """Word weights by bucket and the network over :func:`text_features`; no network: always the prior."""

    table: np.ndarray
    prior: float
    network: TwoLayerNet | None = None

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxic(texts: pd.Series) -> pd.Series:
            if model.network is None:
                return pd.Series(np.full(len(texts), model.prior))
            weight = WordWeights(model.table).__getitem__
            rows = np.array([text_features(t or "", weight) for t in texts]).reshape(len(texts), -1)
            return pd.Series(sigmoid(model.network.logits(rows)))

        return toxic(text)


def risk_slope(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Derivative of the non-negative positive-unlabelled logistic risk by each logit.

    Where the estimated loss on clean text falls below zero, the network has
    begun to learn the sample by heart, and the step goes the other way.
    """
    p, u = sigmoid(positive), sigmoid(unlabelled)
    clean_risk = np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    as_clean = np.concatenate([-prior * p / len(p), u / len(u)])
    if clean_risk < 0:
        return -as_clean
    return as_clean + np.concatenate([prior * (p - 1) / len(p), np.zeros(len(u))])


def train_network(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 40) -> TwoLayerNet:
    draw = np.random.default_rng(0)
    network = TwoLayerNet(unlabelled, hidden=16)
    batches = max(1, len(unlabelled) // 256)
    for _ in range(epochs):
        p_order, u_order = draw.permutation(len(positive)), draw.permutation(len(unlabelled))
        for p, u in zip(np.array_split(p_order, batches), np.array_split(u_order, batches), strict=True):
            p = p if len(p) else p_order[:1]
            rows = np.vstack([positive[p], unlabelled[u]])
            logits = network.logits(rows)
            network.step(rows, risk_slope(logits[: len(p)], logits[len(p) :], prior), rate=0.01, decay=1e-3)
    return network


def fit(toxic: DataFrame, unlabelled: DataFrame, prior: float, key: str = "doc_id", text: str = "text",
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from confirmed toxic texts and unlabelled ones.

    ``prior`` is the share of toxic texts among the unlabelled.  Of each table
    at most ``sample_rows`` texts are used, one for each ``key``, chosen by its hash.  With
    fewer than four texts on either side there is nothing to learn from, and
    the model gives every text the prior.
    """

    def chosen(texts: DataFrame) -> DataFrame:
        texts = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
        keys = bounded_sample(texts.select("key").distinct(), "key", sample_rows)
        return texts.join(F.broadcast(keys), "key").dropDuplicates(["key"])

    rows = (
        chosen(toxic).withColumn("toxic", F.lit(True)).unionAll(chosen(unlabelled).withColumn("toxic", F.lit(False)))
        .select("toxic", "text", (F.pmod(F.xxhash64("key", F.lit("half")), F.lit(2)) == 0).alias("counted"))
        .persist()
    )

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({b for w in set((t or "").split()) for b in word_buckets(w)}))

    try:
        sizes = {(r.toxic, r.counted): r["count"] for r in rows.groupBy("toxic", "counted").count().collect()}
        if any(sizes.get((a, b), 0) < 2 for a in (True, False) for b in (True, False)):
            return ToxicityModel(np.zeros(1, np.float32), prior)
        counts = (
            rows.where("counted").select("toxic", F.explode(buckets("text")).alias("bucket"))
            .groupBy("bucket").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
            .toPandas()
        )  # at most BUCKETS rows
        by_bucket = np.zeros((2, BUCKETS))
        by_bucket[0, counts.bucket], by_bucket[1, counts.bucket] = counts.toxic, counts.other
        in_toxic = (by_bucket[0] + 0.2) / (sizes[True, True] + 1)
        floor = 0.2 / (sizes[False, True] + 1)
        in_clean = np.maximum(by_bucket[1] / (sizes[False, True] + 1) + floor - prior * in_toxic, floor) / (1 - prior)
        table = np.log(in_toxic / in_clean).astype(np.float32)
        table[by_bucket[0] < LEAST_TEXTS] = np.minimum(table[by_bucket[0] < LEAST_TEXTS], 0)

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            weight = WordWeights(table).__getitem__
            return texts.map(lambda t: text_features(t or "", weight))

        trained = rows.where("not counted").select("toxic", features("text").alias("x")).toPandas()
    finally:
        rows.unpersist()
    inputs = np.array(trained.x.tolist())
    known = trained.toxic.to_numpy(bool)
    return ToxicityModel(table, prior, train_network(inputs[known], inputs[~known], prior))
