"""Text quality scores from random-indexing word vectors and a small network.

Every text gets a fixed random direction, and a word's vector is the sum of the
directions of all texts that use it: words of the same kind of text end up
close together, without any matrix being factorised.  A document is the mean of
its words' vectors.  A two-layer network, trained on a bounded number of
labelled texts, turns that mean into a probability, and a temperature fitted
on rows that the network has not seen calibrates it.

Word vectors are gathered from the whole corpus.  Words are hashed into
``BUCKETS``, so the table of vectors has the same size for any corpus.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.network import TwoLayerNet, bounded_sample, sigmoid

SAMPLE_ROWS = 12_000
BUCKETS = 1 << 14
WIDTH = 48
#: Distinct random directions; texts share them by hash.
DIRECTIONS = 1 << 12
REMEMBERED_WORDS = 400_000
_ORDINARY = ".,;:?!\"'()"
_MARKS = _ORDINARY + "#$%&*|=<>{}[]~^_/\\+-@"
#: Bucket that stands for "the same word again".
REPEATED = 0


class WordBuckets(dict):
    """Bucket of each word: its letters in lower case, or its marks where those are unusual."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        marks = word[len(word.rstrip(_MARKS)) :]
        form = word.strip(_ORDINARY).lower() if len(marks) < 2 and marks in _ORDINARY else f" {marks.strip('.,')}"
        self[word] = bucket = 1 + zlib.crc32(form.encode("utf-8", "replace")) % (BUCKETS - 1)
        return bucket


def text_buckets(text: str | None, known: WordBuckets) -> np.ndarray:
    """The bucket of each word of a text, and one more for each word that repeats the one before."""
    found = np.fromiter(map(known.__getitem__, (text or "").split()), np.int32)
    again = int((found[1:] == found[:-1]).sum())
    return np.concatenate([found, np.full(again, REPEATED, np.int32)])


def word_vectors(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, summed over every row of ``texts``.

    Each task adds up its own texts first, so a task sends at most one row per
    bucket, and the driver gets at most ``BUCKETS`` rows.
    """
    columns = [f"v{i}" for i in range(WIDTH)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.random.default_rng(0)
        directions = draw.choice(np.array([-1, 0, 1], np.float32), (DIRECTIONS, WIDTH), p=[0.1, 0.8, 0.1])
        known, sums, uses = WordBuckets(), np.zeros((BUCKETS, WIDTH), np.float32), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch.iloc[:, 0]:
                used = np.unique(text_buckets(t, known))
                sums[used] += directions[zlib.crc32(used.tobytes()) % DIRECTIONS]
                uses[used] += 1
        used = np.flatnonzero(uses)
        yield pd.DataFrame(sums[used], columns=columns).assign(bucket=used, uses=uses[used])

    schema = ", ".join(f"{c} float" for c in columns) + ", bucket int, uses long"
    rows = (
        texts.select(text).mapInPandas(add_up, schema)
        .groupBy("bucket").agg(F.sum("uses").alias("uses"), *(F.sum(c).alias(c) for c in columns)).toPandas()
    )
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    if len(rows):
        sums, uses = rows[columns].to_numpy(np.float64), rows.uses.to_numpy(np.float64)[:, None]
        sums -= uses * (sums.sum(0) / uses.sum())  # what all words have in common says nothing
        vectors[rows.bucket] = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)
    return vectors


@dataclasses.dataclass
class QualityModel:
    """Word vectors, network and temperature; without a network every text gets the ``base`` rate."""

    vectors: np.ndarray
    base: float
    network: TwoLayerNet | None = None
    temperature: float = 1.0

    def pool(self, text: str | Column) -> Column:
        """Mean word vector of a text, with the logarithm of its length."""
        vectors = self.vectors

        @F.pandas_udf("array<float>")
        def pooled(texts: pd.Series) -> pd.Series:
            known = WordBuckets()
            return pd.Series(list(_pool(texts, vectors, known)), dtype=object)

        return pooled(text)

    def score(self, text: str | Column) -> Column:
        """Probability that a text is of good quality; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def good(texts: pd.Series) -> pd.Series:
            if model.network is None:
                return pd.Series(np.full(len(texts), model.base))
            rows = np.array(_pool(texts, model.vectors, WordBuckets())).reshape(len(texts), -1)
            return pd.Series(sigmoid(model.network.logits(rows) / model.temperature))

        return good(text)


def _pool(texts: pd.Series, vectors: np.ndarray, known: WordBuckets) -> list[np.ndarray]:
    out = []
    for text in texts:
        used = text_buckets(text, known)
        mean = vectors[used].mean(0) if len(used) else np.zeros(vectors.shape[1], np.float32)
        out.append(np.append(mean, np.float32(np.log1p(len(used)))))
    return out


def train_network(rows: np.ndarray, good: np.ndarray, epochs: int = 60) -> tuple[TwoLayerNet, float]:
    """Network and temperature; every fifth row is kept for the temperature."""
    draw = np.random.default_rng(0)
    kept = np.arange(len(rows)) % 5 == 4
    inputs, wanted = rows[~kept], good[~kept]
    network = TwoLayerNet(inputs, hidden=32)
    for epoch in range(epochs):
        for part in np.array_split(draw.permutation(len(inputs)), max(1, len(inputs) // 128)):
            slope = (sigmoid(network.logits(inputs[part])) - wanted[part]) / len(part)
            network.step(inputs[part], slope, rate=0.01 * (1 - epoch / epochs) + 1e-4, decay=1e-3)
    logits, wanted = network.logits(rows[kept]), good[kept]
    temperatures = np.geomspace(0.25, 8, 41)
    losses = [(np.logaddexp(0, logits / t) - wanted * logits / t).mean() for t in temperatures]
    return network, float(temperatures[int(np.argmin(losses))])


def fit(corpus: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model with word vectors from all of ``corpus`` and a network from ``labelled`` texts.

    At most ``sample_rows`` labelled rows are used, chosen by the hash of
    ``key``; rows without a label are left out.  With fewer than ten of them, or
    with one label only, the model gives every text the share of good ones.
    """
    model = QualityModel(word_vectors(corpus, text), 0.5)
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("double").alias("good")
    )
    sample = bounded_sample(rows.select("key", "good", model.pool("text").alias("x")), "key", sample_rows).toPandas()
    if len(sample):
        model.base = float(sample.good.mean())
    if len(sample) >= 10 and sample.good.nunique() > 1:
        model.network, model.temperature = train_network(np.array(sample.x.tolist()), sample.good.to_numpy())
    return model
