"""Groups of documents that share most of their word shingles.

1. A document becomes the set of its hashed shingles.  Documents with equal sets
   form one class and are handled as one from there on.
2. MinHash samples are cut into bands; classes that agree on a band are
   candidates.  The samples are also folded into an *odd sketch*, a bitmap of
   parities.  The population count of two sketches' XOR says how many samples
   differ, sharply so where texts are similar, and most candidates end there.
3. What is left falls into small clusters.  Within each, the full sets are
   compared, and pairs at or over the threshold are linked.
4. Documents connected by links, directly or through others, are one group.

With 32 bands of 4 samples, a pair at similarity 0.8 is missed with a probability
of 5 in 100 million, and a sketch is rejected only where a similarity of 0.8 would
show so many differing samples once in a billion pairs.
Large groups are compared block by block, and what is connected already is not
compared again; no pair is ever a row of a table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.components import components, with_group_values
from viewlog.sources.workspace import new_work_dir

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
BANDS, BAND_SAMPLES = 32, 4
SKETCH_BITS = 512
#: Differing samples that a pair at the threshold practically never exceeds; each flips two bits at most.
MOST_DIFFERING = 55
#: Classes compared with each other in one go.
BLOCK = 2_048
#: Ids of candidates (8 bytes each) up to this number are sent to every executor.
BROADCAST_IDS = 1_000_000
REMEMBERED_WORDS = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words where there are fewer.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    words = np.fromiter(map(hashes.__getitem__, (text or "").encode("utf-8", "replace").lower().split()), np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = words[:count].copy()
    for i in range(1, size):
        runs = (runs ^ (runs >> np.uint64(31))) * _MIX + words[i : i + count]
    return np.unique(runs ^ (runs >> np.uint64(29)))


@functools.cache
def _factors() -> np.ndarray:
    draw = np.random.default_rng(7)
    return draw.integers(0, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a set that isn't empty."""
    parts = (shingles[at : at + 4096] for at in range(0, len(shingles), 4096))
    return functools.reduce(np.minimum, ((part[None, :] * _factors()[:, None]).min(1) for part in parts))


def bands(drawn: np.ndarray) -> np.ndarray:
    """One hash per band of samples; the band's number goes into it."""
    numbers = np.arange(BANDS, dtype=np.uint64)
    for column in drawn.reshape(BANDS, BAND_SAMPLES).T:
        numbers = (numbers ^ (numbers >> np.uint64(31))) * _MIX + column
    return (numbers ^ (numbers >> np.uint64(29))).view(np.int64)


def odd_sketch(drawn: np.ndarray) -> np.ndarray:
    """Bitmap in which each sample flips the bit it is hashed to."""
    place = (drawn + np.arange(len(drawn), dtype=np.uint64) * _MIX) * _MIX >> np.uint64(40)
    odd = np.bincount((place % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def trees(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near`` connects: from the first member of a connected part to each other one.

    ``near(i, others)`` says which of ``others`` are near ``i``.  Members already
    reached are never compared again, so a group of copies takes one pass.
    """
    rest = np.arange(count)
    while len(rest) > 1:
        root, rest, waiting = rest[0], rest[1:], [rest[0]]
        while waiting and len(rest):
            reached = near(waiting.pop(), rest)
            for member in rest[reached].tolist():
                yield int(root), member
                waiting.append(member)
            rest = rest[~reached]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys, across the borders of batches."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        if kept:
            new[0] = (kept[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()
        starts = np.flatnonzero(new)
        if not len(starts):
            kept.append(batch)
            continue
        if kept or starts[0]:
            yield pd.concat([*kept, batch.iloc[: starts[0]]])
        for a, b in zip(starts, starts[1:], strict=False):
            yield batch.iloc[a:b]
        kept = [batch.iloc[starts[-1] :]]
    if kept:
        yield pd.concat(kept)


def _links(rows: DataFrame, keys: list[str], connect: Callable[[pd.DataFrame], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links between the ``class_no`` of rows with equal keys, as ``connect`` finds them."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in _groups(batches, keys):
            if len(group) > 1:
                numbers = group.class_no.to_numpy()
                found += [(numbers[a], numbers[b]) for a, b in connect(group)]
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(per_task, "a long, b long")


def _plausible(group: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Links between sketches that a pair at the threshold could have."""
    sketches = np.stack(group.sketch.to_numpy()).astype(np.int64).view(np.uint64)
    return trees(
        len(sketches), lambda i, rest: np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1) <= 2 * MOST_DIFFERING
    )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4_096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _linked(threshold_percent: int) -> Callable[[pd.DataFrame], Iterator[tuple[int, int]]]:
    def connect(group: pd.DataFrame) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(s, np.uint64) for s in group.shingles]
        sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
        alike = 100 * both >= threshold_percent * (sizes[:, None] + sizes[None, :] - both)
        return trees(len(sets), lambda i, rest: alike[i, rest])

    return connect


def _connected(
    members: DataFrame, group: str, total: int, limit: int, folder: str,
    describe: Callable[[DataFrame], DataFrame], connect: Callable[[pd.DataFrame], Iterator[tuple[int, int]]],
) -> DataFrame:
    """``node`` and ``component`` of the classes that ``connect`` links within groups.

    ``members`` has up to ``total`` rows with ``group`` and ``class_no``;
    ``describe`` adds what ``connect`` compares.  A group is cut into blocks of
    about ``limit`` members, and its first member joins every block.  Whatever
    hangs together with that one is connected, so only the rest of a large group
    then meets all blocks: the work on a group of near copies grows with its size,
    not with the square of it.
    """
    spark = members.sparkSession
    block = F.pmod(F.xxhash64("class_no"), F.col("blocks")).cast("int")
    (
        with_group_values(members, group, total, size=F.count("*"), first=F.min("class_no")).where("size > 1")
        .withColumn("blocks", F.ceil(F.col("size") / limit).cast("int")).withColumn("block", block).drop("size")
        .write.parquet(f"{folder}/blocks")
    )
    dealt = spark.read.parquet(f"{folder}/blocks")
    joined = F.expr("explode(if(class_no = first, sequence(0, blocks - 1), array(block)))")
    own = dealt.select(*members.columns, joined.alias("block"))
    found = components(_links(describe(own), [group, "block"], connect))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return found

    parts = found.select(F.col("node").alias("class_no"), F.col("component").alias("part"))
    large = large.join(parts, "class_no", "left").withColumn("part", F.coalesce("part", "class_no"))
    large = with_group_values(large, group, total, main=F.max(F.when(F.expr("class_no = first"), F.col("part"))))
    large = with_group_values(large, group, total, apart=F.count_if(F.expr("part != main"))).where("apart > 0")
    large.withColumn("rests", F.ceil(F.col("apart") / limit).cast("int")).write.parquet(f"{folder}/apart")
    large = spark.read.parquet(f"{folder}/apart")
    if large.isEmpty():
        return found
    rest = F.pmod(F.xxhash64("class_no"), F.col("rests")).cast("int").alias("rest")
    meeting = large.where("part != main").select(
        *members.columns, rest, F.expr("explode(sequence(0, blocks - 1))").alias("block")
    ).unionByName(large.select(*members.columns, F.expr("explode(sequence(0, rests - 1))").alias("rest"), "block"))
    more = _links(describe(meeting), [group, "rest", "block"], connect)
    return components(more.unionAll(found.select("node", "component")))


def find_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT, block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``key`` (an integer) among the documents that
    links of at least ``threshold_percent`` shared shingles reach.  Null and empty
    texts have no shingles and are linked with nothing.  Rows without a key can
    link others; their group's id comes from rows that have one, else it is null.
    Thresholds under 80 would need more bands than this module draws.
    """
    if threshold_percent < 80:
        raise ValueError("the bands are made for thresholds of 80 percent and more")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for number, content in zip(batch.id, batch.text, strict=True):
                found = shingle_set(content, shingle_words, hashes)
                drawn = samples(found) if len(found) else None
                out.append((
                    None if pd.isna(number) else int(number), len(found), xxhash.xxh3_128_digest(found.tobytes()),
                    None if drawn is None else bands(drawn), None if drawn is None else odd_sketch(drawn).view(np.int64),
                ))
            frame = pd.DataFrame(out, columns=["id", "n_shingles", "digest", "bands", "sketch"])
            yield frame.astype({"id": "Int64"})

    described = "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    rows.mapInPandas(describe, described).write.parquet(f"{folder}/documents")
    known = spark.read.parquet(f"{folder}/documents")
    (
        known.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("lowest"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("class_no", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")

    in_bands = classes.select("class_no", F.explode("bands").alias("band"))
    sketches = classes.select("class_no", "sketch")
    clusters = _connected(
        in_bands, "band", BANDS * classes.count(), block, f"{folder}/bands",
        lambda members: members.join(sketches, "class_no"), _plausible,
    )
    clusters.join(classes.select(F.col("class_no").alias("node"), "lowest", "digest"), "node").write.parquet(
        f"{folder}/clusters"
    )
    clusters = spark.read.parquet(f"{folder}/clusters")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(content, shingle_words, hashes).tobytes() for content in batch.text]
            yield pd.DataFrame({"digest": [xxhash.xxh3_128_digest(s) for s in found], "shingles": found})

    wanted = clusters.select(F.col("lowest").alias("wanted")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    full = texts.mapInPandas(sets, "digest binary, shingles binary").dropDuplicates(["digest"])
    links = _connected(
        clusters.select("component", F.col("node").alias("class_no"), "digest"), "component", clusters.count(),
        block // 2, f"{folder}/sets", lambda members: members.join(full, "digest"), _linked(threshold_percent),
    )
    groups = links.join(classes.select(F.col("class_no").alias("node"), "digest", "lowest"), "node")
    lowest = groups.groupBy("component").agg(F.min("lowest").alias("lowest"))
    named = (
        classes.select("class_no", "digest", "lowest")
        .join(groups.select(F.col("node").alias("class_no"), "component"), "class_no", "left")
        .join(lowest.withColumnRenamed("lowest", "group_lowest"), "component", "left")
        .select("digest", F.coalesce("group_lowest", "lowest").alias("component_id"))
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return known.join(named, "digest", "left").select(F.col("id").alias(key), "n_shingles", own.alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest ``key`` of each group; of equal keys one row stays.

    Documents without words are in no group and all stay, as do rows without a key.
    """
    found = find_groups(docs, key, text).where(F.col(key).isNotNull())
    dropped = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    rest = docs.join(dropped, key, "left_anti")
    repeated = rest.withColumn("_copy", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    return repeated.dropDuplicates([key, "_copy"]).drop("_copy")
