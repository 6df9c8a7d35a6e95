"""Benchmark passages in documents, found by winnowing.

Both sides hash every run of a few words and keep, for each window of such runs,
the smallest hash.  A passage of a whole window that stands in both texts keeps
the same hash in both, so joining the kept hashes misses none.  Each meeting is
then extended: the words around it are compared, and only windows that are
equal word for word count.

Everything runs in Spark's own array and join operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.sources.workspace import new_work_dir

WINDOW_WORDS = 13
#: Words hashed together; a shorter window is hashed as a whole.
GRAM_WORDS = 4
#: Kept hashes of a benchmark up to this number (some 300 bytes each) are sent to every executor.
BROADCAST_ROWS = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that part words, apart from the null character and the space itself.
_BETWEEN = "".join(c for c in map(chr, range(1, 128)) if not c.isalnum() and c != " ")


def words(text: str) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower case."""
    # the null character can't be named in translate's result, so it is parted by the split
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.array_remove(F.split(F.replace(plain, F.lit("\0"), F.lit(" ")), " "), "")


def _over_runs(rows: DataFrame, values: str, length: int, merge: Callable, name: str) -> DataFrame:
    """``rows`` with the array ``name``: ``merge`` over the ``length`` values from each position on.

    Runs are doubled from column to column, so it takes few passes.  Positions
    less than ``length`` before the end hold values without meaning.
    """

    def shifted(column: str, by: int) -> Column:
        return F.slice(column, by + 1, F.size(column))

    if length == 1:
        return rows.withColumn(name, F.col(values))
    half = length // 2
    rows = _over_runs(rows, values, half, merge, f"{name}_")
    rows = rows.withColumn(name, F.zip_with(f"{name}_", shifted(f"{name}_", half), merge)).drop(f"{name}_")
    if length % 2:
        rows = rows.withColumn(name, F.zip_with(name, shifted(values, length - 1), merge))
    return rows


def _kept_hashes(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per kept hash, ``print``, with the position ``at`` of the first window that keeps it.

    ``rows`` has the array ``words`` and other columns.  Each of them also has
    one row with ``first`` true, whose ``print`` may be null.
    """
    rows = rows.withColumn("n_words", F.size("words")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    kinds = []
    for length in lengths:
        gram = min(GRAM_WORDS, length)
        rows = _over_runs(rows, "hashes", gram, lambda a, b: F.xxhash64(a, b), f"grams{length}")
        rows = _over_runs(rows, f"grams{length}", length - gram + 1, lambda a, b: F.least(a, b), f"least{length}")
        kinds.append(F.struct(
            F.lit(length).alias("length"), F.lit(length - gram + 1).alias("grams_in_window"),
            F.col(f"grams{length}").alias("grams"), F.col(f"least{length}").alias("least"),
        ))
    others = [c for c in rows.columns if not c.startswith(("grams", "least", "hashes"))]
    rows = rows.select(*others, F.posexplode(F.array(*kinds)).alias("kind_no", "kind"))
    rows = rows.select(*others, "kind_no", "kind.*").select(
        *others, "kind_no", "length", "grams_in_window", "grams", "least",
        F.posexplode_outer("least").alias("at", "print"),
    )
    before = F.get("least", F.col("at") - 1)
    # a window keeps a new hash if it is smaller than the last one, or if the last one has just been left behind
    new = (F.col("at") == 0) | (F.col("print") != before) | (F.get("grams", F.col("at") - 1) == before)
    inside = F.col("at") <= F.col("n_words") - F.col("length")
    first = (F.col("kind_no") == 0) & (F.coalesce("at", F.lit(0)) == 0)
    rows = rows.withColumn("first", first).withColumn("print", F.when(inside & new, F.col("print")))
    rows = rows.where("first or print is not null")
    return rows.select(*others, "first", "print", "length", "grams_in_window", "grams", "at")


def _surroundings(rows: DataFrame) -> DataFrame:
    """Adds ``around``, the words that a window with the kept hash can cover, for rows of :func:`_kept_hashes`.

    ``gram_at`` is the position of the hashed run, which stands ``before`` words
    behind the start of ``around``.
    """
    place = F.array_position(F.slice("grams", F.col("at") + 1, F.col("grams_in_window")), F.col("print"))
    rows = rows.withColumn("gram_at", F.col("at") + place.cast("int") - 1)
    start = F.greatest(F.col("gram_at") - F.col("grams_in_window") + 1, F.lit(0))
    around = F.slice("words", start + 1, F.col("length") + F.col("grams_in_window") - 1)
    return rows.withColumn("before", F.col("gram_at") - start).withColumn("around", around).drop(
        "grams", "words", "at", "grams_in_window"
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without ``text``, but with its overlap with the ``benchmark``'s texts.

    A document word is hit if it lies in a passage of ``window`` words that also
    stands in an item; of a shorter item the whole text counts.  New columns,
    which replace old ones of the same names: ``n_words``, ``n_hit`` and ``items``,
    the sorted ids of the items found.  Null and empty texts have no words and
    no hits; items without an id mark words, but are not listed.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "benchmark-words")
    items = benchmark.select(F.col(item).alias("item"), words(text).alias("words")).where("size(words) > 0")
    items.withColumn("window", F.least(F.size("words"), F.lit(window))).write.parquet(folder)
    items = spark.read.parquet(folder)
    lengths = sorted((r[0] for r in items.select("window").distinct().collect()), reverse=True) or [window]
    prints = [
        _surroundings(_kept_hashes(items.where(F.col("window") == n).drop("window"), [n]).where("print is not null"))
        for n in lengths
    ]
    known = prints[0]
    for more in prints[1:]:
        known = known.unionAll(more)
    known = known.select(
        F.col("print").alias("item_print"), F.col("length").alias("item_length"), "item",
        F.col("before").alias("item_before"), F.col("around").alias("item_around"),
    ).distinct()
    known.write.parquet(f"{folder}-hashes")
    known = spark.read.parquet(f"{folder}-hashes")

    kept = docs.drop("n_words", "n_hit", "items")
    rows = kept.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.struct(F.lit(0).alias("_"), *[c for c in kept.columns if c != text]).alias("doc"), words(text).alias("words"),
    )
    rows = _surroundings(_kept_hashes(rows, lengths)).withColumn("doc", F.when(F.col("first"), F.col("doc")))
    # rows without a hash must not meet in one task
    rows = rows.withColumn("print", F.coalesce("print", F.xxhash64("row_no")))
    same = (F.col("print") == F.col("item_print")) & (F.col("length") == F.col("item_length"))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    met = rows.join(known, same, "left").where("first or item_print is not null")
    equal_windows = F.expr(
        """filter(
            sequence(0, least(before, item_before)),
            o -> slice(around, before - o + 1, item_length) = slice(item_around, item_before - o + 1, item_length)
                and size(slice(around, before - o + 1, item_length)) = item_length
        )"""
    )
    hits = met.withColumn("offsets", F.when(F.col("item_print").isNotNull(), equal_windows)).where(
        "first or size(offsets) > 0"
    )
    spans = F.expr("transform(offsets, o -> struct(gram_at - o as start, gram_at - o + item_length as end))")
    found = hits.groupBy("row_no").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(spans)))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.size("offsets") > 0, F.col("item")))).alias("items"),
    )
    covered = F.expr(
        """aggregate(spans, named_struct('words', 0, 'reach', 0),
            (a, s) -> named_struct('words', a.words + greatest(s.end - greatest(s.start, a.reach), 0),
                                   'reach', greatest(a.reach, s.end)),
            a -> a.words)"""
    )
    return found.select("doc.*", "n_words", covered.alias("n_hit"), "items").drop("_")


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a document is hit."""
    return (F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; the others stay as they are."""
    found = find_overlaps(docs.select(F.struct("*").alias("whole"), F.col(text).alias(text)), benchmark, text)
    return found.where(~is_contaminated()).select("whole.*")
