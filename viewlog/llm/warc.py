"""Web archives: write pages as WARC files, read them back, and index all captures.

Tasks write gzipped WARC files into a shared folder, one member per record, and
Spark's own table of committed files says which of them count, so files of lost
or repeated tasks are never read.  Every archive gives one sorted run of
captures.  The runs are stored, dealt to tasks by ranges of url key and time,
and merged there by a loser tree: together the merged ranges are the capture
history of every url in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.sources.workspace import new_work_dir

#: Payloads from this size on are stored once; equal ones refer to it.
REVISIT_BYTES = 1_000
#: An archive is closed once its records hold this many bytes before packing.
ARCHIVE_BYTES = 32 << 20
#: Captures that are merged in one task.
MERGED_ROWS = 250_000
CAPTURE = (
    "url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)
ORDER = ["url_key", "captured", "page_id"]
_ID = "urn:page:"


def url_key(url: str) -> str:
    """Host labels from the top down, then path and query: ``com,example)/a?b``."""
    try:
        parts = urlsplit(url.lower())
        host = parts.netloc.rpartition("@")[2]
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def record(page: int | None, url: str, captured: str, digest: str, refers_to: int | None, size: int, payload: bytes) -> bytes:
    """One WARC record; a revisit has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: <{_ID}{'' if page is None else page}>", f"WARC-Date: {captured}"]
    lines += [f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>"]
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + (payload if refers_to is None else b"")
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def read_archive(stream: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The captures of one unpacked archive; a payload that doesn't fit its digest is an error."""
    while (first := stream.readline()):
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"{name}: no WARC record where one should start")
        offset, head = stream.tell() - len(first), _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        size, digest = int(_headers(block)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response" and hashlib.sha1(block.read()).hexdigest() != digest:
            raise ValueError(f"{name}: damaged payload at {offset}")
        page = head["warc-record-id"][1 + len(_ID) : -1]
        refers_to = head.get("warc-refers-to")
        url = head.get("warc-target-uri", "")
        yield (
            url_key(url), head["warc-date"], int(page) if page else None, url, head["warc-type"],
            int(refers_to[1 + len(_ID) : -1]) if refers_to else None, size, digest, name, offset,
        )


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so one path is replayed per row."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * len(self._runs)
        for run in range(len(self._runs)):
            self._replay(run)

    def _wins(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes before ``b``; finished runs come last."""
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None
        return self._heads[a] <= self._heads[b]

    def _replay(self, run: int) -> None:
        node = (run + len(self._runs)) // 2
        while node:
            other = self._losers[node]
            if other < 0:  # while the tree is built, the first to arrive waits
                self._losers[node] = run
                return
            if self._wins(other, run):
                self._losers[node], run = run, other
            node //= 2
        self._losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and (head := self._heads[winner := self._losers[0]]) is not None:
            yield head
            self._heads[winner] = next(self._runs[winner], None)
            self._replay(winner)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, captured, html) as archives below ``folder`` and returns the files.

    Among equal payloads of at least ``REVISIT_BYTES`` the page with the largest id is
    stored, and the others refer to it.  Rows that share that id are all stored, and
    so are pages without an id if none of the equal ones has one.
    """
    captured = F.coalesce(F.col("captured").cast("timestamp"), F.timestamp_seconds(F.lit(0)))
    in_utc = F.to_utc_timestamp(captured, F.current_timezone())
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
        F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"))
    )
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page_id"))
    records = pages.join(stored, "digest", "left").select(
        "page_id", "url", "captured", "digest", F.when(revisit, F.col("stored")).alias("refers_to"),
        F.octet_length("html").alias("size"), F.when(~revisit, F.col("html")).alias("html"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, root = fs.FileSystem.from_uri(folder)
        out, held, names = None, 0, []
        number = lambda value: None if pd.isna(value) else int(value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, held = place.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                payload = (row.html or "").encode()
                packed = record(number(row.page_id), row.url, row.captured, row.digest, number(row.refers_to), row.size, payload)
                out.write(gzip.compress(packed, compresslevel=2, mtime=0))
                held += len(packed)
                if held >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame({"archive": names}, dtype=object)

    place, root = fs.FileSystem.from_uri(folder)
    place.create_dir(root, recursive=True)
    records.mapInPandas(write, "archive string").write.parquet(f"{folder}-files")
    return pages.sparkSession.read.schema("archive string").parquet(f"{folder}-files")


def capture_runs(archives: DataFrame, folder: str) -> DataFrame:
    """One run per archive below ``folder``: its captures, sorted by url key, time and page."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.archive:
                with place.open_input_stream(f"{root}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                    rows = sorted(read_archive(io.BufferedReader(stream), name), key=_order)
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    tasks = max(1, min(archives.count(), 10_000))  # a given number isn't merged into fewer, however short the names
    return archives.repartition(tasks, "archive").mapInPandas(index, CAPTURE)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in one order by url key, time and page, merged from the runs of their archives."""
    columns = runs.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_archive: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                by_archive.setdefault(row[columns.index("archive")], []).append(row)
        tree = LoserTree(((_order(row), n, row) for row in rows) for n, rows in enumerate(by_archive.values()))
        merged = (row for _, _, row in tree)
        while part := list(itertools.islice(merged, 10_000)):
            yield pd.DataFrame(part, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # Ranges are so many that each fits into memory; in them, the blocks of a run are put in order again.
    ranges = max(1, math.ceil(runs.count() / MERGED_ROWS))
    dealt = runs.repartitionByRange(ranges, *ORDER, "archive", "offset").sortWithinPartitions("archive", *ORDER)
    return dealt.mapInPandas(merge, CAPTURE)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives, reads them back, and returns their ordered capture histories."""
    folder = new_work_dir(pages.sparkSession, "archives")
    runs = f"{folder}-runs"
    capture_runs(write_archives(pages, folder), folder).write.parquet(runs)
    return merge_runs(pages.sparkSession.read.schema(CAPTURE).parquet(runs))
