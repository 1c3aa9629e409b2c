"""Web archives: pages written as WARC records, read back, and indexed by URL and time.

Each archive's captures are sorted where it is read.  A range of the index takes its part of
every such run and merges the runs with a loser tree, so the index as a whole is in order of
URL key, time and record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved, table
from fleetlens.session import work_dir

#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Records in one archive file.
FILE_RECORDS = 2000
#: Captures that one task merges, about.
RANGE_CAPTURES = 100_000
_END = "\r\n"


def url_key(url: str | None) -> str:
    """Host labels from the top domain down, then port, path and query: ``com,example)/a?b``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # for instance brackets or a port that is no number
        return (url or "").strip().lower()
    labels = host.removeprefix("www.").split(".")
    return (",".join(reversed(labels)) + (f":{port}" if port else "") + ")"
            + (parts.path or "/") + (f"?{parts.query}" if parts.query else ""))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html",
                   time_column: str | None = None, file_records: int = FILE_RECORDS) -> None:
    """Write one record for each row to gzipped WARC files under ``path``.

    Of equal payloads of ``LEAST_REVISIT_BYTES`` or more, the row with the largest id is a
    response and the others revisit it.  A null payload is empty.  Without a time column, or
    where it is null, records carry the start of 1970.  White space in a URL is written as
    %20, so that it can't end a header.
    """
    when = F.col(time_column) if time_column else F.lit(None)
    time = F.coalesce(F.date_format(when.cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                      F.lit("1970-01-01T00:00:00Z"))
    payload = F.coalesce(pages[payload_column], F.lit(""))
    rows = pages.select(pages[id_column].cast("long").alias("id"), F.regexp_replace(
        F.coalesce(pages[url_column], F.lit("")), r"\s", "%20").alias("url"), time.alias("time"),
        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).alias("bytes"))
    repeated = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, "digest", "left")
    revisits = F.coalesce((F.col("bytes") >= LEAST_REVISIT_BYTES) & (F.col("first") != F.col("id")),
                          F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"
                          f"Content-Length: "), "bytes", F.lit(_END + _END))
    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(f">{_END}"))
    kept = F.when(revisits, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{_END}WARC-Record-ID: "), name(F.col("id").cast("string")),
        F.lit("WARC-Target-URI: "), "url", F.lit(f"{_END}WARC-Date: "), "time",
        F.lit(f"{_END}WARC-Payload-Digest: sha1:"), "digest", F.lit(_END),
        F.when(revisits, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{_END}WARC-Refers-To: "), name(F.col("first").cast("string"))))
        .otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}Content-Length: "),
        (F.octet_length(http) + kept).cast("string"), F.lit(_END + _END), http,
        F.when(revisits, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", _END + _END).option(
        "maxRecordsPerFile", file_records).option("compression", "gzip").text(path)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split(_END)[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def records(archive: bytes) -> Iterator[dict]:
    """The records of one unzipped WARC file, by their lengths."""
    at, data = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at) + 4
        head = _headers(archive[at:end])
        stop = end + int(head["content-length"])
        body = archive.index(b"\r\n\r\n", end, stop) + 4
        http = _headers(archive[end:body])
        revisit = head["warc-type"] == "revisit"
        number = lambda name: int(head[name].removeprefix("<urn:page:").removesuffix(">"))
        yield {
            "url_key": url_key(head["warc-target-uri"]), "time": head["warc-date"],
            "id": number("warc-record-id"), "offset": at, "length": stop - at,
            "record_type": head["warc-type"],
            "refers_to": number("warc-refers-to") if revisit else None,
            "payload_bytes": int(http["content-length"]) if revisit else stop - body,
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:") if revisit
            else hashlib.sha1(data[body:stop]).hexdigest()}
        at = stop + 4


_CAPTURE = ("url_key string, time string, id long, offset long, length long, record_type string, "
            "refers_to long, payload_bytes long, payload_digest string")


def sorted_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive under ``path``, each archive's in order.

    ``file`` and ``place`` tell the run and the place in it; ``offset`` counts unzipped bytes.
    """
    schema = pa.schema([pa.field(n, {"string": pa.string(), "long": pa.int64()}[t])
                        for n, t in (x.split() for x in _CAPTURE.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, archive in zip(*batch.columns):
                run = sorted(records(gzip.decompress(archive.as_py())), key=_order)
                if run:
                    found = pa.RecordBatch.from_pylist(run, schema)
                    found = found.append_column("place", pa.array(range(len(run)), pa.int32()))
                    yield found.append_column("file", pa.array([file.as_py()] * len(run)))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, f"{_CAPTURE}, place int, file string")


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["time"], capture["id"]


def merge(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there; only the winner's way up is played again,
    which takes one comparison a level.
    """
    n = len(runs)
    streams = [iter(run) for run in runs]
    head = [next(s, None) for s in streams]
    key = [(h is None, _order(h) if h else (), i) for i, h in enumerate(head)]
    loser = [-1] * n

    def play(run: int) -> int:
        """Take ``run`` up from its leaf; the winner, or -1 while its opponent is missing."""
        node = (run + n) // 2
        while node:
            if loser[node] < 0:
                loser[node] = run
                return -1
            if key[loser[node]] < key[run]:
                loser[node], run = run, loser[node]
            node //= 2
        return run

    winner = -1
    for i in range(n):
        winner = max(winner, play(i))
    while n and head[winner] is not None:
        yield head[winner]
        head[winner] = following = next(streams[winner], None)
        key[winner] = (following is None, _order(following) if following else (), winner)
        winner = play(winner)


def capture_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one index, ordered by URL key, time and id.

    ``position`` grows along the whole index.  Ranges are cut by all three columns, so a URL of
    very many captures is spread as well.
    """
    names = runs.columns

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        slices: dict[str, list[dict]] = {}
        for capture in table.sort_by([("file", "ascending"), ("place", "ascending")]).to_pylist():
            slices.setdefault(capture["file"], []).append(capture)
        out = merge(list(slices.values()))
        while some := [c for _, c in zip(range(10_000), out)]:
            yield pa.RecordBatch.from_pylist(some, table.schema)

    runs = saved(runs, "capture-runs")
    ranges = runs.repartitionByRange(runs.count() // RANGE_CAPTURES + 1, "url_key", "time", "id")
    return ranges.mapInArrow(merged, runs.schema).select(
        *names, F.monotonically_increasing_id().alias("position"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to archives, read them back and return their captures in index order."""
    path = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, base, "pages"), path)
    index = capture_index(sorted_runs(spark, path))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", "refers_to", "url_key", "time", "file", "offset", "position")
