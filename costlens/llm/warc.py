"""Web archives: captures written as WARC records, read back, and indexed in one global order.

Captures with the same payload are stored once; the others are revisit records
that refer to it. Archives are files of WARC records below a folder that the
whole cluster shares.

Each archive gives one run of index entries, sorted by URL key and time. Tasks
then take ranges of URL keys, in which a loser tree merges the runs to the history
of every URL. Ranges are cut by time too, so a URL with very many captures is
spread over tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costlens.llm.storage import stored
from costlens.session import fresh_dir

SMALLEST_REVISIT = 100  # bytes; shorter payloads are always stored
ARCHIVE_BYTES = 16 << 20
RANGE_ROWS = 200_000  # index entries merged by one task, at most about
CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}"

ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("position", pa.int64())])
ENTRY_DDL = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, payload_digest string, "
             "refers_to long, archive string, position long")
ORDER = ("url_key", "captured_at", "page_id", "archive", "position")


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write ``captures`` (page_id, url, html and captured_at) as WARC files below ``folder``.

    A null html is empty and a null url is left out; line breaks and spaces in
    URLs are percent-encoded, since they would end the header. Of equal payloads of
    ``SMALLEST_REVISIT`` bytes or more the one with the smallest page_id is
    stored, as is every row that repeats that page_id or has none; the others are
    revisits. Other columns play no part. No captures give empty archives.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = captures.select("page_id", "url", "captured_at", payload.alias("payload"), F.octet_length(payload).alias("payload_bytes"),
                            F.sha2(payload, 256).alias("digest"))
    seen = pages.where(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Stored first: only payloads that repeat, one row for each.
    seen = stored(seen.where("n > 1").select("digest", "first"), "repeated-payloads")
    pages = pages.join(seen, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
    revisit = F.col("refers_to").isNotNull()

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    date = F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", " ", "%20"), "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1" + CRLF), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id("page_id")), field("WARC-Date", date),
        field("WARC-Target-URI", url), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, record_id("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + CRLF)).otherwise(""),
        field("X-Full-Payload-Length", F.col("payload_bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response" + CRLF),
        field("Content-Length", (F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(HTTP_HEADER)).cast("string")), F.lit(CRLF + HTTP_HEADER))
    records = pages.select(F.concat(header, F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))
    mean = captures.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    # The text writer ends every record with the two line breaks that WARC asks for.
    records.write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 500)))).text(folder)


def url_key(url: str | None) -> str:
    """The URL in the order of its domain, without scheme and ``www.``: 'http://www.a.org/b?c' becomes 'org,a)/b?c'."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def archive_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of every record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:end].decode("utf-8").split(CRLF)[1:]
        fields = dict(line.split(": ", 1) for line in lines if line)
        length = int(fields["Content-Length"])
        yield at, fields, content[end:end + length]
        at = end + length + 4


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of each archive, in order. Digests and lengths of responses are those of the payload read."""
    def page(text: str | None) -> int | None:
        found = re.search(r"-?\d+", text or "")
        return int(found[0]) if found else None

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            run = []
            for position, fields, block in archive_records(content.as_buffer().to_pybytes()):
                revisit = fields["WARC-Type"] == "revisit"
                payload = block[block.index(b"\r\n\r\n") + 4:]
                run.append((url_key(fields.get("WARC-Target-URI")), fields.get("WARC-Date", ""), page(fields["WARC-Record-ID"]),
                            fields["WARC-Type"], int(fields["X-Full-Payload-Length"]) if revisit else len(payload),
                            fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            page(fields.get("WARC-Refers-To")), path, position))
            run.sort(key=lambda row: (row[0], row[1], row[2] is not None, row[2] or 0, row[8]))
            if run:
                yield _batch(run)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), ENTRY)], schema=ENTRY)


def merged(runs: list[list], key) -> Iterator:
    """All items of sorted ``runs`` in order, by a tree of losers: each item costs one comparison a level."""
    width = 1
    while width < len(runs):
        width *= 2
    sources = [iter(run) for run in runs] + [iter(())] * (width - len(runs))

    def pull(i: int) -> tuple:
        for item in sources[i]:
            return False, key(item), i, item
        return True, None, i, None  # after every item

    def beats(x: tuple, y: tuple) -> bool:
        return (x[0], x[2]) < (y[0], y[2]) if x[0] or y[0] or x[1] == y[1] else x[1] < y[1]

    losers = [None] * width
    winners = [None] * width + [pull(i) for i in range(width)]
    for node in range(width - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if beats(left, right) else (right, left)
    best = winners[1]
    while not best[0]:
        yield best[3]
        node, best = (best[2] + width) // 2, pull(best[2])
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of one range in order. They come as pieces of sorted runs, one after the other."""
    at = [ENTRY.get_field_index(c) for c in ORDER]

    def key(row: tuple) -> tuple:
        return tuple(x for i in at for x in (row[i] is not None, row[i] if row[i] is not None else 0))

    runs, last = [], None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            now = key(row)
            if last is None or now < last:
                runs.append([])
            runs[-1].append(row)
            last = now
    if runs:
        done = list(merged(runs, key))
        for i in range(0, len(done), 10_000):
            yield _batch(done[i:i + 10_000])


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives below ``folder``, in the global order of URL key, time and page_id.

    Columns: url_key, captured_at, page_id, record_type ('response' or
    'revisit'), payload_bytes and payload_digest (of the full payload),
    refers_to (null for responses), archive and position (where the record starts).
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = stored(archives.mapInArrow(_entries, ENTRY_DDL), "capture-runs")
    rows = runs.count()
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(rows // RANGE_ROWS, min(usual, rows // 5000), 1)
    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(_merge_range, ENTRY_DDL)


def archived(captures: DataFrame) -> DataFrame:
    """``captures`` written to new archives in the shared folder, and their index read back (see ``write_archives``)."""
    folder = fresh_dir(captures.sparkSession, "archives")
    write_archives(captures, folder)
    return capture_index(captures.sparkSession, folder)
