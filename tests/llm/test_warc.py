"""Web archives keep every payload byte, and their index merges any number of runs."""

import datetime as dt
import random

from costlens.llm.warc import archive_records, archived, merged, url_key

SCHEMA = "page_id long, url string, html string, captured_at timestamp, digest string"


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert list(merged(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys_follow_the_domain():
    urls = ["https://www.a.org/b?c=1", "http://a.org", "http://[x", None, "mailto:x"]
    assert [url_key(u) for u in urls] == ["org,a)/b?c=1", "org,a)/", "http://[x", "", ")x"]


def test_payloads_that_look_like_records_are_read_back(spark):
    # Made-up captures: control strings of the format in payloads and URLs, nulls, copies and repeated rows.
    day = dt.datetime(2024, 5, 1)
    fake = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    rows = [(5, "http://b.org/\r\nX: y z", fake, day, "x"), (3, "http://a.org/1", fake, day, "x"), (4, None, None, None, None),
            (6, "http://a.org/1", "", day, None), (7, "http://a.org/1", "short", dt.datetime(2024, 4, 1), None), (8, "http://a.org/1", "short", day, None),
            (None, "http://a.org/0", fake, day, None), (3, "http://a.org/1", fake, day, "x")]
    found = archived(spark.createDataFrame(rows, SCHEMA)).collect()
    size = len(fake.encode())
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found] == [
        (4, "response", None, 0), (None, "response", None, size), (7, "response", None, 5), (3, "response", None, size),
        (3, "response", None, size), (6, "response", None, 0), (8, "response", None, 5), (5, "revisit", 3, size)]
    assert len({r.payload_digest for r in found if r.payload_bytes == size}) == 1
    stored = spark.read.format("binaryFile").load(found[3].archive).first().content
    payloads = {at: block.split(b"\r\n\r\n", 1)[1] for at, _, block in archive_records(bytes(stored))}
    assert payloads[found[3].position] == fake.encode()


def test_no_captures_give_an_empty_index(spark):
    assert archived(spark.createDataFrame([], SCHEMA)).count() == 0
