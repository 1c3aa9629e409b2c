import hashlib
import random
import uuid

from fleetlens.llm.archives import (_order, capture_index, merge, sorted_runs, url_key,
                                    write_archives)
from fleetlens.session import work_dir

SCHEMA = "page_id long, url string, html string, fetched timestamp, digest string"


def test_pages_read_back_from_archives(spark):
    from datetime import datetime
    long = "é" * 600
    # Made-up payloads, one of which looks like the start of a record.
    rows = [(1, "http://www.b.org/x?y=1", long), (2, "http://a.b.org:81/", long), (3, None, long),
            (4, "http://b.org/x", "short"), (5, "http://b.org/x", "short"), (6, "bad [url", None),
            (7, "a b\r\nWARC-Type: none", "\r\n\r\nWARC/1.1\r\n\r\n" * 99), (8, "", "x" * 999),
            (9, "", "x" * 999), (10, "http://b.org/big", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, datetime(2024, 1, 1 + r[0] % 3), "d") for r in rows],
                                  SCHEMA)
    path = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    write_archives(pages.repartition(3), path, time_column="fetched", file_records=2)
    found = capture_index(sorted_runs(spark, path)).orderBy("position").collect()
    assert [r.id for r in found] == [r.id for r in sorted(
        found, key=lambda r: (r.url_key, r.time, r.id))]
    by_id = {r.id: r for r in found}
    assert len(found) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        row = by_id[page]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.refers_to == (3 if page in (1, 2) else None)
        assert row.record_type == ("revisit" if page in (1, 2) else "response")


def test_no_pages(spark):
    path = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert capture_index(sorted_runs(spark, path)).count() == 0


def test_merged_runs_are_in_order():
    draw = random.Random(1)
    for n in range(9):
        runs = [sorted(({"url_key": draw.choice("abc"), "time": "t", "id": draw.randrange(9)}
                        for _ in range(draw.randrange(6))), key=_order) for _ in range(n)]
        merged = [_order(c) for c in merge(runs)]
        assert merged == sorted(_order(c) for run in runs for c in run)


def test_url_keys_put_hosts_together():
    assert url_key("HTTP://WWW.Example.com/A?b=1") == "com,example)/a?b=1"
    assert url_key("http://x.example.com:8080") == "com,example,x:8080)/"
