import base64
import hashlib

from pyspark.sql import functions as F

from cardwatch.llm.warc import archived_pages, read_archives, write_archives


def check(rows, pages, least=0):
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i] or "", i)
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        payload = (pages[r.page_id] or "").encode()
        copy = len(payload) >= least and first[payload.decode()] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[payload.decode()]) if copy else ("response", None))


def test_all_pages_come_back(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(archived_pages(spark, folder).collect(), {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()})


def test_exact_round_trip_of_odd_pages(spark, scratch):
    pages = {1: None, 2: "", 3: "é\r\n\r\nWARC/1.1\r\n\x00", 4: "é\r\n\r\nWARC/1.1\r\n\x00", 5: "long " * 900_000, 6: "tiny", 7: "tiny"}
    df = spark.createDataFrame([(i, f"http://x/{i} \n", h) for i, h in pages.items()], "page_id long, url string, html string")
    rows = read_archives(write_archives(df.withColumn("refers_to", F.lit(1)), f"{scratch}/a", least_bytes=5)).collect()
    check(rows, pages, least=5)
    assert all(r.html == (pages[r.page_id] or "") for r in rows if r.record_type == "response")
    assert read_archives(write_archives(df.limit(0), f"{scratch}/b")).collect() == []
