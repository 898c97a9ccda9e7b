"""Archives are read back exactly, whole and in part."""

import gzip

from pyspark.sql import functions as F

from tripwise.llm.warc import parse_record, payload_digest, read_records, write_archives

# Invented pages: copies, empty and long payloads, header-like text, repeated and missing ids.
PAGES = [(5, "http://a.example/5", "<p>x</p>"), (2, "http://a.example/2", "<p>x</p>"), (9, None, "<p>x</p>"),
         (3, "http://a.example/3\r\nBad: header", "é\r\n\r\nWARC/1.1\r\n\r\n"), (4, "u", None), (1, "u", ""),
         (6, "u", "z" * 300_000), (7, "u", "q"), (7, "u", "q"), (None, "u", "q"), (None, "v", "alone")]


def table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha", F.lit("clash"))


def test_round_trip(spark, scratch):
    index = write_archives(table(spark, PAGES), scratch)
    assert index.count() == len(PAGES)
    rows = read_records(index, scratch).collect()
    got = sorted((str(r.page_id), r.record_type, r.refers_to, r.digest, bytes(r.payload)) for r in rows)
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers = first.get(html or "") if first.get(html or "") != page_id else None
        expected.append((str(page_id), "revisit" if refers is not None else "response", refers,
                         payload_digest(payload), b"" if refers is not None else payload))
    assert got == sorted(expected)


def test_selected_records_and_plain_gzip(spark, scratch):
    index = write_archives(table(spark, PAGES), scratch)
    some = index.where("page_id in (6, 3)")
    assert sorted(r.page_id for r in read_records(some, scratch).collect()) == [3, 6]
    place = some.first()
    with open(place.archive, "rb") as archive:
        archive.seek(place.offset)
        fields, _ = parse_record(gzip.decompress(archive.read(place.length)))
    assert fields["warc-payload-digest"] == f"sha1:{place.digest}"


def test_no_pages(spark, scratch):
    index = write_archives(table(spark, []), scratch)
    assert index.count() == 0 and read_records(index, scratch).count() == 0
