"""WARC bundles: round trip, merged payloads and access to single records."""

import glob
import hashlib
import io
import tempfile
from http.client import HTTPResponse

import zstandard

from cohortlens.llm.warc import BundleReader, parse_record, read_bundles, write_bundles


class Answer(io.BytesIO):
    """What a socket would deliver."""

    def makefile(self, *_):
        return self


SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark):
    shared, short = "é" * 60, "x" * 99
    rows = [(9, "http://a/1", shared, "z"), (4, None, shared, None), (12, "http://a/ 2\r\nX: y", shared, "z"), (1, "u", short, "z"),
            (2, "u", short, "z"), (3, "u", None, "z"), (5, "u", "", "z"), (6, "u", "a\r\n\r\nWARC/1.1\r\n" * 90_000, "z"),
            (None, "u", shared, "z"), (20, "u", "y" * 100, "z"), (20, "u", "y" * 100, "z")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = write_bundles(spark.createDataFrame(rows, SCHEMA), folder).checkpoint()
    got = sorted(read_bundles(written, folder).collect(), key=lambda r: (r.page_id is None, r.page_id))
    assert len(got) == len(rows)
    for r, (page, _, html, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))):
        payload = (html or "").encode()
        assert (r.page_id, r.payload_bytes, r.payload_digest) == (page, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 4) if page in (9, 12) else ("response", None))


def test_one_record_is_read_from_its_frame(spark):
    rows = [(i, f"http://a/{i}", f"page {i} " * 40_000, None) for i in range(12)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_bundles(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder).checkpoint()
    found = 0
    for path in glob.glob(f"{folder}/*.warc.zst"):
        bundle = BundleReader(path)
        for page in bundle.index:
            headers, content = bundle.record(page)
            assert headers["WARC-Target-URI"] == f"http://a/{page}" and content.decode() == rows[page][2]
            found += 1
        with open(path, "rb") as f:  # an ordinary reader sees one stream of records
            data = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        at, count = 0, 0
        while at < len(data):
            headers, content, at = parse_record(data, at)
            answer = HTTPResponse(Answer(content))
            answer.begin()
            assert headers["Content-Type"].startswith("application/http") and answer.status == 200
            assert answer.read().decode() == rows[int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2])][2]
            count += 1
        assert count == len(bundle.index)
    assert found == len(rows)


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_bundles(write_bundles(spark.createDataFrame([], SCHEMA), folder).checkpoint(), folder).count() == 0
