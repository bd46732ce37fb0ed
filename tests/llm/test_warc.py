import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from gamelake.llm import zip_reader
from gamelake.llm.warc import DATA, read_archives, write_archives
from gamelake.llm.zip_reader import ZipReader

# Made-up pages: nulls, repeated payloads and rows, odd URLs, a payload that looks like a record.
PAGES = [(4, "http://a.example/x y\r\nInjected: 1", "<p>same</p>"), (2, "http://b.example/é", "<p>same</p>"),
         (9, None, "<p>same</p>"), (7, "u", None), (5, "u", ""), (1, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
         (3, "u", "long " * 100_000), (3, "u", "long " * 100_000), (None, "u", "<p>same</p>"), (None, "u", "alone")]


@pytest.mark.parametrize("least", [0, 5, 100])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    write_archives(pages.repartition(3), path, least)
    got = read_archives(spark, path).collect()
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None) if len(data) >= least else None
        refers = None if first == page_id else first
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if refers is None else "revisit", refers, data if refers is None else None))
    key = lambda r: tuple(map(repr, r))
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
                   for r in got], key=key) == sorted(want, key=key)
    assert all("\n" not in r.url for r in got)


def test_archive_is_a_plain_zip_of_gzip_records(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string").coalesce(1), path)
    with zipfile.ZipFile(spark.read.parquet(f"{path}/manifest").first().path) as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read(DATA)).count(b"WARC-Record-ID") == 3


def test_reads_zip64_and_refuses_compressed(tmp_path, monkeypatch):
    # Small limits make the writer use ZIP64 records throughout.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"a note"
        archive.writestr("ä.txt", b"0123456789" * 5)
        archive.writestr("b", b"second")
        archive.writestr("c", b"x" * 99, zipfile.ZIP_DEFLATED)
    assert zip_reader.END64[0] in path.read_bytes()
    reader = ZipReader(str(path))
    assert reader.read(*reader.locate("ä.txt")) == b"0123456789" * 5
    assert reader.read(*reader.locate("b")) == b"second"
    with pytest.raises(ValueError):
        reader.locate("c")
    (tmp_path / "no.zip").write_bytes(io.BytesIO(b"nothing").getvalue())
    with pytest.raises(ValueError):
        ZipReader(str(tmp_path / "no.zip"))


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
