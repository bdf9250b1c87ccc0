"""Archives read back to what was written. The pages are made up for the test."""

import io
from base64 import b32encode
from hashlib import sha1

from pathlib import Path

import pytest

from atmpulse.llm import warc

DATE = "2026-01-01T00:00:00Z"


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_round_trip(spark, tmp_path, file_bytes):
    rows = [(3, "http://a/é\r\nX: 1", "<p>one\r\n\r\ntwo é</p>"), (1, "http://b", "same"), (9, "http://c", "same"), (2, None, None),
            (7, "http://d", ""), (4, "http://e", "x" * 300_000), (1, "http://b", "same"), (None, "http://f", "same")]
    folder = warc.new_archive_folder(f"file://{tmp_path}")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, DATE, file_bytes)
    found = warc.read_archives(spark, folder).collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        least = min(i for i, _, h in rows if i is not None and (h or "") == (html or ""))
        refers = least if page_id not in (None, least) else None
        expected.append((page_id, "revisit" if refers else "response", refers, len(data), b32encode(sha1(data).digest()).decode(),
                         None if refers else data))
    key = lambda r: str(r)
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None)
                   for r in found], key=key) == sorted(expected, key=key)
    files = [p.name for p in (tmp_path / folder.rsplit("/", 1)[1]).glob("*.warc.gz")]
    assert files and not [f for f in files if f.startswith("_")] and (file_bytes > 1 or len(files) == len(rows))


def test_least_size_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    for table, types in ((pages, ["response"] * 3 + ["revisit"]), (pages.limit(0), [])):
        folder = warc.new_archive_folder(str(tmp_path))
        warc.write_archives(table, folder, DATE, least_revisit_bytes=3)
        assert [r.record_type for r in warc.read_archives(spark, folder, payloads=False).orderBy("page_id").collect()] == types


def test_same_pages_give_the_same_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_ROWS", 30)
    pages = spark.range(200).selectExpr("id * 7 % 200 AS page_id", "concat('http://a/', id) AS url", "repeat(string(id % 90), 50) AS html")
    found = []
    for partitions in (1, 7):
        folder = warc.new_archive_folder(str(tmp_path))
        warc.write_archives(pages.repartition(partitions), folder, DATE, file_bytes=1500)
        found.append({path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz*")})
    assert found[0] == found[1] and len(found[0]) > 7


def test_damage_is_found():
    record = warc.warc_record(1, "u", b"payload", None, DATE)
    assert len(list(warc.read_records(io.BytesIO(record * 2)))) == 2
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(record.replace(b"payload", b"Payload"))))
