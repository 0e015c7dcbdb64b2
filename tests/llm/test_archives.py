"""ZIP packages and web archives: exact round trips, ZIP64 directories and damaged files."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
import zlib

import pytest

from wagerkit.llm import archives, packages

SCHEMA = "id long, uri string, payload binary"


def package_of(records):
    file = io.BytesIO()
    writer = packages.PackageWriter(file)
    for key, record in records:
        writer.add(key, record)
    writer.close()
    return file


def test_records_are_found_by_range():
    records = [(f"k{i}", bytes([i]) * (i * 50)) for i in range(20)]
    file = package_of(records)
    places = sorted(packages.record_places(file))
    data = file.getvalue()
    assert [zlib.decompress(data[p.start : p.start + p.length], 31) for p in places] == [r for _, r in records]
    groups = list(packages.stretches(places, 60))
    assert len(groups) > 1 and [p for group in groups for p in group] == places


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = package_of([("a", b"first"), ("b", b"second")])
    assert packages._END64 in file.getvalue()
    members = packages.directory(file)
    assert [m.name for m in members] == [packages.ARCHIVE, packages.INDEX]
    assert [(m.size, m.packed, m.header) for m in members] == [
        (i.file_size, i.compress_size, i.header_offset) for i in zipfile.ZipFile(file).infolist()
    ]
    assert len(list(packages.record_places(file))) == 2


def test_unusable_packages_are_reported():
    with pytest.raises(ValueError, match="not a ZIP package"):
        packages.directory(io.BytesIO(b"no zip at all"))
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as whole:
        whole.writestr(packages.ARCHIVE, b"x" * 1000)
    with pytest.raises(ValueError, match="compressed again"):
        list(packages.record_places(file))


def test_pages_survive_the_round_trip(spark, tmp_path):
    long, short = b"<p>" + b"caf\xc3\xa9 " * 50, b"tiny"
    rows = [
        (5, "http://a/", long),
        (2, "http://b/\r\nX: 1", long),
        (2, "http://b/", long),
        (None, None, long),
        (7, "http://c/", short),
        (8, "http://d/", short),
        (9, "http://e/", b""),
        (10, "http://f/", b"\r\n\r\nWARC/1.1\r\n\r\n" * 20),
    ]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    written = archives.write_packages(archives.with_first_copies(pages), str(tmp_path))
    listed = spark.createDataFrame(written.collect(), written.schema)
    got = archives.read_packages(listed, payloads=True).collect()
    assert len(got) == len(rows)
    expected = []
    for page, _, payload in rows:
        revisit = payload == long and page != 2
        name = f"urn:page:{'' if page is None else page}"
        body = None if revisit else payload
        expected.append((name, "urn:page:2" if revisit else None, len(payload), hashlib.sha256(payload).hexdigest(), body))
    found = [(r["record_id"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in got]
    key = lambda r: (r[0], r[2])
    assert sorted(((*r[:4], r[4] or None) for r in found), key=key) == sorted(((*r[:4], r[4] or None) for r in expected), key=key)


def test_no_pages_give_no_records(spark, tmp_path):
    written = archives.write_packages(archives.with_first_copies(spark.createDataFrame([], SCHEMA)), str(tmp_path))
    assert archives.read_packages(spark.createDataFrame(written.collect(), written.schema)).collect() == []


def test_a_damaged_payload_is_noticed():
    record = archives.warc_record("urn:page:1", "http://a/", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert archives.parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged payload"):
        archives.parse_record(record.replace(b"payload\r\n\r\n", b"paYload\r\n\r\n"))


def foreign_record(kind, block, *fields):
    """A record as other programs write them: own order, case and spacing of the header."""
    head = ["WARC/1.0", f"warc-type:{kind}", f"WARC-RECORD-ID: <urn:x:{kind}>", *fields, f"content-length:  {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def foreign_records():
    """Made-up records of several types, with what reading them should give."""
    page = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>page</p>"
    body = b"<p>page</p>"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = "Content-Type: application/http; msgtype=response"
    uri = "WARC-Target-URI: http://a/x%20y?q={1}"
    records = [
        foreign_record("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"),
        foreign_record("response", page, http, uri, f"WARC-Payload-Digest: sha1:{sha1}"),
        foreign_record("revisit", page[: -len(body)], http, uri, f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Refers-To:", " <urn:x:response>"),
        foreign_record("resource", b"plain", "Content-Type: text/plain", "WARC-Target-URI: <file:a>"),
    ]
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    info = b"software: made up\r\n"
    expected = [
        ("warcinfo", None, None, len(info), sha256(info), info),
        ("response", "http://a/x%20y?q={1}", None, len(body), sha256(body), body),
        ("revisit", "http://a/x%20y?q={1}", "urn:x:response", None, f"sha1:{sha1}", None),
        ("resource", "file:a", None, 5, sha256(b"plain"), b"plain"),
    ]
    return records, expected


@pytest.mark.parametrize("index", ["index.cdx.gz", "index.cdxj", "index.cdx"])
@pytest.mark.parametrize("packed", [True, False])
def test_packages_of_other_programs_are_read(spark, tmp_path, index, packed):
    records, expected = foreign_records()
    name = "rec.warc.gz" if packed else "rec.warc"
    data, lines = b"", []
    for record in records:
        stored = gzip.compress(record) if packed else record
        place = {"url": "http://a/", "filename": name, "offset": str(len(data)), "length": str(len(stored))}
        lines.append(f"a)/{{x}} 2020 {json.dumps(place)}" if index != "index.cdx" else f"a)/{{x}} 2020 {len(stored)} {len(data)} {name}")
        data += stored
    lines = [" CDX N b S V g" if index == "index.cdx" else "!meta 0 {}", *lines, lines[1]]
    text = "\n".join(lines).encode()
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("datapackage.json", "{}")
        package.writestr(f"archive/{name}", data)
        package.writestr(f"indexes/{index}", gzip.compress(text) if index.endswith(".gz") else text)
    listed = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "path string")
    got = archives.read_packages(listed, payloads=True).collect()
    found = [(r["record_type"], r["target_uri"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_archives_without_their_index_are_reported():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr(packages.ARCHIVE, b"records")
    with pytest.raises(ValueError, match="no index"):
        list(packages.record_places(file))
    with zipfile.ZipFile(file, "a") as package:
        package.writestr(packages.INDEX, 'a 1 {"filename": "other.warc.gz", "offset": 0, "length": 1}')
    with pytest.raises(ValueError, match="lacks"):
        list(packages.record_places(file))


def test_written_records_are_dated_and_keep_their_address():
    record = archives.warc_record("urn:page:1", "http://a/x%20y\r\nX: 1", b"", hashlib.sha256(b"").hexdigest(), None)
    assert b"\r\nWARC-Date: 2" in record and b"\r\nX: 1" not in record
    assert archives.parse_record(record)["target_uri"] == "http://a/x%20y%0D%0AX: 1"
    with pytest.raises(ValueError, match="ends early"):
        archives.parse_record(record[:-10])
