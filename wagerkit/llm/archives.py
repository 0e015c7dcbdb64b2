"""Web pages as WARC records in ZIP packages: written, deduplicated and read back on Spark.

Pages with equal payloads are stored once, as a response; the others become revisit records
that refer to it. Each task writes packages of a bounded size to shared storage. Readers parse
the packages' directories, deal the indexed records out in stretches, and fetch each stretch
with one range read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.llm.packages import PackageWriter, record_places, stretches
from wagerkit.llm.staging import dealt_out, fresh_folder, staged
from wagerkit.llm.tasks import map_batches
from wagerkit.sources import read_source

#: Payloads shorter than this are always stored in full.
LEAST_SHARED_BYTES = 100
PACKAGE_BYTES = 256 << 20
STRETCH_BYTES = 4 << 20
RANGES_PER_TASK = 16

_RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a URI or a plain absolute path."""
    return fs.FileSystem.from_uri(path)


def _header_value(text: str | None) -> str:
    """A text that fits on one header line: line breaks and other control characters become
    percent codes, all else stays."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "surrogatepass")) for c in text or "")


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record, dated now: a response with its payload, or a revisit with the HTTP head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>"]
    head += [f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"]
    head += [f"WARC-Target-URI: {_header_value(uri)}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields after the first line, by name in lower case; a line that begins with white
    space continues the one before it."""
    fields, name = {}, ""
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _fits(payload: bytes, digest: str) -> bool:
    """Whether a payload has the stated digest, in hex or base 32. Unknown kinds count as fitting."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(kind, payload)
    return value.lower() == own.hexdigest() or value.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def parse_record(data: bytes) -> dict:
    """What a WARC record of any type says, with its checked payload.

    The payload is the body of an HTTP message and otherwise the whole block; a revisit has
    none, and its size is what the HTTP head says, if anything. ``payload_digest`` is the
    SHA-256 in hex; a revisit known by another digest keeps that one, as ``kind:value``. Fields
    that the record lacks are None. Raises ValueError if the record ends early or its payload
    does not match the digest in its header.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    name, kind = fields.get("warc-record-id", ""), fields["warc-type"].lower()
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"damaged record {name}: it ends early")
    payload, http = rest[:size], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(head)
    stated = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        length = http.get("content-length", "")
        size, payload = int(length) if length.isdecimal() else None, None
        digest = stated.removeprefix("sha256:") or None
    elif not _fits(payload, stated):
        raise ValueError(f"damaged payload of {name}")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "record_id": name.strip("<>"),
        "target_uri": fields["warc-target-uri"].strip("<>") if "warc-target-uri" in fields else None,
        "record_type": kind,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def with_first_copies(records: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``records`` (id, uri, payload) with the payload's digest and, for all but the first of
    equal payloads of at least ``least`` bytes, ``first``: the smallest id that has it.

    Rows that carry that smallest id themselves, or no id at all beside it, keep null there.
    """
    known = records.withColumn("digest", F.sha2("payload", 256))
    shared = (
        known.where(F.octet_length("payload") >= least)
        .groupBy("digest")
        .agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
        .where("copies > 1 and smallest is not null")
        .drop("copies")
    )
    first = F.when(~F.col("id").eqNullSafe(F.col("smallest")), F.col("smallest"))
    return known.join(staged(shared, "shared-payloads"), "digest", "left").withColumn("first", first).drop("smallest")


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per row of ``records`` (id, uri, payload, digest, first) into ZIP
    packages below ``folder``; returns their paths and numbers of records.

    File names are unique to each task attempt, and only packages named in the result count,
    so a repeated or lost task leaves nothing that would be read twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        package = None
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    name, count = f"{uuid.uuid4().hex}.wacz", 0
                    stream = store.open_output_stream(f"{root}/{name}")
                    package = PackageWriter(stream)
                refers_to = None if row["first"] is None else f"urn:page:{row['first']}"
                record_id = f"urn:page:{'' if row['id'] is None else row['id']}"
                package.add(record_id, warc_record(record_id, row["uri"], row["payload"], row["digest"], refers_to))
                count += 1
                if package.size >= PACKAGE_BYTES:
                    package.close()
                    stream.close()
                    package = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
        if package is not None:
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return map_batches(records.select("id", "uri", "payload", "digest", "first"), run, "path string, records long")


def read_packages(packages: DataFrame, payloads: bool = False) -> DataFrame:
    """All indexed records of the ZIP packages in column ``path``, one row each, read by range.

    With ``payloads`` the payloads come along as a binary column. A package named twice is read
    twice; no packages, or packages without archives, give no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = _open(path)
            with store.open_input_file(name) as file:
                for group in stretches(record_places(file), STRETCH_BYTES):
                    lengths = [place.length for place in group]
                    yield pa.RecordBatch.from_pydict({"path": [path], "start": [group[0].start], "lengths": [lengths]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = _open(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["start"])
                data = memoryview(file.read(sum(row["lengths"])))
            found, at = [], 0
            for length in row["lengths"]:
                packed = data[at : at + length]
                record = parse_record(zlib.decompress(packed, 31) if packed[:2] == b"\x1f\x8b" else bytes(packed))
                found.append(record if payloads else {k: v for k, v in record.items() if k != "payload"})
                at += length
            yield pa.RecordBatch.from_pylist(found, schema=shape)

    fields = [("payload_bytes", pa.int64()) if "bytes" in f else (f.split()[0], pa.string()) for f in _RECORD.split(", ")]
    shape = pa.schema(fields + [("payload", pa.binary())] * payloads)
    ranges = map_batches(packages.select("path"), find, "path string, start long, lengths array<long>")
    dealt = dealt_out(ranges, "ranges", RANGES_PER_TASK, "path", "start")
    return map_batches(dealt, fetch, _RECORD + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page and read the archives back: page_id, payload size and digest, record
    type, and for a revisit the page that holds the payload. A null page has an empty payload.
    Every row is archived, repeated ones too, and no pages give no rows.
    """
    pages = read_source(spark, source, "pages").select(
        F.col("page_id").alias("id"),
        F.col("url").alias("uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    packages = staged(write_packages(with_first_copies(pages), fresh_folder(pages, "packages")), "package-list")

    def page(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).try_cast("long")

    return read_packages(packages).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )
