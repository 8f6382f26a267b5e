"""Web archives with one Zstandard frame per record and a shared dictionary.

An archive file begins with a skippable frame that holds the dictionary; every
record follows as a frame of its own, so that a reader can start at any record.
Pages whose payload an earlier page has are written as revisit records, which
hold the HTTP header but no payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.store import stored, table
from contrail.session import scratch_path

SMALLEST_REVISIT = 100
ARCHIVE_BYTES = 256 << 20
_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES, _SAMPLE_BYTES = 16 << 10, 1 << 20
_READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class Record(NamedTuple):
    """A checked record: WARC header fields by lower-case name, HTTP header fields likewise, and the payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path on it; ``file:/x`` and ``/x`` are local."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or none where the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 16 else b""
    except zstandard.ZstdError:
        return b""


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        pages = (row for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
        row = next(pages, None)
        while row is not None:
            # the first records are held back to train the dictionary on them
            first, held = [], 0
            while row is not None and held < _SAMPLE_BYTES:
                first.append(row)
                held += len(row["payload"]) + 1000
                row = next(pages, None)
            records = [record_bytes(**x, date=date) for x in first]
            dictionary = _dictionary([x[:20_000] for x in records])
            own = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
            compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **own)
            # a name of its own for each attempt: a repeated task never touches a finished file
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(path, compression=None) as out:
                size = out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary) or 0
                for x in records:
                    size += out.write(compressor.compress(x)) or 0
                n = len(records)
                while row is not None and size < ARCHIVE_BYTES:
                    size += out.write(compressor.compress(record_bytes(**row, date=date))) or 0
                    n += 1
                    row = next(pages, None)
            yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "records": pa.array([n], pa.int64())})

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    smallest: int = SMALLEST_REVISIT, date: str | None = None,
) -> DataFrame:
    """Write a record for every row of ``pages`` and return the list of archives ``(path, records)``.

    Of the pages with equal payloads of at least ``smallest`` bytes, the one with
    the smallest id is a response and the others revisit it.  NULL payloads are
    empty.  Only listed files count: an attempt that was lost may leave others.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    given = given.withColumn("digest", F.sha2("payload", 256))
    large = given.where(F.octet_length("payload") >= smallest)
    again = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(F.col("refers_to") != F.col("page_id"), F.lit(False))
    marked = given.join(again, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(revisit, F.col("refers_to")).alias("refers_to"), revisit.alias("revisit")
    )
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(marked.mapInArrow(_writer(folder, date), "path string, records long"), "archives")


def _fields(lines: list[bytes], where: str) -> dict[str, str]:
    out = {}
    for line in lines:
        name, colon, value = line.decode("utf-8").partition(":")
        if not colon or not name or name != name.strip():
            raise ValueError(f"{where}: not a header field: {line[:80]!r}")
        out[name.lower()] = value.strip()
    return out


def parsed(raw: bytes, where: str) -> Record:
    """A record from its bytes; raises ``ValueError`` where header, lengths or digest don't hold."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError(f"{where}: no WARC header")
    fields = _fields(lines, where)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"{where}: no {', '.join(sorted(missing))}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{where}: {len(rest) - 4} bytes of content; the header says {fields['content-length']}")
    http_head, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    status, *lines = http_head.split(b"\r\n")
    if not gap or not status.startswith(b"HTTP/"):
        raise ValueError(f"{where}: no HTTP header")
    http = _fields(lines, where)
    if fields["warc-type"] == "response":
        if http.get("content-length") != str(len(payload)):
            raise ValueError(f"{where}: {len(payload)} bytes of payload; the HTTP header says {http.get('content-length')}")
        if fields.get("warc-payload-digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(f"{where}: the payload has another digest than the header says")
    elif fields["warc-type"] != "revisit" or payload:
        raise ValueError(f"{where}: a record of type {fields['warc-type']} with {len(payload)} bytes of payload")
    return Record(fields, http, payload)


def read_archive(stream: BinaryIO, name: str = "archive") -> Iterator[Record]:
    """The records of an archive, one at a time."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != _DICTIONARY_FRAME:
        raise ValueError(f"{name}: does not begin with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ValueError(f"{name}: the dictionary is cut off")
    if dictionary[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    own = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    decompressor = zstandard.ZstdDecompressor(**own)
    data, number = stream.read(_READ_BYTES), 0
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(_READ_BYTES)):
                raise ValueError(f"{name}, record {number}: the frame is cut off")
        yield parsed(b"".join(parts), f"{name}, record {number}")
        data, number = frame.unused_data or stream.read(_READ_BYTES), number + 1


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        names = [x.split()[0] for x in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for row in batch.to_pylist():
                out, size, n = [], 0, 0
                with files.open_input_stream(f"{root}/{row['path']}", compression=None) as stream:
                    for fields, http, payload in read_archive(stream, row["path"]):
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
                        values = (
                            _page(fields["warc-record-id"]), fields.get("warc-target-uri"), int(http["content-length"]), digest,
                            fields["warc-type"], _page(fields.get("warc-refers-to")), payload,
                        )
                        out.append(dict(zip(names, values, strict=True)))
                        size, n = size + len(payload), n + 1
                        if size > 8 << 20 or len(out) >= 5000:
                            yield pa.RecordBatch.from_pylist(out, schema)
                            out, size = [], 0
                if n != row["records"]:
                    raise ValueError(f"{row['path']}: {n} records; {row['records']} were written")
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    return run


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed ``archives(path, records)``; ``payload`` is empty for revisits."""
    n = max(1, archives.count())
    return archives.repartition(n).mapInArrow(_reader(folder), _RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    folder = scratch_path(spark, "warc")
    archives = write_archives(table(spark, tables, "pages"), folder)
    return read_archives(archives, folder).drop("payload")
