"""Web archives (WARC) with dictionary compression.

Each archive is a ``.warc.zst`` file: a Zstandard dictionary built from the
archived records, in a leading skippable frame, and then one compressed frame
per record, so any record can be read on its own. A payload that was archived
before is written as a ``revisit`` record without a body.

Tasks write archives of bounded size straight to shared storage, each under a
name of its own. A manifest lists the archives of the tasks that succeeded; what
a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.batches import saved

ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 64_000
TRAINING_BYTES = 6_400_000
_DICTIONARY_FRAME = 0x184D2A5D
_RECORD = re.compile(rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", re.DOTALL)


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(value: str | None) -> str:
    """A header value without blanks or control characters."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", value or "about:blank")


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit of that page, without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {_header(url)}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page id, payload size and digest, kind and reference of a record; checks the payload's digest."""
    head, block = _RECORD.fullmatch(record).groups()
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest_of(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload.decode() if fields["WARC-Type"] == "response" else None}


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like these, trained on records from the whole list.

    Where there is too little text to train on, the text itself is the dictionary.
    """
    starts = [record[:DICTIONARY_BYTES] for record in records]
    sample = starts[::max(1, sum(map(len, starts)) // TRAINING_BYTES)]
    if len(sample) >= 50 and sum(map(len, sample)) >= 8 * DICTIONARY_BYTES:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
        except zstandard.ZstdError:  # Records without common parts, or all alike.
            pass
    text = b"".join(record[:max(256, DICTIONARY_BYTES // len(sample))] for record in sample)
    return zstandard.ZstdCompressionDict(text[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(target, records: list[bytes]) -> None:
    """Write records to an open file, after a dictionary built from them."""
    dictionary = build_dictionary(records)
    data = dictionary.as_bytes()
    target.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in records:
        target.write(compressor.compress(record))


def read_archive(source) -> Iterator[bytes]:
    """The records of an open archive, one at a time."""
    start, dictionary = source.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == _DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1])), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts, data = decompressor.decompressobj(), [], start
    while data or (data := source.read(1 << 20)):
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, decompressor.decompressobj(), []


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive every page under ``folder``, on storage that all tasks share; returns the paths written.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is a response and the others revisit it. A null page counts
    as empty. Rows that repeat the largest id are all responses. Pages without an
    id revisit others but are never revisited. An empty table gives no archives.
    """
    packed = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"),
                          F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("payload"))
    keyed = packed.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    repeated = saved(keyed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                     .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .where("copies > 1").select("digest", "first"))
    chosen = keyed.join(repeated, "digest", "left").select(
        "id", "url", "payload", F.expr("CASE WHEN id <=> first THEN NULL ELSE first END").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            storage, root = fs.FileSystem.from_uri(folder)
            name = f"{uuid.uuid4().hex}.warc.zst"
            with storage.open_output_stream(f"{root}/{name}", compression=None) as target:
                write_archive(target, records)
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(records)])],
                                              names=["path", "records"])

        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("id", "url", "payload", "refers_to"))):
                number, address, payload, reference = (value.as_py() for value in row)
                records.append(build_record(number, address, payload.encode(), reference))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return saved(chosen.mapInArrow(write, "path string, records long"))


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` is given, one row each, with the payloads of responses."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (value for batch in batches for value in batch.column("path").to_pylist()):
            storage, place = fs.FileSystem.from_uri(path)
            with storage.open_input_stream(place, compression=None) as source:
                rows, size = [], 0
                for record in read_archive(source):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.string())])
    paths = archives.select("path").repartition(spark.sparkContext.defaultParallelism * 4)
    return paths.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, payload string")
