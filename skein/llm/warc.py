"""Web archives compressed with Zstandard, one frame for each record.

An archive starts with a skippable frame that holds the dictionary its records are
compressed with.  Every record is a frame of its own, so a reader can start at any
of them, and a payload that another record has in full is stored as a reference.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.files import create, locate, read_each
from skein.llm.textbytes import slices
from skein.session import cut_lineage, work_path

#: Skippable frame of a dictionary, and the first bytes of a compressed one.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
#: Bytes at the start of each of a file's first payloads that train its dictionary.
SAMPLE_BYTES = 8 << 10
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks its format."""


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def train(payloads: Iterable[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from some payloads, or none where they are too few."""
    samples = [x[:SAMPLE_BYTES] for x in payloads if len(x) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples) if len(samples) >= 8 else None
    except zstandard.ZstdError:
        return None


def _uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")


class ArchiveWriter:
    def __init__(self, sink, dictionary: zstandard.ZstdCompressionDict | None, date: str):
        self.sink, self.date = sink, date
        if dictionary:
            raw = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
            sink.write(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary)

    def add(self, name: str, url: str | None, payload: bytes, digest: str,
            refers_to: str | None = None) -> None:
        """A response, or without its payload a revisit of record ``refers_to``."""
        head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:{name}>",
                "WARC-Date": self.date, "WARC-Target-URI": _uri(url),
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response"}
        if refers_to:
            head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:{refers_to}>"}
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        block = http if refers_to else http + payload
        head["Content-Length"] = str(len(block))
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
        self.sink.write(self.compressor.compress(
            f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"))


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = [x.decode("utf-8", "replace").partition(":") for x in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("a header line has no colon")
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(raw: bytes) -> Record:
    """One record; its lengths and, where it has a payload, its digest must agree."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ArchiveError("a record doesn't start with a WARC header")
    headers = _fields(lines)
    if not headers.get("content-length", "").isdigit():
        raise ArchiveError("a record has no Content-Length")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError(f"a record's block has {len(rest) - 4} bytes instead of {size}")
    if "msgtype=response" not in headers.get("content-type", ""):
        return Record(headers, {}, rest[:size])
    status, gap, payload = rest[:size].partition(b"\r\n\r\n")
    if not gap or not status.startswith(b"HTTP/"):
        raise ArchiveError("a response has no HTTP header")
    http = _fields(status.split(b"\r\n")[1:])
    if headers.get("warc-type") == "response":
        if http.get("content-length", str(len(payload))) != str(len(payload)):
            raise ArchiveError("a payload's length differs from its HTTP header")
        kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
        if kind == "sha1" and digest != hashlib.sha1(payload).hexdigest():
            raise ArchiveError("a payload differs from its digest")
    return Record(headers, http, payload)


def read_archive(source) -> Iterator[Record]:
    """The records of an open archive, one frame in memory at a time.

    Raises ArchiveError at the first frame or record that is damaged or cut short."""
    held, dictionary = source.read(8), None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", held[4:])[0]
        raw = source.read(size)
        if len(raw) < size:
            raise ArchiveError("the dictionary is cut short")
        if raw.startswith(FRAME_MAGIC):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, held = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held or (held := source.read(CHUNK)):
        frame, parts = reader.decompressobj(), []
        while True:
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame is damaged: {error}") from error
            if frame.eof:
                held = frame.unused_data
                break
            if not (held := source.read(CHUNK)):
                raise ArchiveError("the last frame is cut short")
        yield parse_record(b"".join(parts))


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for part in slices(batches, "html"):
            rows = part.to_pylist()
            if writer is None:
                uri, sink = create(folder, ".warc.zst")
                writer = ArchiveWriter(sink, train(x["html"] for x in rows), date)
            for x in rows:
                to = x["refers_to"]
                writer.add(f"page:{x['page_id']}", x["url"], x["html"], x["digest"],
                           None if to is None else f"page:{to}")
        if writer is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [uri]})
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_from: int = 1000) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``); gives
    the ``path`` of each archive.

    Among equal payloads of ``revisit_from`` bytes or more the one with the largest
    ``page_id`` is stored, and the others refer to it.  A null html is an empty
    payload, a null url becomes about:blank; a row that repeats the largest id
    is stored again.  Other columns are ignored; no rows give no archives."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    page = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = F.octet_length("html") >= revisit_from
    # Sums up before the shuffle, so a payload on a third of all pages is no hot group.
    stored = (page.filter(large).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("digest", "stored"))
    marked = page.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(large & (F.col("stored") != F.col("page_id")), F.col("stored")))
    return cut_lineage(marked.select("page_id", "url", "html", "digest", "refers_to")
                       .mapInArrow(_write(folder, date), "path string"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(path: str) -> Iterator[dict]:
        where, name = locate(path)
        with where.open_input_stream(name) as source:
            for record in read_archive(source):
                yield {"record_id": record.headers["warc-record-id"],
                       "record_type": record.headers["warc-type"],
                       "url": record.headers.get("warc-target-uri"),
                       "payload_bytes": int(record.http.get("content-length", len(record.payload))),
                       "payload_digest": record.headers["warc-payload-digest"],
                       "refers_to": record.headers.get("warc-refers-to"), "payload": record.payload}

    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(k, kinds.get(k, pa.string())) for k in COLUMNS])
    for listed in batches:
        for path in listed.column("path").to_pylist():
            held, size = [], 0
            for row in rows(path):
                held.append(row)
                size += len(row["payload"])
                if size > CHUNK or len(held) > 1000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


COLUMNS = ("record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``: ids, type, url, size and digest of
    the full payload, what a revisit refers to, and the stored payload."""
    return read_each(archives, _read, "record_id string, record_type string, url string, "
                     "payload_bytes bigint, payload_digest string, refers_to string, payload binary")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = read_archives(write_archives(pages, work_path(spark, "archives")))

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint").alias(name)

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to"))
