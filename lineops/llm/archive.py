"""Web archives whose records are compressed one by one with a shared Zstandard dictionary.

A file starts with a skippable frame that holds the dictionary, and each WARC record is a frame of its
own, so a reader can start at any record. Spark's text writer makes the files: it commits them safely on
any file system it knows, and its line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: object, url: str | None, html: str | None, refers_to: object, date: str) -> bytes:
    """A response record with the page as payload, or a revisit record that keeps only its HTTP header."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one at a time."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    words = zstandard.ZstdCompressionDict(archive[8:8 + size])
    frames = zstandard.ZstdDecompressor(dict_data=words).stream_reader(io.BytesIO(archive), read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def train_dictionary(pages: DataFrame, date: str, records: int = 1000, longest: int = 100_000) -> bytes:
    """A dictionary from about ``records`` records of pages of at most ``longest`` characters, chosen by a hash of their id."""
    short = pages.select("page_id", "url", "html").where(F.length("html") <= longest)
    draw = F.pmod(F.xxhash64(F.lit("archive sample"), "page_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sorted(short.where(draw * F.lit(max(1, short.count())) < records).collect(), key=str)
    data = [warc_record(r.page_id, r.url, r.html, None, date) for r in sample]
    pieces = [d[i:i + 2048] for d in data for i in range(0, len(d), 2048)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from
        return (b"".join(pieces) or b"WARC/1.1\r\n")[:DICTIONARY_BYTES]


def _frames(dictionary: bytes, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        words = zstandard.ZstdCompressionDict(dictionary)
        words.precompute_compress(level=6)
        packer = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            frames = []
            for row in zip(*batch.columns):
                frames.append(lead + packer.compress(warc_record(*(v.as_py() for v in row), date)))
                lead = b""
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def _payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload, of ``least_bytes`` or more, a smaller id also has.

    Pages can share an id and differ in payload, so it takes the digest to tell which of them is meant.
    """
    digests = pages.where(F.octet_length(_payload()) >= least_bytes).select("page_id", F.sha2(_payload(), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages(page_id, url, html)`` to archives under the new folder ``path``.

    Of pages with equal payloads the smallest ``page_id`` is the response and the others revisit it. A null
    ``html`` is an empty payload, a null ``url`` becomes a name made from the id. Archives are as large as
    Spark's partitions. They bear Spark's file names and can be read by any WARC reader that knows Zstandard.
    """
    dictionary = train_dictionary(pages, date)
    rows = (pages.select("page_id", "url", "html", F.sha2(_payload(), 256).alias("digest"))
            .join(revisits(pages, least_bytes), ["page_id", "digest"], "left")
            .select("page_id", "url", "html", "refers_to"))
    (rows.mapInArrow(_frames(dictionary, date), "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda name: None if name is None else name.removeprefix("<urn:page:").removesuffix(">")
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for fields, block in read_records(archive.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                rows.append((page(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per record of the archives under ``path``; payloads are checked against their digests."""
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(_summaries, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return rows.withColumns({c: F.expr(f"try_cast({c} AS {id_type})") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back."""
    pages, path = spark.read.parquet(f"{root}/pages.parquet"), work_dir(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path, pages.schema["page_id"].dataType.simpleString())
