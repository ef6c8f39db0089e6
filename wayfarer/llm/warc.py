"""Web archives: writing captures as WARC records and assembling them again.

A capture is three records: the request, the response (or a revisit, where an
earlier response has the same payload) and metadata.  Request and metadata
name the response in ``WARC-Concurrent-To``; the reader joins them back into
one nested row through these identifiers, whichever archive each lies in.

Archives are written by Spark's text writer and read by its binary file
reader, so any storage that Spark reaches will do, and a lost executor's
archive is written again.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
END = CRLF + CRLF  # closes every record
# Payload bytes in one archive; the reader holds an archive's compressed bytes in memory.
ARCHIVE_BYTES = 1 << 30
# Pages up to each of these sizes share archives, larger ones than the last get their own.
SIZE_CLASSES = (1 << 20, 1 << 25)

RECORDS = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, "
           "date string, payload_bytes long, payload_digest string, block binary")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of the UTF-8 text in upper-case base32, as WARC writes digests."""
    digest = F.sha1(text)
    # Forty bits are ten hexadecimal digits and eight base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page_id: Column) -> Column:
    """A name-based UUID, so that a repeated task writes the same record."""
    h = F.md5(F.concat(F.lit(kind + " "), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing line breaks; fields that are null are left out."""
    lines = [F.concat(F.lit(name + ": "), value, F.lit(CRLF)) for name, value in fields]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END)))
    return F.concat(F.lit("WARC/1.1" + CRLF), *[F.coalesce(line, F.lit("")) for line in lines], block)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzip-compressed WARC archives.

    Of pages with equal payloads the one with the smallest id gets the
    response record, and the others revisit it.  A null ``html`` is an empty
    payload; a null ``url`` leaves the target out; line breaks in an address
    are percent-encoded.  Ids must be unique.  Other columns are ignored.

    An archive's payloads never exceed ``archive_bytes``, unless it holds a
    single page: pages of one size class are written together, as many to an
    archive as would fit if each had the largest size of its class.
    """
    own = pages.select("page_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
                       F.coalesce("html", F.lit("")).alias("html"))
    size = F.octet_length("html")
    largest = own.agg(F.max(size)).first()[0] or 0
    above = -1
    for upto in (*SIZE_CLASSES, largest):
        # Equal payloads have one size, so no revisit leads to another class.
        _write_class(own.where((size > above) & (size <= upto)), f"{path.rstrip('/')}/upto-{upto}", date,
                     max(archive_bytes // upto, 1) if upto in SIZE_CLASSES else 1)
        above = upto
        if largest <= upto:
            break


def _write_class(own: DataFrame, path: str, date: str, pages_per_archive: int) -> None:
    # Only ids and digests are grouped; the smallest id of a digest is summed
    # up before the shuffle, so a very common payload is no large group.
    keys = own.select("page_id", F.sha1("html").alias("digest"))
    revisits = (keys.join(keys.groupBy("digest").agg(F.min("page_id").alias("first")), "digest")
                .where(F.col("page_id") != F.col("first")).select("page_id", "first"))
    linked = own.join(revisits.hint("shuffle_hash"), "page_id", "left")
    page, first = F.col("page_id"), F.col("first")
    capture, when, uri = _record_id("response", page), F.lit(date), F.col("url")
    http = F.concat(F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("html").cast("string"), F.lit(END))
    target = [("WARC-Target-URI", uri), ("WARC-Date", when)]
    response = _record(
        [("WARC-Type", F.when(first.isNull(), "response").otherwise("revisit")), ("WARC-Record-ID", capture), *target,
         ("WARC-Profile", F.when(first.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("WARC-Refers-To", F.when(first.isNotNull(), _record_id("response", first))),
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(first.isNull(), F.concat(http, "html")).otherwise(http))
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", page)), *target,
         ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + END)))
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", page)), *target,
         ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), page.cast("string"), F.lit(CRLF)))
    (linked.select(F.concat_ws(END, request, response, metadata).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_archive).text(path))


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields in lower case and the block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(":")
            name, value = name.lower(), value.removeprefix(" ")
            # The one field that may repeat; an identifier holds no blank.
            fields[name] = f"{fields[name]} {value}" if name == "warc-concurrent-to" and name in fields else value
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, block


class _Inflated(io.RawIOBase):
    """The plain bytes of an archive compressed whole or record by record."""

    def __init__(self, data: bytes):
        self._left, self._open = data, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self._left:
            out = self._open.decompress(self._left, len(buffer))
            self._left = self._open.unconsumed_tail
            if self._open.eof:
                self._left, self._open = self._open.unused_data, zlib.decompressobj(31)
            if out:
                buffer[:len(out)] = out
                return len(out)
        return 0


def _payload(fields: dict[str, str], block: bytes) -> tuple[int | None, str | None, bytes]:
    """Size, digest and bytes of a response's payload; a revisit tells the first two."""
    if fields.get("warc-type") not in ("response", "revisit"):
        return None, None, block
    head, _, body = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "response":
        return len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), body
    sizes = [line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return int(sizes[0]) if sizes else None, fields.get("warc-payload-digest", "").removeprefix("sha1:"), b""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, with its payload measured.

    ``payload_digest`` is computed from a response's stored payload and taken
    from the header of a revisit, whose payload lies with the response.
    """
    names = [f.strip().split()[0] for f in RECORDS.split(",")]
    special = {"payload_bytes": pa.int64(), "block": pa.binary(), "concurrent_to": pa.list_(pa.string())}
    schema = pa.schema([(n, special.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, rows, size = content.as_py(), [], 0
                stream = io.BufferedReader(_Inflated(data), 1 << 20) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
                for fields, block in _records(stream):
                    n, digest, payload = _payload(fields, block)
                    rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to", "").split(),
                                 fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields.get("warc-date"),
                                 n, digest, payload))
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame, named_by_response: bool = False) -> DataFrame:
    """One nested row per capture, joined through the concurrent-to identifiers.

    The records of a capture meet in one grouping by the response's
    identifier, so the archives are read and shuffled once.  That finds
    requests and metadata that name their response, as most writers have them.
    With ``named_by_response`` those that only their response names are found
    as well; this reads ``records`` twice, so store them first.

    Returns ``(record_id, record_type, target_uri, date, refers_to,
    payload_bytes, payload_digest, payload, request, metadata)``; the last two
    are ``(record_id, block)``, null where the archives hold no such record.
    A record that names several responses belongs to each.  Of several
    requests or metadata records for one response the one with the smallest
    identifier is taken; one without its response is left out.
    """
    main = F.col("type").isin("response", "revisit")
    if named_by_response:
        named = (records.where(main).select(F.explode("concurrent_to").alias("__side"), F.col("record_id").alias("__main"))
                 .groupBy("__side").agg(F.collect_set("__main").alias("__mains")))
        records = records.join(named, F.when(~main, F.col("record_id")) == F.col("__side"), "left")
        captures = F.array_union("concurrent_to", F.coalesce("__mains", F.array().cast("array<string>")))
    else:
        captures = F.array_distinct("concurrent_to")

    def own(column: str) -> Column:
        return F.max(F.when(main, F.col(column)))

    def side(kind: str) -> Column:
        return F.min(F.when(F.col("type") == kind, F.struct("record_id", "block"))).alias(kind)

    return (records.withColumn("capture", F.explode(F.when(main, F.array("record_id")).otherwise(captures)))
            .groupBy("capture").agg(
                own("type").alias("record_type"), own("target_uri").alias("target_uri"), own("date").alias("date"),
                own("refers_to").alias("refers_to"), own("payload_bytes").alias("payload_bytes"),
                own("payload_digest").alias("payload_digest"), own("block").alias("payload"),
                side("request"), side("metadata"))
            .where("record_type is not null").withColumnRenamed("capture", "record_id"))


def page_id(capture_metadata: Column) -> Column:
    """The page's id as the metadata block of ``write_archives`` gives it."""
    return F.regexp_extract(capture_metadata["block"].cast("string"), r"page-id: (-?\d+)", 1).cast("long")
