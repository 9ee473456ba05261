"""Conversion of legacy ARC web archives to WARC, and a reader of WARC files.

An ARC file starts with a version block that names the fields of its header
lines. A record is such a line and as many bytes as it declares. The converter
makes up what WARC asks for beyond that: record ids, UTC timestamps, record
types and payload digests. Payloads seen more than once are stored once; the
other records point to that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import stored
from loanlens.session import run_folder

RECORDS_PER_FILE = 2000
END = b"\r\n\r\n"
GZIPPED = b"\x1f\x8b"
_ID = "archive bigint, number int"
#: The names that the version block gives the fields of a header line.
URL, ADDRESS, DATE, KIND, LENGTH = "URL", "IP-address", "Archive-date", "Content-type", "Archive-length"


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, content)`` of every record of an ARC file, the version block left out."""
    line, _, rest = content.partition(b"\n")
    if not line.startswith(b"filedesc://"):
        raise ValueError("an ARC file starts with a filedesc record")
    # The block's own header has the fields that it defines; its length stands last in every version.
    at, length = len(line) + 1, int(line.rsplit(b" ", 1)[1])
    fields = rest[:length].split(b"\n")[1].decode("latin-1").split()
    at += length
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.index(b"\n", at)
        # Only the URL, the first field, may hold spaces.
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values, strict=True))
        at = end + 1 + int(header[LENGTH])
        if at > len(content):
            raise ValueError(f"the record of {header[URL]} is cut off")
        yield header, content[end + 1 : at]


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload of a record's content; without such a header all is payload."""
    if content.startswith(b"HTTP/"):
        for gap in (b"\r\n\r\n", b"\n\n"):
            head, found, payload = content.partition(gap)
            if found:
                return head + found, payload
    return b"", content


def parsed_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the ARC files ``archives(archive, content)``, numbered within its file.

    Null contents have no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "number", "url", "address", "date", "http", "payload", "digest"]
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for number, (header, body) in enumerate(arc_records(content.as_py())):
                    http, payload = split_http(body)
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((archive.as_py(), number, header[URL], header.get(ADDRESS), header[DATE], http, payload, digest))
                if rows:
                    kinds = [pa.int64(), pa.int32(), *[pa.string()] * 3, pa.binary(), pa.binary(), pa.string()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"{_ID}, url string, address string, date string, http binary, payload binary, digest string"
    return archives.select("archive", "content").where("content is not null").mapInArrow(run, schema)


def record_id(archive: Column, number: Column, digest: Column) -> Column:
    """A WARC record id: a version 8 UUID made of the archive's and record's numbers and the payload digest."""
    a, n = F.lpad(F.hex(archive), 16, "0"), F.lpad(F.hex(number), 8, "0")
    tail = F.substring(F.md5(digest), 1, 6)
    parts = [F.substring(a, 1, 8), F.substring(a, 9, 4), F.concat(F.lit("8"), F.substring(a, 13, 3))]
    parts += [F.concat(F.lit("8"), F.substring(a, 16, 1), F.substring(n, 1, 2)), F.concat(F.substring(n, 3, 6), tail)]
    return F.concat(F.lit("<urn:uuid:"), F.lower(F.concat_ws("-", *parts)), F.lit(">"))


def warc_records(archives: DataFrame) -> DataFrame:
    """The WARC record, as ``value``, of every record of the ARC files ``archives(archive, content)``.

    Of records with the same payload, the last by archive and number is a
    response and the others revisit it: they keep their HTTP header but not the
    payload. ``archive`` must be unique.
    """
    records = parsed_archives(archives)
    last = records.groupBy("digest").agg(F.max(F.struct("archive", "number")).alias("last"))
    records = records.join(last, "digest")
    own = F.struct("archive", "number") == F.col("last")
    block = F.when(own, F.concat("http", "payload")).otherwise(F.col("http"))
    day = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(F.octet_length("http") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")
    first = record_id(F.col("last.archive"), F.col("last.number"), F.col("digest"))
    fields = {
        "WARC-Type": F.when(own, "response").otherwise("revisit"),
        "WARC-Record-ID": record_id(F.col("archive"), F.col("number"), F.col("digest")),
        "WARC-Date": day,
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("address"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(~own, first),
        "WARC-Profile": F.when(~own, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": kind,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # concat_ws leaves out the fields that are null.
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    return records.select(F.concat(F.concat(header, F.lit("\r\n\r\n")).cast("binary"), block).cast("string").alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records(value)`` as gzipped WARC files into the new folder ``path``."""
    writer = records.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path, compression="gzip")


def warc_blocks(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, block)`` of every record of a WARC file; declared lengths lead from one to the next."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        header = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(END)
        at = start + int(header["Content-Length"])
        if not lines[0].startswith("WARC/") or content[at : at + len(END)] != END:
            raise ValueError("not a whole WARC record")
        yield header, content[start:at]
        at += len(END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Archive and record numbers, type, digest, payload size and referred archive of every record under ``path``.

    Digest and size are those of the stored payload; a revisit has those of the
    response that it refers to, or nulls if that is missing. Files may be gzipped.
    """

    def numbers(identity: str | None) -> tuple[int | None, int | None]:
        if identity is None:
            return None, None
        digits = identity.removeprefix("<urn:uuid:").rstrip(">").replace("-", "")
        archive = int(digits[:12] + digits[13:16] + digits[17], 16)
        return archive - (archive >> 63 << 64), int(digits[18:26], 16)

    def measured(header: dict[str, str], block: bytes) -> tuple[str | None, int | None]:
        if header["WARC-Type"] == "revisit":
            return None, None
        payload = split_http(block)[1] if header["Content-Type"].startswith("application/http") else block
        return base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "number", "type", "digest", "payload_bytes", "refers_to", "refers_number", "url"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        for batch in batches:
            for value in batch.column(0):
                content = value.as_py()
                content = gzip.decompress(content) if content.startswith(GZIPPED) else content
                rows = [
                    (
                        *numbers(h["WARC-Record-ID"]),
                        h["WARC-Type"],
                        *measured(h, block),
                        *numbers(h.get("WARC-Refers-To")),
                        h["WARC-Target-URI"],
                    )
                    for h, block in warc_blocks(content)
                ]
                if rows:
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = f"{_ID}, type string, digest string, payload_bytes bigint, refers_to bigint, refers_number int, url string"
    records = stored(files.mapInArrow(run, schema), "warc-records")
    revisit = F.col("type") == "revisit"
    payloads = records.where(~revisit).select(
        F.col("archive").alias("refers_to"), F.col("number").alias("refers_number"), "digest", "payload_bytes"
    )
    revisits = records.where(revisit).drop("digest", "payload_bytes").join(payloads, ["refers_to", "refers_number"], "left")
    return records.where(~revisit).unionByName(revisits).drop("refers_number")


def converted(archives: DataFrame) -> DataFrame:
    """Convert ARC files to WARC files in the session's work folder and read these back (``read_warc``)."""
    spark = archives.sparkSession
    path = run_folder(spark, "warc")
    write_warc(warc_records(archives), path)
    return read_warc(spark, path)
