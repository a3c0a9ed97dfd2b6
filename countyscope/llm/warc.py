"""Web archives: one Zstandard frame per WARC record, with a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary its records
were compressed with. Pages with equal contents are stored once; the others
become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources.tables import read_table
from countyscope.sources.workspace import new_run_dir

# The magic number of the frame that holds an archive's dictionary, as the archive format defines it.
DICTIONARY_FRAME = 0x184D2A5D.to_bytes(4, "little")
# An empty skippable frame. Spark's text writer puts it after every row, and readers pass over it.
SPACER = "P*M\x18\0\0\0\0"

SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 8192, 32768
PAGE_URN = "<urn:page:{}>"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A dictionary fitted to the starts of at most SAMPLE_PAGES pages; empty if they are too few to fit one."""
    sample = pages.select(F.substring(html_col, 1, SAMPLE_CHARS)).where(F.col(html_col).isNotNull()).limit(SAMPLE_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in sample.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, block = ("response", http + payload) if refers_to is None else ("revisit", http)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {PAGE_URN.format(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        fields.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: {PAGE_URN.format(refers_to)}")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every page (``page_id``, ``url``, ``html``) into archives in a new folder.

    Of pages with equal contents of at least ``least_bytes`` bytes, the one with the
    largest id is stored and the others refer to it, also where pages share an id. Null html is an empty page, and a
    page without url has no target address. Other columns are not read. Each task
    writes one archive through Spark's own writer, so any storage that Spark reaches
    will do and a repeated task leaves no second copy.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    digests = pages.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    dictionary = train_dictionary(pages.select(F.decode("payload", "UTF-8").alias("html")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        frames = [DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary]
        zstd = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "refers_to")]
            for row in range(batch.num_rows):
                frames.append(zstd.compress(_record(*(c[row].as_py() for c in columns), date)))
                if len(frames) == 256:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames = []
        if frames:
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    frames = pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SPACER).text(folder)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, from its block headers."""
    if data[at + 1 : at + 4] == b"\x2a\x4d\x18" and 0x50 <= data[at] <= 0x5F:
        return at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
    if data[at : at + 4] != zstandard.FRAME_HEADER:
        raise ValueError("not a Zstandard frame")
    checksum = data[at + 4] >> 2 & 1
    at += zstandard.frame_header_size(data[at : at + 18])
    while True:
        header = int.from_bytes(data[at : at + 3], "little")
        at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
        if header & 1 or at > len(data):
            break
    if at + 4 * checksum > len(data):
        raise ValueError("the frame is cut short")
    return at + 4 * checksum


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The parts of one record; ``error`` says which check it fails, if any."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    out = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    length = fields.get("content-length", "")
    if not found or not head.startswith(b"WARC/1.") or None in (out["record_id"], out["record_type"], fields.get("warc-date")):
        return out | {"error": "bad header"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "bad length"}
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _fields(http).get("content-length", "")
    out["payload_bytes"] = int(size) if size.isdecimal() else None
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            return out | {"error": "bad payload length"}
        if payload_digest(payload) != out["payload_digest"]:
            return out | {"error": "bad digest"}
    return out


def archive_records(data: bytes) -> Iterator[dict]:
    """All records of one archive, decoded frame by frame; damage ends it with a row that only has ``error``."""
    view, at = memoryview(data).cast("B"), 0
    zstd = zstandard.ZstdDecompressor()
    while at < len(view):
        try:
            end = frame_end(view, at)
            if at == 0 and view[:4] == DICTIONARY_FRAME:
                if end > 8:
                    zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8:end])))
            elif view[at : at + 4] == zstandard.FRAME_HEADER:
                yield parse_record(zstd.decompressobj().decompress(view[at:end]))
            at = end
        except (ValueError, IndexError, zstandard.ZstdError) as error:
            yield {"error": f"bad frame at byte {at}: {error}"}
            return


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, one row each, checked; bad ones carry an ``error``.

    ``payload`` is filled for response records only; ``payload_bytes`` and
    ``payload_digest`` describe the whole page for revisits too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))]
        )
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in archive_records(content.as_buffer()):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each page's record says."""
    folder = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "error",
    )
