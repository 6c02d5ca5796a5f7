"""Writing pages as WARC archives and reading such archives in byte ranges.

An archive is a sequence of gzip members with one record each.  Spark's own text
writer writes them, so its commit protocol covers lost executors and retried tasks
on any file system it knows.  That writer ends each row with a separator; here it
is the zero byte that ends every gzip member of less than 16 MiB, which the row
leaves out.

Reading needs no index: a task gets a byte range, scans it for the bytes that start
a gzip member, decodes the beginning of each candidate and accepts it if it opens
a WARC record.  A record belongs to the range that it starts in, wherever it ends.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
STEP = 1 << 20
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``refers_to``: for a payload of at least ``least`` bytes that occurs again, the largest
    page id of its copies; null on that page itself, on smaller payloads and on unique ones.

    Copies are counted by SHA-1 digest before any row moves, so one payload shared by many
    pages costs a row per task.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.length("payload") >= least).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    small = F.length("payload") < least
    return (rows.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(~small & (F.coalesce("page_id", F.lit(-1)) != F.col("original")), F.col("original")))
            .select("page_id", "url", "payload", "refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """One gzip member, or two where needed, without the zero byte that ends it."""
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    data = packer.compress(record) + packer.flush()
    return (data if data[-1] == 0 else data + EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, path: str, least: int = 1000) -> None:
    """Write a record per page into a new folder ``path``, one archive per task.

    A page whose payload repeats becomes a revisit record without the payload.
    Null html is an empty payload; a null url leaves out that header.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, others = (b[c].astype("Int64") for c in ("page_id", "refers_to"))
            yield pd.DataFrame({"value": [_member(_record(None if i is pd.NA else i, u, p, None if o is pd.NA else o))
                                          for i, u, p, o in zip(ids, b["url"], b["payload"], others, strict=True)]})

    packed = with_revisits(pages, least).mapInPandas(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def parse_record(data: bytes) -> tuple | None:
    """The fields of one WARC record, or None if it isn't a response or revisit."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    size = len(payload) if kind == "response" else int(told[1]) if told else None
    digest = hashlib.sha1(payload).hexdigest()
    said = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and said != digest:
        raise ValueError(f"the payload of {fields.get('warc-record-id')} doesn't match its digest")
    return (page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"), size, said,
            payload if kind == "response" else None)


def _opens_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts in bytes ``start`` to ``end`` (excluded) of an open file."""
    at, window = start, b""
    while at < end:
        file.seek(at)
        window = file.read(STEP)
        found = window.find(MAGIC)
        while found >= 0 and at + found < end:
            if len(window) - found < 512 and at + len(window) < file.size():
                break  # too near the window's end to judge
            if _opens_record(window[found : found + 512]):
                unpack, parts, rest = zlib.decompressobj(31), [], window[found:]
                taken = found
                while rest and not unpack.eof:
                    parts.append(unpack.decompress(rest))
                    taken += len(rest) - len(unpack.unused_data)
                    if not unpack.eof:
                        rest = file.read(STEP)
                if not unpack.eof:
                    raise ValueError(f"the record at byte {at + found} is cut off")
                yield b"".join(parts)
                found = taken
            else:
                found += 1
            if found > len(window):
                break
            found = window.find(MAGIC, found)
        at += found if found >= 0 else max(1, len(window) - len(MAGIC) + 1)
        if not window:
            return


def read_archives(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """The response and revisit records of all archives in a folder, columns as in ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, of revisits as well.
    An empty folder of archives gives no rows.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length").where("length > 0"))
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"], strict=True):
                system, inside = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name))
                rows, held = [], 0
                with system.open_input_file(inside) as file:
                    for data in records_in_range(file, start, start + split_bytes):
                        if record := parse_record(data):
                            rows.append(record)
                            held += len(data)
                        if held > 8 * STEP:
                            yield _frame(rows, names)
                            rows, held = [], 0
                yield _frame(rows, names)

    # Ranges are tiny rows that stand for much work, so their number is set here and not by their size.
    cut = F.ceil(F.col("length") / split_bytes)
    tasks = max(1, min(100_000, files.agg(F.sum(cut)).first()[0] or 0))
    spread = ranges.repartition(int(tasks), F.xxhash64("path", "start"))
    return spread.mapInPandas(read, RECORD)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
