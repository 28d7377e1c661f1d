"""Web archives inside ZIP packages: written from pages, read back without extraction.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, WARC
records compressed one by one, and ``indexes/index.jsonl``, which gives each record's
place. The reader finds the members through the central directory, in its 64-bit
form too, and then reads only ranges of the package.

Of pages with equal payloads, the one with the largest id is written in full and the
others as revisits of it. A null payload is an empty one; pages without an id can't
be referred to. Packages go to the cluster's shared folder. A repeated task writes new
packages, and only those of finished tasks are listed and read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import session
from isobar.llm.tables import column
from isobar.sources.files import locate
from isobar.session import save

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A task starts a new package beyond so many bytes.
PACKAGE_BYTES = 256 << 20
#: Bytes read from a package at a time.
RANGE_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def _headers(text: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in text.split(b"\r\n")[1:])}


def parse_record(compressed: bytes) -> dict:
    """The page, payload and kind of a record; a revisit's payload is None."""
    head, _, rest = gzip.decompress(compressed).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := warc.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    kind = warc["warc-type"]
    return {
        "page_id": page("warc-record-id"), "url": warc["warc-target-uri"], "record_type": kind,
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(_headers(http)["content-length"]),
        "refers_to": page("warc-refers-to"), "payload": payload if kind == "response" else None,
    }


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file start, and their sizes, from its directory."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    count = struct.unpack_from("<H", tail, end + 10)[0]
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07" and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        length, start = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", locator, 8)[0], 56), 40)
    directory, found, at = read(start, length), {}, 0
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_n, extra_n, comment_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # the fields that don't fit 32 bits, in order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            k += 4 + n
        if method == 0:
            found[name] = (header, packed)
        at += 46 + name_n + extra_n + comment_n
    return found


def member_start(file, header: int) -> int:
    """Where a member's bytes start, after its local header."""
    file.seek(header)
    name_n, extra_n = struct.unpack_from("<HH", file.read(30), 26)
    return header + 30 + name_n + extra_n


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as packages in a folder; returns their paths.

    Payloads below ``least_bytes`` are always written in full.
    """
    rows = pages.select(
        column(pages, "page_id", "long"), column(pages, "url", "string"),
        F.coalesce(column(pages, "html", "string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("payload_sha1", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= least_bytes).groupBy("payload_sha1").agg(F.max("page_id").alias("full_id"), F.count("*").alias("n"))
    # Only payloads that several pages share need a partner, which keeps the join's other side small.
    rows = rows.join(shared.where("n > 1").drop("n"), "payload_sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("full_id")), F.col("full_id"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = locate(folder)
        store.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        whole = lambda x: None if pd.isna(x) else int(x)
                        packed = record(whole(row.page_id), row.url, row.payload, whole(row.refers_to), date)
                        data.write(packed)
                        index.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return save(rows.select(*ids, "url", "payload").mapInPandas(write, "path string, records long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the packages listed under ``path``, read by ranges."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = locate(path)
            with store.open_input_file(name) as file:
                found = members(file, file.size())
                start, (at, length) = member_start(file, found[DATA][0]), found[INDEX]
                file.seek(member_start(file, at))
                places = [json.loads(line) for line in file.read(length).decode().splitlines()]
            lots, size = [[]], 0
            for place in places:
                if size > RANGE_BYTES:
                    lots, size = [*lots, []], 0
                lots[-1].append(place["length"])
                size += place["length"]
            for lot in lots:
                yield pd.DataFrame({"path": [path], "start": [start], "lengths": [lot]})
                start += sum(lot)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples(index=False)):
            store, name = locate(row.path)
            with store.open_input_file(name) as file:
                file.seek(int(row.start))
                data = file.read(int(sum(row.lengths)))
            out, at = [], 0
            for n in row.lengths:
                out.append(parse_record(data[at : at + n]))
                at += n
            frame = pd.DataFrame(out)
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    lots = packages.select("path").mapInPandas(ranges, "path string, start long, lengths array<long>")
    # Rows that name a range are tiny; a fixed number of tasks shares the reading they stand for.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lots.repartition(tasks, "path", "start").mapInPandas(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole pages table and report what the archives hold."""
    packages = write_packages(spark.read.parquet(f"{sf_dir}/pages.parquet"), session.new_work_dir(spark, "archives"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
