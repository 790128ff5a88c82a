"""Web pages as WARC archives with an index, read back through sorted byte ranges.

Archives are gzip files with one member per record, so a record can be read on its own.  While
it writes, a task notes offset, length, URL and payload digest of every record.  This index is
the only way to the archives: a reader picks the records it wants from the index, and records
that lie close together in one archive are fetched with a single read.

A task writes to a file name of its own and the index lists only files of tasks that ended well,
so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import read, stored, text_or_empty
from plantilla.session import new_shared_path

DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is this long
READ_BYTES = 16 << 20  # records within this many bytes of an archive are read by one task
GAP_BYTES = 64 << 10  # unwanted bytes that are cheaper to read than to skip

INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; ``s3a`` is how Hadoop writes ``s3``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://").replace("file:///", "/").replace("file:/", "/"))


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One uncompressed WARC record and the payload's SHA-1.

    A revisit has the HTTP header of its page, with the full payload's length, but no payload.
    """
    digest = hashlib.sha1(payload).hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def parsed(raw: bytes) -> tuple[str, int | None, int, str, bytes | None]:
    """Type, page referred to, payload length, payload SHA-1 and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload
    full = int(http.rpartition(b"Content-Length: ")[2])
    refers_to = int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2])
    return "revisit", refers_to, full, fields["WARC-Payload-Digest"].removeprefix("sha1:"), None


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, content, refers_to)`` of pages whose payload another page with a larger id has too."""
    long = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "content")
    kept = long.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    kept = kept.filter("pages > 1").drop("pages")
    return long.join(kept, "content").filter("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record per page into archives under ``folder`` and return their index.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``; other columns are ignored.  Of pages
    with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is written
    whole and the others as revisits of it.  A null html is an empty payload; a null URL is
    written as an empty one.  Pages with a null id are left out, as nothing could find them.
    """
    pages = pages.filter("page_id is not null").select("page_id", "url", text_or_empty("html").alias("html"))
    pages = pages.withColumn("content", F.sha2("html", 256))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, offset, name = None, 0, ""
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                raw, digest = record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to)
                member = gzip.compress(raw, 6, mtime=0)
                out.write(member)
                rows.append((page_id, url, name, offset, len(member), digest))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["page_id", "url", "archive", "offset", "length", "payload_digest"])
        if out is not None:
            out.close()

    joined = pages.join(revisits(pages, least_bytes), ["page_id", "content"], "left")
    return stored(joined.select("page_id", "url", "html", "refers_to").mapInPandas(write, INDEX), "index")


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of the index point to, with their payloads.

    A revisit has no payload of its own: ``refers_to`` names the page that has it.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                with store.open_input_file(f"{path}/{archive}") as file:
                    for run in close_together(rows):
                        start = run["offset"].iloc[0]
                        data = file.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1] - start), int(start))
                        cut = [data[o : o + n] for o, n in zip(run["offset"] - start, run["length"], strict=True)]
                        found = pd.DataFrame([parsed(gzip.decompress(member)) for member in cut])
                        found.columns = ["record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                        found["refers_to"] = found["refers_to"].astype("Int64")
                        yield pd.concat([run[["page_id", "url"]].reset_index(drop=True), found], axis=1)

    place = [F.col("archive"), F.floor(F.col("offset") / READ_BYTES)]
    in_order = selected.repartition(*place).sortWithinPartitions("archive", "offset")
    return in_order.select("page_id", "url", "archive", "offset", "length").mapInPandas(fetch, RECORD)


def close_together(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of one archive, sorted by offset, in runs that are worth a single read each."""
    ends = rows["offset"] + rows["length"]
    far = (rows["offset"] - ends.shift(fill_value=0) > GAP_BYTES) | (rows["offset"] // READ_BYTES).diff().ne(0)
    for _, run in rows.groupby(far.cumsum()):
        yield run


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read every record back and report its payload and type."""
    folder = new_shared_path(spark, "warc")
    index = write_archives(read(spark, base_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
