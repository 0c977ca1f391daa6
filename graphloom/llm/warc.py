"""Web pages to and from WARC archives, with segmented records put together again.

Writing: every page is one WARC record holding an HTTP response in chunked
transfer framing. Of pages with equal payloads the one with the largest id is
stored, the others become revisit records that refer to it. A record longer than
a segment is split into a first segment and continuation records.

Reading: each archive file is parsed on its own. Records that are whole are
decoded there; only segments are shuffled, grouped by the identifier of the
record they continue, ordered by segment number, checked against the total
length, and then decoded.

Spark writes and reads the files, so archives can be in any store it knows.
Records are text with lengths in bytes, and segments are cut between characters.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.session import fresh_folder
from graphloom.sources.tables import read_table

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
# With the segment size this bounds a file, which is read as a whole.
RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def cut_text(data: bytes, size: int) -> list[bytes]:
    """UTF-8 ``data`` in parts of at most ``size`` bytes, never cut inside a character."""
    parts, start = [], 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[start:end])
        start = end
    return parts


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a payload."""
    framed = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in cut_text(payload, size))
    return framed + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked body; chunk extensions and trailers are ignored."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        chunk = body[line + 2 : line + 2 + size]
        if len(chunk) < size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        out.append(chunk)
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """Payload of an HTTP response, freed from its transfer framing."""
    head, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        raise ValueError("no end of the HTTP head")
    framed = any(
        name.strip().lower() == b"transfer-encoding" and b"chunked" in value.lower()
        for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])
    )
    return unchunked(body) if framed else body


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]) + block.decode("utf-8")


def page_records(row: int, page: int | None, url: str | None, html: str | None, refers_to: int | None, written_at: str, segment: int) -> Iterator[str]:
    """The records of one page, each without its closing blank lines."""
    payload = (html or "").encode("utf-8")
    identifier = f"<urn:page:{row}>"
    uri = None if url is None else "".join(c if c > " " else "%%%02X" % ord(c) for c in url)
    common = {"WARC-Date": written_at, "WARC-Target-URI": uri, "Page-ID": page, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": identifier, "WARC-Profile": profile, "Refers-To-Page-ID": refers_to, **common}, b"")
        return
    block = HTTP_HEAD + chunked(payload)
    parts = cut_text(block, segment)
    if len(parts) == 1:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": identifier, **common}, block)
        return
    yield _record({"WARC-Type": "response", "WARC-Record-ID": identifier, "WARC-Segment-Number": 1, **common}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        yield _record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:page:{row}:{n}>",
                "WARC-Date": written_at,
                "WARC-Segment-Number": n,
                "WARC-Segment-Origin-ID": identifier,
                "WARC-Segment-Total-Length": total,
            },
            part,
        )


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, written_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into the new folder ``path``.

    Payloads of at least ``min_revisit_bytes`` bytes are stored once. A null
    ``html`` is an empty payload, a null ``url`` leaves its header out, and a
    page without an id is always stored. Other columns are not read.
    """
    numbered = pages.select("page_id", "url", "html").withColumns(
        {"row": F.monotonically_increasing_id(), "digest": F.sha1(F.coalesce("html", F.lit("")).cast("binary"))}
    )
    owners = stored(
        numbered.filter(F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "owner"),
        "payload-owners",
    )
    planned = numbered.join(owners, "digest", "left").select(
        "row", "page_id", "url", "html", F.when(F.col("owner") > F.col("page_id"), F.col("owner")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))
                records = [r for row in rows for r in page_records(*row, written_at, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["value"])

    planned.mapInArrow(write, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an uncompressed archive; header names are in lower case."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


_PARSED = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
        ("segment", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_PARSED_DDL = (
    "record_id string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary, problem string, segment long, total_length long, block binary"
)


def _decoded(block: bytes, expected: str | None, with_payload: bool) -> dict[str, object]:
    try:
        payload = http_payload(block)
    except ValueError as error:
        return {"problem": str(error)}
    digest = payload_digest(payload)
    return {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
        "problem": "digest differs" if expected and expected != digest else None,
    }


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per page of the gzipped WARC files in ``path``.

    ``(page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload, problem)``. Size and digest of a revisit are those of the response
    it refers to. ``problem`` says what is wrong with a record that cannot be
    decoded (a missing segment, a wrong total length, broken framing).
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    row = {
                        "record_id": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                        "page_id": _number(headers.get("page-id")),
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers["warc-type"],
                        "refers_to": _number(headers.get("refers-to-page-id")),
                        "payload_digest": digest,
                        "segment": _number(headers.get("warc-segment-number")),
                        "total_length": _number(headers.get("warc-segment-total-length")),
                    }
                    if row["segment"] is not None:
                        row["block"] = block
                    elif row["record_type"] == "response":
                        row |= _decoded(block, digest, with_payload)
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _PARSED)

    files = spark.read.format("binaryFile").load(path).select("content")
    parsed = stored(files.mapInArrow(parse, _PARSED_DDL), "parsed-records")

    def reassemble(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments.sort_values("segment")
        head = segments.iloc[0]
        row = {name: None if pd.isna(head[name]) else head[name] for name in ("record_id", "page_id", "url", "record_type", "payload_digest")}
        block, total = b"".join(segments["block"]), segments["total_length"].max()
        if segments["segment"].tolist() != list(range(1, len(segments) + 1)) or pd.isna(total):
            row["problem"] = "segment missing"
        elif len(block) != total:
            row["problem"] = "total length differs"
        else:
            row |= _decoded(block, row["payload_digest"], with_payload)
        return pd.DataFrame([row], columns=whole_columns)

    whole_columns = _PARSED.names[:9]
    whole = parsed.filter("segment IS NULL").select(*whole_columns)
    joined = (
        parsed.filter("segment IS NOT NULL")
        .groupBy("record_id")
        .applyInPandas(reassemble, _PARSED_DDL.split(", segment")[0])
    )
    pages = stored(whole.unionByName(joined), "archived-pages")
    found = pages.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload").alias("body")
    )
    revisits = pages.filter("record_type = 'revisit'")
    targets = stored(
        found.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi").dropDuplicates(["refers_to"]), "revisited"
    )
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]
    resolved = revisits.join(targets, "refers_to", "left").withColumns(
        {
            "payload_bytes": F.col("bytes"),
            "payload": F.col("body"),
            "problem": F.when(F.col("bytes").isNull(), F.lit("revisited page missing")),
        }
    )
    return pages.filter("record_type <> 'revisit'").select(*columns).unionByName(resolved.select(*columns))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to WARC files, read them back, and describe each page's full payload."""
    path = fresh_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem"
    )
