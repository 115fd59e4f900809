"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress alone. The index, a table
beside the bundles, maps each record identifier to its bundle, frame and
offset inside the frame, so that a single record costs one small read. A page
whose payload another record already holds is written as a revisit record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.frames import FrameReader, FrameWriter, read_tasks
from sendlist.llm.tables import load
from sendlist.session import new_work_dir

FRAME_BYTES = 1 << 20
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD = "record_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the payload's length and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if record_id is None else record_id}>"),
        ("WARC-Date", ARCHIVE_DATE),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        # A line break in a header would end it, so control characters are percent-encoded.
        fields.append(("WARC-Target-URI", "".join(c if c >= " " else f"%{ord(c):02X}" for c in url)))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def _number(urn: str | None) -> int | None:
    digits = urn[len("<urn:page:") : -1] if urn else ""
    return int(digits) if digits else None


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one frame as ``RECORD`` rows; ``payload`` is null for revisits."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        body = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(body) + 4
        head, _, payload = body.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        if revisit:
            size = int(dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])["Content-Length"])
            digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
        else:
            size, digest = len(payload), payload_digest(payload)
        yield (
            _number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _number(fields.get("WARC-Refers-To")), size, digest, payload,
        )


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row into bundles under ``folder`` and return their index.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes the one
    with the largest identifier is the response and the others revisit it;
    shorter payloads are always responses. Null pages have an empty payload. A
    row without identifier is always a response, and so is each row that
    repeats the largest identifier. The index is written to ``folder/index``.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = (
        rows.filter(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1 AND original IS NOT NULL").select("digest", "original")
    )
    marked = rows.join(copies, "digest", "left").select("id", "url", "payload", F.when(F.col("id") < F.col("original"), F.col("original")).alias("refers_to"))
    bundles = f"{folder}/bundles"

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, frame, entries = None, bytearray(), []

        def flush() -> pd.DataFrame:
            writer.write(bytes(frame))
            out = pd.DataFrame(entries, columns=["record_id", "bundle", "frame", "offset", "length"]).astype({"record_id": "Int64"})
            frame.clear()
            entries.clear()
            return out

        frames = 0
        for batch in batches:
            for record_id, url, body, refers_to in zip(batch["id"], batch["url"], batch["payload"], batch["refers_to"]):
                writer = writer or FrameWriter(bundles, ".warc.zst")
                revisit = not pd.isna(refers_to)
                data = _record(None if pd.isna(record_id) else int(record_id), url, bytes(body), int(refers_to) if revisit else None, revisit)
                entries.append((None if pd.isna(record_id) else int(record_id), writer.name, frames, len(frame), len(data)))
                frame += data
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    frames += 1
        if frame:
            yield flush()
        if writer:
            writer.close()

    marked.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles that ``index`` names, read frame by frame."""
    bundles = f"{folder}/bundles"
    names = RECORD if with_payload else RECORD.removesuffix(", payload binary")

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, frames in batch.groupby("bundle")["frame"]:
                with FrameReader(f"{bundles}/{bundle}") as reader:
                    for number in sorted(frames):
                        records = pd.DataFrame(list(parse_records(reader.read(number))), columns=[c.split()[0] for c in RECORD.split(", ")])
                        records = records.astype({"record_id": "Int64", "refers_to": "Int64"})
                        yield records if with_payload else records.drop(columns="payload")

    frames = index.groupBy("bundle", "frame").agg(F.sum("length").alias("bytes"))
    tasks = read_tasks(frames.agg(F.sum("bytes")).first()[0] or 0)
    return frames.select("bundle", "frame").repartition(tasks, "bundle", "frame").mapInPandas(read, names)


def read_record(index: DataFrame, folder: str, record_id: int) -> bytes | None:
    """One record's bytes, by its index entry; None when there is none."""
    entry = index.filter(F.col("record_id") == record_id).first()
    if entry is None:
        return None
    with FrameReader(f"{folder}/bundles/{entry['bundle']}") as reader:
        return reader.read(entry["frame"])[entry["offset"] : entry["offset"] + entry["length"]]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the bundles back and report what each record holds."""
    folder = new_work_dir(spark, "web-archive")
    index = write_archive(load(spark, data_dir, "pages"), folder)
    return read_archive(index, folder, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
