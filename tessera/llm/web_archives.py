"""Writing pages to WARC archives with an index, and reading records through it.

Each record is a gzip member of its own, so it can be read without what comes before.
The writer notes where every record lies; the index is a table like any other, and
picking records means filtering it.  The reader sorts the picked ranges, fetches
neighbouring ones in one request and never opens archives without picked records.

Archives are written by tasks under names that no other attempt uses.  Only those
that the index names count, so a lost executor leaves nothing but unused files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gaps up to this size are read along, and one request asks for no more than this.
GAP, REQUEST = 64 << 10, 8 << 20
INDEX = "archive string, offset long, length long, record_id string, url string, payload_digest string, record_type string"
RECORD = "record_id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def _record(row: dict, date: str) -> bytes:
    payload = (row["payload"] or "").encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['key']}>",
              "WARC-Date": date, "WARC-Target-URI": "".join((row["url"] or "").split()),
              "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "Content-Type": "application/http;msgtype=response"}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_shared: int = 100) -> DataFrame:
    """Write a record per page into archives under ``folder`` and return their index.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the
    smallest key is stored and the others become revisits of it.  Null payloads are
    empty, null URLs too; pages without a key are stored under the key ``None``.  Rows
    that repeat key and payload are all stored.  Other columns are left out.  The
    index has the columns of ``INDEX`` and is kept as Parquet in ``folder``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), text.alias("payload"),
                        F.sha2(text, 256).alias("payload_digest"))
    shared = (rows.where(F.octet_length("payload") >= least_shared).groupBy("payload_digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(shared, "payload_digest", "left").select(
        "key", "url", "payload", "payload_digest",
        F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def written(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for part in parts:
            entries = []
            for row in part.to_pylist():
                record = _record(row, date)
                if out is None:
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                entries.append({"archive": name, "offset": offset, "length": len(record), "record_id": str(row["key"]),
                                "url": row["url"], "payload_digest": row["payload_digest"],
                                "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(record)
            if entries:
                yield pa.RecordBatch.from_pylist(entries, part_schema)
        if out is not None:
            out.close()

    part_schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                             for name, kind in (column.split() for column in INDEX.split(", "))])
    rows.mapInArrow(written, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return {"record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
            "payload": None if revisit else payload, "payload_bytes": size if revisit else len(payload),
            "payload_digest": digest, "refers_to": name("WARC-Refers-To")}


def read_records(picked: DataFrame, folder: str) -> DataFrame:
    """Records of the archives under ``folder`` that the index rows ``picked`` name.

    Returns the columns of ``RECORD``.  Size and digest are taken from the payload
    itself; a revisit has none and reports those of the payload that it repeats.
    An index row given twice is read twice.
    """
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])

    def fetched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for part in parts:
            runs: list[list[dict]] = []
            for row in part.to_pylist():
                last = runs[-1] if runs else None
                if (last and last[0]["archive"] == row["archive"]
                        and row["offset"] - last[-1]["offset"] - last[-1]["length"] <= GAP
                        and row["offset"] + row["length"] - last[0]["offset"] <= REQUEST):
                    last.append(row)
                else:
                    runs.append([row])
            for run in runs:
                begin = run[0]["offset"]
                with store.open_input_file(f"{path}/{run[0]['archive']}") as archive:
                    data = archive.read_at(run[-1]["offset"] + run[-1]["length"] - begin, begin)
                records = [_parse(data[row["offset"] - begin:row["offset"] - begin + row["length"]]) for row in run]
                yield pa.RecordBatch.from_pylist(records, schema)

    ordered = picked.select("archive", "offset", "length").repartitionByRange("archive", "offset")
    return ordered.sortWithinPartitions("archive", "offset").mapInArrow(fetched, RECORD)
