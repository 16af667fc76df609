"""Web archives (WARC records) in ZIP packages, written and range-read by Spark tasks.

A package holds ``archive/*.warc.gz`` members, stored as they are, and one ``indexes/`` member that says where each
record lies.  Every record is a gzip stream of its own, so readers fetch single records by byte range.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.partitions import python_tasks, spread
from censolake.llm.common import arrow_map, stored
from censolake.llm.zip_archives import ZipWriter, open_ranged, read_directory

LEAST_SHARED_BYTES = 100
MEMBER_BYTES = 8 << 20
# Records whose ranges follow each other are fetched together up to this size.
FETCH_BYTES = 8 << 20
CAPTURED = "1970-01-01T00:00:00Z"
_URN = "urn:record:"
_FIELD = re.compile(rb"^([\w-]+): *(.*?)\r$", re.M)


def payload_references(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """record_id and refers_to for each record whose payload already stands in a record with a smaller id."""
    digests = stored(pages.select("record_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"))
                     .filter((F.col("bytes") >= least_bytes) & F.col("record_id").isNotNull()), "payload_digests")
    first = stored(digests.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("last"))
                   .filter("refers_to < last").drop("last"), "shared_payloads")
    return digests.join(first, "digest").filter("record_id > refers_to").select("record_id", "refers_to").distinct()


def _record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_URN}{'' if record_id is None else record_id}>", f"WARC-Date: {CAPTURED}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_URN}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_packages(pages: DataFrame, path: str, member_bytes: int = MEMBER_BYTES) -> None:
    """Write rows (record_id, uri, payload, refers_to) as one ZIP package per partition below ``path``.

    Spark's text writer puts down the pieces of each package in order, so its committer keeps retried tasks from
    leaving half a package.  The line feed that it adds to every piece falls between members, where ZIP allows gaps,
    and becomes the comment at the end.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, index, held, places, size, number = ZipWriter(gap=1), [], [], [], 0, 0

        def piece(data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([data], type=pa.binary())], ["value"])

        def member() -> pa.RecordBatch:
            nonlocal held, places, size, number
            data, start = package.member(f"archive/data-{number:05d}.warc.gz", b"".join(held))
            index.extend(f"{-1 if record is None else record} {start + at} {n}\n" for record, at, n in places)
            held, places, size, number = [], [], 0, number + 1
            return piece(data)

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "refers_to"))):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                data = _record(record_id, uri, payload, refers_to)
                places.append((record_id, size, len(data)))
                held.append(data)
                size += len(data)
                if size >= member_bytes:
                    yield member()
        if held:
            yield member()
        if number:
            yield piece(package.member("indexes/records.idx", "".join(index).encode())[0])
            yield piece(package.end())

    spread(pages).mapInArrow(pieces, "value binary").select(F.col("value").cast("string")).write.mode("overwrite").text(path)


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """archive, member, stored, start and size of every member of the packages below ``path``; only directories are read."""
    def members(batch: pa.RecordBatch) -> dict:
        rows = []
        for uri, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            with open_ranged(uri) as file:
                rows += [(uri, m.name, m.method == 0, m.start, m.size) for m in read_directory(file, length)]
        return dict(zip(("archive", "member", "stored", "start", "size"), zip(*rows) if rows else [[]] * 5))

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    return arrow_map(files, members, "archive string, member string, stored boolean, start long, size long")


def _fetch(archive: str, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """The bytes of ranges in ascending order, neighbouring ones with one read."""
    with open_ranged(archive) as file:
        i = 0
        while i < len(starts):
            j = i + 1
            while j < len(starts) and starts[j] - (starts[j - 1] + sizes[j - 1]) in range(4096) and \
                    starts[j] + sizes[j] - starts[i] <= FETCH_BYTES:
                j += 1
            file.seek(int(starts[i]))
            data = file.read(int(starts[j - 1] + sizes[j - 1] - starts[i]))
            for k in range(i, j):
                yield data[starts[k] - starts[i]:starts[k] - starts[i] + sizes[k]]
            i = j


def read_records(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record of the packages below ``path``, read by range through the packages' indexes.

    record_id, uri, record_type, refers_to, payload_bytes, payload_digest (hex SHA-256), and payload if asked for
    (null for revisits).  A response whose payload does not match its digest raises an error.
    """
    def entries(batch: pa.RecordBatch) -> dict:
        archive, found = [], []
        for row in batch.to_pylist():
            lines = next(_fetch(row["archive"], np.array([row["start"]]), np.array([row["size"]]))).decode().split("\n")[:-1]
            found += [line.split(" ") for line in lines]
            archive += [row["archive"]] * len(lines)
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return {"archive": archive, "start": columns[1], "size": columns[2]}

    def records(batch: pa.RecordBatch) -> dict:
        rows = []
        table = batch.to_pandas().sort_values(["archive", "start"])
        for archive, part in table.groupby("archive"):
            for data in _fetch(archive, part["start"].to_numpy(), part["size"].to_numpy()):
                rows.append(_parse(data, with_payload))
        return {name: [r.get(name) for r in rows] for name in _parse(_record(0, "", b"", None), True)}

    index = list_members(spark, path).filter("stored and member like 'indexes/%'")
    places = stored(arrow_map(index, entries, "archive string, start long, size long"), "record_places")
    fields = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # The index is small however much it points to, so the task count follows the bytes to fetch.
    tasks = python_tasks(spark, places.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    out = arrow_map(places.repartitionByRange(tasks, "archive", "start"), records, fields)
    return out if with_payload else out.drop("payload")


def _parse(data: bytes, with_payload: bool) -> dict:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = {k.decode(): v.decode() for k, v in _FIELD.findall(head + b"\r")}
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(_URN)) else None
    return {"record_id": number("WARC-Record-ID"), "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(dict(_FIELD.findall(http + b"\r"))[b"Content-Length"]),
            "payload_digest": digest, "payload": payload if with_payload and not revisit else None}


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                  least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write every page to ZIP packages below ``path`` and return the records read back, one per input row.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with the smallest id keeps the payload and
    the others revisit it.  A null payload is empty and a null address is left out.  Rows without id are responses without id, whatever
    they hold.  Repeated rows with one id keep their payload each.  Other columns are ignored.
    """
    records = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(uri_col).cast("string").alias("uri"),
                           F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    references = stored(payload_references(records, least_bytes), "payload_references")
    write_packages(records.join(references, "record_id", "left"), path)
    return read_records(pages.sparkSession, path)
