"""Write pages to WARC archives and read them back.

Records are range-sorted by page id, so each task writes a run of neighbouring
pages to files of its own and starts a new file when the compressed size reaches
a limit. WARC and HTTP headers, record ids and digests are made anew from the
page, so the same pages give the same bytes. A file is written under a temporary
name, moved to its final one when complete, and counts once the manifest lists it;
Spark commits the manifest as a whole after the last file.

The archive folder must be reachable from every executor through pyarrow's file
systems (``file://`` on shared storage, ``s3://``, ``gs://``, ``hdfs://``).
"""

from __future__ import annotations

import gzip
import hashlib
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
FILE_BYTES = 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE, _REFERS, _LENGTH = "X-Page-ID", "X-Refers-To-Page-ID", "X-Payload-Length"
_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit that refers to the page with the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date, "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        _LENGTH: len(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if page_id is not None:
        fields[_PAGE] = page_id
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), _REFERS: refers_to}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Shards:
    """A task's archive files: each complete one under its final name, the open one under a temporary one."""

    def __init__(self, folder: str, limit: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.limit, self.part, self.attempt = limit, TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        self.number, self.out = 0, None

    def add(self, data: bytes) -> dict | None:
        """Append a record as its own gzip member; the file's manifest row if that fills it."""
        if self.out is None:
            self.name = f"pages-{self.part:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.root}/.{self.name}.{self.attempt}"
            self.out, self.records, self.size, self.digest = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0, hashlib.sha256()
        member = gzip.compress(data, 5, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        return self.close() if self.size >= self.limit else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        self.out, self.number = None, self.number + 1
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page in ``folder``, a new one; returns the manifest: ``file, records, bytes, sha256``.

    A null html is an empty payload, a null url becomes ``about:blank``. Of pages
    with equal payloads of at least ``LEAST_SHARED`` bytes, that with the
    smallest id is stored and the others refer to it; rows that repeat that id
    are stored too.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    # revisits are marked by rows without a payload that are sorted before their page's, so payloads move once
    marks = (rows.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest").distinct().join(shared, "digest")
             .where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "digest", F.col("first").alias("refers_to")))
    marked = rows.unionByName(marks, allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, done, mark = _Shards(folder, file_bytes), [], None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                key, address, text, digest, refers_to = (v.as_py() for v in row)
                if text is None:
                    mark = (key, digest, refers_to)
                    continue
                refers_to = mark[2] if mark and mark[:2] == (key, digest) else None
                done.append(shards.add(record(key, address, text.encode("utf-8"), digest, refers_to, date)))
        done.append(shards.close())
        if files := [d for d in done if d]:
            yield pa.RecordBatch.from_pylist(files)

    order = ["page_id", "digest", F.desc_nulls_last("refers_to"), "url"]
    manifest = marked.repartitionByRange("page_id", "digest").sortWithinPartitions(*order).mapInArrow(run, _MANIFEST)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.

    A stored payload's size and digest are taken from its bytes, and an error is
    raised where they differ from the headers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows = []
                for headers, block in records_in(stream):
                    number = lambda field: int(headers[field]) if field in headers else None
                    size, digest = number(_LENGTH), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if headers["WARC-Type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"payload of {headers['WARC-Record-ID']} in {name} is damaged")
                    rows.append((number(_PAGE), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], number(_REFERS)))
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, _RECORDS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = [c.split() for c in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(columns)],
                                      [name for name, _ in columns])
