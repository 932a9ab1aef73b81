"""Writing pages as WARC archives, and reading them back.

Pages are sorted by id and cut into shards at fixed numbers of payload bytes,
so the same pages give the same archives, however Spark partitions them. A
shard's records go to gzip files of their own that roll over at a compressed
size. A file is written under a temporary name and renamed when complete; what
counts is the manifest, written last, which lists the files with their digests.
Pages whose payload another page has already are stored as revisits, without it.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.running import running_total

MIB = 1 << 20
SHORTEST_SHARED = 100  # payloads of fewer bytes are stored again rather than referred to
ID = "urn:page:"
MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 * MIB, file_bytes: int = 4 * MIB,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write pages ``(page_id, url, html)`` as WARC files and return the manifest.

    ``folder`` is new and reached by every executor (a path or URI that Arrow
    opens). A shard holds ``shard_bytes`` of payload, and a file rolls over once it
    has ``file_bytes`` when compressed. Of pages with equal payloads of 100 bytes or more
    the one with the smallest id holds it (all of them, where that id repeats)
    and the others are revisits. A null page is empty, a null url is left out,
    and pages without an id come first and never share. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    sizes = rows.groupBy("page_id").agg(F.sum(F.octet_length("payload")).alias("bytes")).withColumn("g", F.lit(1))
    sized = running_total(sizes, ["g"], "page_id", ["bytes"])
    cuts = sized.groupBy(F.floor((F.col("cum_bytes") - F.col("bytes")) / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first"))
    first_ids = sorted(r.first for r in cuts.collect() if r.first is not None)  # one number for each shard

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first_ids, page_id.to_numpy(), side="right"))

    digests = rows.where(F.octet_length("payload") >= SHORTEST_SHARED).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", F.lit(None).cast("string").alias("url"), F.unhex("digest").alias("payload"), "refers_to").distinct()
    # Notes of revisits travel to the shards with the pages, ahead of the page they are about.
    everything = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
    smallest = F.lit(-(2**63))
    sharded = everything.withColumn("shard", shard_of(F.coalesce("page_id", smallest)))
    ordered = sharded.repartitionById(len(first_ids) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", F.col("refers_to").desc_nulls_last(), "payload", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        files: list[tuple] = []
        out = None
        noted_id, noted = None, {}
        for batch in batches:
            for page_id, url, payload, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns)):
                if refers_to is not None:
                    if page_id != noted_id:
                        noted_id, noted = page_id, {}
                    noted[payload] = refers_to
                    continue
                if out is None or out.shard != shard or out.size >= file_bytes:
                    number = out.number + 1 if out is not None and out.shard == shard else 0
                    if out is not None:
                        files.append(out.commit())
                    out = _Archive(store, root, shard, number)
                digest = hashlib.sha256(payload).digest()
                out.add(_record(page_id, url, payload, digest, noted.get(digest) if page_id == noted_id else None, date))
        if out is not None:
            files.append(out.commit())
        columns = zip(*files) if files else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["file", "shard", "records", "bytes", "sha256"])

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The complete files of an archive folder."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class _Archive:
    """One archive file, under a temporary name of its task attempt until it is complete."""

    def __init__(self, store: fs.FileSystem, root: str, shard: int, number: int) -> None:
        self.store, self.shard, self.number, self.records, self.size = store, shard, number, 0, 0
        self.name = f"pages-{shard:05d}-{number:05d}.warc.gz"
        self.final = f"{root}/{self.name}"
        self.temporary = f"{root}/_{self.name}.{TaskContext.get().taskAttemptId()}"
        self.stream, self.hash = store.open_output_stream(self.temporary, compression=None), hashlib.sha256()

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self.stream.write(member)
        self.hash.update(member)
        self.size += len(member)
        self.records += 1

    def commit(self) -> tuple:
        """Give the file its name; a file of that name from another attempt holds the same bytes."""
        self.stream.close()
        if self.store.get_file_info(self.final).type == fs.FileType.NotFound:
            self.store.move(self.temporary, self.final)
        else:
            self.store.delete_file(self.temporary)
        return self.name, self.shard, self.records, self.size, self.hash.hexdigest()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit, which has the headers of its response but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {url.replace('%', '%25').replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest.hex()}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all complete files back, one row each.

    ``payload_bytes`` and ``payload_digest`` (bare hex SHA-256) are of the full
    payload, taken from the stored bytes or, for revisits, from the headers. A
    stored payload that does not match its digest raises an error.
    """
    files = manifest(spark, folder).select("file")
    spread = files.repartition(max(1, min(files.count(), 100_000)), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for record in _members(stream):
                        rows.append(_parse(record))
                        if len(rows) == 5000:
                            yield _records(rows)
                            rows = []
                    yield _records(rows)

    return spread.mapInArrow(read, RECORDS)


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive: each is a gzip member."""
    member, parts = zlib.decompressobj(31), []
    while data := stream.read(MIB):
        while data:
            parts.append(member.decompress(data))
            data = b""
            if member.eof:
                yield b"".join(parts)
                data, member, parts = member.unused_data, zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda field: int(found) if (found := fields.get(field, "").strip("<>").removeprefix(ID)) else None
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return number("WARC-Record-ID"), url, size, digest, kind, number("WARC-Refers-To")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 6
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])
