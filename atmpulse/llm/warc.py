"""WARC archives of web pages: sorted, sharded, deduplicated and read back.

Records are sorted by id over the whole table and cut into shards at every
``SHARD_ROWS``-th id, whatever partitions the table has. A shard is written as
gzip members into files that roll over at a compressed size, so the same
pages always give the same files. A file has a temporary name, with the
number of the task's attempt, until all tasks are done. Then the files that
count get their final names and the manifest lists them; what a repeated
task has left keeps a name that no manifest holds.

Of equal payloads only the one with the smallest id is stored; the others
become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.operators.chunks import global_positions
from atmpulse.session import materialize

FILE_BYTES = 256 << 20
SHARD_ROWS = 5_000
RECORD = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string"


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode("ascii")


def _printable(url: str) -> str:
    """Control characters, spaces and non-ASCII percent-encoded: a header holds one line of ASCII."""
    return re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8")), url)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with regenerated HTTP and WARC headers; a revisit keeps the headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <{RECORD}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {_printable(url)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{RECORD}{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    headers += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode("ascii") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in an uncompressed stream. Damaged records raise an error."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode("ascii").rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if f"sha1:{_digest(block)}" != headers["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def shard_borders(ids: DataFrame) -> np.ndarray:
    """Every ``SHARD_ROWS``-th id of the column ``page_id`` in ascending order. The driver gets one row per shard."""
    places = global_positions(ids.where("page_id IS NOT NULL"), "page_id")
    return np.unique(np.array([row[0] for row in places.where(F.col("pos") % SHARD_ROWS == 0).select("page_id").collect()], np.int64))


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES, least_revisit_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as archives under ``folder``, a new folder all executors reach.

    A null html is an empty payload. Payloads under ``least_revisit_bytes``
    never become revisits. Rows that repeat the smallest id of a payload are
    all responses; so are rows with a null id.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.length("payload") >= least_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(repeated.drop("copies"), "digest").where("page_id <> refers_to")
    # A page's row without payload says which of its payloads is a copy. It sorts first, so payloads are shuffled once only.
    records = revisits.unionByName(pages, allowMissingColumns=True).select("page_id", "url", "payload", "digest", "refers_to")

    borders = shard_borders(pages.select("page_id"))

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(borders, ids.fill_null(borders.min(initial=0)).to_numpy(), "right") - 1, 0), pa.int32())

    def write(batches):
        attempt = TaskContext.get().taskAttemptId()
        system, root = fs.FileSystem.from_uri(folder)
        shard, number, out, done = None, 0, None, []
        copied, copies = None, {}

        def close():
            out.close()
            done.append((name, f"_{name}-{attempt}", count))
        for batch in batches:
            for own_shard, page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if own_shard != shard:
                    if out is not None:
                        close()
                    shard, number, out = own_shard, 0, None
                if page_id != copied:
                    copied, copies = page_id, {}
                if payload is None:
                    copies[digest] = refers_to
                    continue
                refers_to = copies.get(sha1(payload).hexdigest()) if copies else None
                if out is None:
                    system.create_dir(root)
                    name, count = f"part-{shard:06d}-{number:05d}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/_{name}-{attempt}", compression=None)
                out.write(gzip.compress(warc_record(page_id, url, payload, refers_to, date), 6, mtime=0))
                count += 1
                if out.tell() >= file_bytes:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        names = ["file", "temporary", "records"]
        yield pa.RecordBatch.from_pydict({name: [row[i] for row in done] for i, name in enumerate(names)},
                                         pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int64()]))))

    def publish(batches):
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist()):
                # An earlier attempt of this task may have renamed it.
                if system.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select(["file", "records"])
    sharded = records.select(shard_of("page_id").alias("shard"), "*").repartitionById(max(1, len(borders)), "shard")
    written = sharded.sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", "payload").mapInArrow(
        write, "file string, temporary string, records long")
    materialize(written, "archive-files").mapInArrow(publish, "file string, records long").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the manifest: ``FIELDS`` and, if asked for, the stored payload (null for revisits)."""
    manifest = spark.read.schema("file string, records long").parquet(f"{folder}/manifest")
    files = max(1, manifest.count())
    names = [*(f.split(" ")[0] for f in FIELDS.split(", ")), *["payload"] * payloads]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), *[pa.binary()] * payloads]

    def page(urn: str | None) -> int | None:
        number = (urn or "")[len(RECORD) + 1:-1]
        return int(number) if number else None

    def read(batches):
        system, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for headers, block in read_records(gzip.GzipFile(fileobj=file)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stored = headers["WARC-Type"] == "response"
                        size = len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = _digest(payload) if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Type"], page(headers.get("WARC-Refers-To")),
                                     headers.get("WARC-Target-URI"), size, digest, *[payload if stored else None] * payloads))
                        held += len(payload) * payloads + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
    return manifest.coalesce(1).repartition(files).mapInArrow(read, FIELDS + ", payload binary" * payloads)


def new_archive_folder(parent: str) -> str:
    """The path of a folder that does not exist yet."""
    return f"{parent.rstrip('/')}/warc-{uuid.uuid4().hex[:12]}"
