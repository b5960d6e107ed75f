"""Web archives: pages as WARC records, compressed one by one with a dictionary of their own."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.storage import cut_lineage
from fareline.session import new_run_dir

#: Skippable frame that holds the dictionary of a compressed archive.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Records from which an archive's dictionary is built; they are held in memory.
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
#: Payloads shorter than this are stored again each time.
LEAST_SHARED_BYTES = 100
#: Tasks among which the pages with one payload are dealt.
_SALTS = 32
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "<urn:page:{}>"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, crawled: dt.datetime | None = None) -> DataFrame:
    """Write each page as a record of a Zstandard-compressed WARC file; return the list of files.

    Every file begins with a skippable frame that holds a dictionary built from its first
    records.  Each record is a frame of its own, so that readers can start at any of them.  Of
    pages with the same payload the one with the smallest page_id is stored whole, as a
    response; the others are revisit records that refer to it.

    Takes page_id, url and html (UTF-8; null counts as empty); other columns are ignored.
    folder is an address that every executor can write to (file, hdfs, s3 or gs).  Returns
    path, records and bytes of each file.  Files that this list doesn't name come from tasks
    that were repeated and don't count.  Rows with one page_id and one payload are all written
    as responses.  Files with few or tiny records may have no dictionary.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = payloads.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    dealt = payloads.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    records = dealt.join(shared, ["digest", "salt"], "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("original") != F.coalesce("page_id", F.col("original") - 1), F.col("original")).alias("original")
    )
    date = (crawled or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = records.mapInArrow(lambda x: _write(x, folder, archive_bytes, date), "path string, records long, bytes long")
    return cut_lineage(written, "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of compressed WARC files (column path), checked against their digests.

    Returns page_id, url, record_type (response or revisit), refers_to (the page that a revisit
    refers to), payload_digest (SHA-256), payload_bytes and payload (null for revisits).
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    files = archives.select("path").repartition(max(1, archives.count()), F.xxhash64("path"))
    return files.mapInArrow(_read, schema)


def page_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the files."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_run_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _fields(fields: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None).encode() + b"\r\n"


def _record(page_id: int | None, url: str | None, html: str, digest: str, original: int | None, date: str) -> bytes:
    payload = html.encode()
    block = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = original is not None
    block = block if revisit else block + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        # Line breaks and other control characters would end the field.
        "WARC-Target-URI": url and "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _PAGE.format(original) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + _fields(head) + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=1024, d=8)
    except zstandard.ZstdError:  # too little to learn from
        return None


def _write(batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    records = (_record(*(c[i].as_py() for c in batch.columns), date) for batch in batches for i in range(batch.num_rows))
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = _dictionary(sample)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    records = chain(sample, records)
    record = next(records, None)
    while record is not None:
        name, count = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
            while record is not None and (not count or out.tell() < archive_bytes):
                out.write(compressor.compress(record))
                count += 1
                record = next(records, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]})


def _parsed(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b": ")
        fields[name.decode()] = value.decode()
    return fields


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _read_file(path: str) -> Iterator[tuple]:
    store, at = fs.FileSystem.from_uri(path)
    with store.open_input_file(at) as source:
        magic, size = struct.unpack("<II", source.read(8))
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if magic == DICTIONARY_FRAME else None
        source.seek(0)
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
        stream = io.BufferedReader(reader, 1 << 20)
        while stream.readline():
            head = _parsed(stream)
            block = io.BytesIO(stream.read(int(head["Content-Length"])))
            stream.read(4)
            block.readline()
            size, payload = int(_parsed(block)["Content-Length"]), block.read()
            digest = head["WARC-Payload-Digest"].partition(":")[2]
            whole = head["WARC-Type"] == "response"
            if whole and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"{path}: the payload of {head['WARC-Record-ID']} is damaged")
            yield _page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], _page(head.get("WARC-Refers-To")), digest, size, payload if whole else None


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch.column("path").to_pylist() for batch in batches):
        rows, size = [], 0
        for row in _read_file(path):
            rows.append(row)
            size += len(row[-1] or b"")
            if size >= SAMPLE_BYTES or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)], schema=_RECORD)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)], schema=_RECORD)
