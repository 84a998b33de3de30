"""Web archives: one Zstandard frame per record, with a dictionary in front.

An archive starts with a skippable frame that holds the dictionary; each record
is one frame compressed with it.  Archives are rows (archive, content), so Spark
writes and reads them in any store; ``read_archives`` also takes the rows of
``spark.read.format("binaryFile")`` with the columns renamed.

A payload that several pages share is stored once, in the response with the
largest page id; the others are revisits that refer to it.  Short payloads are
always stored.  Nulls count as empty payloads, repeated rows have a record each (those of the
largest page id are all responses), and an empty table makes no archive.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import table
from brickyard.operators.components import cut

MAGIC = 0x184D2A5D
SHARED_BYTES = 1000  # payloads from this size on are stored once
ARCHIVE_BYTES = 16_000_000  # payload per archive; a longer record has one of its own
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 8_000  # what an archive's dictionary is trained on
DICTIONARY_BYTES = 16_384
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A record with its headers; a revisit has an empty block."""
    revisit = refers_to is not None
    block = b"" if revisit else HTTP + payload
    headers = {"WARC-Type": "revisit" if revisit else "response",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Target-URI": "".join((url or "").split()),
               "WARC-Payload-Digest": f"sha1:{digest}",
               "X-Payload-Length": len(payload)}
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    headers["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Records as one archive; without enough to train on, the dictionary is their raw start."""
    sample = [r[:SAMPLE_BYTES] for r in records[:SAMPLE_RECORDS]]
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        words = sample[0][:DICTIONARY_BYTES]
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
    return b"".join([struct.pack("<II", MAGIC, len(words)), words, *map(packer.compress, records)])


def frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one per frame.

    The dictionary may be compressed itself, and an archive may do without one.
    """
    at, words = 0, b""
    if content[:4] == struct.pack("<I", MAGIC):
        size, = struct.unpack_from("<I", content, 4)
        at, words = 8 + size, content[8:8 + size]
        if len(words) < size:
            raise ValueError("the archive's dictionary is cut off")
        if words.startswith(zstandard.FRAME_HEADER):
            words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    view = memoryview(content)
    while at < len(content):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last record is cut off")
            piece = view[at:at + 65_536]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple:
    """The fields of a record, after its headers, lengths and digest were checked.

    Records of other writers have no page id, and their payload is measured if it is there.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/1.") or length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's version or length is wrong")
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").partition("sha1:")[2]
    if len(digest) == 32:  # other writers spell the digest in base 32
        digest = base64.b32decode(digest.upper()).hex()
    size = int(fields["x-payload-length"]) if "x-payload-length" in fields else None
    payload = None
    if kind != "revisit":
        block = rest[:length]
        payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        found = hashlib.sha1(payload).hexdigest()
        if size not in (None, len(payload)) or digest not in ("", found):
            raise ValueError("a record's payload does not match its headers")
        size, digest = len(payload), found
    page, target = (fields.get(n, "").partition("<urn:page:")[2][:-1] for n in ("warc-record-id", "warc-refers-to"))
    return (int(page) if page else None, size, digest or None, kind, int(target) if target else None, payload)


def write_archives(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as archives (archive, content)."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    shared = (pages.where(F.length("payload") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for page, url, data, digest, stored in zip(*(batch[c] for c in batch.columns)):
                page, stored = (None if pd.isna(v) else int(v) for v in (page, stored))
                records.append(record(page, url, data, digest, None if stored == page else stored))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield named(records)
                    records, size = [], 0
        if records:
            yield named(records)

    def named(records: list[bytes]) -> pd.DataFrame:
        content = archive(records)
        return pd.DataFrame({"archive": [hashlib.sha1(content).hexdigest() + ".warc.zst"], "content": [content]})

    return pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "stored").mapInPandas(
        run, "archive string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives (content); an archive that breaks the format raises an error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                frame = pd.DataFrame([parse(r) for r in frames(content)], columns=names)
                yield frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    return archives.select("content").mapInPandas(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back, without their payloads."""
    return read_archives(cut(write_archives(table(spark, folder, "pages")))).drop("payload")
