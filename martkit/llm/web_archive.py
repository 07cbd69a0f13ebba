"""Zstandard-compressed WARC archives: a dictionary in the leading skippable frame, one frame a record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir, join_path, new_run_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME_START = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 20
_ID = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response or, with ``refers_to``, a revisit that keeps the HTTP header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Target-URI: {uri}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def frames(source):
    """(contents, fault) of each frame of a readable archive; contents are None where a frame is damaged.

    A dictionary frame, plain or compressed itself, applies to what follows; other skippable frames
    are passed over. After damage, reading goes on where the next frame begins.
    """
    decoder, held = zstandard.ZstdDecompressor(), bytearray()

    def more() -> bool:
        data = source.read(READ_BYTES)
        held.extend(data)
        return bool(data)

    while True:
        while len(held) < 8 and more():
            pass
        if not held:
            return
        magic, size = struct.unpack("<II", bytes(held[:8]).ljust(8, b"\0"))
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            while len(held) < 8 + size and more():
                pass
            words = bytes(held[8:8 + size])
            del held[:8 + size]
            if magic == DICTIONARY_FRAME and words:
                if words.startswith(FRAME_START):
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            continue
        frame, parts, used, fault = decoder.decompressobj(), [], 0, None
        try:
            while not frame.eof:
                if used == len(held) and not more():
                    raise ValueError("frame is cut off")
                part = bytes(held[used:used + (1 << 16)])
                used += len(part)
                parts.append(frame.decompress(part))
            used -= len(frame.unused_data)
        except (zstandard.ZstdError, ValueError) as error:
            fault, used = str(error), held.find(FRAME_START, 1)
            while used < 0:
                seen = max(1, len(held) - 3)
                if not more():
                    used = len(held)
                    break
                used = held.find(FRAME_START, seen)
        del held[:used]
        yield (None if fault else b"".join(parts)), fault


def sha1_hex(stated: str | None) -> str | None:
    """A stated SHA-1 digest, hexadecimal or base32, as lower-case hex; None for other algorithms."""
    name, _, value = (stated or "").partition(":")
    if name.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(text: bytes) -> tuple[dict[str, str], int | None, str | None, bytes]:
    """(headers by lower-case name, payload length, SHA-1 of the payload, payload) of a record.

    Raises ValueError if headers, length or a SHA-1 digest do not fit the contents. The payload is the
    HTTP body, or all that a record without HTTP holds. Digests of chunked or truncated bodies are not compared.
    """
    head, _, rest = text.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/") or not fields.get("content-length", "").isdecimal() or not fields.get("warc-type"):
        raise ValueError("no sound record header")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"length is not as stated in {fields.get('warc-record-id')}")
    http, payload = b"", rest[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    digest = sha1_hex(fields.get("warc-payload-digest"))
    if fields["warc-type"] == "revisit":
        stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
        return fields, int(stated[1]) if stated else None, digest, payload
    found = hashlib.sha1(payload).hexdigest()
    partial = "warc-truncated" in fields or re.search(rb"(?i)\r\nTransfer-Encoding:", http)
    if digest not in (None, found) and not partial:
        raise ValueError(f"payload does not fit its digest in {fields.get('warc-record-id')}")
    return fields, len(payload), found, payload


def train_dictionary(pages: DataFrame, sample: int = 500, max_chars: int = 50_000) -> bytes:
    """A dictionary from at most ``sample`` pages of at most ``max_chars``; empty where they are too few."""
    fit = pages.where(F.length("html").between(1, max_chars))
    chosen = fit.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(sample)
    rows = fit.join(F.broadcast(chosen), "page_id").select("html").limit(sample)
    try:
        return zstandard.train_dictionary(64 << 10, [r.html.encode() for r in rows.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 1000) -> DataFrame:
    """Write pages (page_id, url, html) as archives under ``folder``; returns their (path, records).

    Of equal payloads of ``min_revisit`` bytes or more, the largest page_id is the response. Each
    attempt of a task writes files of its own, and only those returned belong to the result.
    """
    checkpoint_dir(pages.sparkSession)
    words = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= min_revisit
    first = (pages.where(large).groupBy("digest").agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest"))
             .where("oldest < newest").drop("oldest"))
    linked = pages.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("newest"), F.col("newest")))

    def run(batches):
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        raw = words.value
        coder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = fs.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                frame = coder.compress(record(row[0], row[1], row[2].encode(), row[3], row[4]))
                out.write(frame)
                size, count = size + len(frame), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [join_path(folder, name)], "records": [count]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [join_path(folder, name)], "records": [count]})

    return linked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives at ``path``, theirs or those of other tools.

    ``html`` is the payload as UTF-8 text, null for revisits; ``page_id`` and ``refers_to`` are null for records that
    ``write_archives`` did not make, which ``record_id`` and ``refers_to_id`` name. A damaged record is a row with
    nothing but its ``path`` and ``fault``. Each archive is read in a task of its own; no archives give no rows.
    """
    page = lambda uri: int(uri[len(_ID) + 1:-1]) if re.fullmatch(rf"<{_ID}-?\d+>", uri or "") else None

    def row(path, text, fault):
        try:
            if fault:
                raise ValueError(fault)
            h, size, digest, payload = parse_record(text)
        except ValueError as error:
            return {"path": path, "fault": str(error)}
        own, other = h.get("warc-record-id"), h.get("warc-refers-to")
        return {"page_id": page(own), "url": h.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
                "record_type": h["warc-type"], "refers_to": page(other), "record_id": own, "refers_to_id": other, "path": path,
                "html": None if h["warc-type"] == "revisit" else payload.decode(errors="replace")}

    def run(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs, at = pafs.FileSystem.from_uri(path)
                with fs.open_input_stream(at, compression=None) as source:
                    rows, size = [], 0
                    for text, fault in frames(source):
                        rows.append(row(path, text, fault))
                        size += len(text or b"")
                        if size > 4 << 20 or len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = ("page_id", "payload_bytes", "refers_to")
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html", "record_id", "refers_to_id", "path", "fault")
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names])
    paths = archives.select("path").distinct()
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        run, ", ".join(f"{n} {'long' if n in numbers else 'string'}" for n in names))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a fresh shared folder and return what the archives hold, without the html."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    folder = re.sub("^file:/(?!/)", "file:///", new_run_dir(spark, "web_archive", base))
    return read_archives(write_archives(spark.read.parquet(join_path(data_dir, "pages.parquet")), folder)).drop("html", "url")
