"""Write pages as WARC archives and read archives back, also damaged ones.

**Writing.**  Every record is a gzip member of its own, so a reader can start at any record.
Of the records whose payloads are equal and at least ``least_bytes`` long, the one with the
largest page id keeps the payload; the others are ``revisit`` records that name it.  Spark's
text writer stores the members, so archives can go to any file system that Spark reaches: a
gzip member ends with its size, whose last byte is zero below 16 MB, and that zero is given to
the writer as its line separator.  A larger record is followed by an empty member, which ends
with a zero in any case.

**Reading.**  Members are read one after the other, with all records that they hold.  Each member is
checked by the gzip checksum, and each record by its length and its digest: that of the whole block
if it has one, or else that of the payload.  In HTTP records the payload is the body after the HTTP
headers.  A digest of unknown algorithm or form says nothing, and the record is kept.  After a failed check the reader searches
for the next gzip member or, in uncompressed archives, the next version line that starts a
valid record, goes on from there, and reports the bytes in between as a gap.  An archive's
records are one task's work, so archives are bounded, both in bytes and in records.

A null html is an empty payload.  A null page id is below all others and is read back as null;
repeated rows give repeated records, of which all with the largest id keep the payload.  An
empty table gives an empty archive folder, which reads as no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root, new_run_folder

VERSION = b"WARC/1.1\r\n"
MAGIC = b"\x1f\x8b\x08"
RECORD = (
    "archive string, start long, end long, status string, record_type string, page_id long, url string, "
    "refers_to long, payload_bytes long, payload_digest string, http_head binary, payload binary"
)
#: A revisit record stores no payload; its full length is kept in this extension field.
LENGTH_FIELD = "Payload-Length"


def _member(page_id, url, html, digest, refers_to) -> bytes:
    payload = (html or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table holds no fetch time, and reruns agree
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        LENGTH_FIELD: len(payload),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        payload = b""
    fields["Content-Length"] = len(payload)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    data = _gzip(VERSION + head + b"\r\n" + payload + b"\r\n\r\n")
    return data[:-1] if data[-1] == 0 else data + _gzip(b"")[:-1]


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _members(most_bytes: int, records: int):
    """Records with the number of the archive that they go to, which a task counts up when one is full."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "html", "digest", "refers_to"]
        archive = size = held = 0
        for rows in batches:
            cells = [[None if pd.isna(x) else x for x in rows[c]] for c in columns]
            members, archives = [_member(*row) for row in zip(*cells, strict=True)], []
            for member in members:
                if held and (held == records or size + len(member) + 1 > most_bytes):
                    archive, size, held = archive + 1, 0, 0
                size, held = size + len(member) + 1, held + 1
                archives.append(archive)
            yield pd.DataFrame({"value": members, "archive": archives})

    return pack


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 1000, records: int = 5000, most_bytes: int = 128 << 20
) -> None:
    """Write ``pages`` (page_id, url, html) into the new folder ``folder``.

    An archive has at most ``records`` records and ``most_bytes`` bytes; only a record that is larger by itself
    makes a larger one.  Archives lie in subfolders by their number within the task that wrote them.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    repeated = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
        .checkpoint()  # so that the join below can split a page that is stored very often
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    marked = rows.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", refers_to.cast("string").alias("refers_to")
    )
    members = marked.mapInPandas(_members(most_bytes, records), "value binary, archive int")
    members.select(F.col("value").cast("string"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(folder)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without the sizes of its chunks."""
    parts, at, size_line = [], 0, re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
    while (size := size_line.match(body, at)) and int(size[1], 16):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end() : at])
        at += 2
    return b"".join(parts)


def _digest(field: str) -> tuple[str, str] | None:
    """Algorithm and hexadecimal value of a digest field, or None if it cannot be checked.

    A value of the right length with wrong characters is damaged: it comes back empty.
    """
    name, _, value = field.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}:
        return None
    size, value = hashlib.new(name).digest_size, value.strip().rstrip("=")
    try:
        if len(value) == 2 * size:
            return name, bytes.fromhex(value).hex()
        if len(value) == -(-8 * size // 5):
            return name, base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    except ValueError:
        return name, ""
    return None


def _parse(data: bytes, at: int) -> tuple[int, dict | None]:
    """The record that starts at ``at`` in plain bytes and where it ends, or None if it fails a check."""
    close = data.find(b"\r\n\r\n", at)
    if close < 0 or not re.match(rb"WARC/\d\.\d\r\n", data[at : at + 10]):
        return at, None
    lines = data[at:close].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdigit() or not {"warc-type", "warc-record-id"} <= fields.keys():
        return at, None
    start, end = close + 4, close + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return at, None
    block, kind = data[start:end], fields.get("warc-type")
    head, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http") and b"\r\n\r\n" in block:
        cut = block.index(b"\r\n\r\n") + 4
        head, payload = block[:cut], block[cut:]
    named = fields.get("warc-payload-digest", "")
    whole, stored = _digest(fields.get("warc-block-digest", "")), _digest(named)
    if whole:
        if hashlib.new(whole[0], block).hexdigest() != whole[1]:
            return at, None
    elif stored and kind != "revisit":
        # Some writers take the digest of a body without its chunk sizes, or of the whole block.
        forms = (form() for form in (lambda: payload, lambda: _unchunked(payload), lambda: block))
        if all(hashlib.new(stored[0], form).hexdigest() != stored[1] for form in forms):
            return at, None
    if kind != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
    else:
        digest = stored[1] if stored and stored[0] == "sha1" else named or None
    full = fields.get(LENGTH_FIELD.lower(), "")
    return end + 4, {
        "record_type": kind,
        "page_id": _page(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": int(full) if full.isdigit() else len(payload),
        "payload_digest": digest,
        "http_head": head,
        "payload": None if kind == "revisit" else payload,
    }


def _next(data: bytes, at: int) -> tuple[int, list[dict | None]]:
    """What the record or member at ``at`` holds, and its end; the end is ``at`` if a check failed."""
    if data.startswith(MAGIC, at):
        unpacker, plain, end = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof and end < len(data):  # in pieces: a copy of the rest each time would be quadratic
                plain.append(unpacker.decompress(data[end : end + 65536]))
                end += 65536
        except zlib.error:
            return at, []
        if not unpacker.eof:
            return at, []
        end = min(end, len(data)) - len(unpacker.unused_data)
        whole = b"".join(plain)
        if not whole:
            return end, []
        records = [record for _, _, record in salvage(whole)] if whole.startswith(b"WARC/") else []
        return (end, records) if any(records) else (at, [])
    end, record = _parse(data, at)
    return end, [record]


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """All that an archive holds, in order: (start, end, record), with None for a damaged gap.

    The records and gaps within one gzip member all have the member's start and end.
    """
    at = lost = 0
    while at < len(data):
        end, records = _next(data, at)
        if end > at:
            if lost < at:
                yield lost, at, None
            for record in records:
                yield at, end, record
            at = lost = end
        else:
            starts = [i for i in (data.find(MAGIC, at + 1), data.find(b"WARC/", at + 1)) if i > 0]
            at = min(starts, default=len(data))
    if lost < len(data):
        yield lost, len(data), None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in RECORD.split(", ")]
    for files in batches:
        for path, data in zip(files["path"], files["content"], strict=True):
            rows, held = [], 0
            for start, end, record in salvage(data):
                status = {"archive": path, "start": start, "end": end, "status": "record" if record else "gap"}
                rows.append(status | (record or {}))
                held += len(record["payload"] or b"") if record else 0
                if held > 4_000_000:
                    yield _frame(rows, names)
                    rows, held = [], 0
            yield _frame(rows, names)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({n: "Int64" for n in ("start", "end", "page_id", "refers_to", "payload_bytes")})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``.

    ``status`` is ``record``, or ``gap`` for the quarantined bytes ``start`` to ``end`` of
    ``archive``.  Revisits carry the digest and length of the full payload, but no payload.
    ``payload_digest`` is a hexadecimal SHA-1; a revisit with another digest has it as written.
    ``http_head`` holds the HTTP headers of records that have them.  Every file is read, whatever its
    name, except those that Spark takes as hidden (``_`` or ``.`` in front).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", "content").mapInPandas(_read, RECORD)


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and return per page ``(page_id, payload_bytes,
    payload_digest, record_type, refers_to)``."""
    target = new_run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    records = read_archives(spark, target).where("status = 'record'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
