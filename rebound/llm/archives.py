"""Keep web pages in WARC archives, and read such archives record by record.

Every record is a gzip member of its own, so a reader can start at any of them. Pages with the same
content are stored once: the others are *revisit* records that refer to the one that has it.

The reader goes through an archive in one pass with a fixed amount of memory. It inflates piece by
piece, takes each record's length from its header, and compares digests on the way. Archives lie
in storage that all executors reach, and each task writes or reads whole ones.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.session import cut_lineage

#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes read or inflated at a time.
PIECE = 1 << 20
#: A longer header is taken for damage.
MAX_HEADER = 1 << 20
_ID = "urn:x-page"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def record_uri(key) -> str:
    """The record id of a page; a null key has no last part."""
    return f"<{_ID}>" if key is None else f"<{_ID}:{quote(str(key), safe='')}>"


def key_of(uri: Column) -> Column:
    """The page's key in a record id made by :func:`record_uri`, as a string; else null."""
    return F.when(uri.startswith(f"<{_ID}:"), F.url_decode(F.regexp_extract(uri, f"(?s)^<{_ID}:(.*)>$", 1)))


def member(kind: str, uri: str, date: str, block: bytes, content_type: str, more: dict[str, str | None]) -> bytes:
    """A whole record as a gzip member."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": uri, "WARC-Date": date, **more}
    fields |= {"WARC-Block-Digest": warc_digest(hashlib.sha1(block).digest()), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([pack.compress(f"WARC/1.1\r\n{head}\r\n".encode()), pack.compress(block), pack.compress(b"\r\n\r\n"), pack.flush()])


def page_record(key, url: str | None, content: bytes | None, size: int, sha1: bytes, whole, date: str) -> bytes:
    """A page as a response, or without content as a revisit of the page ``whole``."""
    again = content is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    more = {"WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": warc_digest(sha1)}
    if again:
        more |= {"WARC-Refers-To": record_uri(whole), "WARC-Profile": _SAME}
    return member("revisit" if again else "response", record_uri(key), date, http if again else http + content, "application/http; msgtype=response", more)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns them as ``archive``, ``records``, ``bytes``.

    Of pages with the same content of at least ``revisit_bytes``, the one with the highest key is stored
    whole, and the others refer to it. Rows that repeat that key and content are stored whole too. A null key is
    never the highest, unless all are null. Null content is empty, a null URL is left out, other
    columns are ignored. No pages give no archives, or ones without pages.

    ``folder`` may be any URI that both Spark and Arrow can open. The list of archives is written to
    ``folder/list`` last. A task that is repeated leaves archives that the list doesn't name.
    """
    data = F.coalesce(F.col(content).cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), data.alias("content"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("content")))
    long_enough = rows.where(F.octet_length("content") >= revisit_bytes)
    shared = long_enough.groupBy("sha1").agg(F.max("key").alias("whole"), F.count(F.lit(1)).alias("n"))
    # Known to be small before the join is planned, this table goes to the pages. Else adaptive execution splits hot contents.
    shared = cut_lineage(shared.where("n > 1").select("sha1", "whole"))
    planned = rows.join(shared, "sha1", "left").select(
        "key", "url", F.expr("if(whole is not null and not (key <=> whole), null, content)").alias("content"),
        F.octet_length("content").alias("size"), "sha1", "whole",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, records, done = "", None, 0, []

        def close() -> None:
            if out is not None:
                size = out.tell()
                out.close()
                done.append((name, records, size))

        for batch in batches:
            for row in zip(*batch.columns):  # one page at a time becomes a Python object
                if out is None or out.tell() >= archive_bytes:
                    close()
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(member("warcinfo", f"<urn:uuid:{uuid.uuid4()}>", date, b"format: WARC File Format 1.1\r\n", "application/warc-fields", {}))
                out.write(page_record(*(v.as_py() for v in row), date))
                records += 1
        close()
        names, counts, sizes = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())], ["archive", "records", "bytes"])

    listed = planned.mapInArrow(write, "archive string, records long, bytes long")
    base = folder.rstrip("/")
    listed.withColumn("archive", F.concat(F.lit(f"{base}/"), "archive")).write.parquet(f"{base}/list")
    return pages.sparkSession.read.parquet(f"{base}/list")


class _Inflated:
    """Reads gzip members one after the other, with at most a few pieces in memory."""

    def __init__(self, stream: io.RawIOBase):
        self.stream, self.rest, self.taken = stream, b"", 0

    def next_member(self) -> int | None:
        """Start the next member and return its place in the archive, or None at the end."""
        if not self.rest:
            self.rest = self._more()
        self.inflate, self.plain = zlib.decompressobj(31), b""
        return self.taken - len(self.rest) if self.rest else None

    def _more(self) -> bytes:
        data = self.stream.read(PIECE)
        self.taken += len(data)
        return data

    def piece(self) -> bytes:
        """Some more bytes of this member; none at its end."""
        if self.plain:
            found, self.plain = self.plain, b""
            return found
        while not self.inflate.eof:
            data = self.rest or self._more()
            if not data:
                raise EOFError("the archive ends inside a record")
            found = self.inflate.decompress(data, PIECE)
            self.rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if found:
                return found
        return b""

    def head(self, limit: int = MAX_HEADER) -> bytes:
        """All up to the first empty line."""
        found = b""
        while (end := found.find(b"\r\n\r\n")) < 0:
            if not (more := self.piece()) or len(found) > limit:
                raise ValueError("a record has no header")
            found += more
        self.plain = found[end + 4 :]
        return found[:end]

    def block(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not (found := self.piece()):
                raise ValueError("a record is shorter than its header says")
            self.plain = found[size:]
            yield found[:size]
            size -= min(size, len(found))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(stream: io.RawIOBase, payloads: bool = False) -> Iterator[dict]:
    """All records of an archive in their order; see :func:`read_archives` for what they hold.

    Where an archive is damaged, the last record is ``damaged`` and tells from where on.
    """
    source = _Inflated(stream)
    while (offset := source.next_member()) is not None:
        try:
            yield {"offset": offset, **_record(source, payloads)}
        except (zlib.error, EOFError, ValueError):
            yield {"offset": offset, "record_type": "damaged", "intact": False}
            return


def _record(source: _Inflated, payloads: bool) -> dict:
    head = source.head()
    if not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    whole, payload, size, kept = hashlib.sha1(), hashlib.sha1(), 0, []
    http = b"" if fields.get("content-type", "").startswith("application/http") else None  # the HTTP header, until it ends
    answer: dict[str, str] = {}
    for piece in source.block(int(fields["content-length"])):
        whole.update(piece)
        if http is not None:
            http += piece
            if (end := http.find(b"\r\n\r\n")) < 0:
                if len(http) > MAX_HEADER:
                    raise ValueError("an HTTP header has no end")
                continue
            answer, piece, http = _fields(http[:end]), http[end + 4 :], None
        payload.update(piece)
        size += len(piece)
        if payloads:
            kept.append(piece)
    end = b""
    while len(end) <= 4 and (more := source.piece()):
        end += more
    if end != b"\r\n\r\n":
        raise ValueError("a record is longer than its header says")
    again = fields.get("warc-type") == "revisit"  # has the header of the answer alone
    found, stated = warc_digest(payload.digest()), fields.get("warc-payload-digest")
    intact = fields.get("warc-block-digest") in (None, warc_digest(whole.digest())) and (again or stated in (None, found))
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(answer["content-length"]) if again and "content-length" in answer else size,
        "payload_digest": stated if again else found,
        "payload": b"".join(kept) if payloads and not again else None,
        "intact": intact,
    }


_RECORD = pa.schema(
    [("archive", pa.string()), ("offset", pa.int64())]
    + [(name, pa.string()) for name in ("record_type", "record_id", "target_uri", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_())]
)


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """All records of the archives that the column ``archive`` names.

    ``offset``: where the record starts; ``record_type``, ``record_id``, ``target_uri`` and
    ``refers_to``: from its header; ``payload_bytes`` and ``payload_digest``: of the content,
    which revisits take from their header; ``payload``: the content, if asked for, null in revisits;
    ``intact``: whether all stated digests fit. An archive that is cut off or damaged gives the
    records before that place, then one of type ``damaged``. No archives give no rows.
    """
    names = archives.select("archive")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as stream:
                    found, held = [], 0
                    for record in records(stream, payloads):
                        found.append({"archive": archive, **record})
                        held += len(record.get("payload") or b"")
                        if len(found) == 10_000 or held > 16 * PIECE:
                            yield pa.RecordBatch.from_pylist(found, _RECORD)
                            found, held = [], 0
                    yield pa.RecordBatch.from_pylist(found, _RECORD)

    schema = """archive string, offset long, record_type string, record_id string, target_uri string, refers_to string,
        payload_bytes long, payload_digest string, payload binary, intact boolean"""
    # One archive a task: they are large, and nothing tells how their records spread.
    return names.repartition(max(1, names.count())).mapInArrow(read, schema)
