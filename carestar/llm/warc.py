"""Write web pages to WARC archives whose records are compressed one by one with a shared dictionary.

Each archive trains a Zstandard dictionary on its own records and carries it in front, in a
skippable frame that other readers pass over. Every record is a frame of its own, so it can be
read without the rest. Pages with a payload that another page also has become revisit records,
which hold headers only and name the page that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_location
from ..sources.raw import read_table
from .files import read_file, write_new_file

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records after which an archive is closed, of its dictionary, and of the records it is trained on.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_BYTES = 32 << 20, 64 << 10, 4 << 20
SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_of(uri: str | None) -> int | None:
    return int(uri.strip("<>").removeprefix("urn:page:") or 0) if uri and uri != "<urn:page:>" else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_page_uri(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{_page_uri(refers_to)}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""

    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def encode_archive(records: list[bytes]) -> bytes:
    """Dictionary frame and one frame per record. Too few records to train on leave the dictionary out."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    samples = [r[: TRAINING_BYTES // 8] for r in records[::step]]
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples, k=200, d=8)
    except (zstandard.ZstdError, ValueError):
        trained = None
    compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    frames = [compressor.compress(r) for r in records]
    if trained:
        content = trained.as_bytes()
        frames.insert(0, DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
    return b"".join(frames)


def decode_archive(data: bytes | pa.Buffer) -> Iterator[bytes]:
    """The records of an archive, in order."""
    view, at, trained = memoryview(data), 0, None
    if int.from_bytes(view[:4], "little") == DICTIONARY_FRAME:
        at = 8 + int.from_bytes(view[4:8], "little")
        trained = zstandard.ZstdCompressionDict(bytes(view[8:at]))
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    while at < len(view):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            chunk = view[at : at + (1 << 14)]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives under ``folder``; returns ``archive, records``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least
    ``revisit_bytes`` bytes, that with the largest ``page_id`` has the response and the others
    revisit it; rows that repeat this id, and pages without an id, have responses of their own.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held = [], 0

        def close() -> pa.RecordBatch:
            return pa.record_batch([[write_new_file(folder, ".warc.zst", encode_archive(records))], [len(records)]], ["archive", "records"])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c for c in batch.columns)):
                html = (payload.as_py() or "").encode("utf-8", "surrogatepass")
                records.append(encode_record(page_id.as_py(), url.as_py(), html, refers_to.as_py(), date))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield close()
                    records, held = [], 0
        if records:
            yield close()

    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    last = hashed.groupBy("digest").agg(F.max("page_id").alias("last"))
    revisits = (F.octet_length("payload") >= revisit_bytes) & (F.col("page_id") < F.col("last"))
    records = hashed.join(last, "digest").select("page_id", "url", "payload", F.when(revisits, F.col("last")).alias("refers_to"))
    return materialize(records.mapInArrow(written, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the files that ``archives`` names: page, payload size and digest, type, page it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for record in decode_archive(read_file(name)):
                    warc, http, payload = decode_record(record)
                    revisit = warc["WARC-Type"] == "revisit"
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and digest != payload_digest(payload):
                        raise ValueError(f"{name}: the payload of {warc['WARC-Record-ID']} does not match its digest")
                    size = int(http["Content-Length"]) if revisit else len(payload)
                    rows.append((_page_of(warc["WARC-Record-ID"]), size, digest, warc["WARC-Type"], _page_of(warc.get("WARC-Refers-To"))))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    tasks = max(1, int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("archive").repartition(tasks).mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive the ``pages`` table and list the records that the archives hold."""
    return read_archives(write_archives(read_table(spark, source, "pages"), work_location(spark, "warc")))
