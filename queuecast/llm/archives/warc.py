"""Serialize pages to WARC files (ISO 28500) and parse WARC files into records.

Each file is one row with `archive` (its name) and `content`. By convention, a file is at most about 1 GB.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.storage import files

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_HEADER_BYTES = CHUNK_BYTES = 1 << 16
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|\Z)", re.IGNORECASE
)
TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*([^\r\n]*)", re.IGNORECASE)


class Record(NamedTuple):
    """A WARC record's byte range and header. The header is empty if it cannot be parsed."""

    offset: int
    length: int
    header: bytes

    @property
    def uri(self) -> str | None:
        match = TARGET_URI.search(self.header)
        return match and match[1].decode(errors="replace")


def build_warc_archives(
    pages: DataFrame, archive: Column, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one WARC file per `archive` value, with one resource record per page, ordered by `page_id`.

    The caller must choose `archive` so that files stay a reasonable size. A null `url` or `html` is treated as empty.
    """
    payload = F.coalesce("html", F.lit(""))
    record_id = F.md5(F.concat_ws(" ", "page_id", "url", F.xxhash64(payload)))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            record_id, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace(
            F.coalesce("url", F.lit("")), r"[\r\n]", ""
        ),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    header = (
        part
        for name, value in fields.items()
        for part in (F.lit(f"\r\n{name}: "), value.cast("string"))
    )
    record = F.concat(
        F.lit("WARC/1.1"), *header, F.lit("\r\n\r\n"), payload, F.lit("\r\n\r\n")
    ).alias("record")
    records = pages.select(
        archive.cast("string").alias("archive"), "page_id", record
    ).repartition("archive")
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("page_id", "record")))["record"], ""
    )
    return records.groupBy("archive").agg(content.cast("binary").alias("content"))


def write_archives(archives: DataFrame, output_dir: str) -> None:
    """Write the output of `build_warc_archives` to a new directory, one file per `archive=NAME` partition."""
    # Strip the trailing CRLF, because the text writer adds it back as the line separator.
    trimmed_content = F.substring("content", 1, F.length("content") - 2).cast("string")
    archives.select("archive", trimmed_content).write.partitionBy("archive").text(
        output_dir, lineSep="\r\n"
    )


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read all files under each replica's directory as rows of `replica`, `archive` and `content`.

    The archive name is the file's relative path, or the original name for files written by `write_archives`.
    """

    def read_replica(replica: str, replica_dir: str) -> DataFrame:
        fs, path = files.resolve_hadoop_path(spark, replica_dir)
        prefix = fs.makeQualified(path).toString().rstrip("/") + "/"
        binary_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(replica_dir)
        )
        archive = F.regexp_replace(
            F.substr("path", F.lit(len(prefix) + 1)),
            "^archive=([^/]*)/part-[^/]*$",
            "$1",
        )
        return binary_files.select(
            F.lit(replica).alias("replica"), archive.alias("archive"), "content"
        )

    return reduce(
        DataFrame.union, (read_replica(*pair) for pair in replica_dirs.items())
    )


def split_records(content: bytes) -> Iterator[Record]:
    """Yield records covering every byte of a WARC file, either uncompressed or gzipped per record.

    An unparseable byte range becomes one record, ending where the next record appears to start. An empty file
    yields one empty record.
    """
    offset = 0
    is_compressed = (
        content.startswith(GZIP_MAGIC)
        or not content.startswith(b"WARC/")
        and GZIP_MAGIC in content
    )
    while True:
        end, header = (
            _parse_compressed_record if is_compressed else _parse_plain_record
        )(content, offset)
        yield Record(offset, end - offset, header)
        if (offset := end) == len(content):
            return


def _parse_plain_record(content: bytes, offset: int) -> tuple[int, bytes]:
    header = content[
        offset : max(
            offset, content.find(BLANK_LINE, offset, offset + MAX_HEADER_BYTES)
        )
    ]
    if length_match := CONTENT_LENGTH.search(header):
        block_end = offset + len(header) + len(BLANK_LINE) + int(length_match[1])
        if content.startswith(BLANK_LINE, block_end) or content.startswith(
            b"WARC/", block_end + len(BLANK_LINE)
        ):
            return block_end + len(BLANK_LINE), header
    next_boundary = content.find(BLANK_LINE + b"WARC/", offset)
    return (
        len(content) if next_boundary < 0 else next_boundary + len(BLANK_LINE)
    ), header


def _parse_compressed_record(content: bytes, offset: int) -> tuple[int, bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    position = offset
    prefix = b""
    try:
        while not decompressor.eof and position < len(content):
            decompressed = decompressor.decompress(
                content[position : position + CHUNK_BYTES]
            )
            position, prefix = (
                min(position + CHUNK_BYTES, len(content)),
                prefix or decompressed[:MAX_HEADER_BYTES],
            )
    except zlib.error:
        prefix = b""
    if decompressor.eof:
        return position - len(decompressor.unused_data), prefix.partition(BLANK_LINE)[0]
    next_boundary = content.find(GZIP_MAGIC, offset + 1)
    return len(content) if next_boundary < 0 else next_boundary, b""
