"""Tests for WARC archives and replica audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from queuecast.llm.archives.fixity import audit_replicas, build_merkle_trees
from queuecast.llm.archives.warc import (
    build_warc_archives,
    read_replicas,
    split_records,
    write_archives,
)
from tests.helpers import values
from tests.llm.corpus import generate_text, table

ARCHIVE_SCHEMA = "replica string, archive string, content binary"


def make_warc_record(page_id: int, payload: str) -> bytes:
    header = f"WARC/1.0\r\nWARC-Target-URI: page:{page_id}\r\nContent-Length: {len(payload.encode())}"
    return f"{header}\r\n\r\n{payload}\r\n\r\n".encode()


RECORDS = [
    make_warc_record(i, generate_text(i, 20) + "\r\n\r\nWARC/1.0\r\n é")
    for i in range(40)
]
OFFSETS = [len(b"".join(RECORDS[:i])) for i in range(41)]
ARCHIVE_BYTES = b"".join(RECORDS)


def corrupt_byte(content: bytes, position: int) -> bytes:
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_split_records_covers_every_byte_of_corrupt_archives(store):
    encoded_records = [store(record) for record in RECORDS[:3]]
    content = b"".join(encoded_records)
    assert [(record.length, record.uri) for record in split_records(content)] == [
        (len(record), f"page:{i}") for i, record in enumerate(encoded_records)
    ]
    for position in range(len(content)):
        for corrupted in (corrupt_byte(content, position), content[:position]):
            assert (
                b"".join(
                    corrupted[start : start + size]
                    for start, size, _ in split_records(corrupted)
                )
                == corrupted
            )
    for position in range(len(encoded_records[0])):
        assert list(split_records(corrupt_byte(content, position)))[-1].uri == "page:2"


def test_audit_locates_each_corruption_type(spark):
    contents = {
        "intact": [ARCHIVE_BYTES, ARCHIVE_BYTES, ARCHIVE_BYTES],
        "outvoted": [
            corrupt_byte(ARCHIVE_BYTES, OFFSETS[17] + 90),
            ARCHIVE_BYTES,
            corrupt_byte(ARCHIVE_BYTES, OFFSETS[3] + 90),
        ],
        "resized": [
            ARCHIVE_BYTES,
            ARCHIVE_BYTES[: OFFSETS[39]],
            ARCHIVE_BYTES + make_warc_record(40, generate_text("long", 50_000)),
        ],
        "shifted": [
            ARCHIVE_BYTES,
            ARCHIVE_BYTES,
            b"".join([*RECORDS[:38], make_warc_record(38, "shorter"), RECORDS[39]]),
        ],
        "lost": [RECORDS[0], RECORDS[0]],
        None: [None, b"", None],
    }
    rows = [
        (replica, name, content)
        for name, copies in contents.items()
        for replica, content in zip("abc", copies)
    ]
    archives_df = table(
        spark,
        [*rows, rows[0], (None, "intact", b"other")],
        ARCHIVE_SCHEMA,
        "offset digest position",
    )
    trees = build_merkle_trees(archives_df, range_bytes=1024, fan_out=4)
    assert len(trees.levels) == 4

    # Corrupt a leaf digest under matching parents to verify that the audit skips matching subtrees.
    is_pruned_leaf = (F.col("replica") == "b") & (F.col("offset") == OFFSETS[25])
    trees.levels[0] = trees.levels[0].withColumn(
        "digest", F.when(is_pruned_leaf, "wrong").otherwise(F.col("digest"))
    )
    assert sorted(
        values(
            audit_replicas(trees, ["a", "b", "c"]),
            "archive",
            "offset",
            "replica",
            "status",
            "uri",
        )
    ) == [
        ("", 0, None, "intact", None),
        ("intact", 0, None, "intact", None),
        ("lost", 0, "c", "missing", "page:0"),
        ("outvoted", OFFSETS[3], "c", "changed", "page:3"),
        ("outvoted", OFFSETS[17], "a", "changed", "page:17"),
        ("resized", OFFSETS[39], "b", "missing", "page:39"),
        ("resized", OFFSETS[40], "c", "extra", "page:40"),
        ("shifted", OFFSETS[38], "c", "changed", "page:38"),
        (
            "shifted",
            OFFSETS[38] + len(make_warc_record(38, "shorter")),
            "c",
            "moved",
            "page:39",
        ),
        ("shifted", OFFSETS[39], "c", "moved", "page:39"),
    ]


def test_archives_round_trip_and_audit_breaks_ties_by_first_replica(spark, tmp_path):
    rows = [
        (2, "http://b\r\nForged: 1", "é\r\n\r\nWARC/1.1\r\n"),
        (0, "http://a", "<p>"),
        (1, None, None),
    ]
    archives_df = build_warc_archives(
        table(spark, rows, "page_id long, url string, html string", "record"),
        F.col("page_id") % 2,
    )
    replica_dirs = {
        replica: str(tmp_path / replica) for replica in ("main", "my mirror")
    }
    for replica_dir in replica_dirs.values():
        write_archives(archives_df, replica_dir)
    even_path, odd_path = sorted((tmp_path / "my mirror").glob("*/part-*"))
    assert {"0": even_path.read_bytes(), "1": odd_path.read_bytes()} == dict(
        values(archives_df)
    )
    assert [record.uri for record in split_records(even_path.read_bytes())] == [
        "http://a",
        "http://bForged: 1",
    ]

    (tmp_path / "main" / "crawl.warc").write_bytes(ARCHIVE_BYTES)
    (tmp_path / "my mirror" / "crawl.warc").write_bytes(
        corrupt_byte(ARCHIVE_BYTES, OFFSETS[5] + 90)
    )
    trees = build_merkle_trees(read_replicas(spark, replica_dirs))
    assert sorted(
        values(
            audit_replicas(trees, list(replica_dirs)),
            "archive",
            "replica",
            "status",
            "offset",
        )
    ) == [
        ("0", None, "intact", 0),
        ("1", None, "intact", 0),
        ("crawl.warc", "my mirror", "changed", OFFSETS[5]),
    ]
    assert hashlib.sha256(b"\x00" + odd_path.read_bytes()).hexdigest() in values(
        trees.roots, "digest"
    )


def test_empty_input_returns_no_findings(spark):
    assert (
        audit_replicas(
            build_merkle_trees(table(spark, [], ARCHIVE_SCHEMA)), ["a", "b"]
        ).collect()
        == []
    )
