"""Tests for the replica fixity audit. All archives and corruption cases are synthetic."""

import base64
import gzip
import hashlib
from itertools import accumulate

import pyarrow as pa
import pytest

from frostline.llm import fixity, queries, warc
from frostline.llm.fixity import audit_replicas
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import generate_text, with_colliding_columns


def make_warc_record(record_id, block=None, packed=False):
    block = (
        generate_text(record_id, 30 + record_id).encode() if block is None else block
    )
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}"
    uncompressed = header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(uncompressed, mtime=0) if packed else uncompressed


def make_warc_records(count, packed=False):
    return [make_warc_record(record_id, packed=packed) for record_id in range(count)]


def replace_record(records, index, replacement):
    return [*records[:index], replacement, *records[index + 1 :]]


def flip_record_bit(records, index):
    return replace_record(
        records,
        index,
        records[index][:-20] + bytes([records[index][-20] ^ 1]) + records[index][-19:],
    )


LARGE_RECORDS = [
    make_warc_record(0, b"long " * 1_000_000, packed=True),
    make_warc_record(1, b"", packed=True),
]
REPLICAS_BY_PATH = {
    "same.warc": [make_warc_records(60)] * 3,
    "deep er/flipped.warc.gz": [
        make_warc_records(60, True),
        flip_record_bit(make_warc_records(60, True), 41),
        make_warc_records(60, True),
    ],
    "flipped.warc": [
        flip_record_bit(make_warc_records(9), 2),
        flip_record_bit(make_warc_records(9), 2),
        make_warc_records(9),
    ],
    "rewritten.warc": [
        make_warc_records(3),
        make_warc_records(3),
        replace_record(make_warc_records(3), 2, make_warc_record(2, b"other")),
    ],
    "shortened.warc": [
        make_warc_records(4),
        replace_record(make_warc_records(4), 2, b""),
        make_warc_records(4),
    ],
    "torn.warc.gz": [[LARGE_RECORDS[0][:-9]], LARGE_RECORDS, LARGE_RECORDS],
    "lost.warc": [make_warc_records(1), [], None],
}


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("replicas") / "a 100% café"
    for name, copies in REPLICAS_BY_PATH.items():
        for replica, records in zip("abc", copies):
            (root / replica / name).parent.mkdir(parents=True, exist_ok=True)
            if records is not None:
                (root / replica / name).write_bytes(b"".join(records))
    return checkpoint(
        warc.list_replicas(spark, {replica: str(root / replica) for replica in "abcd"})
    )


@pytest.fixture(scope="module")
def audit(listing):
    edge_case_df = listing.union(listing).union(
        listing.selectExpr("replica", "NULL", "uri", "bytes")
    )
    return audit_replicas(
        with_colliding_columns(edge_case_df),
        "abc",
        range_bytes=1000,
        fanout=6,
        split_bytes=5000,
    )


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize(
    ("window", "split"), [(1 << 20, 1 << 20), (50, 333), (700, 100)]
)
def test_record_boundaries_are_independent_of_split_size(
    monkeypatch, packed, window, split
):
    monkeypatch.setattr(warc, "_WINDOW_BYTES", window)
    records = [
        *make_warc_records(12, packed),
        make_warc_record(12, b"\x1f\x8b\x08 WARC/1.0\r\n", packed),
    ]
    stream = pa.BufferReader(b"".join(records))
    starts = range(0, stream.size(), split)
    result = [
        entry
        for start in starts
        for entry in warc._split_records(stream, packed, start, start + split)
    ]
    offsets = accumulate(map(len, records), initial=0)
    assert result == [
        (offset, len(record), hashlib.sha256(record).hexdigest())
        for offset, record in zip(offsets, records)
    ]


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_record_containing_nested_records_is_not_split(spark, tmp_path, split_bytes):
    records_by_file = {
        "plain.warc": [
            make_warc_record(0),
            make_warc_record(1, b"".join(make_warc_records(4))),
            make_warc_record(2),
        ],
        "packed.warc.gz": [
            gzip.compress(make_warc_record(1, b"".join(make_warc_records(4, True))), 0),
            make_warc_record(2, packed=True),
        ],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
    result_df = warc.hash_records(
        warc.list_replicas(spark, {"a": str(tmp_path)}), split_bytes
    )
    expected = [
        (name, hashlib.sha256(record).hexdigest())
        for name in sorted(records_by_file)
        for record in records_by_file[name]
    ]
    assert values(result_df, "file", "digest", by="file offset") == expected


def test_long_headers_long_member_names_and_whole_file_gzip_verify_as_intact():
    long_header = make_warc_record(1).replace(
        b"WARC-Block", b"Note: " + b"x" * (3 << 20) + b"\r\nWARC-Block"
    )
    member = make_warc_record(1, packed=True)
    long_name = member[:3] + b"\x08" + member[4:10] + b"n" * 9000 + b"\0" + member[10:]
    for data, packed in (
        (long_header, False),
        (long_name, True),
        (gzip.compress(make_warc_record(1) + make_warc_record(2)), True),
    ):
        stream = pa.BufferReader(data * 2)
        assert [
            length
            for _, length, _ in warc._split_records(stream, packed, 0, stream.size())
        ] == [len(data)] * 2
        result = warc._verify_record(
            warc._ArchiveReader(stream, packed).content(0, len(data))
        )
        assert (result["intact"], result["record_id"]) == (True, "1")


def test_merkle_roots_match_python_reference(audit):
    def compute_merkle_root(records):
        offsets = accumulate(map(len, records), initial=0)
        width = 1000
        nodes = {
            offset: hashlib.sha256(record).hexdigest()
            for offset, record in zip(offsets, records)
            if record
        }
        while any(nodes):
            parents = {}
            for node, digest in nodes.items():
                parents.setdefault(node // width, {})[node] = digest
            serialised = {
                node: ",".join(f"{n}:{digest}" for n, digest in children.items())
                for node, children in parents.items()
            }
            hashed = {
                node: hashlib.sha256(text.encode()).hexdigest()
                for node, text in serialised.items()
            }
            nodes = hashed | {
                node: children[0]
                for node, children in parents.items()
                if not any(children)
            }
            width = 6
        return nodes.get(0)

    for file, replica, actual_root in values(audit.copies, "file", "replica", "root"):
        assert actual_root == compute_merkle_root(
            REPLICAS_BY_PATH[file]["abc".index(replica)] or []
        )


def test_reports_replica_and_offset_for_each_corruption_type(audit):
    findings_df = checkpoint(audit.findings)

    def get_offset(records, index):
        return sum(map(len, records[:index]))

    assert values(
        findings_df.filter("status != 'sound'"), "file", "replica", "status", "offset"
    ) == [
        (
            "deep er/flipped.warc.gz",
            "b",
            "corrupt",
            get_offset(make_warc_records(60, True), 41),
        ),
        ("flipped.warc", "a", "corrupt", get_offset(make_warc_records(9), 2)),
        ("flipped.warc", "b", "corrupt", get_offset(make_warc_records(9), 2)),
        ("lost.warc", "b", "missing", 0),
        ("lost.warc", "c", "missing", 0),
        ("rewritten.warc", "c", "diverged", get_offset(make_warc_records(3), 2)),
        ("shortened.warc", "a", "moved", get_offset(make_warc_records(4), 3)),
        ("shortened.warc", "b", "missing", get_offset(make_warc_records(4), 2)),
        ("shortened.warc", "b", "moved", get_offset(make_warc_records(4), 2)),
        ("shortened.warc", "c", "moved", get_offset(make_warc_records(4), 3)),
        ("torn.warc.gz", "a", "corrupt", 0),
        ("torn.warc.gz", "a", "missing", get_offset(LARGE_RECORDS, 1)),
    ]
    assert values(
        findings_df.filter("status = 'sound' AND file = 'flipped.warc'"),
        "replica",
        "record_id",
    ) == [("c", "2")]


def test_merkle_roots_match_iff_files_are_identical(audit):
    copies = values(audit.copies, "file", "replica", "root", "bytes", "agree")
    contents = [
        b"".join(REPLICAS_BY_PATH[file]["abc".index(replica)] or [])
        for file, replica, *_ in copies
    ]
    assert len(copies) == 3 * len(REPLICAS_BY_PATH)
    assert (
        len({row[2] for row in copies})
        == len(set(contents))
        == len(set(zip((row[2] for row in copies), contents)))
    )
    assert [row[3] for row in copies] == list(map(len, contents))
    assert {row[0] for row in copies if row[4]} == {"same.warc"}


def test_traverses_only_mismatched_branch_and_roots_are_independent_of_other_files(
    listing, audit, monkeypatch
):
    node_counts = []
    original_disputed = fixity._disputed
    monkeypatch.setattr(
        fixity,
        "_disputed",
        lambda nodes, n: node_counts.append(nodes.count())
        or original_disputed(nodes, n),
    )
    single_file_audit = audit_replicas(
        listing.filter("file = 'flipped.warc'"), "bc", range_bytes=1000, fanout=6
    )
    assert node_counts == [2 * 1, 2 * 3, 2 * 4]
    expected_df = audit.copies.filter("file = 'flipped.warc' AND replica != 'a'")
    assert values(single_file_audit.copies, "replica", "root") == values(
        expected_df, "replica", "root"
    )


def test_audit_handles_empty_listing_and_requires_two_replicas(listing):
    assert audit_replicas(listing.limit(0), "ab").report().isEmpty()
    with pytest.raises(ValueError, match="two replicas"):
        audit_replicas(listing, "aa")


def test_directory_report_matches_record_by_record_comparison(spark, tmp_path):
    copies = {
        "here": flip_record_bit(make_warc_records(40, True), 3),
        "there": flip_record_bit(flip_record_bit(make_warc_records(40, True), 17), 39),
    }
    expected = []
    for replica, records in copies.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "crawl.warc.gz").write_bytes(b"".join(records))
        for index, offset in zip(range(40), accumulate(map(len, records), initial=0)):
            if copies["here"][index] != copies["there"][index]:
                status = (
                    "sound"
                    if records[index] == make_warc_record(index, packed=True)
                    else "corrupt"
                )
                expected.append(
                    (
                        replica,
                        offset,
                        hashlib.sha256(records[index]).hexdigest(),
                        status,
                        40,
                        False,
                    )
                )
    report_df = queries.replica_fixity(
        spark, {replica: str(tmp_path / replica) for replica in copies}
    )
    assert (
        values(report_df, "replica", "offset", "digest", "status", "records", "agree")
        == expected
    )
