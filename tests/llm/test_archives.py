"""Tests that ARC-to-WARC conversion preserves captures. All archives and their corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from tests.support.frames import CLUSTER_LIKE_CONF, create_df, collect_tuples
from tests.test_lost_executors import losing_the_executor
from tickerfold.llm.arc import parse_arc, parse_header
from tickerfold.llm.arc_conversion import convert_archives
from tickerfold.llm.archive_files import unpacked
from tickerfold.llm.warc import (
    parse_warc,
    read_warc,
    render,
    resolve_revisits,
    write_warc,
)
from tickerfold.session import settings

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = b"<p>" + b"a page " * 20


def arc_record(version, url, block, date="19970102030405", content_type="text/html"):
    v2_fields = "200 - - 0 made-up.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_records(version, *captures):
    description = f"{version} 0 Example Crawler\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    file_header = arc_record(
        version, "filedesc://made-up.arc", description, "19960923142103", "text/plain"
    )
    return [file_header, *(arc_record(version, *capture) for capture in captures)]


def parse_records(*records):
    return list(parse_arc("made-up.arc", unpacked(b"".join(records))))


def read_warc_records(folder):
    """Yield each record's fields and block using a strict, independent parser. Expects one record per gzip member."""
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if record:
                header, _, body = record.partition(b"\r\n\r\n")
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                block = body[: int(fields["Content-Length"])]
                assert (version, body) == ("WARC/1.1", block + b"\r\n\r\n")
                assert (
                    fields["WARC-Block-Digest"]
                    == f"sha256:{hashlib.sha256(block).hexdigest()}"
                )
                yield fields, block


@pytest.mark.parametrize(
    ("version", "line", "expected"),
    [
        (
            1,
            b"http://a/ 192.0.2.1 19961104142103 text/html 202\n",
            ("http://a/", "14:21:03", "text/html", 202),
        ),
        (
            1,
            b"http://a/x y\xe9 - 199611041421 a/b; c=d 0\r\n",
            ("http://a/x%20y%E9", "14:21:00", "a/b; c=d", 0),
        ),
        (
            1,
            b"dns:a 2001:db8::1 19961104142103999 7\n",
            ("dns:a", "14:21:03", "application/octet-stream", 7),
        ),
        (
            2,
            b"http://a/ 0 19961104142103 a/b 302 ab12 http://b/ 9 f.arc 5\n",
            ("http://a/", "14:21:03", "a/b", 5),
        ),
        (2, b"http://a.test/ 192.0.2.1 19961104142103 text/html 202\n", None),
        (1, b"http://a.test/ 192.0.2.1 19961104142103 text/html -1\n", None),
        (1, b"just some words\n", None),
    ],
)
def test_parses_header_for_each_arc_version(version, line, expected):
    header = parse_header(line, version)
    assert expected == (
        header
        and (
            header["url"],
            header["date"][11:-1],
            header["content_type"],
            header["length"],
        )
    )


@given(
    st.sampled_from([1, 2]),
    st.booleans(),
    st.lists(st.binary() | st.just(b"\n".join(arc_records(1))), max_size=5),
)
def test_payloads_round_trip_through_arc_and_warc(version, is_gzipped, payloads):
    records = arc_records(
        version, *(("http://a.test/", HTTP_HEADER + payload) for payload in payloads)
    )
    captures = parse_records(*map(gzip.compress, records) if is_gzipped else records)
    warc_rows = list(
        parse_warc("made-up.warc", io.BytesIO(b"".join(map(render, captures))))
    )
    contents = [
        (row["http_head"], row["payload"], row["problem"]) for row in warc_rows[1:]
    ]
    assert contents == [(HTTP_HEADER, payload, None) for payload in payloads]
    assert len({row["record_id"] for row in warc_rows}) == len(records)
    assert {row["warcinfo_id"] for row in warc_rows[1:]} <= {warc_rows[0]["record_id"]}


def test_derives_record_types_and_dates_for_concatenated_files():
    v1_file = arc_records(
        1, ("ftp://a.test/f", b"file"), ("http://a.test/", b"no head", "19971332000000")
    )
    v2_file = arc_records(
        2,
        ("dns:a.test", b"answer"),
        ("https://a.test/", HTTP_HEADER.replace(b"\r", b"") + b"body"),
    )
    rows = parse_records(*v1_file, *v2_file)
    assert [
        (row["version"], row["record_type"], row["date"], row["payload"][:7])
        for row in rows
    ] == [
        (1, "warcinfo", "1996-09-23T14:21:03Z", b"format:"),
        (1, "resource", "1997-01-02T03:04:05Z", b"file"),
        (1, "response", "1996-09-23T14:21:03Z", b"no head"),
        (2, "warcinfo", "1996-09-23T14:21:03Z", b"format:"),
        (2, "response", "1997-01-02T03:04:05Z", b"answer"),
        (2, "response", "1997-01-02T03:04:05Z", b"body"),
    ]


def test_recovers_intact_records_from_corrupt_arc_files():
    def get_problems(*records):
        return [row["problem"] for row in parse_records(*records)]

    file_header, capture = arc_records(1, ("http://a.test/", HTTP_HEADER + PAGE))
    assert get_problems(file_header, b"junk\nmore junk\n", capture) == [
        None,
        "bad_header",
        None,
    ]
    assert get_problems(file_header, capture[:-9]) == [None, "truncated"]
    assert get_problems(
        file_header, b"http://a.test/ - 19970102 a/b 999999999999999\nshort"
    ) == [None, "truncated"]
    assert get_problems(gzip.compress(file_header), gzip.compress(capture)[:-20]) == [
        None,
        "bad_gzip",
    ]
    assert get_problems(file_header.replace(b"\n1 0", b"\n3 0"), capture) == [
        "unknown_version"
    ]
    assert get_problems(capture) == [None] and get_problems() == []


@given(
    st.integers(1, 4),
    st.integers(0, 9999),
    st.integers(1, 255),
    st.booleans(),
    st.booleans(),
)
def test_corrupt_gzip_member_affects_only_its_own_record(
    index, offset, mask, truncate, is_warc
):
    payloads = [
        PAGE + random.Random(n).randbytes(200) + b"\x1f\x8b\x08" for n in range(5)
    ]
    records = arc_records(
        2, *(("http://a.test/", HTTP_HEADER + payload) for payload in payloads)
    )
    members = [
        gzip.compress(record, mtime=0)
        for record in (map(render, parse_records(*records)) if is_warc else records)
    ]
    intact = members[index]
    offset = 1 + offset % (len(intact) - 1)
    members[index] = intact[:offset] + (
        b"" if truncate else bytes([intact[offset] ^ mask]) + intact[offset + 1 :]
    )
    _, *rows = (parse_warc if is_warc else parse_arc)(
        "made-up", unpacked(b"".join(members))
    )

    actual = [row["problem"] or row["payload"] for row in rows]
    # No checksum covers a member's timestamp or unused bits, so a bit flip there is harmless.
    assert actual == [*payloads[: index - 1], "bad_gzip", *payloads[index:]] or (
        actual == payloads and not truncate
    )


def test_ignores_padding_and_reads_single_member_gzip_up_to_truncation():
    payloads = [random.Random(n).randbytes(100_000) for n in range(30)]
    records = arc_records(
        1, *(("http://a.test/", HTTP_HEADER + payload) for payload in payloads)
    )
    padded = parse_records(*(gzip.compress(record) + bytes(7) for record in records))
    assert [row["payload"] for row in padded[1:]] == payloads
    truncated = parse_records(gzip.compress(b"".join(records))[:-150_000])
    assert [row["problem"] or row["payload"] for row in truncated[1:]] == [
        *payloads[:28],
        "bad_gzip",
    ]


def test_conversion_reports_corrupt_capture_and_keeps_later_ones(spark, tmp_path):
    captures = ((f"http://a.test/{n}", HTTP_HEADER + b"page %d" % n) for n in range(3))
    content = b"".join(
        gzip.compress(record, compresslevel=0) for record in arc_records(1, *captures)
    )
    (tmp_path / "a.arc.gz").write_bytes(content.replace(b"page 1", b"rage 1"))
    assert collect_tuples(
        convert_archives(spark, str(tmp_path), str(tmp_path / "new")), "problem"
    ) == [("bad_gzip",)]
    blocks = [
        block
        for fields, block in read_warc_records(tmp_path / "new")
        if fields["WARC-Type"] == "response"
    ]
    assert sorted(blocks) == [HTTP_HEADER + b"page 0", HTTP_HEADER + b"page 2"]


def test_parses_and_validates_third_party_warc_files():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <a:b>\r\nX: y\r\n z\r\nContent-Length: 3\r\n"
    record += b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nabc\r\n\r\n"
    content = record + b"junk\r\n" + record.replace(b"abc", b"abd") + record[:-5]
    actual = [
        (row.get("url"), row["problem"])
        for row in parse_warc("made-up.warc", io.BytesIO(content))
    ]
    assert actual == [
        ("a:b", None),
        (None, "bad_header"),
        ("a:b", "bad_digest"),
        ("a:b", "truncated"),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_deduplicates_payloads_despite_executor_loss(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tickerfold.llm.documents.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    source = tmp_path / "old crawl"
    target = tmp_path / "new"
    payload_pool = [PAGE] * 5 + [
        b"",
        b"x" * 99,
        b"x" * 100,
        *(rng.randbytes(300) for _ in range(7)),
    ]
    captures = {
        f"http://a.test/{n}": (f"{2900 - n}0101000000", rng.choice(payload_pool))
        for n in range(300)
    }
    entries = [
        (url, HTTP_HEADER + payload, date) for url, (date, payload) in captures.items()
    ]
    (source / "deeper").mkdir(parents=True)
    (source / "a.arc").write_bytes(b"".join(arc_records(1, *entries[::2])))
    (source / "deeper" / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc_records(2, *entries[1::2])))
    )
    (source / "index.cdx").write_bytes(b"not an archive")
    with settings(spark, CLUSTER_LIKE_CONF), losing_the_executor(spark):
        assert collect_tuples(convert_archives(spark, str(source), str(target))) == []

    written = list(read_warc_records(target))
    by_url = {
        fields.get("WARC-Target-URI"): (fields, block) for fields, block in written
    }
    assert (
        len(written)
        == len({fields["WARC-Record-ID"] for fields, _ in written})
        == len(captures) + 2
    )
    for url, (_, payload) in captures.items():
        earliest_url = min(
            (date, other_url)
            for other_url, (date, body) in captures.items()
            if body == payload
        )[1]
        fields, block = by_url[url]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        if url == earliest_url or len(payload) < 100:
            assert (fields["WARC-Type"], block) == ("response", HTTP_HEADER + payload)
        else:
            assert (
                fields["WARC-Type"],
                block,
                fields["WARC-Refers-To-Target-URI"],
            ) == ("revisit", HTTP_HEADER, earliest_url)
            assert fields["WARC-Refers-To"] == by_url[earliest_url][0]["WARC-Record-ID"]

    resolved_df = resolve_revisits(read_warc(spark, str(target)), "payload").filter(
        "url IS NOT NULL"
    )
    payloads = dict(
        collect_tuples(resolved_df, "url", "coalesce(payload, original.payload)")
    )
    assert payloads == {url: payload for url, (_, payload) in captures.items()}


def test_conversion_is_deterministic_for_large_truncated_and_duplicate_records(
    spark, tmp_path
):
    large_capture = ("http://a.test/long", HTTP_HEADER + PAGE * 130_000)
    content = b"".join(
        arc_records(
            1, large_capture, ("http://a.test/cut", HTTP_HEADER + PAGE + b"lost")
        )
    )[:-5]
    for name in ("a.arc", "b.arc"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty.arc").touch()

    def convert(name):
        prefer_second_file = expr("nullif(archive, 'a.arc')")
        problems_df = convert_archives(
            spark, str(tmp_path), str(tmp_path / name), precedence=prefer_second_file
        )
        assert sorted(collect_tuples(problems_df, "archive", "problem")) == [
            ("a.arc", "truncated"),
            ("b.arc", "truncated"),
        ]
        return sorted(
            read_warc_records(tmp_path / name),
            key=lambda record: record[0]["WARC-Record-ID"],
        )

    written = convert("first")
    assert written == convert("second")
    captures = [
        (fields, block)
        for fields, block in written
        if fields["WARC-Type"] != "warcinfo"
    ]
    assert sorted(
        (fields["WARC-Type"], fields.get("WARC-Truncated", ""), block)
        for fields, block in captures
    ) == [
        ("response", "", large_capture[1]),
        *[("response", "unspecified", HTTP_HEADER + PAGE)] * 2,
        ("revisit", "length", HTTP_HEADER),
    ]


def test_converts_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    assert (
        collect_tuples(convert_archives(spark, str(tmp_path), str(tmp_path / "new")))
        == []
    )
    assert collect_tuples(read_warc(spark, str(tmp_path / "new"))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        convert_archives(spark, str(tmp_path), str(tmp_path / "new"))


def test_write_warc_handles_nulls_line_breaks_and_extra_columns(spark, tmp_path):
    schema = "record_type string, record_id string, date string, url string, payload binary, member int, profile int"
    write_warc(
        create_df(spark, schema, ("resource", "urn:a", "2001", "a:\r\nb", None, 1, 2)),
        str(tmp_path / "new"),
    )
    assert collect_tuples(
        read_warc(spark, str(tmp_path / "new")), "url", "payload", "problem"
    ) == [("a:%0D%0Ab", b"", None)]
