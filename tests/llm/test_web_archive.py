"""Tests for WARC archive writes and index lookups. All pages and URLs are synthetic."""

import gzip
from collections import Counter
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from shoptrail.llm import web_archive
from shoptrail.llm.capture_index import url_key
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

PAGES_DDL = "page_id long, url string, html string"
SHARED, SMALL = "é" * 500, "é" * 499 + "e"
LONG_URL = "http://long.example/" + "a" * 5_000

# Pairs of (page row, page ID its revisit record should refer to, or None for a response record).
EDGE_CASE_PAGES = [
    ((1, "http://a.example/1", SHARED), 3),
    ((1, "http://a.example/1", SHARED), 3),
    ((None, "http://a.example/none", SHARED), 3),
    ((3, "https://www.b.example/3#top", SHARED), None),
    ((3, "http://b.example/tie", SHARED), None),
    ((4, "http://sub.a.example/4", SMALL), None),
    ((5, "http://a.example:8080/5", SMALL), None),
    ((6, None, None), None),
    ((7, "", ""), None),
    ((8, 'no url\r\nWARC-Type: "x" 😀 ', "\r\n\r\nWARC/1.1\r\n\r\n"), None),
    ((9, f"{LONG_URL}1", generate_text(9, 200_000)), None),
    ((10, f"{LONG_URL}2", "other"), None),
    *(((100 + i, "http://a.example.org/hot", str(i)), None) for i in range(40)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "odd [1]"
    pages = with_conflicting_columns(
        create_df(spark, [page for page, _ in EDGE_CASE_PAGES], PAGES_DDL)
    )
    web_archive.write_archive(pages, str(archive_dir), block_lines=3)
    return archive_dir


def collect_page_ids(captures):
    return [page_id for (page_id,) in collect_sorted_rows(captures.select("page_id"))]


def read(spark, archive_dir, *urls):
    return web_archive.read_urls(
        create_df(spark, [(url,) for url in urls], "url string"), str(archive_dir)
    )


def test_edge_case_pages_round_trip(spark, archive):
    captures = read(spark, archive, *(url for (_, url, _), _ in EDGE_CASE_PAGES))
    assert collect_sorted_rows(captures.drop("url")) == sort_rows(
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for (page_id, _, html), refers_to in EDGE_CASE_PAGES
    )


def test_archive_files_parse_as_standard_warc(archive):
    records = []
    for path in (archive / "warc").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert stream.read(4) == b"\r\n\r\n"
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records)
    assert (type_counts["revisit"], type_counts["response"]) == (
        3,
        len(EDGE_CASE_PAGES) - 3,
    )
    payload_record_ids = {
        headers["WARC-Record-ID"]
        for headers, block in records
        if SHARED.encode() in block
    }
    assert {headers["WARC-Refers-To"] for headers, _ in records} - {
        None
    } == payload_record_ids


def test_url_lookup_matches_on_normalized_url(spark, archive):
    assert collect_page_ids(
        read(spark, archive, "http://B.example:80/3", "b.example/3")
    ) == [3]
    assert collect_page_ids(
        read(spark, archive, f"{LONG_URL}2", "http://a.example/", "http://z.z")
    ) == [10]
    assert collect_page_ids(read(spark, archive, "http://a.example.org/hot")) == list(
        range(100, 140)
    )


def test_domain_lookup_includes_subdomains_and_ports(spark, archive):
    domains = create_df(
        spark, [("A.example",), ("a.example",), ("a.ex",), (None,)], "domain string"
    )
    assert collect_page_ids(web_archive.read_domains(domains, str(archive))) == [
        1,
        1,
        4,
        5,
        None,
    ]


def test_lookup_reads_only_matching_blocks_and_detects_corruption(spark, tmp_path):
    pages = create_df(
        spark, [(i, f"http://a.example/{i:03}", "x") for i in range(200)], PAGES_DDL
    )
    web_archive.write_archive(pages, str(tmp_path / "archive"), block_lines=5)
    for index_path in (tmp_path / "archive" / "index").glob("*.idx"):
        with index_path.with_suffix(".cdx.gz").open("r+b") as cdx_file:
            for first_key, last_key, offset, length in map(
                str.split, index_path.read_text().splitlines()
            ):
                if not first_key <= "example,a)/077" <= last_key:
                    cdx_file.seek(int(offset))
                    cdx_file.write(bytes(int(length)))
    assert collect_page_ids(
        read(spark, tmp_path / "archive", "http://a.example/077")
    ) == [77]
    with pytest.raises(PythonException, match="zlib"):
        read(spark, tmp_path / "archive", "http://a.example/100").collect()


def test_url_keys(spark):
    expected_keys = {
        "http://www.Example.com/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "https://user@m.example.com.:443": "com,example,m)/",
        "example.com:8080/A b?": "com,example:8080)/A%20b",
        None: ")/",
    }
    urls = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_empty_input_produces_empty_archive(spark, tmp_path):
    web_archive.write_archive(
        create_df(spark, [], PAGES_DDL), str(tmp_path / "archive")
    )
    assert (
        collect_page_ids(read(spark, tmp_path / "archive", "http://a.example/")) == []
    )
