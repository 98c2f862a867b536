"""Write web pages to indexed WARC files and read individual captures through the index.

An archive is a directory containing ``warc/<part>.warc.gz`` and ``index/``. Duplicate payloads are
stored once, in a response record, and the other pages get revisit records. A revisit's index entry
also holds the location of its response, so reading any page takes at most two range reads.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    floor,
    from_json,
    inline,
    lit,
    octet_length,
    sha2,
    split,
    struct,
    to_json,
)

from shoptrail.llm import capture_index, warc_records
from shoptrail.llm.task_files import create_file, open_file, part_name
from shoptrail.llm.tasks import map_records, text_bytes
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.session import shuffle_partitions
from shoptrail.storage import files
from shoptrail.storage.scratch import materialize, scratch_scope

# Smaller payloads are not deduplicated, since a revisit record would save too little space.
MIN_REVISIT_BYTES = 1_000

_PAGE_ID_HEADER = "X-Page-ID"
_NO_URL = "about:blank"
_CHUNK_BYTES = 1 << 20
_RECORD_LOCATION_SCHEMA = "struct<file string, offset long, length long>"
_CAPTURE = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new archive, timestamped now.

    A null html becomes an empty payload, and a null or empty url is recorded as ``about:blank``.
    Among duplicate payloads of at least ``min_revisit_bytes``, the row with the largest page_id
    becomes the response. Null IDs sort lowest, and tied rows all become responses. Other columns
    are ignored. The directory is created atomically, even for an empty DataFrame.
    """
    spark = pages.sparkSession
    now = datetime.now(timezone.utc)
    with scratch_scope(spark), files.atomic_folder(
        spark, files.qualify_path(spark, path)
    ) as staging_dir:
        files.make_folder(spark, f"{staging_dir}/warc")
        written_records = map_records(
            _flag_shared_payloads(pages, min_revisit_bytes),
            lambda partition: _write_part(
                partition, f"{staging_dir}/warc", f"{now:%Y-%m-%dT%H:%M:%SZ}"
            ),
            f"url string, shared_digest string, is_revisit boolean, place {_RECORD_LOCATION_SCHEMA}",
        )
        entries = _build_index_entries(
            materialize(written_records), f"{now:%Y%m%d%H%M%S}"
        )
        capture_index.write_index(entries, f"{staging_dir}/index", block_lines)


def read_urls(urls: DataFrame, path: str) -> DataFrame:
    """Return ``(page_id, url, record_type, refers_to, payload)`` for all captures of each ``url``.

    A revisit returns its response's payload, with the response's page_id in ``refers_to``. Payloads
    are verified against their digests. URLs that were never captured produce no rows.
    """
    return _fetch_captures(capture_index.look_up_urls(urls, f"{path}/index"), path)


def read_domains(domains: DataFrame, path: str) -> DataFrame:
    """Return all captures for each ``domain`` and its subdomains, as in ``read_urls``."""
    return _fetch_captures(
        capture_index.look_up_domains(domains, f"{path}/index"), path
    )


def _flag_shared_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Flag pages with duplicate payloads.

    Only duplicate digests are joined back. If they are few, a broadcast avoids shuffling the pages.
    """
    payloads = pages.select(
        col("page_id").cast("long"), "url", text_bytes("html").alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    shared_digests = materialize(
        payloads.filter(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), (count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    return payloads.join(broadcast_if_small(shared_digests), "digest", "left")


def _write_part(
    pages: Iterator[dict], output_dir: str, warc_date: str
) -> Iterator[dict]:
    first_page = next(pages, None)
    if first_page is None:
        return
    filename = f"{part_name()}.warc.gz"
    with create_file(output_dir, filename) as archive:
        archive.write(_build_warcinfo_record(filename, warc_date))
        for page in chain([first_page], pages):
            is_revisit = (
                bool(page["is_shared"]) and page["page_id"] != page["response_id"]
            )
            gzip_member = _build_page_record(page, is_revisit, warc_date)
            yield {
                "url": page["url"],
                "shared_digest": page["digest"] if page["is_shared"] else None,
                "is_revisit": is_revisit,
                "place": {
                    "file": filename,
                    "offset": archive.tell(),
                    "length": len(gzip_member),
                },
            }
            archive.write(gzip_member)


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _derive_record_id(filename, warc_date),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: shoptrail\r\nformat: WARC File Format 1.1\r\n"
    return warc_records.pack_record(headers, fields)


def _build_page_record(page: dict, is_revisit: bool, warc_date: str) -> bytes:
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page["page_id"], page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc_records.escape_header_uri(page["url"] or _NO_URL),
        "WARC-Payload-Digest": warc_records.labelled_digest(payload),
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = warc_records.build_http_headers(len(payload))
    if not is_revisit:
        return warc_records.pack_record(headers, http_headers + payload)
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    headers["WARC-Refers-To"] = _derive_record_id(
        page["response_id"], page["digest"], warc_date
    )
    return warc_records.pack_record(headers, http_headers)


def _derive_record_id(*key_parts: object) -> str:
    """Return a deterministic ID, so any task can reference a response before it is written."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_index_entries(written_records: DataFrame, timestamp: str) -> DataFrame:
    responses = written_records.filter(~col("is_revisit"))
    response_locations = (
        responses.filter(col("shared_digest").isNotNull())
        .groupBy("shared_digest")
        .agg(F.min("place").alias("response"))
    )
    revisits = written_records.filter("is_revisit").join(
        materialize(response_locations), "shared_digest"
    )
    entry = concat_ws(" ", lit(timestamp), to_json(struct("place", "response")))
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.select("url", entry.alias("entry"))


def _fetch_captures(entries: DataFrame, path: str) -> DataFrame:
    """Fetch the capture for each index entry. Each task reads its file chunks in offset order."""
    spark = entries.sparkSession
    path = files.qualify_path(spark, f"{path}/warc")
    locations = from_json(
        split("entry", " ", 2)[1],
        f"place {_RECORD_LOCATION_SCHEMA}, response {_RECORD_LOCATION_SCHEMA}",
    )
    chunk_id = floor(col("place.offset") / _CHUNK_BYTES)
    sorted_entries = (
        entries.select(inline(array(locations)))
        .repartition(shuffle_partitions(spark), "place.file", chunk_id)
        .sortWithinPartitions("place")
    )

    def read_partition(partition: Iterator[dict]) -> Iterator[dict]:
        open_cached = lru_cache(maxsize=16)(lambda filename: open_file(path, filename))

        def read_record(location: dict) -> tuple[dict[str, str], bytes]:
            gzip_member = open_cached(location["file"]).read_at(
                location["length"], location["offset"]
            )
            return warc_records.unpack_record(gzip_member)

        return (_read_capture(entry, read_record) for entry in partition)

    return map_records(sorted_entries, read_partition, _CAPTURE)


def _read_capture(
    entry: dict, read_record: Callable[[dict], tuple[dict, bytes]]
) -> dict:
    headers, block = read_record(entry["place"])
    response_headers = {}
    if headers["WARC-Type"] == "revisit":
        response_headers, block = read_record(entry["response"])
    payload = warc_records.extract_http_payload(block)
    actual = warc_records.labelled_digest(payload), response_headers.get(
        "WARC-Record-ID"
    )
    if actual != (headers["WARC-Payload-Digest"], headers.get("WARC-Refers-To")):
        raise ValueError(f"the record at {entry['place']} does not match its payload")
    return {
        "page_id": _parse_page_id(headers),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_page_id(response_headers),
        "payload": payload,
    }


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in headers else None
