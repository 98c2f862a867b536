"""A two-level index from URLs to their captures, for lookups with minimal I/O.

``<key> <entry>`` lines are sorted by a reversed-host key, so each site's entries are contiguous.
Each task writes its range of lines to ``<part>.cdx.gz`` in independently compressed blocks, and one
line per block to the sparse index ``<part>.idx``. The Parquet table ``parts`` stores each part's
first and last key. A lookup binary-searches the parts, then the blocks, and reads only the matching
byte ranges. Captures of a very common URL are spread across many parts, and therefore many tasks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from shoptrail.llm.expressions import let
from shoptrail.llm.task_files import create_file, open_file, part_name
from shoptrail.llm.tasks import map_records
from shoptrail.llm.warc_records import compress, decompress
from shoptrail.session import shuffle_partitions
from shoptrail.storage import files

BLOCK_LINES = 1_000

# These two limits bound the size of the part list, which is broadcast.
_MAX_PARTS = 1 << 14
_MAX_KEY_CHARS = 256

_URL_PATTERN = (
    r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """A URL's sort key: ``http://www.Example.com/a?y=2&x=1#top`` is ``com,example)/a?x=1&y=2``.

    Any text has a key, and null has that of the empty text. A long key ends in a hash of itself.
    """
    escaped = regexp_replace(coalesce(url, lit("")), r"[\x00-\x20\x7f]", "%20")
    authority, path, query = (
        regexp_extract(escaped, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    key = concat(
        _host_key(authority),
        lit(")"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(
            array_join(sort_array(split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )
    return let(key, _shorten_key)


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``(url, entry)`` rows. ``entry`` must be a string without line breaks."""
    spark = entries.sparkSession
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)
    sorted_entries = (
        entries.select(url_key(col("url")).alias("key"), "entry")
        .repartitionByRange(min(shuffle_partitions(spark), _MAX_PARTS), "key", "entry")
        .sortWithinPartitions("key", "entry")
    )
    parts = map_records(
        sorted_entries,
        lambda lines: _write_part(lines, folder, block_lines),
        "first_key string, last_key string, part string",
    )
    parts.write.parquet(f"{folder}/parts")


def look_up_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return each ``entry`` whose key matches that of a ``url``. Lookup keys are deduplicated."""
    keys = urls.select(url_key(col("url")).alias("low"))
    return _look_up(keys.withColumn("high", col("low")), folder)


def look_up_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Return each ``entry`` under a ``domain`` or its subdomains, once per matching domain."""
    prefixes = domains.select(
        _host_key(col("domain")).alias("host"),
        explode(lit([")", ",", ":"])).alias("next"),
    ).select(concat("host", "next").alias("low"))
    ranges = prefixes.dropna().withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
    return _look_up(ranges, folder)


def _shorten_key(key: Column) -> Column:
    hashed = concat(left(key, lit(_MAX_KEY_CHARS - 32)), md5(key))
    return when(F.length(key) <= _MAX_KEY_CHARS, key).otherwise(hashed)


def _host_key(authority: Column) -> Column:
    host = regexp_replace(lower(authority), r"^www\d*\.|\.?(:\d*)?$", "")
    port = regexp_extract(authority, r"(:(?!80$|443$)\d+)$", 1)
    return concat(array_join(reverse(split(host, r"\.")), ","), port)


def _write_part(lines: Iterator[dict], folder: str, block_lines: int) -> Iterator[dict]:
    block = list(islice(lines, block_lines))
    if not block:
        return
    part, first_key = part_name(), block[0]["key"]
    with (
        create_file(folder, f"{part}.cdx.gz") as cdx_file,
        create_file(folder, f"{part}.idx") as index_file,
    ):
        while block:
            content = "".join(f"{line['key']} {line['entry']}\n" for line in block)
            compressed, last_key = compress(content.encode()), block[-1]["key"]
            index_line = (
                f"{block[0]['key']} {last_key} {cdx_file.tell()} {len(compressed)}\n"
            )
            index_file.write(index_line.encode())
            cdx_file.write(compressed)
            block = list(islice(lines, block_lines))
    yield {"first_key": first_key, "last_key": last_key, "part": part}


def _look_up(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the entries in each distinct key range, from ``low`` to ``high`` inclusive."""
    spark = key_ranges.sparkSession
    folder = files.qualify_path(spark, folder)
    part_rows = spark.read.parquet(files.literal(f"{folder}/parts")).collect()
    parts_bc = spark.sparkContext.broadcast(sorted(map(tuple, part_rows)))

    def assign_parts(requests: Iterator[dict]) -> Iterator[dict]:
        for request in requests:
            for _, _, part in _find_overlapping_ranges(parts_bc.value, request):
                yield request | {"part": part}

    routed = map_records(
        key_ranges.distinct(), assign_parts, "part string, low string, high string"
    )
    by_part = routed.repartition(shuffle_partitions(spark), "part")
    ordered = by_part.sortWithinPartitions("part", "low")
    return map_records(
        ordered, lambda requests: _search_index(requests, folder), "entry string"
    )


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], request: dict, last_key: int = 1
) -> Sequence:
    """Binary-search the sorted ``ranges`` for those that overlap the requested key range.

    Each range has its first key at index 0 and its last key at index ``last_key``.
    """
    start = bisect_left(ranges, request["low"], key=itemgetter(last_key))
    return ranges[start : bisect_right(ranges, request["high"], key=itemgetter(0))]


def _search_index(requests: Iterator[dict], folder: str) -> Iterator[dict]:
    @lru_cache(maxsize=2)
    def read_block(
        cdx_file: pa.NativeFile, offset: int, length: int
    ) -> list[list[str]]:
        return _split_lines(decompress(cdx_file.read_at(length, offset)), fields=2)

    for part, part_requests in groupby(requests, itemgetter("part")):
        with open_file(folder, f"{part}.idx") as index_file:
            block_index = _split_lines(index_file.read(), fields=4)
        with open_file(folder, f"{part}.cdx.gz") as cdx_file:
            for request in part_requests:
                for _, _, offset, length in _find_overlapping_ranges(
                    block_index, request
                ):
                    lines = read_block(cdx_file, int(offset), int(length))
                    for _, entry in _find_overlapping_ranges(
                        lines, request, last_key=0
                    ):
                        yield {"entry": entry}


def _split_lines(content: bytes, fields: int) -> list[list[str]]:
    return [line.split(" ", fields - 1) for line in content.decode().split("\n")[:-1]]
