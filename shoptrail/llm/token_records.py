"""On-disk format for token ids: checksummed records with a separate offset index.

A folder contains ``<part>.records``, ``<part>.index`` and a Parquet table ``manifest`` that lists
the parts in document order. All numbers are little-endian. Each record stores one document::

    uint64 length | uint32 checksum of the length | token ids | uint32 checksum of the token ids

Token ids use two bytes if the vocabulary allows, otherwise four. Checksums are masked CRC-32s
(rotated, plus a constant), so checksums embedded in the data do not weaken them. Index entries use
the ``INDEX_ENTRY`` layout and let a reader fetch any record with a single range read.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shoptrail.llm.ragged import Ragged, lengths_to_offsets
from shoptrail.llm.task_files import create_file, open_file, part_name
from shoptrail.llm.tasks import (
    Columns,
    map_batches,
    map_records,
    text_bytes,
    iter_text_slices,
)
from shoptrail.llm.tokenization import Encoder
from shoptrail.session import shuffle_partitions
from shoptrail.storage import files

INDEX_ENTRY = np.dtype(
    [("offset", "<i8"), ("n_tokens", "<i8"), ("doc_id", "<i8"), ("has_id", "?")]
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_FRAME_BYTES = _HEADER_BYTES + _CHECKSUM.size
_MASK_DELTA = 0xA282EAD8


def encode_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Return a record's payload. Raises ValueError if the record is corrupt or truncated."""
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise ValueError("a token record does not match its length or checksums")
    return payload


def write_token_records(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the records to a new folder in doc_id order.

    Every row produces a record; null or empty texts produce only ``end_id``. Null doc ids sort
    first, and ties are broken by a hash of the text. Texts are shuffled once, and each task streams
    its range of doc ids to its own part. The folder is committed atomically.
    """
    spark = docs.sparkSession
    encoder = Encoder.broadcast(spark, vocabulary_path, end_id)
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    with files.atomic_folder(spark, files.qualify_path(spark, folder)) as staging_path:
        manifest = map_batches(
            sorted_docs,
            lambda batches: _write_part(batches, staging_path, encoder.value),
            "part string, id_bytes int, n_records long, n_tokens long",
        )
        manifest.write.parquet(f"{staging_path}/manifest")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``(doc_id, start, n_tokens, token_ids)``, verifying their checksums.

    ``start`` is the token count of all preceding records. ``token_ids`` holds packed uint32 values.
    """
    folder = files.qualify_path(spark, folder)
    return map_records(
        _read_manifest_with_offsets(spark, folder),
        lambda parts: _read_payloads(folder, _read_entries(folder, parts)),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the index, one row per record, to select entries for ``fetch_token_records``."""
    folder = files.qualify_path(spark, folder)
    return map_records(
        _read_manifest_with_offsets(spark, folder),
        lambda parts: _read_entries(folder, parts),
        "doc_id long, start long, n_tokens long, part string, offset long, id_bytes int",
    )


def fetch_token_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries using range reads, preserving input order."""
    folder = files.qualify_path(entries.sparkSession, folder)
    return map_records(
        entries,
        lambda partition_entries: _read_payloads(folder, partition_entries),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index entries are shuffled."""
    entries = read_token_index(spark, folder).orderBy(xxhash64(lit(seed), "start"))
    return fetch_token_records(entries, folder)


def _masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    part, n_records, n_tokens = part_name(), 0, 0
    with (
        create_file(folder, f"{part}.records") as records_file,
        create_file(folder, f"{part}.index") as index_file,
    ):
        for batch in chain([first_batch], batches):
            for start_row, texts in iter_text_slices(batch["text"]):
                token_ids = encoder.encode(texts)
                token_ids = Ragged(
                    token_ids.values.astype(f"<u{encoder.id_bytes}"), token_ids.offsets
                )
                doc_ids = batch["doc_id"][start_row : start_row + len(texts)]
                index_file.write(
                    _build_index_entries(
                        doc_ids, token_ids, records_file.tell()
                    ).tobytes()
                )
                records_file.write(
                    b"".join(
                        encode_record(sequence.tobytes()) for sequence in token_ids
                    )
                )
                n_records, n_tokens = n_records + len(token_ids), n_tokens + len(
                    token_ids.values
                )
    yield {
        "part": [part],
        "id_bytes": [encoder.id_bytes],
        "n_records": [n_records],
        "n_tokens": [n_tokens],
    }


def _build_index_entries(
    doc_ids: pa.Array, token_ids: Ragged, base_offset: int
) -> np.ndarray:
    offsets = (
        base_offset
        + lengths_to_offsets(
            token_ids.lengths * token_ids.values.itemsize + _FRAME_BYTES
        )[:-1]
    )
    fields = [offsets, token_ids.lengths, doc_ids.fill_null(0), doc_ids.is_valid()]
    return np.rec.fromarrays(fields, dtype=INDEX_ENTRY)


def _read_manifest_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each part's ``start`` token offset.

    The unpartitioned window is safe because the manifest has only one row per part.
    """
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    return (
        spark.read.parquet(files.literal(f"{folder}/manifest"))
        .withColumn("start", cumulative_tokens - col("n_tokens"))
        .repartition(shuffle_partitions(spark))
    )


def _read_entries(folder: str, parts: Iterator[dict]) -> Iterator[dict]:
    for part in parts:
        start = part["start"]
        with open_file(folder, f"{part['part']}.index") as index_file:
            while block := index_file.read(4096 * INDEX_ENTRY.itemsize):
                for offset, n_tokens, doc_id, has_id in np.frombuffer(
                    block, INDEX_ENTRY
                ).tolist():
                    location = {"start": start, "n_tokens": n_tokens, "offset": offset}
                    yield part | location | {"doc_id": doc_id if has_id else None}
                    start += n_tokens
        if start != part["start"] + part["n_tokens"]:
            raise ValueError(f"the index of {part['part']} does not match the manifest")


def _read_payloads(folder: str, entries: Iterator[dict]) -> Iterator[dict]:
    for part, part_entries in groupby(entries, itemgetter("part")):
        with open_file(folder, f"{part}.records") as records_file:
            for entry in part_entries:
                record_size = entry["n_tokens"] * entry["id_bytes"] + _FRAME_BYTES
                payload = decode_record(
                    records_file.read_at(record_size, entry["offset"])
                )
                token_ids = np.frombuffer(payload, f"<u{entry['id_bytes']}")
                yield entry | {"token_ids": token_ids.astype("<u4").tobytes()}
