"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shoptrail
from shoptrail.llm.ragged import Ragged
from shoptrail.storage import files
from shoptrail.storage.scratch import application_scratch

SLICE_BYTES = 1 << 20

# Keep batches small: each is buffered several times on its way to Python, and idle workers retain
# that memory.
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


@cache
def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors, unless it was imported from an archive."""
    package_dir = Path(shoptrail.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{application_scratch(spark)}/shoptrail-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, Ragged]]:
    """Yield ``(start_row, texts)`` slices of about ``slice_bytes``, without splitting any text."""
    slice_ids = Ragged.from_arrow(texts).offsets[:-1] // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield start, Ragged.from_arrow(texts[start:end])


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[Ragged], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning one struct per row."""
    _configure_session(spark)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            func(text_slice) for _, text_slice in iter_text_slices(texts, slice_bytes)
        )
        batches = [pa.record_batch(result, schema=arrow_schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(apply, result_type)(text_bytes())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield name-to-column mappings."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(result, schema=arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(apply, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but with rows as dicts, for record-oriented file formats."""
    field_names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        for chunk in _iter_chunks(
            func(record for batch_slice in slices for record in batch_slice.to_pylist())
        ):
            yield {name: [record[name] for record in chunk] for name in field_names}

    return map_batches(df, apply, schema)


def _iter_chunks(records: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += sum(
            len(value) if isinstance(value, (bytes, str)) else 8
            for value in record.values()
        )
        if n_bytes >= SLICE_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
