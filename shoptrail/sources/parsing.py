"""Parse log lines into typed actions.

A line has 13 or more tab-separated fields, with no header, quoting or trimming. Its five numeric
fields must be optionally signed ASCII digits that fit in 64 bits, whether or not a job uses them.
Spark's CSV reader is unsuitable: it skips blank lines, rejects extra fields and does not validate
pruned columns.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    get,
    raise_error,
    size,
    split,
    trim,
    when,
)

from shoptrail.schema import LOG_FIELDS, LOG_TYPES, NUMERIC_FIELDS
from shoptrail.sources.log_files import LINE_POSITION_COLUMNS, LineNumbers, origin
from shoptrail.storage.scratch import materialize

_INTEGER = r"\A[+-]?[0-9]+\z"

# Fast path for nearly every line: match all numeric fields at once if too short to overflow.
_SHORT_INTEGERS = r"\A" + r"\t".join(["[+-]?[0-9]{1,18}"] * len(NUMERIC_FIELDS)) + r"\z"


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split each line on tabs into a ``fields`` array column.

    The explode acts as a barrier to predicate pushdown. Without it, Spark would inline the split
    into every downstream condition on a field and evaluate it once per condition.
    """
    return lines.withColumn("fields", explode(array(split("line_text", "\t"))))


def _raw_field(name: str) -> Column:
    return get("fields", LOG_FIELDS.index(name))


def _typed_field(name: str) -> Column:
    return _raw_field(name).try_cast(LOG_TYPES[name]).alias(name)


def _first_invalid_numeric_field() -> Column:
    """Return the name of the first numeric field that is missing or malformed."""
    parsed_values = {
        name: when(_raw_field(name).rlike(_INTEGER), _typed_field(name))
        for name in NUMERIC_FIELDS
    }
    return coalesce(
        *(when(value.isNull(), name) for name, value in parsed_values.items())
    )


def _is_valid() -> Column:
    numeric_text = concat_ws("\t", *map(_raw_field, NUMERIC_FIELDS))
    return numeric_text.rlike(_SHORT_INTEGERS) | _first_invalid_numeric_field().isNull()


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse lines lazily, failing the job on the first invalid line encountered."""
    file_name = origin(col("file_path"))["file_name"]
    error_message = format_string(
        "Malformed log line in %s: %s", file_name, "line_text"
    )
    # Validate in a filter so that column pruning cannot remove the check from the plan.
    validated_lines = _split_fields(lines).filter(
        when(_is_valid(), True).otherwise(raise_error(error_message))
    )
    return validated_lines.select(
        *LINE_POSITION_COLUMNS, *map(_typed_field, LOG_FIELDS)
    )


class ParsedLog:
    """Log lines split into valid actions and rejects, for jobs that tolerate invalid lines.

    The text is read once and materialized to a scratch table with only the requested ``fields``.
    """

    def __init__(self, lines: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> None:
        bad_text = when(~_is_valid(), col("line_text")).alias("bad_text")
        line_hash = F.hash("line_text").alias("line_hash")
        self._fields, self._names = fields, None
        self._lines = materialize(
            _split_fields(lines).select(
                *LINE_POSITION_COLUMNS, bad_text, line_hash, *map(_typed_field, fields)
            )
        )
        self._numbers = LineNumbers(
            self._lines,
            F.count("bad_text").alias("bad_line_count"),
            F.min(when(col("bad_text").isNotNull(), col("row_id"))).alias(
                "first_bad_row"
            ),
            F.sum("line_hash").alias("checksum"),
        )

    def renamed(self, file_names: DataFrame) -> "ParsedLog":
        """Return a copy with files filtered and renamed by a small ``file_id, file_name`` table."""
        log = copy(self)
        log._names = broadcast(file_names.select("file_id", "file_name"))
        return log

    def actions(self) -> DataFrame:
        """Return valid lines with an ``action_seq`` assigned by file name, then line number."""
        return self._numbered(col("bad_text").isNull()).select(
            "action_seq", *self._fields
        )

    def numbered_actions(self) -> DataFrame:
        """Return valid lines with their ``file_name`` and ``line_no``."""
        valid_lines = self._numbered(col("bad_text").isNull())
        return valid_lines.select("file_name", "line_no", *self._fields)

    def rejects(self) -> DataFrame:
        """Return invalid lines unchanged, each with the first applicable rejection ``reason``."""
        field_count = size("fields").cast("long")
        has_all_fields = field_count >= len(LOG_FIELDS)
        reason = (
            when(trim("line_text") == "", "blank")
            .when(~has_all_fields, "too_few_fields")
            .otherwise("bad_number")
        )
        bad_lines = self._numbered(col("bad_text").isNotNull())
        return _split_fields(
            bad_lines.withColumnRenamed("bad_text", "line_text")
        ).select(
            "file_name",
            "line_no",
            "line_text",
            field_count.alias("field_count"),
            reason.alias("reason"),
            when(has_all_fields, _first_invalid_numeric_field()).alias("bad_field"),
        )

    def files(self) -> DataFrame:
        """Return ``(file_name, line_count, bad_line_count, first_bad_line)`` for each file."""
        splits_by_file = self._named(self._numbers.splits).groupBy("file_name")
        return splits_by_file.agg(
            F.sum("line_count").alias("line_count"),
            F.sum("bad_line_count").alias("bad_line_count"),
            F.min(col("first_bad_row") + col("shift")).alias("first_bad_line"),
        )

    def digests(self) -> dict[int, tuple[int, int]]:
        """Return the line count and checksum per file ID. Both are additive across segments."""
        file_totals = self._numbers.splits.groupBy("file_id").agg(
            F.sum("line_count"), F.sum("checksum")
        )
        return {
            file_id: (count, checksum)
            for file_id, count, checksum in file_totals.collect()
        }

    def _numbered(self, condition: Column) -> DataFrame:
        return self._named(self._numbers.attach(self._lines.filter(condition)))

    def _named(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._names is None
            else df.drop("file_name").join(self._names, "file_id")
        )
