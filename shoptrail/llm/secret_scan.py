"""Secret detection and redaction using only native column expressions.

Three regex patterns match known secret formats. Any other long token is flagged if it looks as
random as a generated key, using thresholds that ``randomness`` fits on the whole corpus. Fitting
takes one pass that shuffles a small histogram; the scan itself needs no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm import randomness
from shoptrail.llm.expressions import find_all, let, prefix_scan

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"
RANDOM_KIND = "random"

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Test both the full token and its alphanumeric runs, to catch keys embedded in paths.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_ALPHANUMERIC_PATTERN = r"[A-Za-z0-9]{20,}"


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, including rows with null or duplicate ids.

    Each span locates a secret as ``(kind, start, end)`` in code points, end exclusive. Spans are
    sorted by start, then by kind in ``PATTERNS`` order, and different kinds may overlap. A
    ``random`` span sorts last and is dropped if another span contains it. Null or empty texts have
    no spans.

    An ``assign`` span covers the assigned value. With ``whole_matches``, it starts at the keyword.
    """
    spans = _secret_spans(_fit_thresholds(docs, false_discovery_rate), whole_matches)
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent spans share one placeholder. All rows are kept. Null texts, texts
    without secrets and all other columns are unchanged.
    """

    def redact(spans: Column) -> Column:
        redacted = let(
            split("text", ""), lambda chars: _replace(chars, spans, placeholder)
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text", let(_secret_spans(_fit_thresholds(docs, false_discovery_rate)), redact)
    )


def _candidate_tokens() -> Column:
    def expand_token(token: Column) -> Column:
        subtokens = transform(
            find_all(token["value"], _ALPHANUMERIC_PATTERN),
            lambda subtoken: struct(
                (token["start"] + subtoken["start"]).alias("start"),
                (token["start"] + subtoken["end"]).alias("end"),
                subtoken["value"].alias("value"),
            ),
        )
        return array_union(array(token), subtokens)

    return flatten(transform(find_all(col("text"), _TOKEN_PATTERN), expand_token))


def _fit_thresholds(docs: DataFrame, false_discovery_rate: float) -> dict[int, int]:
    tokens = docs.select(inline(_candidate_tokens())).select(
        col("value").alias("token")
    )
    return randomness.fit_fdr_thresholds(tokens, false_discovery_rate)


def _secret_spans(thresholds: Mapping[int, int], whole_matches: bool = False) -> Column:
    matches = {
        kind: _pattern_matches(*rule, whole_matches) for kind, rule in PATTERNS.items()
    }
    matches[RANDOM_KIND] = F.filter(
        _candidate_tokens(), lambda token: randomness.is_random(token.value, thresholds)
    )
    sorted_spans = sort_array(
        concat(*(_to_sortable_spans(matches[kind], kind) for kind in matches))
    )

    def drop_covered_random_spans(spans: Column) -> Column:
        def null_if_covered(span: Column, max_end: Column) -> Column:
            fields = (span[name].alias(name) for name in ("kind", "start", "end"))
            return when(
                (span["kind"] != RANDOM_KIND) | (span["end"] > max_end), struct(*fields)
            )

        return array_compact(
            zip_with(spans, _max_preceding_end(spans), null_if_covered)
        )

    return let(sorted_spans, drop_covered_random_spans)


def _pattern_matches(
    pattern: str, group: int, min_length: int, whole_matches: bool
) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            regexp_extract(match["value"], pattern, group)
            if whole_matches
            else match["value"]
        )
        return length(secret) >= min_length

    return F.filter(
        find_all(col("text"), pattern, 0 if whole_matches else group), meets_min_length
    )


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit([*PATTERNS, RANDOM_KIND].index(kind)).alias("precedence"),
            (-match["end"]).alias("longest_first"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _max_preceding_end(spans: Column) -> Column:
    """Return the maximum end offset of all earlier spans, for each span and for the end of text."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _replace(chars: Column, spans: Column, placeholder: str) -> Column:
    def redact_segment(span: Column, max_end: Column) -> Column:
        gap_length = coalesce(span["start"], size(chars)) - max_end
        gap_text = array_join(F.slice(chars, max_end + 1, gap_length), "")
        redacted = concat(gap_text, lit(placeholder))
        return when(span.isNull(), gap_text).when(gap_length >= 0, redacted)

    return array_join(zip_with(spans, _max_preceding_end(spans), redact_segment), "")
