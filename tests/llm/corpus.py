"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.helpers.rows import create_df

DOCS_DDL = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept size score spans row key draw rank text_hash component_id sequence_id offset length "
    "token value count group tile verdict digest payload toxic item_id range position odd.name"
).split()

_SYLLABLES = "ka lo mi ra te su no vi del an or ész ü".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed, n_words):
    """Generate random text whose word trigrams rarely repeat, within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "😀 naïve café 台灯 \x00 İß"),
    (6, generate_text("long", 60_000)),
    (7, "x" * 20_000),
    (8, generate_text("repeated row", 80)),
    (8, generate_text("repeated row", 80)),
    (9, generate_text("one id", 70)),
    (9, generate_text("two texts", 70)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), generate_text("smallest id", 55)),
    (2**63 - 1, generate_text("largest id", 55)),
]


def documents(spark, rows):
    return create_df(spark, rows, DOCS_DDL)


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def create_edge_case_documents(spark, *extra_rows):
    return with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))


def sort_rows(rows):
    """Sort rows in the same order as ``collect_sorted_rows`` (nulls last)."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
