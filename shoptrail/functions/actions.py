"""Column expressions for an action's type, categories, products and search keyword."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from shoptrail.schema import NULL_SENTINELS, ANONYMOUS_USER

# Matches a complete comma-separated token of digits. Up to 18 digits always fit in 64 bits.
_PRODUCT_TOKEN = r"(?<![^,])[0-9]{1,18}(?![^,])"


def is_present(field: str) -> Column:
    """Check that an optional field is neither null nor its null sentinel. Never returns null."""
    return col(field).isNotNull() & (col(field) != NULL_SENTINELS[field])


def is_signed_in() -> Column:
    return col("user_id") != ANONYMOUS_USER


def is_click() -> Column:
    return is_present("click_category_id")


def is_product_click() -> Column:
    """Check whether a product was clicked. The log may record such a click without a category."""
    return is_present("click_product_id")


def is_order() -> Column:
    return ~is_click() & is_present("order_category_ids")


def is_pay() -> Column:
    return (
        ~is_click() & ~is_present("order_category_ids") & is_present("pay_category_ids")
    )


def action_type() -> Column:
    """Classify the row as 'click', 'order' or 'pay', in that order of precedence, or null."""
    return (
        when(is_present("click_category_id"), "click")
        .when(is_present("order_category_ids"), "order")
        .when(is_present("pay_category_ids"), "pay")
    )


def clicked_category() -> Column:
    """Return the clicked category id as a string, to match the ids in order and payment lists."""
    return col("click_category_id").cast("string")


def category_tokens(field: str) -> Column:
    """Split a comma-separated list into raw tokens, dropping trailing empty tokens.

    An empty string yields one empty token. A string of only commas has no tokens and yields null.
    """
    trimmed = expr(f"trim(TRAILING ',' FROM {field})")
    return when((trimmed != "") | (col(field) == ""), split(trimmed, ","))


def parse_product_ids(field: str) -> Column:
    """Parse comma-separated ids, keeping duplicates and dropping tokens that are not all digits."""
    return regexp_extract_all(field, lit(_PRODUCT_TOKEN), 0).cast("array<bigint>")


def mentioned_categories() -> Column:
    """Return the category ids for the row's ``action_type``."""
    return (
        when(is_click(), array(clicked_category()))
        .when(is_present("order_category_ids"), category_tokens("order_category_ids"))
        .when(is_present("pay_category_ids"), category_tokens("pay_category_ids"))
    )


def mentioned_products() -> Column:
    """Return the product ids for the row's ``action_type``."""
    return (
        when(is_click(), when(is_product_click(), array("click_product_id")))
        .when(is_present("order_category_ids"), parse_product_ids("order_product_ids"))
        .when(is_present("pay_category_ids"), parse_product_ids("pay_product_ids"))
    )


def normalized_keyword() -> Column:
    """Lowercase and trim the search keyword, and collapse repeated spaces."""
    return lower(regexp_replace(trim("search_keyword"), " {2,}", " "))


def is_search() -> Column:
    return is_present("search_keyword") & (trim("search_keyword") != "")


def search_term() -> Column:
    """Return the normalized keyword for search actions, and null otherwise."""
    return when(is_search(), normalized_keyword())
