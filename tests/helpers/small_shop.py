"""A log of thirteen actions and its expected reports."""

from tests.helpers.rows import action, click, order, pay

SECONDS_TO_MIDNIGHT = 14 * 3600

LOG = [
    # A search also counts as a page view. Page 20 comes between 3 and 4, so no 3-4 transition.
    action(0, page_id=1, search_keyword="phone"),
    click(5, 1, page_id=2),
    click(10, 1, page_id=3),
    click(15, 2, page_id=20),
    order(20, "1,2,2", page_id=4),
    pay(25, "1,2", page_id=5),
    # Out of order across midnight. Only a row's first action type counts, so not categories 9 or 8.
    click(SECONDS_TO_MIDNIGHT + 1, 2, session_id="s2", page_id=2),
    click(SECONDS_TO_MIDNIGHT - 2, 3, session_id="s2", page_id=1),
    click(
        SECONDS_TO_MIDNIGHT - 10, 1, session_id="s2", page_id=1, order_category_ids="9"
    ),
    order(
        SECONDS_TO_MIDNIGHT + 9, "3", session_id="s2", page_id=1, pay_category_ids="8"
    ),
    # A single-action session has a page view but no transition.
    click(0, 3, session_id="s3", page_id=1),
    # Tied timestamps, and categories with no clicks.
    order(0, "3,10", session_id="s4", page_id=2),
    pay(0, "3,3,4", session_id="s4", page_id=3),
]

EXPECTED_CATEGORY_LINES = [
    "CategoryCountInfo(1,3,1,1)",
    "CategoryCountInfo(3,2,2,2)",
    "CategoryCountInfo(2,2,2,1)",
    "CategoryCountInfo(10,0,1,0)",
    "CategoryCountInfo(4,0,0,1)",
]
EXPECTED_SESSION_LINES = [
    "(1,List((s1,2), (s2,1)))",
    "(3,List((s2,1), (s3,1)))",
    "(2,List((s1,1), (s2,1)))",
]
EXPECTED_CONVERSION_LINES = ["1-2=0.4", "2-3=0.6666666666666666", "4-5=1.0"]


def report(report_dir):
    """Read the lines of a published report, which must be a single file."""
    [text_file] = (report_dir / "text").glob("*.txt")
    return text_file.read_text(encoding="utf-8").splitlines()
