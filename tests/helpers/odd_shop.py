"""Generate a small shop dataset with a high rate of log edge cases and data quality issues.

All rows, including the malformed lines and garbled keywords, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from shoptrail.schema import NULL_SENTINELS, COOKIELESS_SESSION
from tests.helpers.rows import START_TIME, action, format_log_line, write_tables

MAX_LONG = 2**63 - 1

PAGES = [1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 20, 0, -1, 2**32 + 1, MAX_LONG]
CATEGORIES = [7] * 8 + [*range(1, 15), 0, -2, MAX_LONG]
PRODUCTS = [1, 1, 1, 2, 2, *range(3, 14), 0, -5, 2**40]
ID_LIST_TOKENS = [
    *map(str, [7, 7, 7, *range(1, 9)]),
    "07",
    " 7",
    "",
    "null",
    "NULL",
    "+3",
    "1" * 19,
    "٣",
]
MALFORMED_ID_LISTS = ["", ",", ",,", "1,2,", ",1", "NULL"]
KEYWORDS = [
    "lamp",
    "Lamp",
    "  desk   LAMP ",
    "ÉCLAIR",
    "éclair",
    "台灯",
    '"15"',
    "NULL",
    " ",
    "",
]
SESSIONS = [
    "",
    "null",
    " null ",
    "a_b",
    "A_B",
    "a_b ",
    "(x,1)",
    "会话",
    "😀",
    "Ａ",
    "x" * 300,
]
BAD_TIMES = [
    "",
    "null",
    "2024-3-5 10:00:00",
    "2024-03-05T10:00:00",
    "2024-03-05 10:00:00.250",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    "2024-03-05 10:00:00 ",
    "2024-02-30 10:00:00",
]
EXTREME_TIMESTAMPS = [
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59",
    "9999-12-31 23:59:59",
]
BAD_DATES = ["", "null", "2024/03/05", "2024-02-30", "2024-03-05 ", "../up"]
# Gaps and arrival delays on both sides of every threshold used by the queries.
ACTION_GAPS_SECONDS = [0, 0, 1, 1, 5, 20, 59, 60, 1799, 1800, 1801, 3600, 3601]
ARRIVAL_DELAYS_SECONDS = [0] * 8 + [
    -30,
    3600,
    3600.001,
    7200,
    7200.001,
    86_400,
    4 * 86_400,
]
# Times near midnight, week boundaries, and the hour skipped by DST in some time zones.
START_TIMES = [
    datetime(2024, 2, 25, 23, 30),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 24, 23, 59),
    datetime(2024, 3, 26, 12, 0),
]
PAGE_PATHS = {
    1: [1, 2, 3, 4, 5, 6],
    2: [1, 1, 2],
    3: [3],
    4: [2, 999, 3],
    5: [1, 2, 1, 2],
    6: [999, 1],
}


def write_edge_case_shop(output_dir, seed=1):
    rng = random.Random(seed)
    actions = _generate_actions(rng)
    for row, seq in zip(
        actions, rng.sample(range(-500, 5000), len(actions)), strict=True
    ):
        row["action_seq"] = seq
    products = [
        (p, rng.choice([None, 1, 2, 99]), rng.choice([None, "lamp"])) for p in range(12)
    ]
    # Categories 1-6 form a chain and 7-9 a cycle; 10 is its own parent, and 11's parent is missing.
    parents = [None, 1, 2, 3, 4, 5, 8, 9, 7, 10, 404, 7]
    return write_tables(
        output_dir,
        visit_actions=actions,
        action_lines=_lines(rng),
        page_paths=[
            (path_id, 10 * position - 15, page)
            for path_id, pages in PAGE_PATHS.items()
            for position, page in enumerate(pages)
        ],
        products=products + products[:4],
        categories=[
            (c, parent, rng.choice([None, "home"]))
            for c, parent in enumerate(parents, 1)
        ],
        cities=[
            (1, "A", "north"),
            (2, "B", "north"),
            (3, None, None),
            (4, "C", "unknown"),
        ],
        product_prices=_generate_prices(rng, actions),
        experiment_assignments=_generate_assignments(rng, actions),
        erasure_requests=[
            (request_id, user_id, rng.choice(START_TIMES))
            for request_id, user_id in enumerate([None, 0, 1, -3, 5, 5, 7, 404])
        ],
    )


def _generate_prices(rng, actions):
    """Generate prices with many corrections and many effective times equal to an action's time."""
    effective_times = [*START_TIMES * 5, *(row["received_at"] for row in actions[:100])]
    cents = [None, -1, 0, 5, 70, 199, 1_000, 2**40]
    return [
        (price_id, rng.randint(1, 7), rng.choice(effective_times), rng.choice(cents))
        for price_id in rng.sample(range(1_000), 300)
    ]


def _generate_assignments(rng, actions):
    sessions = [None, "unseen", *sorted({row["session_id"] for row in actions})]
    variants = {
        1: ["control", "b"],
        2: ["control", "Control", "", None],
        3: ["a", "b", "c", "d"],
    }
    return [
        (
            assignment_id,
            experiment_id,
            rng.choice(sessions),
            rng.choice(variants[experiment_id]),
        )
        for assignment_id, experiment_id in enumerate(
            rng.choices([1, 2, 3], [10, 8, 1], k=160)
        )
    ]


def _generate_actions(rng):
    actions = []
    for session_id in [*SESSIONS, *(f"s{i}" for i in range(60))]:
        actions += _generate_session(
            rng, session_id, rng.choice([1, 1, 2, 3, 5, 8, 13, 30])
        )
    for _ in range(8):
        actions += _generate_session(rng, COOKIELESS_SESSION, 40)
    bot_fields = {"session_id": "robot", "click_category_id": 3, "click_product_id": 4}
    actions += [action(3570 + i // 2, **bot_fields) for i in range(0, 120, 3)]
    for row in rng.sample(actions, 40) + [actions[-1]] * 30:
        nulls = {
            name: None
            for name, sentinel in NULL_SENTINELS.items()
            if row[name] == sentinel
        }
        actions.append(
            {**row, **nulls, "received_at": row["received_at"] + timedelta(days=12)}
        )
    rng.shuffle(actions)
    return actions


def _generate_session(rng, session_id, n_actions):
    second = (rng.choice(START_TIMES) - START_TIME).total_seconds()
    user_id = rng.choice([0, 1, 1, -3, *range(2, 25)])
    page_id = rng.choice(PAGES)
    rows = []
    for _ in range(n_actions):
        second += rng.choice(ACTION_GAPS_SECONDS)
        page_id = (
            page_id + 1
            if 1 <= page_id < 6 and rng.random() < 0.5
            else rng.choice(PAGES)
        )
        row = action(
            second, session_id=session_id, page_id=page_id, city_id=rng.randint(1, 5)
        )
        row["user_id"] = user_id if rng.random() < 0.97 else rng.randint(0, 40)
        row["received_at"] += timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS))
        rows.append({**row, **_generate_action_fields(rng)})
    return rows


def _generate_action_fields(rng):
    def generate_id_list():
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_ID_LISTS)
        return ",".join(rng.choices(ID_LIST_TOKENS, k=rng.randint(1, 5)))

    category = rng.choice(CATEGORIES)
    product = rng.choice(PRODUCTS)
    options = [
        (0.45, {"click_category_id": category, "click_product_id": product}),
        (0.1, {"click_product_id": rng.choice([-1, *PRODUCTS])}),
        (
            0.3,
            {
                "order_category_ids": generate_id_list(),
                "order_product_ids": generate_id_list(),
            },
        ),
        (
            0.3,
            {
                "pay_category_ids": generate_id_list(),
                "pay_product_ids": generate_id_list(),
            },
        ),
        (0.2, {"search_keyword": rng.choice(KEYWORDS)}),
        (0.2, {rng.choice(list(NULL_SENTINELS)): None}),
        (0.06, {"action_time": rng.choice(BAD_TIMES)}),
        (0.02, {"action_time": rng.choice(EXTREME_TIMESTAMPS)}),
        (0.04, {"action_date": rng.choice(BAD_DATES)}),
    ]
    overrides = {}
    for probability, fields in options:
        if rng.random() < probability:
            overrides.update(fields)
    return overrides


def _lines(rng):
    valid_edge_cases = [
        format_log_line(action(page_id="+2", click_category_id="07")),
        format_log_line(action(user_id="0" * 30 + "7", city_id=-MAX_LONG - 1)),
        format_log_line(action()) + "\textra",
        format_log_line(action()) + "\t",
    ]
    malformed = [
        "",
        "   ",
        "\t",
        "date,user,session",
        format_log_line(action()).rpartition("\t")[0],
    ]
    malformed += [
        format_log_line(action(**{field: value}))
        for field in (
            "user_id",
            "page_id",
            "click_category_id",
            "click_product_id",
            "city_id",
        )
        for value in (" 7", "7 ", "7.0", "", "null", "+", "٣", MAX_LONG + 1)
    ]
    files = {
        name: [] for name in ("a.log", "B.log", "_c d+%20.log", "日志/1.log", "007")
    }
    for row in _generate_actions(rng):
        rng.choice(list(files.values())).append(format_log_line(row))
    files["B.log"] += valid_edge_cases
    files["a.log"] += malformed
    rng.shuffle(files["a.log"])
    files.update({"a.retry.log": files["a.log"][:60], "blank.log": [""]})
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
