"""Boundary tests with hand-computed results, using events at and near each job's thresholds."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from clickmart.jobs import all_jobs
from tests.folders import DAY, HOUR, MINUTE, NEW_YEAR, SECOND, event, write_folder

JOBS = all_jobs()


def at(offset_ms: int):
    return NEW_YEAR + timedelta(milliseconds=offset_ms)


def build_product_events(
    product_id: str, device_id: str, *steps: tuple[int, str], **fields
) -> list[dict]:
    return [event(device_id, *step, product_id=product_id, **fields) for step in steps]


def revision(offset_ms: int, price: str | None, category: str) -> dict:
    fields = {"product_id": "p", "updated_at": at(offset_ms), "category": category}
    return fields | {"list_price": price and Decimal(price)}


VIEW = "product_view"
ADD = "cart_add"
BUY = "purchase"

# Maps each job name to (input events, expected rows).
EXAMPLES = {
    "cart_abandonment": (
        build_product_events("p", "at once", (0, ADD), (0, BUY))
        + build_product_events("p", "just in time", (0, ADD), (HOUR, ADD), (DAY, BUY))
        + build_product_events(
            "p", "late", (0, ADD), (0, ADD), (DAY + 1, BUY), (2 * DAY, BUY)
        )
        + build_product_events("p", "early", (-1, BUY), (0, ADD))
        + build_product_events("other", "early", (1, BUY)),
        [("late", "p", at(0), at(DAY + 1)), ("early", "p", at(0), None)],
    ),
    "last_touch_attribution": (
        [
            *(event("a", 0, utm_source=" Mail"), event("a", 7 * DAY, BUY)),
            *(event("a", 7 * DAY, BUY), event("a", 7 * DAY + 1, BUY)),
            event("b", 0, BUY, utm_source="mail", utm_medium=" "),
            event("b", 1, utm_source="too late"),
            *(
                event("c", 0, utm_source="ads", utm_medium=medium)
                for medium in (None, "CPC")
            ),
            *(event("c", 0, utm_source="aaa", utm_medium="zzz"), event("c", 5, BUY)),
        ],
        [("mail", None, 3, 2, 0.6), (None, None, 1, 1, 0.2), ("ads", "cpc", 1, 1, 0.2)],
    ),
    "recommendation_uptake": (
        build_product_events("p", "a", (0, ADD), (0, ADD))
        + build_product_events(
            "p", "a", (0, VIEW), (-30 * MINUTE, VIEW), show_recommendation=" TRUE"
        )
        + build_product_events(
            "p", "a", (1, VIEW), (-30 * MINUTE - 1, VIEW), recommendation=True
        )
        + build_product_events(
            "p", "b", (0, VIEW), (0, VIEW), show_recommendation="true"
        ),
        [(True, None, 4, 2, 0.5), (None, True, 2, 0, 0.0)],
    ),
    "purchase_funnel": (
        build_product_events("p", "all at once", (0, VIEW), (0, ADD), (0, BUY))
        + build_product_events(
            "p",
            "slow",
            (0, VIEW),
            (1, BUY),
            (2, VIEW),
            (SECOND, ADD),
            (3 * SECOND, BUY),
        )
        + build_product_events("p", "cart first", (0, ADD), (1, VIEW), (2, BUY))
        + build_product_events("never viewed", "slow", (0, ADD), (1, BUY)),
        [("p", 3, 2, 2, 1.5)],
    ),
    "device_sessions": (
        build_product_events(
            "p", "a", (-1, VIEW), (30 * MINUTE - 1, BUY), (30 * MINUTE - 1, BUY)
        )
        + build_product_events("", "a", (HOUR, VIEW)),
        [
            ("a", 1, at(-1), at(30 * MINUTE - 1), 3, 1, True),
            ("a", 2, at(HOUR), at(HOUR), 1, 0, False),
        ],
    ),
    "page_entry_exit": (
        [
            *(event("a", 0, current_url=url) for url in ("/b?x#y", "/a#y?x")),
            *(
                event("a", 30 * MINUTE, BUY, current_url="?q"),
                event("a", HOUR, current_url="/b"),
            ),
            *(
                event("b", offset_ms, current_url="/a")
                for offset_ms in (0, 1, 30 * MINUTE + 2)
            ),
            event("c", 0, BUY),
        ],
        [("/a", 3, 3, 2, 2, 1, 2 / 3, 2 / 3), ("/b", 1, 0, 1, 0, 0, None, 1.0)],
    ),
    "product_transitions": (
        build_product_events(
            "p", "a", (0, VIEW), (0, VIEW), (HOUR + 1, VIEW), (HOUR + 2, VIEW)
        )
        + build_product_events("q", "a", (0, VIEW))
        + build_product_events("r", "a", (30 * MINUTE, VIEW), (HOUR + 3, VIEW)),
        [("p", "q", 1, 0.5), ("q", "r", 1, 1.0), ("p", "r", 1, 0.5)],
    ),
    "login_backfill": (
        [event("a", 5, user_id_db=user_id) for user_id in ("10", "9", "")]
        + [event("a", -400 * DAY), event("b", 0)],
        [
            (None, "a", at(5), "10", "own"),
            (None, "a", at(5), "9", "own"),
            (None, "a", at(5), "9", "earlier"),
            (None, "a", at(-400 * DAY), "9", "later"),
            (None, "b", at(0), None, "none"),
        ],
    ),
    "retention_cohorts": (
        [event("a", 0), event("a", 14 * DAY), event("b", 7 * DAY - 1), event("c", -1)],
        [
            (date(2024, 1, 1), 0, 2, 2, 1.0),
            (date(2024, 1, 1), 2, 1, 2, 0.5),
            (date(2023, 12, 25), 0, 1, 1, 1.0),
        ],
    ),
    "active_devices_rolling": (
        [event(f"d{day}", day * DAY) for day in (0, 6, 7, 27, 28)]
        + [event("d6", 28 * DAY)],
        [
            (date(2024, 1, 1), 1, 1, 1, 1, 1.0),
            (date(2024, 1, 7), 1, 2, 2, 1, 0.5),
            (date(2024, 1, 8), 1, 2, 3, 1, 1 / 3),
            (date(2024, 1, 28), 1, 1, 4, 1, 0.25),
            (date(2024, 1, 29), 2, 3, 4, 1, 0.5),
        ],
    ),
    "category_revenue_daily": (
        build_product_events("p", "a", (0, BUY), (1, BUY), (1, BUY), (2, BUY)),
        [
            (date(2024, 1, 1), "unknown", 1, 0, 0),
            (date(2024, 1, 1), "a", 3, 2, Decimal("5.00")),
        ],
    ),
}

CATALOG = [revision(1, "2.50", "a"), revision(1, "1.00", "z"), revision(2, None, "a")]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_all, selected_names):
    root = tmp_path_factory.mktemp("examples")

    def run_job(name: str):
        tables = {"raw_events": EXAMPLES[name][0], "product_catalog": CATALOG}
        return JOBS[name](spark, write_folder(root / name, tables)).toArrow()

    return start_all(run_job, selected_names)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual = [tuple(row.values()) for row in results[name].result().to_pylist()]
    assert len(actual) == len(EXAMPLES[name][1]) and set(actual) == set(
        EXAMPLES[name][1]
    )
