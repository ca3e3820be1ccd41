"""Parse browser, operating system and device information from user-agent strings.

User agents include compatibility tokens for other products: Edge includes Chrome, and Chrome
includes Safari. Rules are therefore ordered from most to least specific.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, when

OTHER = "Other"

_ANDROID_MODEL = (
    r"(?s)\A(?>.*?\(Linux; Android )(?>.*?; )(.*?)(?: Build/|\) AppleWebKit)"
)


def contains_any(agent: Column, *substrings: str) -> Column:
    """Check whether the user agent contains any of the substrings (case-sensitive)."""
    return reduce(or_, (agent.contains(substring) for substring in substrings))


def _first_matching_label(
    agent: Column, rules: Sequence[tuple[Column, str]], default: str
) -> Column:
    """Return the first matching rule's label or ``default``. Null input returns null."""
    case_expr = when(agent.isNull(), lit(None).cast("string"))
    for condition, label in rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def browser_family(agent: Column) -> Column:
    """Classify the browser as one of seven major families, or 'Other'."""
    has_mobile, has_chrome, has_safari = (
        agent.contains(token) for token in ("Mobile", "Chrome/", "Safari/")
    )
    rules = [
        (contains_any(agent, "Edg/", "EdgA/", "EdgiOS/"), "Edge"),
        (agent.contains("OPR/"), "Opera"),
        (contains_any(agent, "Firefox/", "FxiOS/"), "Firefox"),
        (agent.contains("CriOS/") | (has_chrome & has_mobile), "Chrome Mobile"),
        (has_chrome, "Chrome"),
        (has_safari & has_mobile, "Mobile Safari"),
        (has_safari, "Safari"),
    ]
    return _first_matching_label(agent, rules, OTHER)


def operating_system(agent: Column) -> Column:
    """Map a user agent to one of five operating systems, or 'Other'."""
    rules = [
        (contains_any(agent, "iPhone", "iPad"), "iOS"),
        (agent.contains("Android"), "Android"),
        (agent.contains("Windows"), "Windows"),
        (agent.contains("Macintosh"), "macOS"),
        (agent.contains("Linux"), "Linux"),
    ]
    return _first_matching_label(agent, rules, OTHER)


def device_type(agent: Column) -> Column:
    """Classify the device as 'bot', 'tablet', 'phone', 'desktop' or 'other'."""
    has_mobile = agent.contains("Mobile")
    rules = [
        (agent.rlike("(?i)bot|spider"), "bot"),
        (agent.contains("iPad") | (agent.contains("Android") & ~has_mobile), "tablet"),
        (agent.contains("iPhone") | has_mobile, "phone"),
        (contains_any(agent, "Windows", "Macintosh", "Linux"), "desktop"),
    ]
    return _first_matching_label(agent, rules, "other")


def device_model(agent: Column) -> Column:
    """Extract the device model ('iPhone', 'iPad' or an Android model), or null if unknown."""
    has_android_model = agent.contains("(Linux; Android ") & agent.rlike(_ANDROID_MODEL)
    return (
        when(agent.contains("iPhone"), "iPhone")
        .when(agent.contains("iPad"), "iPad")
        .when(has_android_model, regexp_extract(agent, _ANDROID_MODEL, 1))
    )
