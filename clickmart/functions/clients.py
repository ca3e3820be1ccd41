"""Detailed user-agent classification, including bots, in-app browsers and uncommon browsers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    split,
    try_element_at,
    when,
)

from clickmart.functions.agents import OTHER, contains_any

# Maps product tokens to client families, in order of precedence.
_FAMILY_BY_TOKEN = {
    # Automated clients with no bot keyword in their name.
    "facebookexternalhit": "FacebookBot",
    "Mediapartners-Google": "Mediapartners-Google",
    "Google-InspectionTool": "Google-InspectionTool",
    "GoogleOther": "GoogleOther",
    "Google-Extended": "Google-Extended",
    "FeedFetcher-Google": "FeedFetcher-Google",
    "BingPreview": "BingPreview",
    "Slurp": "Yahoo! Slurp",
    "Chrome-Lighthouse": "Lighthouse",
    "HeadlessChrome": "HeadlessChrome",
    "PhantomJS": "PhantomJS",
    # In-app browsers.
    "Instagram": "Instagram",
    "MessengerForiOS": "Facebook Messenger",
    "Orca-Android": "Facebook Messenger",
    "FBAN": "Facebook",
    "FBAV": "Facebook",
    "FB_IAB": "Facebook",
    "BytedanceWebview": "TikTok",
    "musical_ly": "TikTok",
    "Snapchat": "Snapchat",
    "Pinterest": "Pinterest",
    "LinkedInApp": "LinkedIn",
    "Twitter": "Twitter",
    "TwitterAndroid": "Twitter",
    "MicroMessenger": "WeChat",
    "Line": "LINE",
    "KAKAOTALK": "KakaoTalk",
    "Zalo": "Zalo",
    "GSA": "Google",
    "Electron": "Electron",
    # Browsers built on another browser's engine.
    "SamsungBrowser": "Samsung Internet",
    "HuaweiBrowser": "Huawei Browser",
    "MiuiBrowser": "MiuiBrowser",
    "UCBrowser": "UC Browser",
    "YaBrowser": "Yandex Browser",
    "coc_coc_browser": "Coc Coc",
    "MQQBrowser": "QQ Browser Mobile",
    "QQBrowser": "QQ Browser",
    "Maxthon": "Maxthon",
    "MxBrowser": "Maxthon",
    "Puffin": "Puffin",
    "Konqueror": "Konqueror",
    "BB10": "BlackBerry WebKit",
    "PlayBook": "BlackBerry WebKit",
    "BlackBerry": "BlackBerry",
    "Whale": "Whale",
    "Vivaldi": "Vivaldi",
    "Brave": "Brave",
    "DuckDuckGo": "DuckDuckGo",
    "Ddg": "DuckDuckGo",
    "Silk": "Amazon Silk",
    "Epiphany": "Epiphany",
    "SeaMonkey": "SeaMonkey",
    "PaleMoon": "Pale Moon",
    "Waterfox": "Waterfox",
    "Focus": "Firefox Focus",
}

# Major browsers and their variants, in order of precedence. Other clients also send these tokens.
_MAJOR_BROWSER_BY_TOKEN = {
    "EdgA": "Edge Mobile",
    "EdgiOS": "Edge Mobile",
    "Edg": "Edge",
    "Edge": "Edge",
    "OPiOS": "Opera Mini",
    "OPT": "Opera Touch",
    "OPR": "Opera",
    "Opera": "Opera",
    "IEMobile": "IE Mobile",
    "MSIE": "IE",
    "Trident": "IE",
    "FxiOS": "Firefox iOS",
    "Firefox": "Firefox",
    "CriOS": "Chrome Mobile iOS",
    "wv": "Chrome Mobile WebView",
    "Chromium": "Chromium",
    "Chrome": "Chrome",
    "Android": "Android",
    "Safari": "Safari",
    "iPhone": "Mobile Safari WebView",
    "iPad": "Mobile Safari WebView",
}

# Overrides applied when the user agent also contains 'Mobile' or 'Tablet'.
_MOBILE_VARIANTS = {
    "Edge": "Edge Mobile",
    "OPR": "Opera Mobile",
    "Firefox": "Firefox Mobile",
    "Chrome": "Chrome Mobile",
    "Safari": "Mobile Safari",
}

_SEPARATORS = r"[\s/;,()\[\]]+"

_BOT_KEYWORDS = ("bot", "spider", "crawler", "scraper")

_BOT_KEYWORD_PATTERN = rf"(?i:{'|'.join(_BOT_KEYWORDS)})(?![A-Za-z])[\w-]*+"

# Capture a bot's name. Multi-word names match only at the start or after 'compatible;'.
# Embedded URLs and the phone manufacturer Cubot are excluded.
_BOT_PATTERNS = (
    rf"(?:\A\s*+|compatible; )((?:[A-Za-z][\w-]*+ ){{1,4}}{_BOT_KEYWORD_PATTERN})",
    rf"(?:\A|[\s;(])(?!(?i:cubot))([\w.-]*?{_BOT_KEYWORD_PATTERN})",
)

# Fallbacks for clients not listed above, as (prefilter substrings, name pattern) pairs.
_CLIENT_NAME_PATTERNS = (
    (("Preview", "Fetch"), r"(?:\A|[\s;(])([A-Z]\w*?(?:Preview|Fetch(?:er)?))[/;)]"),
    (("Mini/",), r"[\s;(](Opera Mini|[A-Z]\w*?Mini)/"),
    (("Browser/",), r"\s([A-Za-z]\w*?Browser)/"),
    (("_android/",), r"\s([A-Za-z]++)_android/"),
    (("TV",), r"[(\s]([A-Za-z]++-TV|SmartTV|HbbTV)\b"),
)

# Libraries and apps that do not identify as a browser start with their own name and version.
_LEADING_PRODUCT = r"\A\s*+(?!(?i:Mozilla)/)([A-Za-z][\w.-]*+)/v?\d"


def _string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array that is sent to the JVM in one call and then constant-folded."""
    return split(lit("\n".join(values)), "\n")


def _map_literal(table: dict[str, str]) -> Column:
    return map_from_arrays(
        _string_array_literal(table), _string_array_literal(table.values())
    )


def _extract_or_null(agent: Column, pattern: str) -> Column:
    return nullif(regexp_extract(agent, pattern, 1), lit(""))


def client_family(agent: Column) -> Column:
    """Return the detailed client family, or 'Other' if unrecognized. Null input returns null.

    Bots, HTTP libraries and most uncommon browsers are labeled with their self-reported name,
    so they need no explicit mapping.
    """
    tokens = split(agent, _SEPARATORS)

    def lookup_family(family_by_token: dict[str, str]) -> Column:
        first_match = get(
            array_intersect(_string_array_literal(family_by_token), tokens), 0
        )
        return try_element_at(_map_literal(family_by_token), first_match)

    bot_keywords = (
        to_case(keyword)
        for keyword in _BOT_KEYWORDS
        for to_case in (str.lower, str.title, str.upper)
    )
    is_mobile = contains_any(agent, "Mobile", "Tablet")
    family = coalesce(
        when(
            contains_any(agent, *bot_keywords),
            coalesce(*(_extract_or_null(agent, p) for p in _BOT_PATTERNS)),
        ),
        lookup_family(_FAMILY_BY_TOKEN),
        *(
            when(contains_any(agent, *substrings), _extract_or_null(agent, p))
            for substrings, p in _CLIENT_NAME_PATTERNS
        ),
        when(is_mobile, lookup_family(_MAJOR_BROWSER_BY_TOKEN | _MOBILE_VARIANTS)),
        lookup_family(_MAJOR_BROWSER_BY_TOKEN),
        _extract_or_null(agent, _LEADING_PRODUCT),
        lit(OTHER),
    )
    return when(agent.isNotNull(), family)
