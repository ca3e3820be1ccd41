"""Tests for browser and device classification, using synthetic user agents in common formats."""

from pyspark.sql.functions import array, isnotnull

from clickmart.functions import agents
from clickmart.functions.clients import client_family
from clickmart.plans.loading.events import browser_long_tail
from clickmart.plans.reports.clients import request_families, unruled_clients
from clickmart.schemas import TABLES
from tests.columns import evaluate
from tests.compare import assert_same_rows, select

WINDOWS = (
    "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/120.0.0.0 Safari/537.36"
)
ANDROID = "Mozilla/5.0 (Linux; Android 14; {}) AppleWebKit/537.36 Chrome/120.0 Mobile Safari/537.36"
PHONE = ANDROID.format("KV-410B")
TABLET = ANDROID.format("tab (8) play Build/UP1A").replace(" Mobile", "")
IN_APP = "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 Mobile/15E148"
IPHONE = f"{IN_APP} Safari/604.1"
MAC = "Mozilla/5.0 (Macintosh) AppleWebKit/605.1.15 Version/17.1 Safari/605.1.15"
FIREFOX = "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0"


def test_specific_browser_tokens_take_precedence_over_compatibility_tokens(spark):
    expected = {
        WINDOWS: "Chrome",
        f"{WINDOWS} Edg/120.0": "Edge",
        f"{WINDOWS} OPR/106.0": "Opera",
        f"{IPHONE} FxiOS/121": "Firefox",
        f"{IPHONE} CriOS/120": "Chrome Mobile",
        PHONE: "Chrome Mobile",
        IPHONE: "Mobile Safari",
        MAC: "Safari",
        WINDOWS.lower(): "Other",
        "": "Other",
        None: None,
    }
    assert evaluate(spark, agents.browser_family, expected) == expected


def test_parses_os_device_type_and_model(spark):
    def parse_device(user_agent):
        parsers = (agents.operating_system, agents.device_type, agents.device_model)
        return array(*(parser(user_agent) for parser in parsers))

    expected = {
        PHONE: ["Android", "phone", "KV-410B"],
        TABLET: ["Android", "tablet", "tab (8) play"],
        "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36": [
            "Android",
            "tablet",
            None,
        ],
        IPHONE: ["iOS", "phone", "iPhone"],
        MAC: ["macOS", "desktop", None],
        f"{FIREFOX} ShelfSPIDER/2": ["Linux", "bot", None],
        "": ["Other", "other", None],
        None: [None, None, None],
    }
    assert evaluate(spark, parse_device, expected) == expected


def test_client_family_identifies_long_tail_clients(spark):
    expected = {
        WINDOWS: "Chrome",
        f"{WINDOWS} {'Toolbar/1.0 ' * 2000}Vivaldi/6.5": "Vivaldi",
        f"{PHONE} EdgA/120": "Edge Mobile",
        f"{PHONE} OPR/79": "Opera Mobile",
        f"{PHONE} SamsungBrowser/23.0": "Samsung Internet",
        f"{PHONE} [FB_IAB/FB4A;FBAV/444.0;]": "Facebook",
        ANDROID.format("KV-410B; wv"): "Chrome Mobile WebView",
        ANDROID.format("CUBOT_X30"): "Chrome Mobile",
        f"{IN_APP} Instagram 312.0": "Instagram",
        f"{IPHONE} CriOS/120": "Chrome Mobile iOS",
        IN_APP: "Mobile Safari WebView",
        IPHONE: "Mobile Safari",
        "Mozilla/5.0 (Android 14; Mobile; rv:121.0) Gecko/121.0 Firefox/121.0": "Firefox Mobile",
        "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko": "IE",
        WINDOWS.replace("Chrome", "HeadlessChrome"): "HeadlessChrome",
        f"{WINDOWS} ShelfSpider/2.0": "ShelfSpider",
        "Mozilla/5.0 (+https://bot.example/; compatible; PriceWatchBot/1.2)": "PriceWatchBot",
        "Sogou web spider/4.0(+http://www.sogou.com/docs/help)": "Sogou web spider",
        "Screaming Frog SEO Spider/19.0": "Screaming Frog SEO Spider",
        "Mozilla/5.0 (compatible; Acme Web Crawler; +https://bot.example)": "Acme Web Crawler",
        f"{PHONE} (compatible; GoogleOther)": "GoogleOther",
        f"{PHONE} (compatible; ChatPreview)": "ChatPreview",
        "Opera/9.80 (Android; Opera Mini/36.2.2254/119.132; U; id) Presto/2.12": "Opera Mini",
        f"{WINDOWS} Maxthon/5.3.8": "Maxthon",
        f"{PHONE} TernBrowser/4.2": "TernBrowser",
        "Mozilla/5.0 (BB10; Touch) Version/10.0 Mobile Safari/537.10+": "BlackBerry WebKit",
        "python-requests/2.31": "python-requests",
        "unknown-client": "Other",
        "": "Other",
        None: None,
    }
    assert evaluate(spark, client_family, expected) == expected


def test_browser_long_tail_labels_every_event_with_a_user_agent(spark, data_dir):
    labelled = browser_long_tail(spark, data_dir).withColumn(
        "browser", isnotnull("browser")
    )
    sql = "SELECT _id AS original_id, user_agent, user_agent IS NOT NULL AS browser FROM raw_events"
    assert_same_rows(labelled, select(sql, data_dir))


def test_browser_long_tail_assigns_specific_client_family(spark, folder_of):
    expected = {
        f"{IN_APP} Instagram 312.0": "Instagram",
        f"{PHONE} SamsungBrowser/23.0": "Samsung Internet",
        "Screaming Frog SEO Spider/19.0": "Screaming Frog SEO Spider",
        "curl/8.4.0": "curl",
        IPHONE: "Mobile Safari",
    }
    data_dir = folder_of(raw_events=[{"user_agent": ua} for ua in expected])
    assert (
        dict(browser_long_tail(spark, data_dir).drop("original_id").collect())
        == expected
    )


def test_first_matching_rule_determines_request_family(spark, folder_of):
    rules = [
        (30, " (Chrome)/", None, False),
        (10, "shelfbot(-[a-z]+)?/", "Shelf's bot$1", True),
        (20, r"^\[é", "$1App", False),
    ]
    user_agents = [
        f"{WINDOWS} SHELFBOT/1",
        "shelfbot-news/2",
        WINDOWS,
        "[é]",
        "[É]",
        None,
        "curl/8",
    ]
    data_dir = folder_of(
        agent_rules=[
            dict(zip(TABLES["agent_rules"], rule, strict=True)) for rule in rules
        ],
        client_requests=[
            {"request_id": n, "user_agent": ua} for n, ua in enumerate(user_agents)
        ],
    )
    assert [row[1:] for row in sorted(request_families(spark, data_dir).collect())] == [
        *((10, "Shelf's bot"), (10, "Shelf's bot-news"), (30, "Chrome"), (20, "App")),
        *((None, "Other"), (None, None), (None, "Other")),
    ]
    unmatched = sorted(unruled_clients(spark, data_dir).collect())
    assert unmatched == [("Other", 1, 1, "[É]"), ("curl", 1, 1, "curl/8")]
