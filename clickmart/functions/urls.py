"""URL and IP address parsing. Malformed input yields null or an empty string, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    try_url_decode,
    when,
)

from clickmart.functions.text import empty_as_null

_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*+://([^/?#:]*+)"
_SEARCH_PARAMETER = r"\A[^?#]*+\?(?:(?!q=)[^&#]*+&)*+q=([^&#]*+)"

# Matches percent-encoded text that is valid UTF-8, using the byte ranges from RFC 3629.
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_ENCODED_UTF8 = (
    r"(?i)\A(?:[^%]++|%[0-7][0-9a-f]"
    rf"|%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}"
    rf"|%(?:e0%[ab][0-9a-f]|ed%[89][0-9a-f]|e[1-9abcef]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
    rf"|%(?:f0%[9ab][0-9a-f]|f4%8[0-9a-f]|f[1-3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
    r")*+\z"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d\d?)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def normalize_host(host: Column) -> Column:
    """Lowercase a host and strip a leading 'www.'."""
    return regexp_replace(lower(host), r"\Awww\.", "")


def url_host(url: Column) -> Column:
    """Extract a URL's host without normalizing it, or an empty string if it has no scheme."""
    return regexp_extract(url, _HOST, 1)


def search_parameter(url: Column) -> Column:
    """Extract the first ``q`` query parameter without decoding it, or an empty string if absent."""
    return regexp_extract(url, _SEARCH_PARAMETER, 1)


def decode_search_term(encoded: Column) -> Column:
    """Decode a form-encoded search term, lowercase it and normalize spaces.

    Return null if the term is empty or its encoding is invalid.
    """
    normalized = trim(regexp_replace(lower(try_url_decode(encoded)), " +", " "))
    return when(encoded.rlike(_ENCODED_UTF8), empty_as_null(normalized))


def ipv4_to_number(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer.

    Return null for IPv6, address lists, surrounding whitespace and other invalid input.
    """
    octets = split(address, r"\.").cast("array<bigint>")
    number = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return when(address.rlike(_IPV4), number)
