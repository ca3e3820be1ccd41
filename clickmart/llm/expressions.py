"""Array and string expressions that run in near-linear time on very long values."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PAGE_SIZE = 1024


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark does not reuse subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute running totals by recursive doubling; appending one at a time would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(levels, items, scan_step)

    return bind(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the text of each span, a struct of ``start`` and exclusive ``end`` in code points.

    ``substring`` scans from the start of its input, so the text is first split into pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            floor(span[field] / _PAGE_SIZE).cast("int") for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(
            page_text, span["start"] % _PAGE_SIZE + 1, span["end"] - span["start"]
        )

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return bind(
        text_pages,
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
