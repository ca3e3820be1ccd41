"""Temperature-based data mixing: compute per-source token quotas and sample documents to fill them.

Documents are processed with native Spark expressions only.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    xxhash64,
)

from clickmart.llm.expressions import WORD_PATTERN
from clickmart.llm.tables import deduplicate_by_key
from clickmart.operators.joins import broadcast_if_small, lookup
from clickmart.session import materialize

_BISECTION_STEPS = 50
_BLOCK_DOCUMENTS = 256
# A single task sorts each source's blocks, so cap the block count and let blocks grow instead.
_MAX_BLOCKS = 2**18


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature-based source mixing.

    ``target_entropy`` is the minimum entropy of the source weights, relative to uniform weights.
    ``max_epochs`` caps the passes over any source and takes precedence over the entropy target.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "Needed: 0 <= target_entropy <= 1 and 0 < budget <= max_epochs"
            )

    def exponent(self, size_histogram: Mapping[int, int]) -> float:
        """Return the exponent applied to token shares, from 1 (proportional) to 0 (uniform).

        ``size_histogram`` maps each positive token count to the number of sources of that size.
        """
        if len(size_histogram) < 2:
            return 1.0
        min_entropy = self.target_entropy * math.log(sum(size_histogram.values()))
        token_budget = self.budget * _power_sum(size_histogram, 1)
        min_size = min(size_histogram)

        def meets_entropy_target(power: float) -> bool:
            total = _power_sum(size_histogram, power)
            weights = (
                (size**power / total, count) for size, count in size_histogram.items()
            )
            return (
                -math.fsum(n * weight * math.log(weight) for weight, n in weights)
                >= min_entropy
            )

        def within_epoch_limit(power: float) -> bool:
            return (
                token_budget
                * min_size ** (power - 1)
                / _power_sum(size_histogram, power)
                <= self.max_epochs
            )

        return max(
            _bisect_boundary(meets_entropy_target, 0.0, 1.0),
            _bisect_boundary(within_epoch_limit, 1.0, 0.0),
        )


DEFAULT_MIXTURE_CONFIG = MixtureConfig()


def plan_mixture(
    documents: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    token_count: Column | None = None,
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    Returns ``doc_id``, ``source``, ``epoch`` (zero-based), ``n_tokens``, the source's ``weight``
    and token ``quota``, the ``exponent``, and ``progress`` from 0 to 1. Ordering by ``progress``
    keeps the sources in proportion throughout. ``token_count`` is an expression for a document's
    token count and defaults to its word count.

    Each source is hashed into blocks, which are read in a different order every epoch until the
    quota is filled. A document is sampled if its midpoint falls within the quota, so each source
    is within half a document of its quota, and its documents' sample counts differ by at most one.

    A null source is treated as a regular source. Documents with a null id or no tokens (e.g. null
    or empty text) are never sampled. Rows are deduplicated by id, keeping the text that sorts
    first. Texts are never truncated, and equally sized sources get equal weights. Other columns
    are ignored, and empty input produces an empty plan.
    """
    return _build_plan(
        deduplicate_by_key(documents, "doc_id", "text"), config, token_count
    )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    token_count: Column | None = None,
) -> DataFrame:
    """Return the full rows sampled by ``plan_mixture``, with new ``epoch`` and ``progress``."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    plan = _build_plan(documents, config, token_count).select(
        "doc_id", "epoch", "progress"
    )
    return documents.drop("epoch", "progress").join(plan, "doc_id")


def _build_plan(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    )
    doc_sizes = documents.select(
        "doc_id", "source", token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes, "token-counts").filter("n_tokens > 0")
    candidates = lookup(
        doc_sizes, _compute_quotas(doc_sizes, config), ["source"], "inner"
    ).withColumns(
        {
            # Unlike source, this key is never null, so the join and window can share a shuffle.
            "stream": array("source"),
            "block": pmod(xxhash64("doc_id", lit(config.seed)), "blocks"),
            "epoch": explode(sequence(lit(0), "last_epoch")),
        }
    )
    sampled = _with_offsets(candidates, config.seed).filter(
        "2 * offset + n_tokens <= 2 * quota"
    )
    progress = (col("offset") / col("quota")).alias("progress")
    return sampled.select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "quota", "exponent", progress
    )


def _compute_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's share of the token budget.

    Only the distinct source sizes are collected to the driver. A corpus of T tokens has fewer
    than sqrt(2T) distinct sizes, regardless of the number of sources.
    """
    aggregates = F.sum("n_tokens").alias("size"), F.count("*").alias("documents")
    sources = materialize(doc_sizes.groupBy("source").agg(*aggregates), "sources")
    size_histogram = dict(sources.groupBy("size").count().collect())
    exponent = config.exponent(size_histogram)
    weight = try_divide(
        F.pow("size", lit(exponent)), lit(_power_sum(size_histogram, exponent))
    )
    target_tokens = F.round(
        weight * config.budget * _power_sum(size_histogram, 1)
    ).cast("long")
    quota = least(target_tokens, floor(col("size") * config.max_epochs))
    quotas = sources.select(
        "source",
        weight.alias("weight"),
        quota.alias("quota"),
        lit(exponent).alias("exponent"),
        greatest(ceil(quota / col("size")) - 1, lit(0)).cast("int").alias("last_epoch"),
        least(ceil(col("documents") / _BLOCK_DOCUMENTS), lit(_MAX_BLOCKS)).alias(
            "blocks"
        ),
    )
    return broadcast_if_small(quotas, "quotas")


def _with_offsets(candidates: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``: the number of tokens read from the same source before this row."""

    def preceding_sum(
        column: str, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - col(column)

    def hash_order(column: str) -> tuple[Column, str]:
        return xxhash64(column, "stream", "epoch", lit(seed)), column

    keys = ["stream", "epoch", "block"]
    blocks = candidates.groupBy(*keys).agg(F.sum("n_tokens").alias("size"))
    block_start = preceding_sum("size", ["stream"], "epoch", *hash_order("block"))
    joined = candidates.join(blocks.select(*keys, block_start.alias("offset")), keys)
    offset_in_block = preceding_sum("n_tokens", keys, *hash_order("doc_id"))
    return joined.withColumn("offset", col("offset") + offset_in_block)


def _power_sum(size_histogram: Mapping[int, int], power: float) -> float:
    return math.fsum(count * size**power for size, count in size_histogram.items())


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect for the point nearest ``target`` where ``predicate`` (true at ``feasible``) holds."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
