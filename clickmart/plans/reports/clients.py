"""Classify web server clients using a maintained list of user-agent rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from clickmart.functions.agents import OTHER
from clickmart.functions.clients import client_family
from clickmart.operators.joins import lookup, salted_lookup
from clickmart.session import materialize
from clickmart.sources.tables import read_table

# The rules are compiled into the query plan. Published lists contain about a thousand rules.
MAX_RULES = 10_000


def classify_user_agents(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``user_agent`` with its ``count``, matched ``rule_id`` and ``family``.

    The matching rule with the lowest ID takes precedence. In a rule's ``family``, ``$1`` expands
    to the first capture group of its ``pattern``; a null ``family`` defaults to ``$1``. If no rule
    matches, the output ``rule_id`` and ``family`` are both null.
    """
    sorted_rules = rules.orderBy("rule_id").take(MAX_RULES + 1)
    if len(sorted_rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} user-agent rules can be compiled")
    # Regex matching is expensive even on few rows; pin the partition count to avoid AQE coalescing.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    agent_counts = (
        requests.groupBy("user_agent").count().repartition(num_partitions, "user_agent")
    )
    classified = agent_counts.select("*", inline(array(_first_match(sorted_rules))))
    return materialize(classified, "agents")


def _first_match(rules: Sequence[Row]) -> Column:
    """Build a CASE expression over all rules. Patterns are literals, so compile once per task."""

    def to_sql_literal(text: str) -> str:
        return f"string(X'{text.encode().hex()}')"

    def build_when_clause(rule: Row) -> str:
        pattern = to_sql_literal(
            f"(?i){rule.pattern}" if rule.ignore_case else rule.pattern
        )
        family_template = "$1" if rule.family is None else rule.family
        family = to_sql_literal(family_template)
        if "$1" in family_template:
            # Append an empty capture group as a fallback for patterns without one.
            first_group = f"regexp_extract(user_agent, {pattern} || '()', 1)"
            family = f"replace({family}, '$1', {first_group})"
        return f"WHEN user_agent RLIKE {pattern} THEN struct({rule.rule_id}L, {family})"

    case_expr = f"CASE WHEN user_agent IS NULL THEN NULL {' '.join(map(build_when_clause, rules))} END"
    return expr(case_expr).cast("struct<rule_id:bigint,family:string>")


def _read_requests_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("client_requests", "agent_rules")
    ]


def request_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every web request with the client family from its first matching rule.

    Unmatched user agents are labelled 'Other', and a null user agent has a null family.
    """
    requests, rules = _read_requests_and_rules(spark, data_dir)
    agents = classify_user_agents(requests, rules)
    labelled = salted_lookup(requests, agents.drop("count"), ["user_agent"], agents)
    family = when(isnotnull("user_agent"), coalesce("family", lit(OTHER)))
    return labelled.select("request_id", "rule_id", family.alias("family"))


def agent_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and user agents each rule classifies, to find unused or shadowed rules."""
    requests, rules = _read_requests_and_rules(spark, data_dir)
    aggregations = F.sum("count").alias("requests"), count("*").alias("agents")
    rule_counts = (
        classify_user_agents(requests, rules).groupBy("rule_id").agg(*aggregations)
    )
    return lookup(rules.select("rule_id", "pattern"), rule_counts, ["rule_id"]).fillna(
        0
    )


def unruled_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched user agents by self-reported client name to identify missing rules."""
    unmatched = classify_user_agents(*_read_requests_and_rules(spark, data_dir)).filter(
        "rule_id IS NULL AND user_agent IS NOT NULL"
    )
    return unmatched.groupBy(client_family(col("user_agent")).alias("client")).agg(
        F.sum("count").alias("requests"),
        count("*").alias("agents"),
        F.max(struct("count", "user_agent"))["user_agent"].alias("commonest_agent"),
    )
