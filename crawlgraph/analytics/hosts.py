"""Aggregations of the link store by host and registered domain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    get_cross_host_links,
    is_capture,
    is_link,
    is_visit,
    with_host,
)
from crawlgraph.functions.dates import utc_year
from crawlgraph.functions.text import ascii_lower
from crawlgraph.functions.urls import url_host
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize
from crawlgraph.schema import MARKER_COLUMNS


def host_graph(markers: DataFrame) -> DataFrame:
    """Return one edge per pair of distinct hosts connected by anchors, with counts of links and linking pages."""
    return (
        get_cross_host_links(markers)
        .groupBy("from_host", "to_host")
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("source").alias("pages"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def resolve_registered_domains(hosts: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Map each distinct ``host`` to its registered ``domain``, using rules (``suffix``) in Public Suffix List syntax.

    Each suffix of a host is equi-joined to the rules on their wildcard-free suffix, so the work per host does
    not grow with the number of rules. IP addresses and bare public suffixes map to themselves.
    """
    host = F.col("host")
    labels = _split_labels(F.col("host"))
    pattern = F.col("pattern")
    rule = F.regexp_replace("suffix", r"\A!", "")
    rules = suffix_rules.select(
        F.regexp_replace(rule, r"(?s)\A(?:.*\.)?\*(?:\.|\z)", "").alias("tail"),
        _split_labels(rule).alias("pattern"),
        F.col("suffix").startswith("!").alias("exception"),
    )
    suffixes = F.transform(
        F.sequence(F.lit(0), F.size(labels)), lambda count: _last_labels(labels, count)
    )
    candidates = lookup(
        hosts.select("host").distinct().withColumn("tail", F.explode(suffixes)),
        rules,
        "tail",
        "left",
    )

    label_matches = F.zip_with(
        F.slice(labels, -F.size(pattern), F.size(pattern)),
        pattern,
        lambda label, rule_label: (rule_label == "*") | (label == rule_label),
    )
    match_length = F.when(
        (F.size(pattern) <= F.size(labels)) & F.array_min(label_matches),
        F.size(pattern),
    )
    suffix_length = F.coalesce(
        F.max(F.when(F.col("exception"), match_length)) - 1,
        F.max(match_length),
        F.lit(1),
    )
    domain = F.when(host.rlike(r"\A(?:\[|[0-9.]*\z)"), host).otherwise(
        _last_labels(labels, F.col("suffix_length") + 1)
    )
    return (
        candidates.groupBy("host")
        .agg(suffix_length.alias("suffix_length"))
        .select("host", domain.alias("domain"))
    )


def domain_graph(host_edges: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Roll up a :func:`host_graph` to registered domains, dropping intra-domain links."""
    edges = materialize(host_edges.drop("pages"), "host-edges")
    hosts = edges.select(F.explode(F.array("from_host", "to_host")).alias("host"))
    domains = materialize(resolve_registered_domains(hosts, suffix_rules), "domains")
    for side in ("from", "to"):
        edges = lookup(
            edges, domains.toDF(f"{side}_host", f"{side}_domain"), f"{side}_host"
        )
    return (
        edges.where(F.col("from_domain") != F.col("to_domain"))
        .groupBy("from_domain", "to_domain")
        .agg(
            F.sum("links").alias("links"),
            F.count("*").alias("host_pairs"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def extract_domain(markers: DataFrame, domain: str) -> DataFrame:
    """Return the markers whose source or target is in ``domain``, each labelled with its ``direction``."""

    def is_in_domain(url_col: str) -> Column:
        return F.concat(F.lit("."), url_host(F.col(url_col))).endswith(f".{domain}")

    # The substring filter is pushed down to the Parquet reader, so most rows skip the host regex.
    candidates = markers.where(
        F.col("source").contains(domain) | F.col("link").contains(domain)
    )
    flagged = with_columns_evaluated_once(
        candidates, from_inside=is_in_domain("source"), to_inside=is_in_domain("link")
    )
    from_inside = F.col("from_inside")
    to_inside = F.col("to_inside")
    direction = (
        F.when(is_visit(), "visit")
        .when(~to_inside, "outbound")
        .when(~from_inside, "inbound")
    )
    return flagged.where(from_inside | to_inside).select(
        direction.otherwise("internal").alias("direction"), *MARKER_COLUMNS
    )


def rollup_host_tree(markers: DataFrame) -> DataFrame:
    """Count hosts, pages, visits and links for every ``prefix`` of the reversed host names, ignoring case and port."""
    count_conditions = {
        "visits": is_visit(),
        "ok_visits": is_capture(),
        "links": is_link(),
    }
    pages = markers.groupBy("source_host", "source").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    host = F.regexp_replace(
        ascii_lower(F.col("source_host")), r"\A([^.]*):[0-9]+(?![^.])", "$1"
    )
    normalized = (
        with_columns_evaluated_once(pages, host=host)
        .where(F.col("host") != "")
        .withColumn("labels", _split_labels(F.col("host")))
    )
    levels = normalized.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("labels")))
    )
    return levels.groupBy(
        F.array_join(F.slice("labels", 1, F.col("depth")), ".").alias("prefix"), "depth"
    ).agg(
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("source").alias("pages"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )


def compute_https_adoption(markers: DataFrame) -> DataFrame:
    """Count, by year and top-level domain, the hosts captured over HTTPS and those that first switched to it."""
    is_secure = F.col("secure")
    host_years = (
        with_host(markers.where(is_capture()))
        .groupBy("host", utc_year(F.col("date")).alias("year"))
        .agg(F.max(is_secure).alias("secure"))
    )
    prior_years_window = (
        Window.partitionBy("host")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        host_years.withColumn(
            "switched", is_secure & ~F.max(is_secure).over(prior_years_window)
        )
        .groupBy("year", F.substring_index("host", ".", -1).alias("tld"))
        .agg(
            F.count("*").alias("hosts"),
            F.count_if(is_secure).alias("secure_hosts"),
            F.count_if("switched").alias("switched_hosts"),
        )
        .withColumn("secure_share", F.col("secure_hosts") / F.col("hosts"))
    )


def _split_labels(name: Column) -> Column:
    return F.split(name, r"\.")


def _last_labels(labels: Column, count: Column) -> Column:
    return F.array_join(F.reverse(F.slice(F.reverse(labels), 1, count)), ".")
