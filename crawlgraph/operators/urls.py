"""URL transformations: validate page URLs and resolve raw hrefs into links."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.html import LINK_TAGS
from crawlgraph.functions.links import clean_href, classify_href, is_secure_page
from crawlgraph.functions.urls import (
    is_url,
    normalize_url,
    resolve_url,
    reversed_host,
    sanitize_url,
    url_base,
    url_fragment,
)
from crawlgraph.operators.planning import (
    restored,
    backup_columns,
    with_columns_evaluated_once,
)


def validate_urls(df: DataFrame, column: str) -> DataFrame:
    """Add ``url`` (the sanitized ``column``) and ``valid`` (whether it parses)."""
    return df.withColumn("url", sanitize_url(F.col(column))).withColumn(
        "valid", is_url(F.col("url"))
    )


def with_source_columns(df: DataFrame, column: str) -> DataFrame:
    """Add the source page columns used by markers, derived from the URL in ``column``.

    These are ``url`` (sanitized), ``source`` (normalized; null if the URL does not parse),
    ``source_host`` (reversed) and ``secure``.
    """
    sanitized_df = df.withColumn("url", sanitize_url(F.col(column)))
    url = F.col("url")
    return with_columns_evaluated_once(
        sanitized_df, source=_normalized_url("url")
    ).withColumns({"source_host": reversed_host(url), "secure": is_secure_page(url)})


def with_base_url(pages: DataFrame, use_original_url: bool = False) -> DataFrame:
    """Add the ``base`` URL for resolving hrefs to the output of :func:`with_source_columns`.

    It is derived from the normalized page URL unless ``use_original_url`` is set.
    """
    return pages.withColumn("base", _base_url("url" if use_original_url else "source"))


def resolve_links(
    df: DataFrame, page_url: str = "page_url", href: str = "href"
) -> DataFrame:
    """Add ``link`` and ``fragment`` by resolving the raw href against the normalized page URL.

    Both are empty strings if the page URL or the href does not parse.
    """
    hrefs_df = backup_columns(df, df.columns).withColumn(
        "cleaned", F.coalesce(href, F.lit(""))
    )
    pages_df = with_base_url(with_source_columns(hrefs_df, page_url))
    validated_df = pages_df.withColumn(
        "parses", F.col("base").isNotNull() & is_url(F.col("cleaned"))
    )
    target_columns = (
        F.when(F.col("parses"), value).otherwise("").alias(name)
        for name, value in link_target().items()
    )
    return validated_df.select(*restored(df.columns), *target_columns)


def classify_hrefs(
    df: DataFrame, page_url: str = "page_url", href: str = "href"
) -> DataFrame:
    """Filter to rows with a link ``tag`` and a valid page URL, and add the ``cleaned`` href and its ``verdict``.

    ``verdict`` is ``keep``, ``skip`` or ``log``. Also adds ``base`` and the columns of :func:`with_source_columns`.
    """
    tag = F.col("tag")
    pages_df = with_source_columns(df.where(tag.isin(*LINK_TAGS)), page_url).where(
        F.col("source").isNotNull()
    )
    cleaned_df = with_base_url(pages_df).withColumn(
        "cleaned", clean_href(tag, F.col(href))
    )
    return with_columns_evaluated_once(
        cleaned_df, verdict=classify_href(tag, F.col("cleaned"), F.col("base"))
    )


@cache
def link_target() -> dict[str, Column]:
    """Return the ``link`` and ``fragment`` expressions for a parseable ``cleaned`` href and its page's ``base`` URL."""
    href = F.col("cleaned")
    return {"link": resolve_url(F.col("base"), href), "fragment": url_fragment(href)}


@cache
def _normalized_url(column: str) -> Column:
    return normalize_url(F.col(column))


@cache
def _base_url(column: str) -> Column:
    return F.when(F.col("source").isNotNull(), url_base(F.col(column)))
