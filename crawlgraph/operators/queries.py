"""Link extraction steps, each exposed as a query over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.functions.html import RESOURCE_TAGS
from crawlgraph.functions.links import clean_href, is_secure_link, is_secure_page
from crawlgraph.functions.urls import is_url, reversed_host, sanitize_url, url_fragment
from crawlgraph.operators import events, links, responses, urls
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.schema import BAD_DATE
from crawlgraph.sources.tables import load_for_parsing, load_table

# Default crawl date (2024-01-01) and data origin for pages that do not come from an archive.
PAGES_DATE = 1704067200
PAGES_ORIGIN = "pages"


def http_response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive records that are HTTP responses."""
    records = responses.filter_http_responses(
        load_table(spark, data_dir, "warc_records")
    )
    return records.select("record_id", "file", "record_no", "warc_date", "target_uri")


def crawl_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response's crawl date into epoch seconds, flagging invalid dates."""
    records = responses.with_crawl_date(
        responses.filter_http_responses(load_table(spark, data_dir, "warc_records"))
    )
    return records.select(
        "record_id",
        "date",
        F.when(F.col("date").isNull(), BAD_DATE).alias("error_type"),
    )


def target_url_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize and validate each record's target URI."""
    records = load_table(spark, data_dir, "warc_records")
    return urls.validate_urls(records, "target_uri").select("record_id", "url", "valid")


def url_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's target URI to the link store's canonical form. Invalid URIs yield null."""
    records = urls.with_source_columns(
        load_table(spark, data_dir, "warc_records"), "target_uri"
    )
    return records.select("record_id", F.col("source").alias("normalized"))


def host_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the host of each valid target URI, so that hosts in the same domain sort together."""
    records = target_url_validate(spark, data_dir).where("valid")
    return records.select("record_id", reversed_host(F.col("url")).alias("source_host"))


def http_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored response into status, Location, Content-Type and body."""
    parsed = responses.parse_http_responses(
        responses.filter_http_responses(load_table(spark, data_dir, "warc_records"))
    )
    return parsed.select("record_id", "status", "location", "content_type", "body")


def html_page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses eligible for link extraction: HTML pages with status 200."""
    pages = responses.html_pages(http_envelope(spark, data_dir))
    return pages.select(
        "record_id", "content_type", F.octet_length("body").alias("body_bytes")
    )


def charset_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each HTML page using its declared or detected charset."""
    pages = responses.html_pages(
        responses.parse_http_responses(_load_responses(spark, data_dir))
    )
    return responses.decode_bodies(pages).select("record_id", "charset", "html")


def page_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one visit marker per response with a valid date and target URI."""
    return events.extract_visit_markers(
        load_for_parsing(spark, data_dir, "warc_records"), ["record_id"]
    )


def redirect_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redirect responses, with their Location resolved and normalized."""
    visits = with_columns_evaluated_once(
        page_markers(spark, data_dir), target=F.col("extras")
    )
    return visits.where(F.col("target") != "").select(
        "record_id", "source", F.col("tag").alias("status"), "target"
    )


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error rows for the invalid dates, page URLs and anchor hrefs in the archive records."""
    return events.select_errors(
        events.extract_record_events(_load_responses(spark, data_dir), ["record_id"]),
        "record_id",
    )


def lenient_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract markers with lenient header parsing, resolving hrefs against the page URL as fetched."""
    rules = events.Rules(lenient_headers=True, original_base=True)
    record_events = events.extract_record_events(
        _load_responses(spark, data_dir), ["record_id"], rules
    )
    return events.select_markers(record_events, "record_id", "pos")


def url_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip surrounding whitespace, line breaks, tabs and backspaces from each raw href."""
    return load_table(spark, data_dir, "raw_links").select(
        "link_id", sanitize_url(F.col("href")).alias("sanitized")
    )


def link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw href against its page URL and normalize it, returning the fragment separately."""
    return urls.resolve_links(load_for_parsing(spark, data_dir, "raw_links")).select(
        "link_id", "link", "fragment"
    )


def link_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw href's percent-decoded fragment, or an empty string if it has none or does not parse."""
    href = F.col("href")
    fragment = F.when(is_url(href), url_fragment(href)).otherwise("")
    return load_table(spark, data_dir, "raw_links").select(
        "link_id", fragment.alias("fragment")
    )


def secure_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page-level and link-level secure flags for each raw href."""
    page_secure = is_secure_page(sanitize_url(F.col("page_url")))
    link_secure = is_secure_link(page_secure, clean_href(F.col("tag"), F.col("href")))
    return load_table(spark, data_dir, "raw_links").select(
        "link_id", page_secure.alias("page_secure"), link_secure.alias("secure")
    )


def href_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw href as kept, skipped or logged, using the rules for its tag."""
    raw_links = load_for_parsing(spark, data_dir, "raw_links")
    return urls.classify_hrefs(raw_links).select("link_id", "tag", "cleaned", "verdict")


def utf8_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid UTF-8 bytes from each raw link's description."""
    scrubbed = links.scrub_invalid_utf8(
        load_table(spark, data_dir, "raw_links"), "extras"
    )
    return scrubbed.select("link_id", "scrubbed", "removed_bytes")


def link_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw hrefs that pass filtering to link markers."""
    return links.hrefs_to_markers(
        load_for_parsing(spark, data_dir, "raw_links"), ["link_id"]
    )


def markers_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the link markers from raw hrefs with the visit markers from records, without deduplicating."""
    return (
        link_markers(spark, data_dir)
        .drop("link_id")
        .unionByName(page_markers(spark, data_dir).drop("record_id"))
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each decoded page in document order."""
    return links.extract_links(
        load_for_parsing(spark, data_dir, "html_pages"), ["html_id"]
    )


def anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's hyperlinks with their anchor text."""
    return _load_links_by_tags(spark, data_dir, ["a"]).drop("tag", "secure")


def anchor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hyperlink's anchor text as stored in the link store, with its length in bytes."""
    text = F.col("extras")
    return anchor_links(spark, data_dir).select(
        "html_id", "pos", text.alias("text"), F.octet_length(text).alias("bytes")
    )


def resource_links(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = RESOURCE_TAGS
) -> DataFrame:
    """Return each page's links for ``tags`` (default: link elements, external scripts, form targets and map areas)."""
    return _load_links_by_tags(spark, data_dir, tags)


def link_tag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ``link`` elements with their ``rel``."""
    return _load_links_by_tags(spark, data_dir, ["link"])


def script_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's external scripts with their ``type``."""
    return _load_links_by_tags(spark, data_dir, ["script"])


def form_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's form targets with their ``method``."""
    return _load_links_by_tags(spark, data_dir, ["form"])


def area_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's image-map areas with their ``alt`` text."""
    return _load_links_by_tags(spark, data_dir, ["area"])


def pages_to_markers(
    spark: SparkSession,
    data_dir: str,
    date: int = PAGES_DATE,
    origin: str = PAGES_ORIGIN,
) -> DataFrame:
    """Build link and visit markers from a table of URLs and HTML."""
    pages = load_for_parsing(spark, data_dir, "pages")
    return events.select_markers(
        events.extract_page_events(pages, F.lit(date), F.lit(origin), ["page_id"]),
        "page_id",
        "pos",
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.filter_http_responses(
        load_for_parsing(spark, data_dir, "warc_records")
    )


def _load_links_by_tags(
    spark: SparkSession, data_dir: str, tags: Sequence[str]
) -> DataFrame:
    return links.extract_links(
        load_for_parsing(spark, data_dir, "html_pages"), ["html_id"], tags
    )
