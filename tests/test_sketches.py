from collections import Counter, defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from crawlgraph.analytics import queries, sketches
from crawlgraph.operators.queries import link_markers
from tests.helpers import assert_same_rows, link, markers, rows, read_table_rows
from tests.models import urls


def test_referrer_counts(spark, store_dir):
    referrers = defaultdict(set)
    for row in read_table_rows(store_dir, "stored_markers"):
        if host := urls.host(row["link"]):
            for period in (
                "all",
                str(datetime.fromtimestamp(row["date"], timezone.utc).year),
            ):
                referrers[host, period].add(row["source"])
    estimates = {
        row[:2]: row[2]
        for row in rows(queries.approx_referrer_counts(spark, store_dir))
    }
    assert estimates.keys() == referrers.keys()
    assert all(
        abs(estimates[key] - len(pages)) <= 0.05 * len(pages)
        for key, pages in referrers.items()
    )


def test_appended_sketches_count_each_page_once(spark, tmp_path):
    for pages in ("ab", "bc"):
        sketches.write_referrer_sketches(
            markers(spark, [link(page, "http://h") for page in pages]), str(tmp_path)
        )
    assert_same_rows(
        sketches.estimate_referrer_counts(spark, str(tmp_path)),
        [("h", "1970", 3), ("h", "all", 3)],
    )


def assert_top_targets(result_df, exact_counts):
    total = exact_counts.total()
    actual = rows(result_df)
    assert {url for url, count in exact_counts.items() if count >= total / 1000} <= {
        row[0] for row in actual
    }
    for url, occurrences, total_links in actual:
        assert total_links == total
        assert exact_counts[url] >= total / 2000 >= abs(occurrences - exact_counts[url])


def test_top_targets(spark, store_dir):
    exact_counts = Counter(
        row["link"]
        for row in read_table_rows(store_dir, "stored_markers")
        if row["link"]
    )
    assert_top_targets(queries.approx_top_targets(spark, store_dir), exact_counts)


def test_top_targets_at_threshold_with_high_url_cardinality(spark):
    links_df = spark.range(600_000).selectExpr(
        "string(if(id % 1000 < 20, id % 1000, id + 1000)) AS link"
    )
    assert_top_targets(
        sketches.find_top_targets(links_df),
        Counter(links_df.toArrow()["link"].to_pylist()),
    )


def test_outdegree_quantiles(spark, store_dir):
    targets_by_fetch = defaultdict(set)
    successful_fetches = set()
    for row in read_table_rows(store_dir, "stored_markers"):
        fetch = row["data_origin"], row["source"], row["date"]
        if row["link"]:
            targets_by_fetch[fetch].add(row["link"])
        elif row["tag"] == "200":
            successful_fetches.add(fetch)
    actual = rows(queries.approx_outdegree_quantiles(spark, store_dir))
    assert sorted(row[0] for row in actual) == sorted(
        {fetch[0] for fetch in successful_fetches}
    )
    for origin, fetch_count, *quantiles, max_degree in actual:
        degrees = sorted(
            len(targets_by_fetch[fetch])
            for fetch in successful_fetches
            if fetch[0] == origin
        )
        assert (fetch_count, max_degree) == (len(degrees), degrees[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert degrees.index(value) <= (probability + 0.005) * fetch_count
            assert (
                degrees.index(value) + degrees.count(value)
                >= (probability - 0.005) * fetch_count
            )


def test_seen_urls(spark, data_dir):
    visited = {
        row["source"]
        for row in read_table_rows(data_dir, "stored_markers")
        if not row["link"]
    }
    actual = rows(queries.seen_url_filter(spark, data_dir))
    assert sorted(url for url, _ in actual) == sorted(
        {row.link for row in link_markers(spark, data_dir).collect()}
    )
    assert all(seen for url, seen in actual if url in visited)
    false_positive_flags = [seen for url, seen in actual if url not in visited]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5


def test_seen_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    urls_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("url"), (F.col("id") % 2 == 0).alias("visited")
    )
    visits_df = urls_df.where("visited").select(
        F.col("url").alias("source"), F.lit("").alias("link")
    )
    sketches.write_seen_filter(visits_df, f"{tmp_path}/filter")
    positive_rates_df = (
        sketches.probe_seen_filter(urls_df, f"{tmp_path}/filter")
        .groupBy("visited")
        .agg(F.avg(F.col("seen").cast("int")))
    )
    assert dict(rows(positive_rates_df))[True] == 1
    assert dict(rows(positive_rates_df))[False] < 0.005
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * 100_000
    )
