"""Schemas and loaders for the Parquet tables in a crawl data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from crawlgraph import files
from crawlgraph.runtime import new_scratch_path
from crawlgraph.schema import MARKER_SCHEMA
from crawlgraph.sources.catalog import restore_files

TABLE_SCHEMAS = {
    "warc_files": "path string, data_origin string, arrived_at timestamp, content binary",
    "manifests": "name string, content binary",
    "warc_records": "record_id long, file string, record_no long, data_origin string, received_at timestamp, "
    "warc_type string, warc_content_type string, warc_date string, target_uri string, content binary",
    "html_pages": "html_id long, url string, html string",
    "pages": "page_id long, url string, html string",
    "raw_links": "link_id long, date long, data_origin string, page_url string, tag string, href string, extras binary",
    "stored_markers": MARKER_SCHEMA,
    "error_lines": "log_name string, line string",
    "host_labels": "host string, reviewer string, is_spam boolean",
    "start_urls": "url string, trusted boolean",
    "suffix_rules": "suffix string",
}

# Manifests list the paths of ``warc_files`` without this prefix.
STORE_PREFIX = "store/"

# Parquet's default row group size. A table with less than this per core may have fewer input splits than cores.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a small one across all cores because parsing costs far more than the shuffle."""
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_total_bytes(spark, table_path(data_dir, name))
        < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def load_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link store."""
    return load_table(spark, data_dir, "stored_markers")


def restore_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archives in ``warc_files`` to files in the shared scratch directory and return their catalog."""
    return restore_files(
        load_table(spark, data_dir, "warc_files"), new_scratch_path(spark, "archives")
    )


def restore_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the rows of ``manifests`` to files in the shared scratch directory and return their catalog."""
    manifests = load_table(spark, data_dir, "manifests").withColumnRenamed(
        "name", "path"
    )
    return restore_files(manifests, new_scratch_path(spark, "manifests"))
