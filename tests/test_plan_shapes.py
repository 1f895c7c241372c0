"""Test physical plan properties that affect performance at scale but are not caught by comparing results."""

import re

import pytest

from crawlgraph.analytics.hosts import host_graph
from crawlgraph.analytics.search import build_search_index, search
from crawlgraph.operators import queries
from crawlgraph.operators.links import extract_links
from crawlgraph.plans.revisits import deduplicate_revisits
from crawlgraph.sources.tables import load_markers, load_table
from tests.helpers import assert_same_rows, link, markers


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize(
    "query", [queries.page_markers, queries.link_markers, queries.pages_to_markers]
)
def test_url_http_and_html_parsing_use_no_python_udfs(spark, data_dir, capsys, query):
    assert "Python" not in get_explain_output(query(spark, data_dir), capsys)


def test_link_extraction_does_not_shuffle(spark, data_dir, capsys):
    assert "Exchange" not in get_explain_output(
        extract_links(load_table(spark, data_dir, "html_pages"), ["html_id"]), capsys
    )


def test_scans_prune_unused_payload_columns(spark, data_dir, capsys):
    assert get_scanned_columns(
        get_explain_output(queries.url_normalize(spark, data_dir), capsys)
    ) == {"record_id", "target_uri"}
    assert get_scanned_columns(
        get_explain_output(queries.link_resolve(spark, data_dir), capsys)
    ) == {"link_id", "page_url", "href"}


def test_host_graph_pushes_down_filter_and_extracts_each_host_once(
    spark, data_dir, capsys
):
    plan = get_explain_output(host_graph(load_markers(spark, data_dir)), capsys)
    assert get_scanned_columns(plan) == {"date", "source", "link", "tag"}
    assert "EqualTo(tag,a)" in plan
    assert plan.count("regexp_extract") == 2


def test_only_revisit_payloads_can_be_shuffled(spark, data_dir, capsys):
    plan = get_explain_output(
        deduplicate_revisits(load_table(spark, data_dir, "warc_records")), capsys
    )
    (payload_scan,) = [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "content" in get_scanned_columns(node)
    ]
    assert "EqualTo(warc_type,revisit)" in payload_scan


def test_search_pushes_query_terms_down_to_index_scan(spark, tmp_path, capsys):
    anchor_texts = {"b": "Ünï 7-up, 7", "a": "ÜNÏ x_y", "c": "½ …"}
    build_search_index(
        markers(
            spark, [link("p", url, extras=text) for url, text in anchor_texts.items()]
        ),
        str(tmp_path),
    )
    result = search(spark, str(tmp_path), ["ünï", "ünï", "Y 7", "", "½", None], limit=1)
    assert_same_rows(result.drop("score"), [("ünï", 1, "a"), ("Y 7", 1, "b")])
    assert "In(word, [7,y,ünï])" in get_explain_output(result, capsys)
