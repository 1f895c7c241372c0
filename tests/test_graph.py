"""Test the graph algorithms against reference implementations on the sample link store and edge-case graphs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from crawlgraph import files
from crawlgraph.graph import queries
from crawlgraph.graph.centrality import estimate_harmonic_centrality
from crawlgraph.graph.cohesion import compute_core_numbers
from crawlgraph.graph.communities import find_communities
from crawlgraph.graph.components import compute_bow_tie
from crawlgraph.graph.iteration import IterativeRun, StateStore
from crawlgraph.graph.model import Graph
from crawlgraph.graph.paths import (
    compute_crawl_depth,
    resolve_redirect_chains,
    cluster_url_aliases,
)
from crawlgraph.graph.ranking import hubs_and_authorities, page_rank, trust_rank
from crawlgraph.runtime import settings
from tests.helpers import (
    assert_close,
    assert_same_rows,
    host_edges,
    link,
    markers,
    rows,
    read_table_rows,
    visit,
)
from tests.models import graphs, urls

START_SCHEMA = "url string, trusted boolean"


def make_edge_case_edges():
    """Return edges for two equal-sized cycles, a hub outside any cycle, a chain and random small components."""
    rng = random.Random(0)
    edges = {
        (f"{cycle}{n}", f"{cycle}{(n + 1) % 9}") for cycle in "rs" for n in range(9)
    } | {("s0", "r0"), ("r3", "t0")}
    edges |= {(f"t{n}", f"t{n + 1}") for n in range(8)} | {("i0", "s4")}
    edges |= {edge for n in range(12) for edge in ((f"i{n}", "hub"), ("hub", f"o{n}"))}
    return (
        edges
        | {tuple(f"x{n}" for n in rng.sample(range(40), 2)) for _ in range(40)}
        | {("y", "z"), ("z", "y")}
    )


def build_graph(spark, edges):
    return Graph.from_edges(spark.createDataFrame(sorted(edges), "a string, b string"))


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def edges(request, data_dir):
    """Yield sample or edge-case edges. The latter simulate a large graph with multiple partitions and a sharded hub."""
    if request.param == "supplied":
        yield host_edges(data_dir)
        return
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("crawlgraph.graph.iteration.partitions_for", lambda *_: 6)
        yield make_edge_case_edges() | {("hub", f"o{n}") for n in range(80)}


@pytest.fixture(scope="module")
def graph(spark, edges):
    return build_graph(spark, edges)


def uniform_distribution(seeds, vertices):
    return {vertex: (vertex in seeds) / len(seeds) for vertex in vertices}


def read_normalized_start_urls(data_dir, only_trusted=False):
    raw_urls = [
        row["url"]
        for row in read_table_rows(data_dir, "start_urls")
        if row["trusted"] or not only_trusted
    ]
    return {
        url
        for raw_url in raw_urls
        if (url := urls.normalize(urls.sanitize(raw_url)) or "").startswith("http://")
    }


def depths_and_parents(edges, start_urls):
    depths = graphs.bfs_distances(graphs.successors(edges), start_urls)
    predecessors = graphs.successors(graphs.reverse_edges(edges))
    return [
        (
            url,
            depth,
            min(
                (
                    parent
                    for parent in predecessors[url]
                    if depths.get(parent) == depth - 1
                ),
                default=None,
            ),
        )
        for url, depth in depths.items()
    ]


def test_page_rank(spark, store_dir):
    marker_rows = read_table_rows(store_dir, "stored_markers")
    edges = {
        (r["source"], r["link"])
        for r in marker_rows
        if r["tag"] == "a" and r["link"] not in ("", r["source"])
    }
    pages = {row["source"] for row in marker_rows} | {target for _, target in edges}
    expected = graphs.page_rank(
        dict.fromkeys(edges, 1), uniform_distribution(pages, pages)
    )
    assert_close(dict(rows(queries.page_rank(spark, store_dir))), expected, 1e-3)


def test_page_rank_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr("crawlgraph.runtime.MAX_TASK_ROWS", 100)
    edges = (
        make_edge_case_edges()
        | {("r1", f"leaf{n}") for n in range(200)}
        | {(f"leaf{n}", "r1") for n in range(100)}
    )
    vertices = graphs.undirected_adjacency(edges).keys()
    expected = graphs.page_rank(
        dict.fromkeys(edges, 1), uniform_distribution(vertices, vertices)
    )
    assert_close(dict(rows(page_rank(build_graph(spark, edges)))), expected, 1e-3)


def test_yearly_host_rank(spark, data_dir):
    yearly_links = {
        (
            datetime.fromtimestamp(row["date"], timezone.utc).year,
            row["source"],
            urls.host(row["link"]),
        )
        for row in read_table_rows(data_dir, "stored_markers")
        if row["tag"] == "a"
    }
    weights_by_year = defaultdict(Counter)
    expected = {}
    for year, source, target in yearly_links:
        if target and urls.host(source) not in ("", target):
            weights_by_year[year][urls.host(source), target] += 1
    for year, weights in weights_by_year.items():
        hosts = graphs.undirected_adjacency(weights).keys()
        expected |= {
            (year, host): score
            for host, score in graphs.page_rank(
                weights, uniform_distribution(hosts, hosts)
            ).items()
        }
    assert_close(
        {row[:2]: row[2] for row in rows(queries.yearly_host_rank(spark, data_dir))},
        expected,
        1e-3,
    )


def test_trust_rank_from_sample_start_urls(spark, data_dir):
    edges = host_edges(data_dir)
    hosts = graphs.undirected_adjacency(edges).keys()
    trusted_hosts = hosts & set(
        map(urls.host, read_normalized_start_urls(data_dir, only_trusted=True))
    )
    expected = graphs.page_rank(
        dict.fromkeys(edges, 1), uniform_distribution(trusted_hosts, hosts)
    )
    assert_close(dict(rows(queries.trust_rank(spark, data_dir))), expected, 1e-3)


def test_trust_rank_propagates_along_long_chain_only_to_reachable_hosts(spark):
    edges = make_edge_case_edges() | {(f"t{n}", f"t{n + 1}") for n in range(60)}
    graph = build_graph(spark, edges)
    expected = graphs.page_rank(
        dict.fromkeys(edges, 1),
        uniform_distribution({"r0"}, graphs.undirected_adjacency(edges)),
    )
    assert_close(
        dict(
            rows(
                trust_rank(
                    graph, spark.createDataFrame([("HTTPS://R0/", True)], START_SCHEMA)
                )
            )
        ),
        expected,
        1e-3,
    )
    assert {
        row.trust
        for row in trust_rank(
            graph, spark.createDataFrame([("http://r0", None)], START_SCHEMA)
        ).collect()
    } == {0}


def test_hubs_and_authorities(graph, edges):
    def propagate_scores(scores, directed_edges):
        sums = dict.fromkeys(scores, 0.0)
        for source, target in directed_edges:
            sums[target] += scores[source]
        total = sum(sums.values())
        return {host: value / total for host, value in sums.items()}

    hubs = dict.fromkeys(graphs.undirected_adjacency(edges), 1.0)
    for _ in range(20):
        authorities = propagate_scores(hubs, edges)
        hubs = propagate_scores(authorities, graphs.reverse_edges(edges))
    result = hubs_and_authorities(graph).collect()
    assert_close({row.host: row.hub for row in result}, hubs, 1e-9)
    assert_close({row.host: row.authority for row in result}, authorities, 1e-9)


def test_bow_tie(graph, edges):
    neighbours = graphs.undirected_adjacency(edges)
    successors = graphs.successors(edges)
    reachable = {
        host: graphs.bfs_distances(successors, [host]).keys() for host in neighbours
    }
    wcc = {host: min(graphs.bfs_distances(neighbours, [host])) for host in neighbours}
    scc = {
        host: min(other for other in reachable[host] if host in reachable[other])
        for host in neighbours
    }
    core = min(
        (-size, component_id) for component_id, size in Counter(scc.values()).items()
    )[1]

    def classify_region(host):
        outer_region = "tendril" if wcc[host] == wcc[core] else "disconnected"
        return [[outer_region, "out"], ["in", "core"]][core in reachable[host]][
            host in reachable[core]
        ]

    assert_same_rows(
        compute_bow_tie(graph),
        [(host, wcc[host], scc[host], classify_region(host)) for host in neighbours],
    )


def test_core_numbers(graph, edges):
    neighbours = graphs.undirected_adjacency(edges)
    assert_same_rows(
        compute_core_numbers(graph),
        [(h, len(neighbours[h]), k) for h, k in graphs.core_numbers(edges).items()],
    )


def test_core_numbers_with_many_k_shells(spark):
    rng = random.Random(4)
    sampled_edges = (
        (f"x{int(300 * rng.random() ** 3)}", f"x{rng.randrange(1 + n // 10)}")
        for n in range(3000)
    )
    edges = {(a, b) for a, b in sampled_edges if a != b}
    expected = graphs.core_numbers(edges)
    assert len(set(expected.values())) > 8
    assert_same_rows(
        compute_core_numbers(build_graph(spark, edges)).select("host", "core_number"),
        expected.items(),
    )


def test_state_store_retains_only_latest_states(spark):
    state_store = StateStore(keep=2)
    state_df = spark.range(3)
    saved_paths = []
    for _ in range(4):
        state_df = state_store.save(state_df.selectExpr("id + 1 AS id"))
        saved_paths.append(state_df.inputFiles()[0])
    assert [files.exists(spark, path) for path in saved_paths] == [
        False,
        False,
        True,
        True,
    ]
    assert_same_rows(state_df, [(4,), (5,), (6,)])


def test_iteration_recovers_from_eviction_of_all_cached_blocks(spark, monkeypatch):
    def with_cache_eviction(func):
        def wrapper(*args):
            result = func(*args)
            spark.catalog.clearCache()
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
            return result

        return wrapper

    monkeypatch.setattr(IterativeRun, "cut", with_cache_eviction(IterativeRun.cut))
    monkeypatch.setattr(StateStore, "save", with_cache_eviction(StateStore.save))
    result_df = compute_core_numbers(build_graph(spark, make_edge_case_edges())).select(
        "host", "core_number"
    )
    assert_same_rows(result_df, graphs.core_numbers(make_edge_case_edges()).items())


def test_harmonic_centrality(graph, edges):
    predecessors = graphs.successors(graphs.reverse_edges(edges))
    within_tolerance = []
    for host, *estimates in estimate_harmonic_centrality(graph).collect():
        distances = [
            distance
            for distance in graphs.bfs_distances(predecessors, [host]).values()
            if distance
        ]
        exact = len(distances), sum(1 / distance for distance in distances)
        assert distances or estimates == [0, 0]
        within_tolerance.append(
            all(
                abs(estimate - value) <= max(1, value / 10)
                for estimate, value in zip(estimates, exact)
            )
        )
    assert len(within_tolerance) == len(graphs.undirected_adjacency(edges))
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_communities_are_connected_with_modularity_near_sequential_louvain(
    graph, edges
):
    result = rows(find_communities(graph))
    labels = {host: label for host, label, _ in result}
    internal_adjacency = graphs.undirected_adjacency(
        {(a, b) for a, b in edges if labels[a] == labels[b]}
    )
    communities = {
        label: graphs.bfs_distances(internal_adjacency, [label])
        for label in set(labels.values())
    }
    assert_same_rows(
        result,
        [
            (host, min(members), len(members))
            for members in communities.values()
            for host in members
        ],
    )
    assert graphs.modularity(edges, labels) >= 0.85 * graphs.modularity(
        edges, graphs.louvain(edges)
    )


@pytest.mark.parametrize(
    "seed, vertices, draws", [(1, 600, 6000), (2, 400, 700), (3, 120, 3000)]
)
def test_community_modularity_on_random_graphs(spark, seed, vertices, draws):
    rng = random.Random(seed)
    edges = {
        tuple(f"x{n}" for n in rng.sample(range(vertices), 2)) for _ in range(draws)
    }
    labels = dict(
        rows(find_communities(build_graph(spark, edges)).select("host", "community"))
    )
    assert graphs.modularity(edges, labels) >= 0.85 * graphs.modularity(
        edges, graphs.louvain(edges)
    )


def test_communities_are_independent_of_partitioning(spark):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5}
    ):
        partitioned_graph = build_graph(spark, make_edge_case_edges())
    assert_same_rows(
        find_communities(partitioned_graph),
        find_communities(build_graph(spark, make_edge_case_edges())),
    )


def test_crawl_depth(spark, store_dir):
    edges = {
        (row["source"], row["link"] or row["extras"])
        for row in read_table_rows(store_dir, "stored_markers")
        if row["tag"]
        in (
            ("a", "area")
            if row["link"]
            else ("301", "302", "303", "307", "308") if row["extras"] else ()
        )
    }
    assert_same_rows(
        queries.crawl_depth(spark, store_dir),
        depths_and_parents(edges, read_normalized_start_urls(store_dir)),
    )


def test_crawl_depth_traverses_long_chains_in_few_iterations(spark, monkeypatch):
    chain = [f"http://a.test/{day}" for day in range(2000)]
    cut_calls = []
    original_cut = IterativeRun.cut
    monkeypatch.setattr(
        IterativeRun, "cut", lambda *args: cut_calls.append(1) or original_cut(*args)
    )
    edges = {
        edge
        for a, b in zip(chain, chain[1:])
        for edge in ((a, b), (b, a), (b, chain[0]))
    }
    edges |= {(page, f"{page}/leaf{n}") for page in chain[::50] for n in range(20)}
    edges |= {
        (chain[300], chain[900]),
        (chain[1500], "detour"),
        ("detour", chain[1502]),
        ("ring", "gnir"),
        ("gnir", "ring"),
    }
    result_df = compute_crawl_depth(
        markers(spark, [link(*edge) for edge in edges]),
        spark.createDataFrame([(chain[0], None)], START_SCHEMA),
    )
    assert_same_rows(result_df, depths_and_parents(edges, chain[:1]))
    assert len(cut_calls) <= 20


@pytest.mark.parametrize(("length", "width", "items"), [(2000, 3, 0), (900, 10, 10)])
def test_crawl_depth_traverses_pagination_in_few_iterations(
    spark, monkeypatch, length, width, items
):
    pages = [f"http://a.test/{page}" for page in range(length)]
    cut_calls = []
    original_cut = IterativeRun.cut
    monkeypatch.setattr(
        IterativeRun, "cut", lambda *args: cut_calls.append(1) or original_cut(*args)
    )
    edges = {
        (page, target)
        for n, page in enumerate(pages)
        for target in pages[max(n - width, 0) : n + width + 1]
    }
    edges |= {
        (page, f"{page}/{item}")[::direction]
        for page in pages
        for item in range(items)
        for direction in (1, -1)
    }
    start_urls_df = spark.createDataFrame([(pages[0], None)], START_SCHEMA)
    result_df = compute_crawl_depth(
        markers(spark, [link(*edge) for edge in edges]), start_urls_df
    )
    assert_same_rows(result_df, depths_and_parents(edges, pages[:1]))
    assert len(cut_calls) <= 20


def test_long_redirect_chains_and_loops(spark):
    chain = [visit(f"c{n}", 0, "301", f"c{n - 1}") for n in range(1, 701)]
    chain_with_loop = [
        visit(f"l{n}", 0, "308", f"l{n + 1 if n < 99 else 36}") for n in range(100)
    ]
    markers_df = markers(spark, [*chain, *chain_with_loop, visit("c0", 0, "404")])
    expected = [(f"c{n}", "resolved", "c0", n, "404") for n in range(1, 701)]
    assert_same_rows(
        resolve_redirect_chains(markers_df),
        expected + [(f"l{n}", "loop", None, None, None) for n in range(100)],
    )
    clusters = [
        (f"{prefix}{n}", f"{prefix}0", size)
        for prefix, size in (("c", 701), ("l", 100))
        for n in range(size)
    ]
    assert_same_rows(cluster_url_aliases(markers_df), clusters)
