"""The learned models: held-out accuracy on planted structure, and no use of what they must not know."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlgraph.graph.model import build_host_link_graph
from crawlgraph.learning import link_prediction, queries
from crawlgraph.learning.changes import forecast_changes
from crawlgraph.learning.embeddings import embed_hosts
from crawlgraph.learning.link_prediction import predict_links
from crawlgraph.learning.spam import classify_spam_hosts
from crawlgraph.learning.topics import anchor_topics
from tests.helpers import (
    assert_close,
    assert_same_rows,
    host_edges,
    link,
    markers,
    rows,
    visit,
)
from tests.models import graphs

LABEL_SCHEMA = "host string, reviewer string, is_spam boolean"
MONTH_SECONDS = 30 * 86400


def compute_auc(labelled_scores):
    return graphs.auc(
        *(
            [score for label, score in labelled_scores if label is side]
            for side in (True, False)
        )
    )


def is_held_out(host):
    return zlib.crc32(host.encode()) % 4 == 0


def test_spam_scores_generalize_and_ignore_test_labels(spark, tmp_path):
    pick = random.Random(0)
    is_spam = {f"h{n}": n < 80 for n in range(300)}
    store = markers(
        spark,
        [
            link(f"http://{host}", f"http://h{pick.randrange(100 if spam else 300)}")
            for host, spam in is_spam.items()
            for _ in range(6)
        ],
    )
    runs = []
    for flip in (False, True):
        labels = [
            (host, "desk", spam != (flip and is_held_out(host)))
            for host, spam in is_spam.items()
        ]
        runs.append(
            classify_spam_hosts(
                store, spark.createDataFrame(labels, LABEL_SCHEMA), f"{tmp_path}/{flip}"
            )
        )
    held_out = [
        (row.label, row.score)
        for row in runs[0].rows.collect()
        if is_held_out(row.host)
    ]
    assert runs[0].auc == pytest.approx(compute_auc(held_out))
    assert runs[0].auc > 0.8
    assert_close(*(dict(rows(run.rows.select("host", "score"))) for run in runs), 1e-12)


def test_verdicts_go_by_majority_and_one_class_scores_evenly(spark, tmp_path):
    votes = [
        ("tie", "x", True),
        ("tie", "x", True),
        ("tie", "y", False),
        ("open", "x", None),
        ("uncrawled", "x", False),
    ]
    votes += [("spam", "x", True), ("spam", "x", False), ("spam", "y", True)]
    store = markers(
        spark,
        [
            visit(url)
            for url in ("http://tie", "http://open:80/a", "http://spam", "mailto:x")
        ],
    )
    result = classify_spam_hosts(
        store, spark.createDataFrame(votes, LABEL_SCHEMA), f"{tmp_path}/model"
    )
    labelled = ("spam", "test" if is_held_out("spam") else "train", True, 0.5)
    assert_same_rows(
        result.rows,
        [("tie", "unlabelled", None, 0.5), ("open", "unlabelled", None, 0.5), labelled],
    )
    assert result.auc is None


def test_change_forecasts_generalize_and_use_only_the_past(spark, tmp_path):
    pick, history, changed = random.Random(0), [], {}
    for number in range(200):
        page = f"http://h{number % 20}/{number}"
        rate = pick.random()
        version = 0
        for month in range(10):
            changed[page, month * MONTH_SECONDS] = pick.random() < rate
            version += changed[page, month * MONTH_SECONDS]
            history += [
                visit(page, month * MONTH_SECONDS),
                link(page, f"v{version}", month * MONTH_SECONDS),
            ]
    cutoff = 8 * MONTH_SECONDS
    forecast = forecast_changes(markers(spark, history), cutoff, f"{tmp_path}/real")
    result = rows(forecast.rows)
    assert {row[:2]: row[2] for row in result} == {
        key: value for key, value in changed.items() if key[1] >= cutoff
    }
    assert forecast.auc == pytest.approx(compute_auc([row[2:] for row in result]))
    assert forecast.auc > 0.7

    other_future = [
        row for row in history if row[0] < cutoff or (row[0] == cutoff and not row[4])
    ]
    blind = rows(
        forecast_changes(markers(spark, other_future), cutoff, f"{tmp_path}/blind").rows
    )
    assert_close(
        {row[0]: row[3] for row in blind},
        {row[0]: row[3] for row in result if row[1] == cutoff},
        1e-9,
    )


def test_predicted_links_beat_popularity_and_use_only_the_past(spark):
    pick = random.Random(0)
    links = [
        link(f"http://h{host}", f"http://h{host // 20 * 20 + pick.randrange(20)}", date)
        for host in range(300)
        for date in range(8)
    ]
    predictions = predict_links(markers(spark, links), cutoff=6)
    assert predictions.hits > 2 * predictions.in_degree_hits
    assert predictions.rows.count() == 3000
    assert_same_rows(
        predict_links(markers(spark, [row for row in links if row[0] < 6]), 6).rows,
        predictions.rows,
    )


def test_each_linking_host_gets_its_ten_best_new_targets(spark, store_dir):
    known = host_edges(store_dir, before=queries.TRAINING_CUTOFF)
    hosts = graphs.undirected_adjacency(known).keys()
    lists = defaultdict(list)
    for source, *prediction in sorted(
        rows(queries.host_link_prediction(spark, store_dir))
    ):
        lists[source].append(prediction)
    for source, linked in graphs.successors(known).items():
        candidates, predicted = hosts - linked - {source}, lists.pop(source, [])
        assert [rank for rank, _, _ in predicted] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({target for _, target, _ in predicted} & candidates) == len(
            predicted
        )
        assert all(one[2] >= other[2] for one, other in itertools.pairwise(predicted))
    assert not lists


def test_linked_hosts_get_similar_vectors(spark, data_dir):
    neighbours = graphs.undirected_adjacency(host_edges(data_dir))
    vectors = {
        host: np.array(vector)
        for host, vector in rows(queries.host_embeddings(spark, data_dir))
    }
    assert vectors.keys() == neighbours.keys()
    assert all(
        len(vector) == 32 and np.isclose(vector @ vector, 1)
        for vector in vectors.values()
    )
    assert (
        compute_auc(
            [
                (b in neighbours[a], vectors[a] @ vectors[b])
                for a, b in itertools.combinations(vectors, 2)
            ]
        )
        >= 0.8
    )
    for host, vector in rows(queries.host_embeddings(spark, data_dir)):
        assert np.allclose(vector, vectors[host], atol=1e-9)


def test_a_single_edge_still_gives_unit_vectors(spark):
    vectors = embed_hosts(
        build_host_link_graph(markers(spark, [link("http://a", "http://b")]))
    ).collect()
    assert [np.linalg.norm(row.embedding) for row in vectors] == pytest.approx([1, 1])


def test_topics_separate_planted_themes(spark):
    pick = random.Random(0)
    themes = [
        ["bread", "flour", "yeast", "oven"],
        ["violin", "cello", "flute", "opera"],
        ["звезда", "орбита", "комета"],
    ]
    store = [
        link(
            f"http://from{user}",
            f"http://h{host}",
            extras=f"Click here: {' '.join(pick.sample(themes[host % 3], 2))}",
        )
        for host in range(90)
        for user in range(4)
    ]
    result = {
        row.host: row
        for row in anchor_topics(
            markers(spark, [*store, link("http://a", "http://mute")]), 6
        ).collect()
    }
    mute = result.pop("mute")
    assert (mute.terms, mute.topic, mute.topic_mix) == (0, None, [1 / 6] * 6)
    assert all(sum(row.topic_mix) == pytest.approx(1) for row in result.values())
    assert all(
        row.topic_terms.split()[0] in themes[int(host[1:]) % 3]
        for host, row in result.items()
    )
    assert Counter(row.topic for row in result.values()).most_common(3)[-1][1] >= 15


def test_every_word_counts_however_many_there_are(spark):
    words = [
        "".join(letters) for letters in itertools.product("bcdfgjkmpqvxz", repeat=4)
    ][:25_000]
    store = [
        link("http://from", f"http://h{n}", extras=" ".join(words[n::1000]))
        for n in range(1000)
    ]
    result = anchor_topics(
        markers(spark, store), topics=2, buckets=4096, passes=1
    ).collect()
    assert [(row.terms, row.topic is not None) for row in result] == [(25, True)] * 1000


def predictions(spark, monkeypatch, edges, weights):
    monkeypatch.setattr(
        link_prediction,
        "_learn_weights",
        lambda *_: dict(zip(link_prediction.FEATURES, weights)),
    )
    return predict_links(
        markers(spark, [link(f"http://{a}", f"http://{b}") for a, b in edges]), 1
    ).rows


@pytest.mark.parametrize("weights", [(0.02, 0.01, 3.0), (0.0, 0.0, 1.0)])
def test_predictions_are_the_best_of_all_pairs(spark, monkeypatch, weights):
    pick = random.Random(0)
    edges = {tuple(f"h{n}" for n in pick.sample(range(300), 2)) for _ in range(350)}
    for hub, size in enumerate((20, 41, 66, 120, 150, 200)):
        edges |= {
            (f"hub{hub}", f"h{n}")[:: pick.choice([1, -1])]
            for n in pick.sample(range(300), size)
        }
    neighbours = graphs.undirected_adjacency(edges)
    in_degree = Counter(target for _, target in edges)

    def score(source, target):
        introductions = sum(
            1 / len(neighbours[broker])
            for broker in neighbours[source] & neighbours[target]
        )
        return np.dot(
            weights,
            [math.log1p(in_degree[target]), (target, source) in edges, introductions],
        )

    found = defaultdict(list)
    for source, _, target, value in sorted(
        rows(predictions(spark, monkeypatch, edges, weights))
    ):
        assert value == pytest.approx(score(source, target), abs=1e-7)
        found[source].append(value)
    for source, linked in graphs.successors(edges).items():
        best = sorted(
            (score(source, target) for target in neighbours.keys() - linked - {source}),
            reverse=True,
        )
        assert found[source] == pytest.approx(best[:10], abs=1e-7)


def test_the_neighbours_of_hubs_are_not_all_paired(spark, monkeypatch):
    counts, listed = [], link_prediction._listed

    def counted(*given):
        counts.append(listed(*given).count())
        return listed(*given)

    monkeypatch.setattr(link_prediction, "_listed", counted)
    edges = {(f"h{n}", hub) for n in range(3000) for hub in ("hub", f"hub{n % 3}")}
    assert predictions(spark, monkeypatch, edges, (0.5, 1.0, 3.0)).count() == 30_000
    assert sum(counts) < 3000**2 / 10


def test_the_saved_reports_show_useful_models_on_the_largest_tables(spark, tmp_path):
    def report(query):
        query(
            spark,
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
            folder=f"{tmp_path}/{query.__name__}",
        )
        return spark.read.json(f"{tmp_path}/{query.__name__}/report").first()

    assert report(queries.spam_host_classifier).auc >= 0.7
    assert report(queries.page_change_forecast).auc >= 0.65
    links = report(queries.host_link_prediction)
    assert links.hits > links.in_degree_hits
