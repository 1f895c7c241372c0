"""Test URL rules, and check the language models against direct n-gram counts. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from importlib.resources import files
from statistics import mean

import numpy as np
import pytest

from crawlgraph.llm import queries
from crawlgraph.llm.markov import train_markov_models, log_likelihood_ratios
from crawlgraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    fit_platt_scaling,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import run_duckdb_query, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"


def mean_log_likelihood(training_texts, string, order):
    def extract_ngrams(text):
        symbols = ["begin"] * order + list(text.encode()) + ["end"]
        return [
            ([tuple(symbols[i - n : i]) for n in range(order + 1)], symbols[i])
            for i in range(order, len(symbols))
        ]

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    log_probs = []
    for contexts, symbol in extract_ngrams(string):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return mean(log_probs)


def test_log_likelihood_ratios_match_witten_bell_reference(spark):
    accepted = ["banana", "bandana", ""]
    rejected = ["cabana", "añana"]
    unseen = ["ban", "zzz", "ñ", "nanana"]
    examples = [(text, text in rejected) for text in accepted + rejected]
    models = train_markov_models(
        spark.createDataFrame(examples, "string string, rejected boolean"), 3
    )
    strings = accepted + rejected + unseen
    actual = dict(
        rows(
            log_likelihood_ratios(
                spark.createDataFrame(
                    zip(strings, strings), "key string, string string"
                ),
                models,
            )
        )
    )
    expected = {
        text: mean_log_likelihood(rejected, text, 3)
        - mean_log_likelihood(accepted, text, 3)
        for text in strings
    }
    assert actual == pytest.approx(expected, abs=1e-7)


def test_platt_scaling_recovers_logistic_curve():
    scores = np.linspace(-2, 2, 41)
    positives = 10**5 / (1 + np.exp(1 - 3 * scores))
    assert fit_platt_scaling(scores, positives, 10**5 - positives) == pytest.approx(
        (3, -1), abs=1e-3
    )


def test_models_generalize_rules_to_unlisted_hosts(spark):
    rng = random.Random(0)
    words = {
        False: ["garden", "library", "recipe", "history", "news"],
        True: ["casino", "pills", "win", "xxx", "news"],
    }

    def make_url(is_bad, suffix):
        return "https://{}-{}.{}/{}/{}".format(
            *rng.choices(words[is_bad], k=2), suffix, *rng.choices(words[is_bad], k=2)
        )

    listed_pages = [
        (None, make_url(n % 3 == 0, "bad" if n % 3 == 0 else "good"))
        for n in range(900)
    ]
    pages_df = spark.createDataFrame(
        listed_pages + [(n, make_url(n % 2 == 1, "test")) for n in range(200)],
        PAGE_SCHEMA,
    )
    results = (
        classify_urls(pages_df, [Rule(ALLOW, "good"), Rule(BLOCK, "bad")])
        .where("rule IS NULL")
        .collect()
    )
    assert mean((row.verdict == BLOCK) == (row.id % 2 == 1) for row in results) >= 0.97
    assert all(
        (row.verdict == BLOCK) == (row.block_probability > 0.5) for row in results
    )


def test_rules_handle_edge_case_urls(spark):
    cases = [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        ("http://EXAMPLE.org", "example.org", "", None),
        ("http://example.org?x=/es/", "example.org", "", None),
        ("http://org/", "org", "/", "org/"),
        ("http://É.Example.ORG/es/a?b#c", "É.example.org", "/es/a", "example.org/es/"),
        ("x://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("http://example.org/ES/#/es/", "example.org", "/ES/", "org/"),
        ("http://example.org:80/en/12", "example.org:80", "/en/12", None),
        (
            "a\n://example.org/en/1\n://b.com/de/",
            "example.org",
            "/en/1\n://b.com/de/",
            "example.org/en/1",
        ),
        ("http://a.com/de/" + "é" * 50_000, "a.com", "/de/" + "é" * 50_000, "com/de/"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(1, case[0]) for case in cases * 2], PAGE_SCHEMA)
    )
    results = rows(classify_urls(pages_df, queries.URL_RULES))
    assert_same_rows([row[1:4] for row in results], [case[1:] for case in cases * 2])
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES}
    assert all(row[4] in verdicts.get(row[3], {ALLOW, BLOCK}) for row in results)


@pytest.mark.parametrize("urls", [[], ["http://a.test/", "http://a.bad/"]])
def test_only_rules_block_without_examples_of_both_classes(spark, urls):
    result_df = classify_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA), [Rule(BLOCK, "bad")]
    )
    assert_same_rows(
        result_df.select("id", "verdict"), [(0, ALLOW), (1, BLOCK)][: len(urls)]
    )


def test_rule_verdicts_match_sql_on_corpus(spark, data_dir):
    sql = (files("crawlgraph.llm") / "sql" / "url_rule_verdicts.sql").read_text("utf-8")
    actual = [
        (*row[:4], row[3] and row[4])
        for row in rows(queries.url_verdicts(spark, data_dir))
    ]
    assert_same_rows(actual, run_duckdb_query(sql, data_dir, "pages"))
