"""Test PII detection against reference regexes and injected spans. All names, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlgraph.llm import gazetteers, queries
from crawlgraph.llm.label_model import estimate_accuracies, posterior
from crawlgraph.llm.personal_data import detect_personal_data, redact, train_span_model
from crawlgraph.llm.span_labelers import KINDS, candidates
from tests.helpers import rows, read_table_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(numbers):
    return (
        sum(numbers[::-2])
        + sum(sum(digits(str(2 * number))) for number in numbers[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(digits(text)) <= 19 and passes_luhn_check(digits(text)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_pii_sample(seed, names):
    """Return (sentence, span text, PII kind) for a single-span sample. The kind is None for hard negatives."""
    rng = random.Random(seed)

    def fill_digits(template):
        return re.sub("#", lambda _: rng.choice("12345678"), template)

    key = "".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(16))
    prefix, value, kind = rng.choice(
        [
            ("please call", fill_digits("(###) 555-####"), "phone"),
            ("or try", fill_digits("###-555-####"), "phone"),
            ("write to", fill_digits("user## [at] example [dot] org"), "email"),
            ("or mail", fill_digits("user## at example dot co dot uk"), "email"),
            ("the login from", fill_digits("2001:db8:###::#a#"), "ip"),
            ("my card", fill_digits("4### #### #### ####"), "card"),
            ("with ssn", fill_digits("1##-##-####"), "ssn"),
            ("set password =", key, "secret"),
            ("who lives at", fill_digits("## Maple Grove Road"), "address"),
            ("was born on", fill_digits("1#.0#.19##"), "birth_date"),
            ("pay to account", "DE89 3704 0044 0532 0130 00", "iban"),
            ("was treated by", rng.choice(names), "name"),
            (
                "we flew into",
                rng.choice(["New Harbor", "North Quay", "Granite Lake"]),
                None,
            ),
            ("see commit", key, None),
            ("in version", fill_digits("#.#.9##.####"), None),
            ("last updated", fill_digits("20##-0#-1#"), None),
            ("the scores were", fill_digits("## ## ## ## ## ## ## ## ## ## ##"), None),
        ]
    )
    before, after = (
        " ".join(rng.choices("so then it all went on as ever".split(), k=5))
        for _ in range(2)
    )
    return f"{before} {prefix} {value} {after}", value, kind


@pytest.fixture(scope="module")
def model(spark):
    names = [
        f"{given_name.title()} Oak{given_name[::-1]}"
        for given_name in sorted(gazetteers.GIVEN_NAMES)
    ]
    return train_span_model(
        documents(spark, [make_pii_sample(seed, names)[0] for seed in range(1500)])
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( é😀0",
                "1.",
                "255.",
                "256",
                "x@y.z",
                "+1 ",
                "4111 1111 ",
                "1" * 8,
                "0000",
            ]
        )
    )
)
def test_rule_spans_match_reference_regexes(fragments):
    (spans,) = candidates(pa.array(["".join(fragments)]))
    assert [
        (KINDS[s.kind].name, s.start, s.end) for s in sorted(spans) if s.by_rule
    ] == find_rule_spans("".join(fragments))


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    start_time = time.monotonic()
    texts = [
        chunk * 300_000 + " a@b.cd 1.2.3.4 x [at] y.z Abc Def"
        for chunk in ("a", "0", "1 ", "a.", "Aa", "-")
    ]
    assert all(
        sum(span.by_rule for span in spans) == 2
        for spans in candidates(pa.array(texts))
    )
    assert time.monotonic() - start_time < 30


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.6, 0.6, 0.65, 0.85])
    true_labels = rng.choice([1, -1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    is_positive = true_labels.ravel() > 0
    weighted_vote = posterior(votes, estimated) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == is_positive)
        > np.mean(majority_vote == is_positive) + 0.05
    )


def test_detects_held_out_spans_even_when_all_labelers_abstain(spark, model):
    cases = [
        make_pii_sample(seed, ["Ysolde Quarrin", "Tobrek Vashti", "Ilmari Dunmow"])
        for seed in range(5000, 5600)
    ]
    docs_df = documents(spark, [text for text, _, _ in cases])
    predictions = rows(
        docs_df.orderBy("doc_id").select(detect_personal_data("text", model))
    )
    correct = {}
    for (text, value, kind), (spans,) in zip(cases, predictions):
        expected = [(kind, value)] if kind else []
        correct.setdefault(kind, []).append(
            [(span[0], text[span[1] : span[2]]) for span in spans] == expected
        )
    assert {
        kind: np.mean(results)
        for kind, results in correct.items()
        if np.mean(results) < 0.95
    } == {}
    ((unlabeled_span,),) = candidates(pa.array(["was treated by Ysolde Quarrin"]))
    assert not any(unlabeled_span.votes)


def test_adjacent_numbers_are_redacted_separately(spark, model):
    texts = [
        "call +1 (843) 555-7672 170.106.47.218",
        "card 4111111111111111 5500005555555559 then",
        "look at a.org",
    ]
    redacted_df = (
        documents(spark, texts).orderBy("doc_id").select(redact("text", model))
    )
    assert rows(redacted_df) == [
        ("call <PHONE> <IP>",),
        ("card <CARD> <CARD> then",),
        (texts[2],),
    ]


def test_redaction_uses_code_point_offsets_and_merges_overlapping_spans(spark, model):
    texts = [
        "😀 é a@b.cd, +1 1.2.3.4 55555 end",
        "please call (123) 555-1234.",
        None,
        "nothing",
    ]
    redacted_df = (
        documents(spark, texts).orderBy("doc_id").select(redact("text", model))
    )
    assert rows(redacted_df) == [
        ("😀 é <EMAIL>, <PHONE> end",),
        ("please call <PHONE>.",),
        ("",),
        ("nothing",),
    ]


def test_pseudonyms_are_deterministic_per_value_and_key(spark, model):
    texts = [
        "mail Ann@b.cd",
        "mail ann@B.cd",
        "mail bo@b.cd",
        "card 4111111111111111",
        "card 4111-1111-1111-1111",
    ]
    redacted_cols = (redact("text", model, key=letter * 16) for letter in (b"a", b"b"))
    _, with_key_a, with_key_b = zip(
        *sorted(
            rows(
                documents(spark, texts).repartition(4).select("doc_id", *redacted_cols)
            )
        )
    )
    assert all(
        re.fullmatch("(mail <EMAIL|card <CARD):[0-9a-f]{20}>", text)
        for text in with_key_a
    )
    assert list(map(with_key_a.index, with_key_a)) == [0, 0, 2, 3, 3] and set(
        with_key_a
    ).isdisjoint(with_key_b)
    with pytest.raises(ValueError):
        redact("text", model, key=b"")


def test_duplicate_documents_do_not_change_model(spark):
    texts = [make_pii_sample(seed, ["Mary Oak"])[0] for seed in range(60)]
    baseline, with_duplicates = (
        train_span_model(documents(spark, corpus))
        for corpus in (texts, texts + texts[:2] * 200)
    )
    assert all(np.array_equal(*pair) for pair in zip(baseline, with_duplicates))


def assert_detects_rule_spans(spark, data_dir):
    result = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, str(data_dir)).collect()
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = find_rule_spans(text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        assert list(result[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in result[doc_id].spans.split(",") if span in expected_spans
        ] == expected_spans
    return result, texts


def test_personal_data_spans_query_detects_corpus_pii(spark, data_dir):
    result, texts = assert_detects_rule_spans(spark, data_dir)
    clean_doc_ids = [
        doc_id for doc_id, text in texts.items() if not re.search("[0-9@]", text or "")
    ]
    assert np.mean([result[doc_id].spans == "" for doc_id in clean_doc_ids]) > 0.99
    # No rule covers access tokens, so only the learned model can find them.
    tokens_found = [
        f"secret:{match.start(1)}:{match.end(1)}" in result[doc_id].spans.split(",")
        for doc_id, text in texts.items()
        for match in re.finditer('"([0-9a-fA-F]{40})"', text or "")
    ]
    assert tokens_found and np.mean(tokens_found) >= 0.95


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [*EDGE_CASE_TEXTS, *["+4 111 111 111 111 111"] * 2, "word " * 10**6 + "z@y.x"],
    ],
)
def test_handles_edge_case_and_empty_inputs(spark, tmp_path, texts):
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "kind", F.lit(1)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_detects_rule_spans(spark, tmp_path)
