"""Toxicity scoring by multiple-instance learning: document labels train a model that locates toxic sentences.

A sentence's features (*cues*) are its words and their prefix stems (``idio*``), which let the model
generalize from one form of a word to the others. The model itself is implemented in :mod:`noisy_or`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.llm import noisy_or, ragged
from crawlgraph.llm.texts import (
    Words,
    classify_bytes,
    factorize,
    first_true,
    is_any_of,
    map_texts,
    chunk_slices,
    lookup_indices,
    split_words,
    sanitize_text,
)
from crawlgraph.runtime import staged

THRESHOLD = 0.3
SCORE_TYPE = "struct<score: double, n_sentences: long, offending: array<struct<start: long, end: long, score: double>>>"

_STEM_LENGTHS = (4, 5, 6, 7)
# Per-feature counts: total occurrences, and the texts in each class that contain it at least once and at least twice.
_COUNT_COLUMNS = ("hits", "toxic_once", "clean_once", "toxic_twice", "clean_twice")
# A feature is a candidate if it is this many times as frequent in toxic texts as in clean ones (G-test, p < 0.01).
_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 6.63
# Unless p < 0.001, it must also occur in this many toxic texts that the high-confidence features miss.
_HIGH_CONFIDENCE_G_STATISTIC = 10.83
_MIN_FALSE_NEGATIVES = 2
_PENALTY = 1.0
# Penalize stems more: when a word and a stem explain the labels equally well, the word is the safer feature.
_STEM_PENALTY = 1.2
# A text is oversized if it exceeds this multiple of the median length.
_OVERSIZED_THRESHOLD = 200

_STOP, _BLANK, _BREAK = 1, 2, 3
_SENTENCE_BOUNDARY_CHARS = ".!?…", " \t\"')”", "\n\r。！？"


class ToxicityModel(NamedTuple):
    """Feature weights, and the link function that maps summed weights to probabilities."""

    weights: dict[str, float]
    link: noisy_or.Link


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 50_000,
    max_hits: int = 1_000_000,
) -> ToxicityModel:
    """Train a sentence-level model from the binary document labels in ``labels_df``.

    The model is fitted on a hash-based sample of at most ``max_rows`` labelled ids. If the sample has more than
    ``max_hits`` occurrences of candidate features, oversized texts are dropped first and the rest are then
    downsampled. Null labels and ids are ignored. Texts are deduplicated and their labels averaged. Without examples
    of both classes, such as on empty input, the model has no features and gives every text the same score.
    """
    valid_labels_df = labels_df.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    ).dropna()
    sample_df = (
        valid_labels_df.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs_df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(F.broadcast(sample_df), "id")
    with staged(
        texts.groupBy(sanitize_text("text").alias("text")).agg(
            F.avg("label").alias("label")
        )
    ) as examples_df:
        while True:
            with staged(_select_candidate_features(examples_df)) as candidates_df:
                excess_ratio = (
                    candidates_df.agg(F.sum("hits")).first()[0] or 0
                ) / max_hits
                if excess_ratio <= 1:
                    return _fit(examples_df, candidates_df.toArrow().sort_by("cue"))
            examples_df = _downsample_examples(examples_df, excess_ratio)


def toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = THRESHOLD
) -> Column:
    """Score each text in full, returning a struct of ``score``, ``n_sentences`` and the ``offending`` sentences.

    Offending sentences are those that reach ``threshold``, or the highest-scoring ones if the text reaches it
    only in aggregate. ``start`` and ``end`` are 0-based code point offsets from the first word to the end of the
    last (exclusive). A null or empty text has no sentences and gets the model's minimum score, and length alone
    never increases a score. The result is a column expression, so it preserves all rows and columns, including
    duplicates, and works on empty input.
    """
    features = pa.array(list(model.weights), pa.string())
    weights = np.array([*model.weights.values(), 0.0])
    return map_texts(
        text, partial(_score, features, weights, model.link, threshold), SCORE_TYPE
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicate rows."""
    return docs_df.where(toxicity(text_column, model, threshold)["score"] < threshold)


def _downsample_examples(examples_df: DataFrame, excess_ratio: float) -> DataFrame:
    """Drop oversized texts, which have only one label for very many hits. If there are none, downsample by hash."""
    size = F.octet_length("text")
    median_size, max_size = examples_df.agg(
        F.percentile_approx(F.nullif(size, F.lit(0)), 0.5), F.max(size)
    ).first()
    if max_size > _OVERSIZED_THRESHOLD * median_size:
        return examples_df.where(size <= _OVERSIZED_THRESHOLD * median_size)
    return examples_df.where(
        F.pmod(F.xxhash64("text", F.lit(excess_ratio)), F.lit(math.ceil(excess_ratio)))
        == 0
    )


def _sentence_offsets(texts: pa.Array, words: Words) -> np.ndarray:
    """Group words into sentences, which end at a line break or at terminal punctuation not directly before a word."""
    data, _ = ragged.to_byte_buffers(texts)
    classes = classify_bytes(
        data,
        lambda chars: first_true(
            *(is_any_of(chars, char_set) for char_set in _SENTENCE_BOUNDARY_CHARS)
        ),
    )
    ends = np.flatnonzero(
        (classes[:-1] == _BREAK) | (classes[:-1] == _STOP) & (classes[1:] == _BLANK)
    )
    return np.union1d(np.searchsorted(words.starts, ends), words.offsets)


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a row of feature ids per word, and the distinct features. The id is -1 for stems longer than the word."""
    stems = [
        pc.utf8_replace_slice(vocabulary, length, 2**31 - 1, "*")
        for length in _STEM_LENGTHS
    ]
    feature_ids, features = factorize(pa.concat_arrays([vocabulary, *stems]))
    long_enough = pc.utf8_length(vocabulary).to_numpy()[:, None] >= (0, *_STEM_LENGTHS)
    return (
        np.where(
            long_enough, feature_ids.reshape(1 + len(stems), len(vocabulary)).T, -1
        ),
        features,
    )


def _lookup_feature_ids(vocabulary: pa.Array, known_features: pa.Array) -> np.ndarray:
    """Return feature ids like :func:`_extract_features`, but as indices into ``known_features``."""
    feature_ids, features = _extract_features(vocabulary)
    return np.append(lookup_indices(features, known_features), -1)[feature_ids]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk])
            vocab_feature_ids, features = _extract_features(words.vocabulary)
            word_feature_ids = vocab_feature_ids[words.codes]
            hits = np.sort(
                (
                    ragged.offsets_to_row_indices(words.offsets)[:, None] << 32
                    | word_feature_ids
                )[word_feature_ids >= 0]
            )
            run_starts = np.flatnonzero(np.diff(hits, prepend=-1))
            feature_ids, toxic = (
                hits[run_starts] & 0xFFFFFFFF,
                batch["label"][chunk].to_numpy()[hits[run_starts] >> 32],
            )
            term_freqs = np.diff(run_starts, append=len(hits))
            count_arrays = (
                term_freqs,
                toxic,
                1 - toxic,
                toxic * (term_freqs > 1),
                (1 - toxic) * (term_freqs > 1),
            )
            sums = (
                np.bincount(feature_ids, counts, len(features)).astype(float)
                for counts in count_arrays
            )
            yield pa.record_batch([features, *sums], ["cue", *_COUNT_COLUMNS])


def _select_candidate_features(examples_df: DataFrame) -> DataFrame:
    """Return the features that are significantly more frequent in toxic texts, with their G statistic and hit count."""
    total_toxic, total_clean = (
        total or 0.0
        for total in examples_df.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    )
    partial_counts_df = examples_df.mapInArrow(
        _count_features,
        ", ".join(["cue string", *(f"{name} double" for name in _COUNT_COLUMNS)]),
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    def entropy(*counts: Column) -> Column:
        return -sum(
            F.when(
                count > 0, count * F.log(F.try_divide(count, sum(counts)))
            ).otherwise(0)
            for count in counts
        )

    def g_statistic(toxic: Column, clean: Column) -> Column:
        conditional_entropy = entropy(toxic, clean) + entropy(
            total_toxic - toxic, total_clean - clean
        )
        exceeds_min_lift = toxic * total_clean > _MIN_LIFT * clean * total_toxic
        return F.when(
            exceeds_min_lift,
            2 * (entropy(F.lit(total_toxic), F.lit(total_clean)) - conditional_entropy),
        )

    g = F.greatest(
        *(
            g_statistic(F.col(f"toxic_{suffix}"), F.col(f"clean_{suffix}"))
            for suffix in ("once", "twice")
        )
    )
    return counts_df.select("cue", "hits", g.alias("g")).where(
        F.col("g") >= _MIN_G_STATISTIC
    )


def _encode_feature_hits(features: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's feature hits, packed as ``(sentence index within the text << 32) | feature id``."""
    words = split_words(texts)
    sentence_offsets = _sentence_offsets(texts, words)
    feature_ids = _lookup_feature_ids(words.vocabulary, features)[words.codes]
    word_indices, slot_indices = np.nonzero(feature_ids >= 0)
    offsets = np.searchsorted(word_indices, words.offsets)
    first_sentences = np.searchsorted(sentence_offsets, words.offsets)[
        ragged.offsets_to_row_indices(offsets)
    ]
    sentence_indices = (
        np.searchsorted(sentence_offsets, word_indices, "right") - 1 - first_sentences
    )
    return ragged.lists(
        sentence_indices << 32 | feature_ids[word_indices, slot_indices], offsets
    )


def _fit(examples_df: DataFrame, candidates: pa.Table) -> ToxicityModel:
    features = candidates["cue"].combine_chunks()
    hits = map_texts("text", partial(_encode_feature_hits, features), "array<long>")
    table = (
        examples_df.select(
            F.xxhash64("text").alias("order"), "label", hits.alias("hits")
        )
        .toArrow()
        .sort_by("order")
    )
    packed_hits = pc.list_flatten(table["hits"]).to_numpy()
    doc_indices = pc.list_parent_indices(table["hits"]).to_numpy()
    sentence_keys, sentence_indices = np.unique(
        doc_indices << 32 | packed_hits >> 32, return_inverse=True
    )
    bags = noisy_or.Bags(
        packed_hits & 0xFFFFFFFF,
        sentence_indices,
        sentence_keys >> 32,
        table["label"].to_numpy(),
    )

    # Penalize marginally significant features the most, or the model would use them to fit label noise.
    is_stem = pc.ends_with(features, "*").to_numpy(zero_copy_only=False)
    g = candidates["g"].to_numpy()
    penalties = (
        _PENALTY
        * np.where(is_stem, _STEM_PENALTY, 1)
        * _HIGH_CONFIDENCE_G_STATISTIC
        / g
    )
    high_confidence_fit = noisy_or.fit(
        bags, np.where(g >= _HIGH_CONFIDENCE_G_STATISTIC, penalties, np.inf)
    )
    is_selected = (g >= _HIGH_CONFIDENCE_G_STATISTIC) | (
        _count_false_negatives(bags, *high_confidence_fit) >= _MIN_FALSE_NEGATIVES
    )
    weights, link = noisy_or.fit(bags, np.where(is_selected, penalties, np.inf))
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features.to_pylist(), weights.tolist())
            if weight
        },
        link,
    )


def _count_false_negatives(
    bags: noisy_or.Bags, weights: np.ndarray, link: noisy_or.Link
) -> np.ndarray:
    """For each feature, count the toxic texts that contain it and that the given model classifies as clean."""
    evidence = np.bincount(bags.sentences, weights[bags.cues], len(bags.documents))
    _, hazards = link.hazards(evidence, bags.documents, len(bags.labels))
    is_false_negative = (bags.labels > 0.5) & (
        noisy_or.probability(hazards) < THRESHOLD
    )
    texts = bags.documents[bags.sentences]
    return np.bincount(
        np.unique((texts << 32 | bags.cues)[is_false_negative[texts]]) & 0xFFFFFFFF,
        minlength=len(weights),
    )


def _score(
    features: pa.Array,
    weights: np.ndarray,
    link: noisy_or.Link,
    threshold: float,
    texts: pa.Array,
) -> pa.Array:
    words = split_words(texts)
    word_offsets = _sentence_offsets(texts, words)
    offsets = np.searchsorted(word_offsets, words.offsets)
    doc_indices = ragged.offsets_to_row_indices(offsets)
    word_weights = weights[_lookup_feature_ids(words.vocabulary, features)].sum(axis=1)
    evidence = np.add.reduceat(word_weights[words.codes], word_offsets[:-1])
    sentence_scores, scores = map(
        noisy_or.probability, link.hazards(evidence, doc_indices, len(texts))
    )

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    cutoffs = np.where(scores >= threshold, np.minimum(max_scores, threshold), np.inf)
    flagged = np.flatnonzero((sentence_scores >= cutoffs[doc_indices]) & (evidence > 0))
    data, byte_offsets = ragged.to_byte_buffers(texts)
    spans = np.stack(
        [words.starts[word_offsets[flagged]], words.ends[word_offsets[flagged + 1] - 1]]
    )
    byte_positions = np.vstack([spans, byte_offsets[doc_indices[flagged]]])
    start, end, doc_start = byte_positions - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_positions
    )
    scored_spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start, sentence_scores[flagged]],
        ["start", "end", "score"],
    )
    offending = ragged.lists(scored_spans, np.searchsorted(flagged, offsets))
    return pa.StructArray.from_arrays(
        [scores, np.diff(offsets), offending], ["score", "n_sentences", "offending"]
    )
