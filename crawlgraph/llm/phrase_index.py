"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each row of its Parquet table is a *segment* that holds the
postings for a few megabytes of text. This keeps posting lists short even for the most frequent
words, and postings are never shuffled during indexing or search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crawlgraph import files
from crawlgraph.llm import ragged
from crawlgraph.llm.texts import (
    CHUNK_BYTES,
    Words,
    chunk_slices,
    lookup_indices,
    split_words,
    sanitize_text,
)
from crawlgraph.runtime import materialize, new_scratch_path
from crawlgraph.sources.catalog import iter_catalog_entries

# Positions run across all documents in a segment. ``gaps`` stores them in term order, delta-encoded as int32.
_POSTINGS_SCHEMA = (
    "lengths array<long>, terms array<string>, counts array<long>, gaps binary"
)
_BLOCK_SCHEMA = (
    "ids array<string>, offsets array<long>, terms array<string>, codes array<int>"
)
_MATCH_SCHEMA = "segment long, doc int, query_id string, start long, end long"
# Segments are large rows, so row groups are kept small and their size is checked after each row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_CANDIDATES_PER_BATCH = 1 << 20
_SEGMENTS_PER_BATCH = 8


def build_index(
    docs: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write the postings for every word in ``docs`` to a new table at ``path`` and return that table.

    A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    row is a document, even if its id is null or duplicated. Null text has no words, and a text
    longer than ``segment_bytes`` gets its own segment. Other columns are ignored, and empty input
    produces an empty index.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = StructType.fromDDL(_POSTINGS_SCHEMA).add(
        "ids", ArrayType(rows.schema["id"].dataType)
    )
    segments = rows.mapInArrow(partial(_build_postings, segment_bytes), schema)
    segments = segments.withColumn("segment", F.monotonically_increasing_id())
    segments.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``id`` and ``n_words``, keyed by the ``segment`` and ``doc`` used in search results."""
    exploded = index.select(
        "segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("doc", "entry")
    )
    return exploded.select(
        "segment",
        "doc",
        F.col("entry.ids").alias("id"),
        F.col("entry.lengths").alias("n_words"),
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    window: int = 10,
    slop: int = 0,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find every occurrence of any ``window`` consecutive words of each query; a shorter query is a single window.

    Up to ``slop`` other words may appear between a window's words, which must stay in order. Returns
    ``segment``, ``doc``, ``query_id`` (as a string) and the zero-based word offsets ``start`` (inclusive)
    and ``end`` (exclusive). Adjacent or overlapping matches of the same query row are merged. Queries
    without words match nothing. Queries are written to the shared scratch directory in blocks of ``block_bytes``.
    The index is scanned once, and all query blocks are streamed against each small batch of segments.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    rows = queries.select(
        F.col(id_column).cast("string").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).distinct()
    blocks_path = new_scratch_path(index.sparkSession, "queries")
    rows.mapInArrow(partial(_to_blocks, block_bytes), _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(blocks_path)
    matches = index.drop("ids").mapInArrow(
        partial(_search_segments, blocks_path, window, slop), _MATCH_SCHEMA
    )
    return materialize(matches, "matches")


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        texts,
        partial(pc.match_substring_regex, pattern=r"[0-9A-Za-z]|[^\x00-\x7F]"),
        pc.ascii_lower,
    )


def _to_single_row(values: np.ndarray | pa.Array) -> pa.Array:
    return ragged.lists(values, np.array([0, len(values)]))


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], segment_bytes):
            words = _tokenize(batch["text"][chunk])
            postings = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            yield pa.record_batch(
                {
                    "lengths": _to_single_row(np.diff(words.offsets)),
                    "terms": _to_single_row(words.vocabulary),
                    "counts": _to_single_row(np.bincount(words.codes)),
                    "gaps": [
                        np.diff(postings & 0xFFFFFFFF, prepend=0)
                        .astype("<i4")
                        .tobytes()
                    ],
                    "ids": _to_single_row(batch["id"][chunk]),
                }
            )


def _to_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], block_bytes):
            words = _tokenize(batch["text"][chunk])
            columns = batch["id"][chunk], words.offsets, words.vocabulary, words.codes
            yield pa.record_batch(
                list(map(_to_single_row, columns)), ["ids", "offsets", "terms", "codes"]
            )


class _QueryBlock:
    """A block of queries, dictionary-encoded as ``codes`` into ``terms``, and their sliding windows.

    Each window has a start offset (``firsts``), a word count (``widths``) and a query index (``owners``).
    """

    def __init__(self, row: pa.RecordBatch, window: int) -> None:
        self.ids, offsets, self.terms, codes = (
            column[0].values for column in row.columns
        )
        self.codes = codes.to_numpy()
        lengths = np.diff(offsets)
        windows_per_query = np.where(
            lengths > 0, np.maximum(lengths - window + 1, 1), 0
        )
        self.firsts = ragged.ranges(offsets.to_numpy()[:-1], windows_per_query)
        self.owners = np.repeat(np.arange(len(lengths)), windows_per_query)
        self.widths = np.minimum(lengths, window)[self.owners]


def _read_blocks(blocks_path: str, window: int) -> Iterator[_QueryBlock]:
    for entry in iter_catalog_entries(blocks_path):
        filesystem, path = files.open_system(entry["location"])
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            yield from (
                _QueryBlock(row, window)
                for row in parquet_file.iter_batches(1, use_threads=False)
            )


class _Segment:
    """One decoded index row. ``postings`` is sorted and packs each word occurrence as ``term << 32 | position``."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self.number = batch["segment"][row]
        self.terms = batch["terms"][row].values
        self.doc_offsets = ragged.lengths_to_offsets(
            batch["lengths"][row].values.to_numpy()
        )
        self.counts = batch["counts"][row].values.to_numpy()
        self.term_offsets = ragged.lengths_to_offsets(self.counts)
        self.positions = np.cumsum(
            np.frombuffer(batch["gaps"][row].as_buffer(), "<i4"), dtype=np.int64
        )
        self.postings = np.append(
            ragged.offsets_to_row_indices(self.term_offsets) << 32 | self.positions,
            2**63 - 1,
        )

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the next occurrence of its term, or a very large value if none exists."""
        search_keys = terms << 32 | positions
        return self.postings[np.searchsorted(self.postings, search_keys)] - search_keys

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ``phrases`` row index, start and end of every match, processing candidates in bounded batches."""
        rarity_order = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        for chunk in ragged.bounded_slices(
            self.counts[rarest_terms] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            counts = self.counts[rarest_terms[chunk]]
            phrase_ids = np.repeat(np.arange(chunk.start, chunk.stop), counts)
            start = (
                self.positions[
                    ragged.ranges(self.term_offsets[rarest_terms[chunk]], counts)
                ]
                - rarity_order[phrase_ids, 0]
            )
            phrase_ids = np.repeat(phrase_ids, slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            phrase_ids = phrase_ids[start >= 0]
            start = start[start >= 0]
            for rank in range(1, phrases.shape[1]):
                offset = rarity_order[phrase_ids, rank]
                within_slop = (
                    self.distance(phrases[phrase_ids, offset], start + offset) <= slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            yield self._in_order(phrases, phrase_ids, start, slop)

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple:
        """Keep the candidates whose words appear in order from ``start`` within one document, and compute their end."""
        end = start + phrases.shape[1]
        if slop:
            end = start
            for offset in range(phrases.shape[1]):
                skipped = self.distance(phrases[phrase_ids, offset], end)
                within_slop = skipped <= (start + offset + slop - end if offset else 0)
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
                end = end[within_slop] + skipped[within_slop] + 1
        within_doc = (
            end <= self.doc_offsets[np.searchsorted(self.doc_offsets, start, "right")]
        )
        return phrase_ids[within_doc], start[within_doc], end[within_doc]


def _search_segments(
    blocks: str, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (_Segment(batch, row) for batch in batches for row in range(len(batch)))
    while segment_batch := list(islice(segments, _SEGMENTS_PER_BATCH)):
        for block in _read_blocks(blocks, window):
            yield from (
                _search_segment(segment, block, slop) for segment in segment_batch
            )
        segment_batch.clear()


def _search_segment(segment: _Segment, block: _QueryBlock, slop: int) -> pa.RecordBatch:
    window_starts, widths = block.firsts, block.widths
    terms = lookup_indices(block.terms, segment.terms).astype(np.int64)[block.codes]
    missing_cumsum = ragged.lengths_to_offsets(terms < 0)
    candidate_windows = np.flatnonzero(
        missing_cumsum[window_starts] == missing_cumsum[window_starts + widths]
    )
    spans = np.empty((4, 0), np.int64)
    for width in np.unique(widths[candidate_windows]):
        windows = candidate_windows[widths[candidate_windows] == width]
        for phrase_ids, start, end in segment.matches(
            terms[window_starts[windows, None] + np.arange(width)], slop
        ):
            doc = np.searchsorted(segment.doc_offsets, start, "right") - 1
            spans = _merge_spans(
                np.hstack([spans, [block.owners[windows[phrase_ids]], doc, start, end]])
            )
    query, doc, start, end = spans
    return pa.record_batch(
        {
            "segment": pa.repeat(segment.number, len(doc)),
            "doc": doc.astype(np.int32),
            "query_id": block.ids.take(query),
            "start": start - segment.doc_offsets[doc],
            "end": end - segment.doc_offsets[doc],
        }
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans per query and document. Each column of ``spans`` is (query, doc, start, end)."""
    query, doc, start, end = spans[:, np.lexsort((spans[2], spans[0]))]
    running_max_end = np.maximum.accumulate(query << 32 | end)
    is_new_span = np.ones(len(doc), bool)
    is_new_span[1:] = ((query << 32 | start)[1:] > running_max_end[:-1]) | (
        doc[1:] != doc[:-1]
    )
    return np.stack(
        [
            query[is_new_span],
            doc[is_new_span],
            start[is_new_span],
            np.maximum.reduceat(end, np.flatnonzero(is_new_span)),
        ]
    )
