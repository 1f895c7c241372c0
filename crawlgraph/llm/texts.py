"""Helpers to process text columns in size-bounded chunks and split them into words with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.llm import ragged

# The intermediate arrays for a chunk of text use about 20 times its size in memory.
CHUNK_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the sanitized text."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply :func:`sanitize_text`, then run ``func`` on each chunk. ``func`` must return one result per text."""

    @F.arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield func(texts[chunk])
            pa.default_memory_pool().release_unused()

    return map_chunks(sanitize_text(text))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into size-bounded chunks without splitting any individual text."""
    return ragged.bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def utf8_lengths(codepoints: np.ndarray) -> np.ndarray:
    return (
        1
        + (codepoints >= 0x80).astype(np.int64)
        + (codepoints >= 0x800)
        + (codepoints >= 0x10000)
    )


def classify_bytes(
    data: np.ndarray, classify_chars: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    """Label each UTF-8 byte with its character's class. ``classify_chars`` receives each distinct character once."""
    non_ascii = np.flatnonzero(data >= 0x80)
    codepoints = code_points(data[non_ascii])
    codes, uniques = factorize(pa.array(codepoints))
    chars = pa.array(map(chr, [*range(0x80), *uniques.to_pylist()]))
    lookup_table = classify_chars(chars).cast(pa.uint8()).to_numpy()
    classes = np.frombuffer(
        bytearray(data).translate(lookup_table[:0x80].tobytes().ljust(0x100)), np.uint8
    )
    classes[non_ascii] = np.repeat(lookup_table[0x80:][codes], utf8_lengths(codepoints))
    return classes


def is_any_of(chars: pa.Array, char_set: str) -> pa.Array:
    return pc.is_in(chars, pa.array(list(char_set)))


def first_true(*conditions: pa.Array) -> pa.Array:
    """Return the 1-based index of the first true condition, or 0 if none is true."""
    return pc.case_when(pc.make_struct(*conditions), *range(1, len(conditions) + 1), 0)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values they index."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


class Words(NamedTuple):
    """The words of a batch of texts, as a ragged array delimited by ``offsets``.

    Each word has an index into ``vocabulary`` (``codes``) and a byte range in the concatenated texts
    (``starts``, ``ends``).
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def is_alphanumeric(chars: pa.Array) -> pa.Array:
    """Return whether each character is a Unicode letter, mark or number."""
    return pc.match_substring_regex(chars, r"[\pL\pM\pN]")


def split_words(
    texts: pa.Array,
    is_word_char: Callable[[pa.Array], pa.Array] = is_alphanumeric,
    normalize: Callable[[pa.Array], pa.Array] = pc.utf8_lower,
) -> Words:
    """Split texts into runs of characters that satisfy ``is_word_char``, and apply ``normalize`` to each word."""
    data, text_offsets = ragged.to_byte_buffers(texts)
    in_word = classify_bytes(data, is_word_char).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    codes, raw_words = factorize(
        ragged.from_byte_buffers(
            data[in_word], ragged.lengths_to_offsets(ends - starts)
        )
    )
    normalized_codes, vocabulary = factorize(normalize(raw_words.cast(pa.string())))
    return Words(
        normalized_codes[codes],
        np.searchsorted(starts, text_offsets),
        vocabulary,
        starts,
        ends,
    )
