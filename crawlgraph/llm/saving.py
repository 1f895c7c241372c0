"""Save and load whitening models, span models and prefix tries, so that later jobs can apply or extend them.

Writes are atomic and fail if the path already exists. Models are stored as NumPy archives without
pickled objects, so loading one cannot execute code.
"""

from __future__ import annotations

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from crawlgraph import files
from crawlgraph.llm.personal_data import SpanModel
from crawlgraph.llm.prefix_trie import PrefixTrie
from crawlgraph.llm.span_labelers import KINDS, LABELERS
from crawlgraph.llm.whitening import Moments, WhiteningModel

_TRIE_TABLE_NAMES = ("nodes", "ends")
_TRIE_SETTINGS_FILE = "settings.json"


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a whitening model with its moments. Integer sums stay exact, even beyond 64 bits."""
    (count, sums, mean, scatter), variances, components = model
    _save_arrays(
        spark,
        path,
        [count, sums],
        mean=mean,
        scatter=scatter,
        variances=variances,
        components=components,
    )


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    (count, sums), arrays = _load_arrays(spark, path)
    return WhiteningModel(
        Moments(count, sums, arrays.pop("mean"), arrays.pop("scatter")), **arrays
    )


def save_span_model(spark: SparkSession, model: SpanModel, path: str) -> None:
    _save_arrays(spark, path, _vote_layout(), **model._asdict())


def load_span_model(spark: SparkSession, path: str) -> SpanModel:
    """Load a span model.

    Raise ``ValueError`` if it was trained with different kinds or labelers, as its weights would not match the votes.
    """
    layout, arrays = _load_arrays(spark, path)
    if layout != _vote_layout():
        raise ValueError(f"{path} was trained with other kinds or labelers: {layout}")
    return SpanModel(**arrays)


def save_trie(spark: SparkSession, trie: PrefixTrie, path: str) -> None:
    """Persist a trie, which is otherwise backed only by scratch tables, to a new directory."""

    def write_contents(directory: str) -> None:
        for name in _TRIE_TABLE_NAMES:
            getattr(trie, name).write.parquet(f"{directory}/{name}")
        files.write_text(
            spark,
            f"{directory}/{_TRIE_SETTINGS_FILE}",
            json.dumps({"layer_turns": trie.layer_turns}),
        )

    if not files.claim_folder(spark, _require_new_path(spark, path), write_contents):
        raise FileExistsError(f"{path} already exists")


def load_trie(spark: SparkSession, path: str) -> PrefixTrie:
    tables = (
        spark.read.parquet(files.escape_glob(f"{path}/{name}"))
        for name in _TRIE_TABLE_NAMES
    )
    return PrefixTrie(
        *tables, **json.loads(files.read_text(spark, f"{path}/{_TRIE_SETTINGS_FILE}"))
    )


def _vote_layout() -> dict[str, list[str]]:
    return {"kinds": [kind.name for kind in KINDS], "labelers": list(LABELERS)}


def _require_new_path(spark: SparkSession, path: str) -> str:
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    return files.qualify_path(spark, path)


def _save_arrays(
    spark: SparkSession, path: str, header: list | dict, **arrays: np.ndarray
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, header=json.dumps(header), **arrays)
    files.write_if_absent(_require_new_path(spark, path), buffer.getvalue())


def _load_arrays(
    spark: SparkSession, path: str
) -> tuple[list | dict, dict[str, np.ndarray]]:
    arrays = dict(
        np.load(
            io.BytesIO(files.read_file_bytes(files.qualify_path(spark, path))),
            allow_pickle=False,
        )
    )
    return json.loads(arrays.pop("header").item()), arrays
