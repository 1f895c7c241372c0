"""Incrementally maintained counts of a link store's markers. Refresh cost scales with the size of the change.

Counts can be subtracted, so unlike a table that only merges in new deliveries, an aggregate also reflects deletes,
replaced archives and rollbacks. It is stored as :mod:`~crawlgraph.sources.layers` of signed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.analytics.views import get_cross_host_links
from crawlgraph.plans.link_store import LinkStore, RowFilter, sum_signed_copies
from crawlgraph.sources.layers import LayerLog, plan_layer_compaction
from crawlgraph.sources.versions import VersionId


class IncrementalAggregate:
    """A count (``copies``) of each row that ``key_fn`` derives from the markers, persisted in the directory ``root``.

    ``key_fn`` must be deterministic and process each marker independently, as filters, projections and explodes do.
    A directory populated from a different store or with a different schema is rejected.
    """

    def __init__(self, store: LinkStore, root: str, key_fn: RowFilter) -> None:
        schema = store.changes(0, 0, key_fn).schema
        self._store, self._keys_of = store, key_fn
        self._log = LayerLog(store.spark, files.qualify_path(store.spark, root), schema)
        self._subject = f"{schema.simpleString()} of {store.versions.root}"

    def version(self) -> int:
        """Return the store version that the counts reflect."""
        return self._version_at(self._log.newest())

    def refresh(self, version: VersionId = None) -> int:
        """Update the counts to the given store version, which may be an earlier one, and return its number.

        Counts and version are committed atomically, so each change is applied exactly once even if refreshes crash or
        run concurrently. Files that the store has dropped since the last refresh must still exist.
        """
        while True:
            step = self._log.newest()
            since = self._version_at(step)
            until = self._store.versions.number(version)
            if since == until:
                return until
            retained_layers, layers_to_merge = plan_layer_compaction(
                self._log.layers(step)
            )
            counts = sum_signed_copies(
                self._store.changes(since, until, self._keys_of).union(
                    self._log.read(*layers_to_merge)
                )
            )
            with self._store.sized_for_changes(since, until):
                if self._log.publish(
                    step + 1,
                    {"subject": self._subject, "version": until},
                    counts,
                    retained_layers,
                ):
                    return until

    def read(self) -> DataFrame:
        """Return the counts as of the last refresh."""
        step = self._log.newest()
        layers = self._log.layers(step) if self._version_at(step) else []
        counts = self._log.read(*(layer.number for layer in layers))
        return sum_signed_copies(counts) if len(layers) > 1 else counts

    def _version_at(self, step: int) -> int:
        if not step:
            return 0
        metadata = self._log.note(step)
        if metadata.get("subject") != self._subject:
            raise ValueError(
                f"{self._log.root} counts {metadata.get('subject')}, not {self._subject}"
            )
        return metadata["version"]


def sync_host_graph(store: LinkStore, root: str) -> DataFrame:
    """Refresh the host graph in ``root`` and return its edges with counts of ``links`` and linking ``pages``.

    Links are counted per page, which is needed to detect when a page loses its last link to a host.
    """
    aggregate = IncrementalAggregate(
        store,
        root,
        lambda markers: get_cross_host_links(markers).select(
            "from_host", "to_host", "source"
        ),
    )
    aggregate.refresh()
    by_edge = aggregate.read().groupBy("from_host", "to_host")
    return by_edge.agg(F.sum("copies").alias("links"), F.count("*").alias("pages"))
