"""Run a training-data report on a corpus folder: ``python -m crawlgraph.llm NAME DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from crawlgraph.llm import queries
from crawlgraph.runtime import build_session, temporary_scratch

_REPORTS = {
    report.__name__: report
    for report in (
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.page_texts,
        queries.token_round_trip,
        queries.document_fingerprints,
        queries.formatted_chats,
        queries.duplicate_classes,
        queries.url_verdicts,
        queries.document_sizes,
        queries.whitened_embeddings,
        queries.conversation_prefixes,
        queries.personal_data_spans,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="crawlgraph.llm", description="Run a training-data report."
    )
    parser.add_argument(
        "name", choices=sorted(_REPORTS), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="folder with the Parquet tables")
    parser.add_argument(
        "--output", help="folder for the result; without it, the first rows are shown"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        result = _REPORTS[args.name](spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
