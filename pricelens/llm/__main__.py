"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from pricelens.llm import queries
from pricelens.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.url_verdicts,
    queries.duplicate_classes,
    queries.removed_passages,
    queries.nearest_vectors,
    queries.source_mix,
    queries.sequence_layout,
    queries.shingle_components,
    queries.resampled_documents,
    queries.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="pricelens.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the standard Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
