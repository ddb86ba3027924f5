"""Run one corpus report from the command line: ``python -m yearmark.llm --help``."""

import sys
from collections.abc import Sequence

from yearmark import cli
from yearmark.llm import queries

JOBS = (
    queries.page_texts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.license_labels,
    queries.personal_spans,
    queries.secret_spans,
    queries.packed_pieces,
    queries.document_shards,
)

OPTION_HELP = {
    "ledger": "the folder that remembers what was scanned before",
    "percent": "the least Jaccard similarity that links two documents",
    "shards": "the number of shards",
    "tokenizer": "a tokenizer's JSON file",
    "width": "the number of words in a shingle",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the report selected by the command-line arguments and return the exit status."""
    return cli.run(cli.build_parser(JOBS, OPTION_HELP).parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
