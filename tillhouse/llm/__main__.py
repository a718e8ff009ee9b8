"""``python -m tillhouse.llm QUERY DATA_DIR OUTPUT``: run one operator and write its result."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import create_session

COMMANDS = {
    "pseudonyms": queries.pseudonymised_documents,
    "contamination": queries.contaminated_documents,
    "toxicity": queries.toxicity_scores,
    "urls": queries.url_verdicts,
    "lines": queries.deduplicated_lines,
    "passages": queries.deduplicated_passages,
    "near-duplicates": queries.near_duplicate_groups,
    "neighbours": queries.nearest_neighbours,
    "tokens": queries.token_digests,
    "page-text": queries.page_texts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare training data"
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("query", choices=list(COMMANDS))
    parser.add_argument("data_dir", help="folder of corpus tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    COMMANDS[args.query](create_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
