"""Run one corpus query over a data directory: ``python -m moodmill.llm QUERY DATA_DIR OUTPUT``."""

import argparse

from moodmill.llm import queries
from moodmill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.leaked_secrets,
        queries.language_model_scores,
        queries.source_mixture,
        queries.token_shards,
        queries.archived_pages,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "moodmill.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output_path", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
