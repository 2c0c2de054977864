"""Run one corpus query from the command line: ``python -m tideway.llm QUERY DATA_DIR [options]``."""

from tideway.command_line import run_jobs
from tideway.llm import queries

QUERIES = (
    queries.toxicity_scores,
    queries.formatted_chats,
    queries.chat_digests,
    queries.quality_scores,
    queries.token_round_trip,
    queries.similar_vectors,
    queries.common_line_report,
    queries.archive_round_trip,
    queries.simhash_groups,
    queries.license_report,
    queries.benchmark_leaks,
    queries.top_collocations,
    queries.filter_interactions,
    queries.token_lengths,
)


def main(argv: list[str] | None = None) -> None:
    run_jobs(
        "tideway.llm",
        "Corpus preparation on Spark.",
        {query.__name__: query for query in QUERIES},
        argv,
    )


if __name__ == "__main__":
    main()
