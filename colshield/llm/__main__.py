"""Run a ready-made corpus job, or audit archive replicas, and store the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from colshield.llm import jobs
from colshield.llm.fixity import audit_replicas
from colshield.session import build_session

_TABLE_JOBS = (
    jobs.embedding_near_dedup,
    jobs.quality_ranking,
    jobs.ngram_jaccard_join,
    jobs.toxicity_neighbours,
    jobs.formatted_chats,
    jobs.substring_dedup,
    jobs.language_model_scores,
    jobs.benchmark_decontamination,
    jobs.source_mixing,
    jobs.spelling_variants,
    jobs.periodic_runs,
    jobs.exact_dedup,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="colshield.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )

    for job in _TABLE_JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, parents=[output_parser], help=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        job_parser.set_defaults(
            run=lambda session, args: args.job(session, args.data), job=job
        )
    audit_parser = subparsers.add_parser(
        "audit_replicas",
        parents=[output_parser],
        help="Locate damage in copies of WARC archives.",
    )
    audit_parser.add_argument(
        "folders", nargs="+", help="the replicas, the most trusted first"
    )
    audit_parser.set_defaults(
        run=lambda session, args: audit_replicas(
            session, dict(zip(args.folders, args.folders))
        )
    )

    args = parser.parse_args(argv)
    args.run(spark or build_session(args.master), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
