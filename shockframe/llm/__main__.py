"""Run a predefined corpus job on a data directory and write its output."""

import argparse
from collections.abc import Sequence

from shockframe.llm import queries
from shockframe.session import build_session

JOBS = {
    "decontaminate": queries.benchmark_overlaps,
    "filter-urls": queries.url_verdicts,
    "classify": queries.quality_scores,
    "apply-rules": queries.quality_rule_verdicts,
    "deduplicate": queries.near_duplicate_groups,
    "extract-text": queries.page_texts,
    "tokenize": queries.token_file_index,
    "shard": queries.document_shards,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shockframe.llm", description=__doc__)
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out",
        required=True,
        help="folder for 'result', as Parquet, and for any token files",
    )
    args = parser.parse_args(argv)
    job_kwargs = {"destination": f"{args.out}/tokens"} if args.job == "tokenize" else {}
    JOBS[args.job](build_session(), args.data, **job_kwargs).write.parquet(
        f"{args.out}/result"
    )


if __name__ == "__main__":
    main()
