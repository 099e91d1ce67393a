"""Command-line entry points for the four batch jobs.

    spark-submit -m clusterkit extract   <corpus folder>   <songs json folder>
    spark-submit -m clusterkit featurize <songs json folder> <feature folder>
    spark-submit -m clusterkit find-k    <feature folder>   <k report folder>
    spark-submit -m clusterkit analyze   <feature folder>   <report folder>

(or ``python -m clusterkit ...`` with pyspark installed). Paths may be any URI
Spark can read and write; ``spark.checkpoint.dir`` must name shared storage when
running on a cluster.
"""

from __future__ import annotations

import argparse

from clusterkit.plans.analyze import analyze_job, find_k_job
from clusterkit.plans.extract import extract_job
from clusterkit.plans.featurize import featurize_job
from clusterkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clusterkit")
    parser.add_argument("job", choices=["extract", "featurize", "find-k", "analyze"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--k", type=int, default=4, help="clusters for analyze")
    args = parser.parse_args(argv)
    spark = build_session(f"clusterkit-{args.job}")
    if args.job == "extract":
        extract_job(spark, args.input, args.output)
    elif args.job == "featurize":
        featurize_job(spark, args.input, args.output)
    elif args.job == "find-k":
        find_k_job(spark, args.input, args.output)
    else:
        analyze_job(spark, args.input, args.output, k=args.k)


if __name__ == "__main__":
    main()
