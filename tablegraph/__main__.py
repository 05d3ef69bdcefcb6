"""Command line: run the whole analysis over a folder of directory tables.

    spark-submit tablegraph/__main__.py --data <folder with provider_lines.parquet> --mode PAC_ID --out <new folder>
    python -m tablegraph --data ... --mode CCN_1 --out ...
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablegraph.plans.directory_lines import lines
from tablegraph.plans.network_analysis import analyze


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablegraph", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding provider_lines.parquet")
    parser.add_argument("--mode", required=True, choices=["PAC_ID", "CCN_1"], help="group-practice or hospital graph")
    parser.add_argument("--out", required=True, help="output folder; must not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tablegraph").getOrCreate()
    for name, path in analyze(lines(spark, args.data), args.mode, args.out).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
