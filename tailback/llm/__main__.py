"""Run a predefined corpus query and write the result to Parquet."""

import argparse

from tailback.llm.queries import QUERIES
from tailback.session import build_session

if __name__ == "__main__":
    parser = argparse.ArgumentParser("tailback.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="a folder that holds the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    options = parser.parse_args()
    spark = build_session(f"tailback {options.query}")
    QUERIES[options.query](spark, options.data).write.parquet(options.output)
