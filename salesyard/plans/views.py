"""Named views over stored tables.

A view is kept as SQL text, so every read plans it afresh and sees the files that the tables
have by then.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def create_view(spark: SparkSession, name: str, query: str, source_dir: str) -> DataFrame:
    """Create or replace the temporary view ``name``.

    In ``query``, ``{table}`` stands for a table stored under ``source_dir``.
    """
    folder = source_dir.rstrip("/").replace("`", "``")
    text = re.sub(r"\{(\w+)\}", lambda match: f"parquet.`{folder}/{match[1]}.parquet`", query)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return spark.table(name)
