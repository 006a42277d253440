"""Jobs over the landing zone's record of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..history.merge import SEQ
from ..history.table import VersionedTable
from ..sources.landed_csv import SalesStagingLoader, file_manifest
from ..sources.tables import Warehouse


def merge_loaded_files(table: VersionedTable, loader: SalesStagingLoader) -> None:
    """Merge into the sales ``table`` what ``loader`` staged and no merge has taken yet.

    Each load run is merged once, as a version that names it, so a job stopped between load
    and merge catches up the next time.  Of several lines for one sale the latest landed
    wins, then the greatest file path, then the last line, in whatever order runs come.
    """
    staged = loader.result().rows.withColumn(SEQ, F.struct("modified_at", "file_path", "line_no"))
    for run in sorted(r["run_id"] for r in loader.history().select("run_id").distinct().collect()):
        if not table.has_batch(run):
            table.merge(staged.where(F.col("run_id") == run), batch_key=run)


def landed_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file with its size, landing time, data lines and re-upload flag."""
    return file_manifest(Warehouse(spark, source_dir).landed_csv)


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

LANDED_FILE_MANIFEST_SQL = """
WITH f AS (SELECT file_path, modified_at, MAX(file_size) AS file_size, CAST(COUNT(*) - 1 AS BIGINT) AS data_lines
           FROM landed_csv GROUP BY file_path, modified_at)
SELECT file_path, modified_at, file_size, data_lines,
       MIN(modified_at) OVER (PARTITION BY file_path, file_size) < modified_at AS is_reupload
FROM f
"""
