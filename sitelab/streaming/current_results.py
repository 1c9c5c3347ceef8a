"""Keep the current result table up to date while lab deliveries arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.operators.current import RESULT_KEY
from sitelab.sources.tables import normalise
from sitelab.streaming.best_rows import delivery_stream, keep_best_rows

STREAM_COLUMNS = [
    "facility_id", "test_id", "cas_rn", "result_text", "result_numeric", "result_unit", "result_error_delta",
    "detect_flag", "validator_qualifiers", "interpreted_qualifiers", "validated_yn", "ebatch", "load_date",
]


def run_current_results_stream(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet",
                               max_files_per_trigger: int = 64) -> DataFrame:
    """Consume every available delivery and return the current result table.

    The current row of a key is that of the latest load, ties going to the
    highest load number, so neither arrival order, batch sizes nor restarts
    change the table: a late row older than the stored one never wins, and
    repeats collapse.
    """
    deliveries = normalise(delivery_stream(spark, source_dir, file_glob, max_files_per_trigger), "lab_result")
    return keep_best_rows(deliveries.select(*STREAM_COLUMNS), RESULT_KEY, F.struct("load_date", "ebatch"), state_dir)
