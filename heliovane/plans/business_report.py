"""Build the business report from the gold table's CSV exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.reports.business import business_answers, preview
from heliovane.reports.solar import cloud_solar_points
from heliovane.schemas import GOLD
from heliovane.session import scale_shuffle_partitions, with_max_task_bytes
from heliovane.sources.csv_export import read_csv_tree
from heliovane.sources.parquet import read_table, replace_table
from heliovane.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)

# Each row can create two aggregation groups (date and hour), and a task holds all groups for its input split.
GROUPS_PER_ROW = 2
BYTES_PER_TASK = 8 << 20


def write_business_report(
    spark: SparkSession,
    csv_root: str,
    output: str,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Load every CSV under ``csv_root``, write ``answers`` and ``cloud_solar_points``, and return the answers.

    The CSV is parsed once, into a columnar scratch table that all the questions share.
    A larger export is answered by more tasks rather than by larger ones; the caller's settings stay as they are.
    """
    report_session = with_max_task_bytes(spark, BYTES_PER_TASK)
    gold, n_rows = materialize_with_metric(
        read_csv_tree(report_session, csv_root, GOLD), "loaded-gold", F.count("*")
    )
    scale_shuffle_partitions(report_session, GROUPS_PER_ROW * n_rows)
    if n_rows:
        first_rows = "\n".join(str(row.asDict()) for row in preview(gold).collect())
        log.info(
            "loaded %d rows and %d columns, starting with:\n%s",
            n_rows,
            len(gold.columns),
            first_rows,
        )
    else:
        log.warning("no CSV file with rows under %s; the report is empty", csv_root)

    replace_table(cloud_solar_points(gold, scoring), f"{output}/cloud_solar_points")
    answers = replace_table(business_answers(gold, scoring), f"{output}/answers")
    return read_table(spark, f"{output}/answers", answers.schema)
