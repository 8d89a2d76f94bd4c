"""Build summary tables for past Spark applications from event log lines (``file_path``, ``line_text``)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators import scheduler_logs
from tagscope.sources.event_logs import parse_events
from tagscope.sources.tables import overwrite_table
from tagscope.sources.workspace import materialize

logger = logging.getLogger(__name__)


def ingest_events(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Parse the lines and return the materialized events. Overwrites ``quarantine_dir`` with the malformed lines."""
    events = materialize(parse_events(lines))
    quarantined = overwrite_table(
        events.filter(F.isnotnull("damaged")).select("damaged.*"), quarantine_dir
    )
    if count := quarantined.count():
        logger.warning(
            "%d damaged event log lines are listed in %s", count, quarantine_dir
        )
    return events


def write_stage_counts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``job_groups`` and ``quarantine`` tables, and return ``job_groups``."""
    counts = scheduler_logs.count_logged_stages(
        ingest_events(lines, f"{output_dir}/quarantine")
    )
    return overwrite_table(counts, f"{output_dir}/job_groups")


def write_stage_profile(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``stages`` and ``quarantine`` tables, and return ``stages``."""
    profile = scheduler_logs.stage_profile(
        ingest_events(lines, f"{output_dir}/quarantine")
    )
    return overwrite_table(profile, f"{output_dir}/stages")
