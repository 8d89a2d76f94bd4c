"""Reader for uncompressed Spark event logs: one JSON event per line, in files named after the application ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.json_values import parse_json_fields, parse_json_strict
from tagscope.functions.paths import file_name
from tagscope.sources import storage

JOB_START = "SparkListenerJobStart"
TASK_END = "SparkListenerTaskEnd"

# Maps each output column to its type, followed by the keys of its JSON path.
_EVENT_FIELDS = {
    "event": ("string", "Event"),
    "job_id": ("long", "Job ID"),
    "job_group": ("string", "Properties", "spark.jobGroup.id"),
    "stage_ids": ("array<long>", "Stage IDs"),
    "stage_infos": (
        "array<struct<`Stage ID`: long, `Number of Tasks`: long>>",
        "Stage Infos",
    ),
    "stage_id": ("long", "Stage ID"),
    "reason": ("string", "Task End Reason", "Reason"),
    "task_id": ("long", "Task Info", "Task ID"),
    "launched_ms": ("long", "Task Info", "Launch Time"),
    "finished_ms": ("long", "Task Info", "Finish Time"),
}
_JSON_KEYS = {
    "Number of Tasks",
    *(key for _, *path in _EVENT_FIELDS.values() for key in path),
}
# Rolling log files have a prefix, and in-progress log files have a suffix.
_APP_ID_AFFIX_PATTERN = r"\Aevents_[0-9]+_|\.inprogress\z"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path`` and ``line_text`` from all logs under a directory, including rolling and in-progress logs."""
    lines = spark.read.text(
        storage.require_exists(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return lines.select(file_path.alias("file_path"), F.col("value").alias("line_text"))


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line into its ``app_id`` and event fields.

    A non-blank line that is not exactly one JSON object is malformed: its event fields are null, and its
    ``file_path`` and raw ``line_text`` are kept in the ``damaged`` struct.
    """
    trimmed = F.btrim("line_text", F.lit(" \t\r"))
    parsed = F.col("parsed")
    has_braces = trimmed.startswith("{") & trimmed.endswith("}")
    fallback_parsed = parse_json_fields(
        F.when(has_braces & parsed.isNull(), F.col("line_text")), _JSON_KEYS
    )
    fields = (
        F.try_variant_get(
            parsed, "$" + "".join(f"['{key}']" for key in path), data_type
        ).alias(name)
        for name, (data_type, *path) in _EVENT_FIELDS.items()
    )
    return (
        lines.withColumn("parsed", F.when(has_braces, parse_json_strict("line_text")))
        .withColumn("parsed", F.coalesce(parsed, fallback_parsed))
        .select(
            F.regexp_replace(file_name("file_path"), _APP_ID_AFFIX_PATTERN, "").alias(
                "app_id"
            ),
            *fields,
            F.when(
                parsed.isNull() & (trimmed != ""), F.struct("file_path", "line_text")
            ).alias("damaged"),
        )
        .withColumn(
            "stage_infos",
            F.col("stage_infos").cast("array<struct<stage_id: long, num_tasks: long>>"),
        )
    )
