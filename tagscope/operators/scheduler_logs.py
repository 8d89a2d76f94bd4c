"""Count jobs, stages and tasks from the scheduler records and event logs of past applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import total, zero_if_null
from tagscope.sources.event_logs import JOB_START, TASK_END


def count_stages_and_tasks(job_stages: DataFrame) -> DataFrame:
    """Count distinct jobs, distinct stages and their tasks per application and job group.

    A stage shared by several jobs is counted once, using its maximum task count. Records with a
    null job group are reported under the empty string.
    """
    group_cols = ["app_id", "job_group"]
    jobs_and_stages = job_stages.select(
        "app_id",
        F.coalesce("job_group", F.lit("")).alias("job_group"),
        "num_tasks",
        F.stack(F.lit(2), F.lit(True), "stage_id", F.lit(False), "job_id").alias(
            "is_stage", "id"
        ),
    )
    deduplicated = jobs_and_stages.groupBy(*group_cols, "is_stage", "id").agg(
        F.max("num_tasks").alias("num_tasks")
    )
    is_stage = F.col("is_stage")
    return deduplicated.groupBy(*group_cols).agg(
        F.count_if(~is_stage).alias("jobs"),
        F.count_if(is_stage).alias("stages"),
        total(F.when(is_stage, F.col("num_tasks"))).alias("tasks"),
    )


def compute_job_group_totals(job_stages: DataFrame, job_group: str) -> DataFrame:
    """Return a single row with a job group's total ``stages`` and ``tasks`` across all applications."""
    counts = count_stages_and_tasks(job_stages.filter(F.col("job_group") == job_group))
    return counts.agg(total("stages").alias("stages"), total("tasks").alias("tasks"))


def _filter_job_starts(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event") == JOB_START)


def extract_job_stages(events: DataFrame) -> DataFrame:
    """Explode job start events into one row per job and stage info, matching the ``job_stages`` schema."""
    return _filter_job_starts(events).select(
        "app_id", "job_group", "job_id", F.inline("stage_infos")
    )


def count_logged_stages(events: DataFrame) -> DataFrame:
    """Count distinct jobs, listed stages and their tasks per application and job group.

    Each stage contributes its maximum task count, and every row repeats its application's
    ``damaged_lines``. An application without jobs gets one row with an empty job group.
    """

    def make_entry(
        is_stage: bool, entry_id: Column, is_listed: bool, num_tasks: Column = F.lit(0)
    ) -> Column:
        flags = F.lit(is_stage).alias("is_stage"), F.lit(is_listed).alias("is_listed")
        return F.struct(
            *flags, entry_id.alias("id"), num_tasks.cast("long").alias("tasks")
        )

    stage_infos = F.coalesce("stage_infos", F.array())
    entries = F.concat(
        F.array(make_entry(False, F.col("job_id"), True)),
        F.transform(
            F.coalesce("stage_ids", F.array()),
            lambda stage_id: make_entry(True, stage_id, True),
        ),
        F.transform(
            stage_infos,
            lambda info: make_entry(True, info.stage_id, False, info.num_tasks),
        ),
    )
    group_counts = (
        _filter_job_starts(events)
        .select(
            "app_id",
            F.coalesce("job_group", F.lit("")).alias("job_group"),
            F.inline(entries),
        )
        .groupBy("app_id", "job_group", "is_stage", "id")
        .agg(F.max("is_listed").alias("is_listed"), F.max("tasks").alias("tasks"))
        .filter("is_listed")
        .groupBy("app_id", "job_group")
        .agg(
            F.count_if(~F.col("is_stage")).alias("jobs"),
            F.count_if("is_stage").alias("stages"),
            F.sum("tasks").alias("tasks"),
        )
    )
    applications = events.groupBy("app_id").agg(
        F.count("damaged").alias("damaged_lines")
    )
    return applications.join(group_counts, "app_id", "left").select(
        "app_id",
        F.coalesce("job_group", F.lit("")).alias("job_group"),
        *(zero_if_null(name).alias(name) for name in ("jobs", "stages", "tasks")),
        "damaged_lines",
    )


def stage_profile(events: DataFrame) -> DataFrame:
    """Summarize task attempts, failures and durations for each application's executed or listed stages.

    Attempts logged more than once are deduplicated. The median and maximum durations cover only
    successful attempts. The median's partial aggregates hold one count per distinct duration.
    """
    attempts = (
        events.filter(F.col("event") == TASK_END)
        .select("app_id", "stage_id", "task_id", "launched_ms", "finished_ms", "reason")
        .distinct()
    )
    listed_stages = _filter_job_starts(events).select(
        "app_id", F.explode("stage_ids").alias("stage_id")
    )
    duration = F.col("finished_ms") - F.col("launched_ms")
    succeeded = F.col("reason") == "Success"
    return (
        attempts.unionByName(listed_stages, allowMissingColumns=True)
        .groupBy("app_id", "stage_id")
        .agg(
            F.count("task_id").alias("attempts"),
            total(duration).alias("total_ms"),
            F.count_if(~succeeded).alias("failed_attempts"),
            total(F.when(~succeeded, duration)).alias("lost_ms"),
            F.median(F.when(succeeded, duration)).alias("median_ms"),
            F.max(F.when(succeeded, duration)).alias("slowest_ms"),
        )
    )
