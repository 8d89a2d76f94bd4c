"""Streaming jobs that track evaluation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tagscope.operators import results
from tagscope.operators.samples import RUN_KEY, compute_run_scores
from tagscope.sources import result_tree, tables
from tagscope.sources.incremental import IncrementalTable, UpsertTable
from tagscope.streaming.job import StreamJob, upsert_changes


class EvalScoresStream(StreamJob):
    """Maintains per-run accuracy as samples are logged. Redelivered samples are deduplicated."""

    input_schemas = (tables.SAMPLES_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "model_name string, run_stamp string, task_name string, "
            "samples long, correct long, accuracy double, stderr double"
        )
        self.scores = UpsertTable(spark, f"{folder}/scores", schema, RUN_KEY)

    def sink(self, samples: DataFrame) -> DataStreamWriter:
        return upsert_changes(compute_run_scores(samples), self.scores)

    def result(self) -> DataFrame:
        return self.scores.read()


class LatestResultsStream(StreamJob):
    """Maintains each model's latest and best score as result files arrive. Malformed files are quarantined."""

    input_schemas = (tables.RESULT_FILES_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, root: str = results.LOG_ROOT):
        super().__init__(spark, folder)
        self.root = root
        schema = (
            "model_name string, task_name string, runs long, best_score double, "
            "source_file string, latest_score double, latest_stderr double"
        )
        self.standings = IncrementalTable(
            spark, f"{folder}/standings", schema, results.merge_standings
        )
        self.quarantine = IncrementalTable(
            spark, f"{folder}/quarantine", tables.RESULT_FILES_SCHEMA
        )

    def sink(self, files: DataFrame) -> DataStreamWriter:
        return files.writeStream.foreachBatch(self._take_in)

    def _take_in(self, files: DataFrame, batch_id: int) -> None:
        parsed = results.parse_files(files, self.root).persist()
        try:
            self.quarantine.append(
                results.filter_broken_files(parsed).select("file_path", "body"),
                batch_id,
            )
            self.standings.append(
                results.standings(
                    results.extract_main_scores(results.explode_tasks(parsed))
                ),
                batch_id,
            )
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return self.standings.read().drop("latest_stderr")


class ResultTreeStream(LatestResultsStream):
    """Variant of ``LatestResultsStream`` that reads a log directory tree. Pass ``root`` as the input directory."""

    input_schemas = (result_tree.TREE_SCHEMA,)
    input_format = result_tree.TREE_FORMAT
    file_names = result_tree.RESULT_FILE_GLOB

    def sink(self, files: DataFrame) -> DataStreamWriter:
        return super().sink(result_tree.to_result_files(files, self.root))

    def _take_in(self, files: DataFrame, batch_id: int) -> None:
        empty_files = result_tree.read_empty_files(self.spark, self.root)
        super()._take_in(
            files.union(
                empty_files.join(self.quarantine.read(), "file_path", "left_anti")
            ),
            batch_id,
        )
