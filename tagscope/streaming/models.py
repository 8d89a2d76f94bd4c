"""Streaming inference and incremental retraining for the tag-to-rating model."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagscope.operators.pairs import PAIR_KEY, rating_totals, sum_pair_totals
from tagscope.operators.ridge import (
    DEFAULT_PENALTY,
    MOMENT_CELLS_SCHEMA,
    Moments,
    compute_moment_cells,
    sum_cells,
)
from tagscope.operators.scoring import RatingModel
from tagscope.operators.vocabulary import Vocabulary
from tagscope.sources import models, storage, tables
from tagscope.sources.incremental import IncrementalTable
from tagscope.sources.workspace import materialize, release_materialized
from tagscope.streaming.job import StreamJob

KEPT_MODELS = 16


class TagScoringStream(StreamJob):
    """Appends each incoming tag with its predicted rating to a Parquet table, exactly once."""

    input_schemas = (tables.TAGS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, model: RatingModel):
        super().__init__(spark, folder)
        self.model = model
        self.table_path = f"{folder}/scored"

    def sink(self, tags: DataFrame) -> DataStreamWriter:
        scored = tags.withColumn("prediction", self.model.predict("tag"))
        return scored.writeStream.format("parquet").option("path", self.table_path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            f"{tables.TAGS_SCHEMA}, prediction double"
        ).parquet(self.table_path)


def _sum_pairs_by_tag(texts: DataFrame) -> DataFrame:
    return texts.groupBy("tag").agg(F.sum("pairs").alias("pairs"))


class ModelRefreshStream(StreamJob):
    """Incrementally refits the model to the exact optimum over all tags so far, without rereading them.

    Each batch stores the moments of its pairs under its batch ID. The model is fitted from the summed
    moments and saved to a versioned directory, so readers always find a complete model. Ratings are
    pre-aggregated once per user and movie, and each batch joins against those totals. Only the latest
    ``KEPT_MODELS`` versions saved by the current run are retained.
    """

    input_schemas = (tables.TAGS_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        vocabulary: Vocabulary,
        penalty: float = DEFAULT_PENALTY,
    ):
        super().__init__(spark, folder)
        self.ratings = ratings
        self.vocabulary = vocabulary
        self.penalty = penalty
        self.moments = IncrementalTable(
            spark, f"{folder}/moments", MOMENT_CELLS_SCHEMA, sum_cells
        )
        self.texts = IncrementalTable(
            spark, f"{folder}/texts", "tag string, pairs long", _sum_pairs_by_tag
        )
        self._saved_models: list[str] = []

    def sink(self, tags: DataFrame) -> DataStreamWriter:
        return tags.writeStream.foreachBatch(self._learn)

    @cached_property
    def _rating_totals(self) -> DataFrame:
        return tables.overwrite_table(
            rating_totals(self.ratings), f"{self.folder}/rating_totals"
        )

    def _learn(self, tags: DataFrame, batch_id: int) -> None:
        # Materialize to get size statistics, so a small batch is broadcast and the totals are not shuffled.
        batch_tags = materialize(tags.select(*PAIR_KEY, "tag").dropna(subset="tag"))
        tag_totals = materialize(
            sum_pair_totals(self._rating_totals.join(batch_tags, PAIR_KEY), ["tag"])
        )
        self.texts.append(tag_totals.select("tag", "pairs"), batch_id)
        self.moments.append(compute_moment_cells(tag_totals, self.vocabulary), batch_id)
        release_materialized(batch_tags, tag_totals)
        self._save(f"{self.folder}/models/{batch_id:012d}")

    def _save(self, path: str) -> None:
        models.save_model(self.spark, self._solve(), path)
        if path not in self._saved_models:
            self._saved_models.append(path)
        if len(self._saved_models) > KEPT_MODELS:
            storage.remove_owned_folder(self.spark, self._saved_models.pop(0))

    def _solve(self) -> RatingModel:
        return Moments.from_cells(self.moments.read().toArrow(), self.vocabulary).fit(
            self.penalty
        )

    def model(self) -> RatingModel:
        """Load the latest fully saved model, or fit one from the stored moments if none exists."""
        for version in reversed(
            storage.list_child_names(self.spark, f"{self.folder}/models")
        ):
            if storage.exists(
                self.spark,
                f"{self.folder}/models/{version}/{models.MANIFEST_FILE_NAME}",
            ):
                return models.load_model(self.spark, f"{self.folder}/models/{version}")
        return self._solve()

    def result(self) -> DataFrame:
        """Return each distinct labelled tag with its ``pairs`` count and the latest model's ``prediction``."""
        return self.texts.read().withColumn("prediction", self.model().predict("tag"))
