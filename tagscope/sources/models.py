"""Persistence for vocabularies and models. Each artifact is a Parquet table plus a manifest that is written last."""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.text import TOKEN_PATTERN
from tagscope.operators.factors import FactorModel
from tagscope.operators.rating_matrix import MOVIE, USER
from tagscope.operators.scoring import RatingModel, TableModel
from tagscope.operators.vocabulary import MAX_TERMS, Vocabulary
from tagscope.sources import storage, tables

MANIFEST_FILE_NAME = "_manifest.json"
# Intercept for the ``tag_model`` table, which stores only per-term values.
TAG_MODEL_INTERCEPT = 3.0


class InvalidArtifactError(ValueError):
    """Raised when a saved artifact is incomplete, is missing files, or uses incompatible feature settings."""


def _save(
    terms: DataFrame, vocabulary: Vocabulary, path: str, **extra_metadata: float
) -> None:
    storage.safe_overwrite_writer(terms.coalesce(1), path).parquet(path)
    manifest = {
        "terms": vocabulary.size,
        "token_pattern": TOKEN_PATTERN,
        "max_words": vocabulary.max_words,
        **extra_metadata,
    }
    storage.write_small_file(
        terms.sparkSession,
        f"{path}/{MANIFEST_FILE_NAME}",
        json.dumps(manifest, indent=2),
    )


def _read_manifest(spark: SparkSession, path: str) -> dict:
    if not storage.exists(
        spark, f"{storage.require_exists(spark, path)}/{MANIFEST_FILE_NAME}"
    ):
        raise InvalidArtifactError(
            f"{path} has no manifest, so its save was not finished"
        )
    return json.loads(storage.read_small_file(spark, f"{path}/{MANIFEST_FILE_NAME}"))


def _open_artifact(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    manifest = _read_manifest(spark, path)
    if manifest["token_pattern"] != TOKEN_PATTERN:
        raise InvalidArtifactError(
            f"{path} was fitted on other tokens: {manifest['token_pattern']}"
        )
    return spark.read.schema(tables.MODEL_TERMS_SCHEMA).parquet(path), manifest


def _validate_term_count(term_count: int, manifest: dict, path: str) -> None:
    if term_count != manifest["terms"]:
        raise InvalidArtifactError(
            f"{path} holds {term_count} of its {manifest['terms']} terms"
        )


def save_vocabulary(
    spark: SparkSession, vocabulary: Vocabulary, path: str, **extra_columns: np.ndarray
) -> None:
    """Save terms, IDF and feature settings, with any additional per-term values as extra columns."""
    _save(vocabulary.to_table(spark, **extra_columns), vocabulary, path)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a saved vocabulary, or the vocabulary of a saved model."""
    terms, manifest = _open_artifact(spark, path)
    vocabulary = Vocabulary.from_table(terms, manifest["max_words"])
    _validate_term_count(vocabulary.size, manifest, path)
    return vocabulary


def save_model(spark: SparkSession, model: RatingModel, path: str) -> None:
    """Save terms, IDF, weights, intercept and feature settings, overwriting any existing model."""
    _save(model.to_table(spark), model.vocabulary, path, intercept=model.intercept)


def _open_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    terms, manifest = _open_artifact(spark, path)
    if "intercept" not in manifest:
        raise InvalidArtifactError(f"{path} holds a vocabulary but no weights")
    return terms, manifest


def load_model(
    spark: SparkSession, path: str, max_terms: int = MAX_TERMS
) -> RatingModel:
    terms, manifest = _open_model(spark, path)
    model = RatingModel.from_table(
        terms, manifest["intercept"], manifest["max_words"], max_terms
    )
    _validate_term_count(model.vocabulary.size, manifest, path)
    return model


def import_model(
    spark: SparkSession, path: str, intercept: float, max_terms: int = MAX_TERMS
) -> RatingModel:
    """Load an externally trained model from a table of ``term``, ``idf`` and ``coef``. No manifest is required."""
    return RatingModel.from_table(
        spark.read.schema(tables.MODEL_TERMS_SCHEMA).parquet(path),
        intercept,
        max_terms=max_terms,
    )


def open_table_model(
    spark: SparkSession, path: str, intercept: float | None = None
) -> TableModel:
    """Open a saved model, or a plain term table if ``intercept`` is given, without collecting terms to the driver."""
    if intercept is not None:
        return TableModel(
            spark.read.schema(tables.MODEL_TERMS_SCHEMA).parquet(path), intercept
        )
    terms, manifest = _open_model(spark, path)
    _validate_term_count(terms.count(), manifest, path)
    return TableModel(terms, manifest["intercept"], manifest["max_words"])


def load_tag_model(spark: SparkSession, data_dir: str) -> RatingModel:
    """Load the pretrained model from the ``tag_model`` input table."""
    return import_model(
        spark, tables.table_path(data_dir, "tag_model"), TAG_MODEL_INTERCEPT
    )


def save_factors(model: FactorModel, path: str) -> None:
    """Save the user and movie latent factors as one table, overwriting any existing factor model."""
    users = model.users.select(
        F.lit("user").alias("entity"), F.col(USER).alias("entity_id"), "profile"
    )
    movies = model.movies.select(F.lit("movie"), MOVIE, "profile")
    storage.safe_overwrite_writer(users.union(movies), path).parquet(path)
    manifest = json.dumps({"mean": model.mean, "rank": model.rank}, indent=2)
    storage.write_small_file(
        users.sparkSession, f"{path}/{MANIFEST_FILE_NAME}", manifest
    )


def load_factors(spark: SparkSession, path: str) -> FactorModel:
    manifest = _read_manifest(spark, path)
    factors = spark.read.schema(
        "entity string, entity_id long, profile array<double>"
    ).parquet(path)

    def select_factors(entity: str, id_column: str) -> DataFrame:
        return factors.filter(F.col("entity") == entity).select(
            F.col("entity_id").alias(id_column), "profile"
        )

    return FactorModel(
        manifest["mean"],
        manifest["rank"],
        select_factors("user", USER),
        select_factors("movie", MOVIE),
    )
