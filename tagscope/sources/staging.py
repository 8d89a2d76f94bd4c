"""Stage ratings and tags in shared storage, skipping datasets that already have a complete copy."""

import json

from pyspark.sql import SparkSession

from tagscope.session import run_concurrently
from tagscope.sources import storage, tables
from tagscope.sources.csv_files import DATASETS, CsvDataset, read_dataset, write_dataset


def has_csv_datasets(spark: SparkSession, directory: str) -> bool:
    return all(storage.exists(spark, dataset.path(directory)) for dataset in DATASETS)


def _marker_path(dataset: CsvDataset, staging_dir: str) -> str:
    return f"{staging_dir}/_{dataset.name}.receipt"


def is_staged(
    spark: SparkSession, dataset: CsvDataset, staging_dir: str, input_dir: str
) -> bool:
    """Return whether a staged copy exists and still matches the file count and size in its completion marker.

    Raises ``ValueError`` if it was staged from a different source, since it must be neither used nor overwritten.
    """
    marker_path = _marker_path(dataset, staging_dir)
    staged_path = dataset.path(staging_dir)
    if not (storage.exists(spark, marker_path) and storage.exists(spark, staged_path)):
        return False
    marker = json.loads(storage.read_small_file(spark, marker_path))
    expected = _build_marker(spark, staged_path, input_dir)
    if marker.get("source", expected["source"]) != expected["source"]:
        raise ValueError(
            f"{staged_path} is a copy of {marker['source']}; stage {input_dir} into another folder"
        )
    return marker == expected


def _build_marker(spark: SparkSession, staged_path: str, input_dir: str) -> dict:
    return {
        "source": storage.qualify_path(spark, input_dir),
        **storage.get_folder_size(spark, staged_path),
    }


def stage_if_absent(
    spark: SparkSession, dataset: CsvDataset, input_dir: str, staging_dir: str
) -> bool:
    """Stage one input table as CSV unless a complete copy exists. Return whether it was written."""
    if is_staged(spark, dataset, staging_dir, input_dir):
        return False
    if not has_csv_datasets(spark, input_dir):
        df = tables.read_table(spark, input_dir, f"movie_{dataset.name}")
    elif storage.qualify_path(spark, input_dir) == storage.qualify_path(
        spark, staging_dir
    ):
        raise ValueError(f"staging into {staging_dir} would overwrite the input")
    else:
        df = read_dataset(spark, dataset, input_dir)
    write_dataset(df, dataset, staging_dir)
    marker = _build_marker(spark, dataset.path(staging_dir), input_dir)
    storage.write_small_file(
        spark, _marker_path(dataset, staging_dir), json.dumps(marker)
    )
    return True


def stage_dataset(
    spark: SparkSession, input_dir: str, staging_dir: str
) -> dict[str, bool]:
    """Stage the ratings and tags from ``input_dir``, and return whether each was written.

    The input must contain either ``ratings.csv`` and ``tags.csv``, or the two Parquet tables.
    """
    results = run_concurrently(
        spark,
        lambda dataset: stage_if_absent(spark, dataset, input_dir, staging_dir),
        DATASETS,
    )
    return {
        dataset.name: was_written for dataset, was_written in zip(DATASETS, results)
    }
