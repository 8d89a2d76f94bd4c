"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage consumes the full
output of the previous one. Every stage except the last preserves its input columns, including extra
columns with any name. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagscope.llm.corpus import limit_arrow_batches, read_corpus_table
from tagscope.llm.decontamination import drop_contaminated
from tagscope.llm.line_quality import drop_low_quality
from tagscope.llm.mixing import mix_documents
from tagscope.llm.packing import pack_documents, write_packed
from tagscope.llm.queries import fit_default_line_model, build_default_mix
from tagscope.llm.simhash import drop_near_duplicates
from tagscope.llm.tokenizer import BytePairTokenizer
from tagscope.operators.balance import repartition_small_scan
from tagscope.session import build_session
from tagscope.sources.workspace import (
    materialize,
    release_materialized,
    temporary_scratch,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the line classifier rejects, including null and empty texts. Ignores ids and keeps duplicates."""
    return drop_low_quality(docs, fit_default_line_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id (nulls last). Texts with no words form one cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram, or an entire shorter item, with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each row at most twice. Null counts as a separate source."""
    return mix_documents(docs, build_default_mix(docs))


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token ids. Null text is treated as empty."""
    limit_arrow_batches(spark)
    return pack_documents(docs, BytePairTokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_packing", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = repartition_small_scan(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        write_packed(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
