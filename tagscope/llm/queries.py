"""Predefined queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.llm.corpus import limit_arrow_batches, read_corpus_table
from tagscope.llm.decontamination import find_contamination
from tagscope.llm.expressions import is_held_out, word_count
from tagscope.llm.language_id import fit_language_model, identify_languages
from tagscope.llm.line_quality import (
    MIN_SCORE,
    LineModel,
    fit_line_model,
    score_documents,
)
from tagscope.llm.mixing import MixConfig, allocate_copies
from tagscope.llm.packing import pack_documents, write_packed
from tagscope.llm.quality_rules import apply_quality_rules, fit_decision_list
from tagscope.llm.sharding import shuffle_into_shards
from tagscope.llm.simhash import find_near_duplicate_groups
from tagscope.llm.token_counts import count_tokens
from tagscope.llm.tokenizer import BytePairTokenizer
from tagscope.llm.url_filter import RULES_SCHEMA, filter_urls
from tagscope.operators.balance import repartition_small_scan
from tagscope.sources.tables import create_local_df
from tagscope.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOKEN_LIMIT = 1_024
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def build_default_mix(docs: DataFrame) -> MixConfig:
    """Build the default mix: a budget of 150% of the corpus word count, with at most two copies per document.

    Sources are sorted by name, nulls last, and assigned the weights 5, 2, 1 round-robin.
    Longer texts are slightly more likely to be sampled, so short fragments are dropped first.
    """
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index))
    )
    return MixConfig(
        weights,
        word_count("text"),
        F.log1p(F.octet_length("text")),
        budget=1.5,
        max_copies=2,
    )


def fit_default_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    limit_arrow_batches(spark)
    return fit_line_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_rows(spark, data_dir, "labels"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the default mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    allocated = allocate_copies(repartition_small_scan(docs), build_default_mix(docs))
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards of equal row count; return their positions, post-shuffle sizes and checksums."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        NUM_SHARDS,
    )
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base check and the rules learned from the labels."""
    docs = _read_repartitioned_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, fit_decision_list(docs, _read_training_rows(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule_no")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by its own matching rule, falling back to the rules for its aliases."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULES_SCHEMA),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    model = fit_language_model(_read_training_rows(spark, data_dir, "documents"))
    predictions = identify_languages(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return predictions.select(
        "doc_id", _held_out_flag(), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, line count and bad line count."""
    return score_documents(
        _read_repartitioned_documents(spark, data_dir),
        fit_default_line_model(spark, data_dir),
    ).select(
        "doc_id",
        _held_out_flag(),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        F.size("line_is_good").alias("n_lines"),
        F.size(F.array_remove("line_is_good", True)).alias("n_bad_lines"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into rows of 2,048 token ids, write them to shared storage and read them back."""
    packed = pack_documents(
        _read_repartitioned_documents(spark, data_dir), BytePairTokenizer()
    )
    return write_packed(packed, new_scratch_path(spark, "packed"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_repartitioned_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts = count_tokens(
        _read_repartitioned_documents(spark, data_dir), BytePairTokenizer()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for Python UDF processing, limiting Arrow batch size and repartitioning small scans."""
    limit_arrow_batches(spark)
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _read_training_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, table).filter(~is_held_out())


def _held_out_flag() -> Column:
    return F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
