"""Count tokens without generating ids, weighting each pre-token's piece count by its frequency in the document."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.corpus import apply_text_udf
from tagscope.llm.tokenizer import BytePairTokenizer
from tagscope.sources.workspace import materialize

MAX_BROADCAST_PRE_TOKENS = 500_000
MAX_BROADCAST_LENGTH = 64
MAX_TALLY = 500_000


def count_pre_tokens(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and its number of BPE ``pieces``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [
                pa.array(list(counts), pa.string()),
                pa.array(list(counts.values()), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, ["pre_token", "occurrences"])

        for text in (text.as_py() or b"" for batch in batches for text in batch[0]):
            for block in tokenizer.pre_tokens(
                text.decode(errors="replace"), match_special=True
            ):
                counts.update(block)
                if len(counts) >= MAX_TALLY:
                    yield flush()
        yield flush()

    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.count_pieces, pre_tokens.to_pylist()), pa.int32())

    partial_counts_df = docs.select(F.col("text").cast("binary")).mapInArrow(
        pre_aggregate, "pre_token string, occurrences long"
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return counts_df.withColumn("pieces", count_pieces("pre_token"))


def count_tokens(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    max_broadcast: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, matching the ``tokenizers`` library.

    Texts are not truncated and no special tokens are added. A special token within a text counts as
    one token. Null and empty texts have 0 bytes and 0 tokens. Rows are counted independently, even if
    they share an id. Other columns are ignored, and empty input gives empty output.

    The join is split in two to avoid skew. Up to ``max_broadcast`` of the most frequent pre-tokens,
    which would be hot keys, are broadcast and summed map-side. Only the rare ones are shuffled.
    """
    pre_tokens_df = materialize(count_pre_tokens(docs, tokenizer))
    frequent_lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_pre_tokens(pre_tokens_df, max_broadcast)
    )

    def join_frequent(text: bytes) -> tuple[int, list[tuple[str, int]]]:
        frequencies: Counter[str] = Counter()
        for block in tokenizer.pre_tokens(
            text.decode(errors="replace"), match_special=True
        ):
            frequencies.update(block)
        token_count, rare_entries = 0, []
        for entry, piece_count in zip(
            frequencies.items(), map(frequent_lookup.value.get, frequencies)
        ):
            if piece_count is None:
                rare_entries.append(entry)
            else:
                token_count += piece_count * entry[1]
        return token_count, rare_entries

    lookup_result = apply_text_udf(
        join_frequent,
        "tokens long, rare array<struct<pre_token: string, frequency: int>>",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    partial_counts_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), lookup_result.alias("joined")
    )
    # Materialize the row ids before they are referenced, so that a task retry cannot change them.
    indexed_df = materialize(
        partial_counts_df.select(
            "doc_id",
            "n_bytes",
            "joined.*",
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    rare_df = indexed_df.select("row_no", F.inline("rare")).join(
        pre_tokens_df, "pre_token"
    )
    rare_counts_df = rare_df.groupBy("row_no").agg(
        F.sum(F.col("frequency").cast("long") * F.col("pieces")).alias("rest")
    )
    n_tokens = F.col("tokens") + F.coalesce("rest", F.lit(0))
    return indexed_df.join(rare_counts_df, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _collect_frequent_pre_tokens(
    pre_tokens_df: DataFrame, limit: int
) -> dict[str, int]:
    """Collect piece counts for at most ``limit`` short, frequent pre-tokens, using a histogram to avoid a global sort."""
    short_df = pre_tokens_df.filter(F.length("pre_token") <= MAX_BROADCAST_LENGTH)
    binned_df = short_df.withColumn("grade", F.floor(8 * F.log2("occurrences")))
    selected_bins = []
    for bin_id, count in sorted(
        binned_df.groupBy("grade").count().collect(), reverse=True
    ):
        limit -= count
        if limit >= 0:
            selected_bins.append(bin_id)
    frequent_table = (
        binned_df.filter(F.col("grade").isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(
        zip(
            frequent_table["pre_token"].to_pylist(),
            frequent_table["pieces"].to_pylist(),
        )
    )
