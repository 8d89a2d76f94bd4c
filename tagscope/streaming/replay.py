"""Replay stored tables through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.sources import storage
from tagscope.sources.workspace import new_scratch_path
from tagscope.streaming.job import StreamJob


def replay(job: StreamJob, *tables: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Feed the tables to the job in chunks, one table per input, and return the final result.

    Rows are randomly assigned to chunks, so they arrive out of order and duplicates may span
    batches. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = job.spark
    root = new_scratch_path(spark, "replay")
    staging_dirs = [f"{root}/waiting-{index}" for index in range(len(tables))]
    input_dirs = [f"{root}/inbox-{index}" for index in range(len(tables))]
    for seed, (df, staging_dir, input_dir) in enumerate(
        zip(tables, staging_dirs, input_dirs)
    ):
        chunked_df = df.withColumn("delivery", F.floor(F.rand(seed) * num_chunks))
        chunked_df.write.partitionBy("delivery").save(staging_dir, job.input_format)
        storage.make_folder(spark, input_dir)
    for chunk_id in range(num_chunks):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs):
            if storage.exists(spark, f"{staging_dir}/delivery={chunk_id}"):
                storage.publish_folder(
                    spark,
                    f"{staging_dir}/delivery={chunk_id}",
                    f"{input_dir}/{chunk_id}",
                )
        job.catch_up(*input_dirs)
    return job.result()
