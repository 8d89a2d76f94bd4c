"""Command-line interface: ``python -m tagscope <command>``."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagscope.functions.answers import TASKS
from tagscope.jobs import (
    compare,
    evaluate,
    event_logs,
    ingest,
    ratings_report,
    train_model,
    word_count,
)
from tagscope.operators.inference import ModelLoader
from tagscope.operators.pretrained import load_pretrained
from tagscope.operators.results import MAX_METRIC_KEYS
from tagscope.operators.ridge import DEFAULT_PENALTY
from tagscope.operators.scheduler_logs import extract_job_stages
from tagscope.operators.scoring import RatingModel, Scorer
from tagscope.operators.sgd import SgdSettings
from tagscope.operators.stand_ins import STUB_MODEL_LOADERS
from tagscope.operators.tfidf import MAX_FEATURES
from tagscope.operators.vocabulary import MAX_TERMS
from tagscope.plans.catalog import get_all_queries
from tagscope.session import build_session
from tagscope.sources import eval_logs, models, staging, storage, tables
from tagscope.sources.benchmarks import read_items
from tagscope.sources.event_logs import read_log_lines
from tagscope.sources.result_tree import read_result_tree
from tagscope.sources.text_files import read_numbered_lines
from tagscope.sources.workspace import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    temporary_scratch,
)
from tagscope.streaming.evaluation import EvalScoresStream, ResultTreeStream
from tagscope.streaming.job import StreamJob
from tagscope.streaming.models import ModelRefreshStream, TagScoringStream
from tagscope.streaming.ratings import (
    CurrentRatingsStream,
    DailyRatingsStream,
    RatingsReportStream,
    TagLagStream,
)
from tagscope.streaming.words import WordCountStream

PRETRAINED_PREFIX = "pretrained:"
MODEL_SPEC_FORMATS = f"NAME={PRETRAINED_PREFIX}ID, NAME=module:loader, or a stand-in ({', '.join(STUB_MODEL_LOADERS)})"

STREAMS = {
    "ratings-report": RatingsReportStream,
    "daily-ratings": DailyRatingsStream,
    "current-ratings": CurrentRatingsStream,
    "tag-lag": TagLagStream,
    "word-count": WordCountStream,
    "eval-scores": EvalScoresStream,
    "latest-results": ResultTreeStream,
    "tag-scoring": TagScoringStream,
    "model-refresh": ModelRefreshStream,
}


def _get_options(args: argparse.Namespace, option_names: Sequence[str]) -> dict:
    return {name: getattr(args, name) for name in option_names}


def _load_model(spark: SparkSession, args: argparse.Namespace) -> RatingModel:
    if args.model is None:
        raise SystemExit("this command needs --model")
    if args.intercept is None:
        return models.load_model(spark, args.model, args.max_terms)
    return models.import_model(spark, args.model, args.intercept, args.max_terms)


def _load_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.by_join and args.model:
        return models.open_table_model(spark, args.model, args.intercept)
    return _load_model(spark, args)


def _read_job_stages(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.event_logs:
        return extract_job_stages(
            event_logs.ingest_events(
                read_log_lines(spark, args.event_logs), f"{args.output}.quarantine"
            )
        )
    return spark.read.parquet(args.job_stages) if args.job_stages else None


def _parse_model_loader(text: str) -> tuple[str, ModelLoader]:
    name, _, source = text.partition("=")
    if source.startswith(PRETRAINED_PREFIX):
        return name, partial(load_pretrained, source.removeprefix(PRETRAINED_PREFIX))
    if not source and name not in STUB_MODEL_LOADERS:
        raise argparse.ArgumentTypeError(f"give {MODEL_SPEC_FORMATS}")
    return name, pkgutil.resolve_name(source) if source else STUB_MODEL_LOADERS[name]


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class = STREAMS[args.job]
    if job_class is ResultTreeStream:
        return job_class(spark, args.output, root=args.input[0])
    if job_class is TagScoringStream:
        return job_class(spark, args.output, _load_model(spark, args))
    if job_class is ModelRefreshStream:
        if args.ratings is None:
            raise SystemExit("this command needs --ratings")
        return job_class(
            spark,
            args.output,
            spark.read.parquet(args.ratings),
            _load_model(spark, args).vocabulary,
        )
    return job_class(spark, args.output)


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy ratings and tags into shared storage as CSV, unless a complete copy is there."""
    for dataset, written in staging.stage_dataset(
        spark, args.input, args.output
    ).items():
        print(f"{dataset}: {'written' if written else 'skipped'}")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly delivered ratings.csv and tags.csv files into typed tables, and quarantine bad lines."""
    lines = read_numbered_lines(spark, args.input, per_file=True)
    for name, ingest_fn in (
        ("ratings", ingest.ingest_ratings),
        ("tags", ingest.ingest_tags),
    ):
        accepted, quarantined = ingest_fn(lines, f"{args.output}/{name}")
        print(f"{name}: {accepted.count()} stored, {quarantined.count()} in quarantine")


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the ratings report."""
    model = _load_scorer(spark, args) if args.model else None
    staging_dir = args.staging or f"{args.output}.staged"
    ratings_report.run(
        spark,
        args.input,
        staging_dir,
        args.output,
        model,
        _read_job_stages(spark, args),
    )
    print(storage.read_small_file(spark, args.output), end="")
    if args.preview:
        ratings_report.preview(spark, staging_dir, model, args.preview).show(
            args.preview
        )


def _run_stage_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count jobs, stages and tasks per application and job group in Spark event logs."""
    event_logs.write_stage_counts(read_log_lines(spark, args.logs), args.output).show()


def _run_stage_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write per-stage execution metrics from Spark event logs, and show the slowest stages."""
    stages = event_logs.write_stage_profile(
        read_log_lines(spark, args.logs), args.output
    )
    stages.orderBy("total_ms", ascending=False).show()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, test and save the tag-to-rating model."""
    csv_dir = args.input
    if not staging.has_csv_datasets(spark, csv_dir):
        csv_dir = new_scratch_path(spark, "staged")
        staging.stage_dataset(spark, args.input, csv_dir)
    option_names = (
        "solver",
        "test_share",
        "seed",
        "max_features",
        "penalty",
        "max_terms",
        "shards",
    )
    holdout_df = train_model.run(
        spark, csv_dir, args.model, **_get_options(args, option_names)
    )
    summary = holdout_df.select("train_rows", "holdout_rmse").first()
    print(
        f"trainRows:{summary.train_rows} holdoutRmse:{summary.holdout_rmse:.6f}"
        if summary
        else "no pairs held out"
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a saved model's prediction to any Parquet table with a text column."""
    tables.overwrite_table(
        _load_scorer(spark, args).score(spark.read.parquet(args.input), args.column),
        args.output,
    )


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words in text files, and look up the count for one word."""
    word_count.run(spark, args.input, args.word, args.counts, args.output)
    print(storage.read_small_file(spark, args.output), end="")


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run models on the benchmarks, and write their sample logs and result documents. Resumes an interrupted run."""
    items = read_items(spark, args.input)
    images = tables.read_table(spark, args.input, "item_images")
    option_names = (
        "tasks",
        "batch_size",
        "limit",
        "partitions",
        "run_stamp",
        "chunk_size",
    )
    scores = evaluate.run(
        items, images, dict(args.models), args.logs, **_get_options(args, option_names)
    )
    scores.orderBy("task_name", "model_name").show(truncate=False)


def _run_comparison_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine all result files in a log tree into one CSV table."""
    rejects_dir = args.rejects or f"{args.output.rstrip('/')}.rejects"
    files = read_result_tree(spark, args.logs)
    compare.write_comparison_table(
        files, args.logs, args.output, rejects_dir, args.strict, args.max_keys
    )


def _run_leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build score series and a leaderboard for the tasks and metrics found in a log tree."""
    files = read_result_tree(spark, args.logs)
    ranked_df = compare.write_leaderboard(
        files, args.logs, args.output, args.tasks, args.metrics, args.max_keys
    )
    ranked_df.drop("source_file").orderBy("place", "task_name", "metric_key").show(
        truncate=False
    )


def _run_compare_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score all models on the items that they share, and write a CSV with one row per model."""
    is_log_tree = storage.exists(spark, f"{args.samples}/samples")
    samples = (
        eval_logs.read_completed_samples(spark, args.samples)
        if is_log_tree
        else spark.read.parquet(args.samples)
    )
    compare.write_model_comparison(samples, args.output).orderBy(
        "task_name", "place"
    ).show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    job = _build_stream_job(spark, args)
    job.start(
        *args.input, interval=args.interval, files_per_batch=args.files_per_batch
    ).awaitTermination()
    job.result().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and show its result or write it as Parquet."""
    result = get_all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_max_terms_option(parser: argparse.ArgumentParser) -> None:
    help_text = "the most terms that may be sent to every task (default: %(default)s)"
    parser.add_argument("--max-terms", type=int, default=MAX_TERMS, help=help_text)


def _add_model_options(parser: argparse.ArgumentParser, can_join: bool = True) -> None:
    parser.add_argument(
        "--model",
        help="a saved model or, with --intercept, a table of term, idf and coef",
    )
    parser.add_argument("--intercept", type=float)
    _add_max_terms_option(parser)
    if can_join:
        parser.add_argument(
            "--by-join",
            action="store_true",
            help="leave the model as a table, whatever its size",
        )


def build_parser() -> argparse.ArgumentParser:
    root_parser = argparse.ArgumentParser(prog="tagscope")
    subparsers = root_parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        parser.set_defaults(action=action)
        parser.add_argument(
            "--scratch",
            help=f"shared folder for scratch tables (default: {SHARED_FOLDER_SETTING})",
        )
        for option, help_text in required_options.items():
            parser.add_argument(f"--{option}", required=True, help=help_text)
        return parser

    dataset_help = (
        "folder with ratings.csv and tags.csv, or with the two Parquet tables"
    )
    add_command(
        "stage", _run_stage, input=dataset_help, output="folder for the staged copy"
    )
    add_command(
        "ingest",
        _run_ingest,
        input="folder tree of delivered files",
        output="folder of the stored tables",
    )

    report_parser = add_command(
        "report", _run_report, input=dataset_help, output="the report file"
    )
    report_parser.add_argument(
        "--staging",
        help="folder for the staged copy, reused if complete (default: OUTPUT.staged)",
    )
    _add_model_options(report_parser)
    job_stages_group = report_parser.add_mutually_exclusive_group()
    job_stages_group.add_argument(
        "--job-stages", help="Parquet table of scheduler records"
    )
    job_stages_group.add_argument(
        "--event-logs", help="uncompressed Spark event logs to take those records from"
    )
    report_parser.add_argument(
        "--preview",
        type=int,
        nargs="?",
        const=50,
        metavar="ROWS",
        help="also show the first pairs",
    )

    for name, action in (
        ("stage-counts", _run_stage_counts),
        ("stage-profile", _run_stage_profile),
    ):
        add_command(
            name,
            action,
            logs="folder of uncompressed event logs",
            output="folder for the table and quarantine",
        )

    train_parser = add_command(
        "train", _run_train, input=dataset_help, model="folder for the model"
    )
    train_parser.add_argument("--solver", choices=train_model.SOLVERS, default="ridge")
    train_parser.add_argument("--test-share", type=float, default=0.2)
    train_parser.add_argument("--seed", type=int, default=42)
    train_parser.add_argument("--max-features", type=int, default=MAX_FEATURES)
    train_parser.add_argument("--penalty", type=float, default=DEFAULT_PENALTY)
    train_parser.add_argument(
        "--shards", type=int, default=SgdSettings.shards, help="tasks of the sgd solver"
    )
    _add_max_terms_option(train_parser)

    score_parser = add_command(
        "score", _run_score, input="Parquet table", output="folder for the scored table"
    )
    score_parser.add_argument(
        "--column", default="tag", help="the text column (default: %(default)s)"
    )
    _add_model_options(score_parser)

    add_command(
        "word-count",
        _run_word_count,
        input="text file, or folder of text files",
        word="the exact word to look up",
        counts="folder for the count files",
        output="file for that word's count",
    )

    eval_parser = add_command(
        "evaluate",
        _run_evaluate,
        input="folder with the benchmark tables",
        logs="root of the log tree",
    )
    eval_parser.add_argument(
        "--models",
        nargs="+",
        type=_parse_model_loader,
        required=True,
        help=MODEL_SPEC_FORMATS,
    )
    eval_parser.add_argument("--tasks", nargs="+", choices=TASKS, default=TASKS)
    eval_parser.add_argument("--batch-size", type=int, default=1)
    eval_parser.add_argument(
        "--limit", type=int, help="evaluate only the first items of each task"
    )
    eval_parser.add_argument(
        "--partitions",
        type=int,
        help="Spark tasks per model (default: the shuffle partitions)",
    )
    eval_parser.add_argument(
        "--chunk-size",
        type=int,
        default=evaluate.ITEMS_PER_CHUNK,
        help="items to log at a time",
    )
    eval_parser.add_argument(
        "--run-stamp",
        help="the run's name (default: that of a stopped run, else the UTC time)",
    )

    table_parser = add_command(
        "comparison-table",
        _run_comparison_table,
        logs="root of the log tree",
        output="folder for the CSV",
    )
    table_parser.add_argument(
        "--rejects",
        help="folder for the list of broken files (default: OUTPUT.rejects)",
    )
    table_parser.add_argument(
        "--strict", action="store_true", help="stop at a broken file"
    )

    leaderboard_parser = add_command(
        "leaderboard",
        _run_leaderboard,
        logs="root of the log tree",
        output="folder for the three CSV tables",
    )
    leaderboard_parser.add_argument(
        "--tasks", nargs="+", default=(), help="keep only these tasks"
    )
    leaderboard_parser.add_argument(
        "--metrics", nargs="+", default=(), help="keep only these metric keys"
    )
    for subparser in (table_parser, leaderboard_parser):
        subparser.add_argument(
            "--max-keys",
            type=int,
            default=MAX_METRIC_KEYS,
            help="the most metric keys to give columns",
        )

    add_command(
        "compare-models",
        _run_compare_models,
        samples="log tree, or Parquet table",
        output="folder for the CSV",
    )

    stream_parser = add_command(
        "stream", _run_stream, output="folder for the job's tables and progress"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="folder to follow; ratings, then tags, for tag-lag",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--ratings", help="Parquet table of ratings, for model-refresh"
    )
    _add_model_options(stream_parser, can_join=False)

    query_parser = add_command("query", _run_query, input="folder of Parquet tables")
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--output", help="new folder for the result")
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(
        f"tagscope-{args.command}",
        {SHARED_FOLDER_SETTING: args.scratch} if args.scratch else None,
    )
    with temporary_scratch(spark):
        args.action(spark, args)
