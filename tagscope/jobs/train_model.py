"""Training job: fit the tag-to-rating model on CSV files, then save and evaluate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.csv_lines import MISSING_TOKENS
from tagscope.functions.stats import total
from tagscope.operators.pairs import PAIR_KEY, labelled_pairs, aggregate_pairs_by_text
from tagscope.operators.ridge import DEFAULT_PENALTY, fit_ridge
from tagscope.operators.scoring import rmse
from tagscope.operators.sgd import SgdSettings, fit_sgd
from tagscope.operators.split import train_test_split
from tagscope.operators.tfidf import MAX_FEATURES, fit_vocabulary
from tagscope.operators.vocabulary import MAX_TERMS
from tagscope.sources.csv_files import RATINGS_CSV, TAGS_CSV, read_dataset
from tagscope.sources.models import load_model, save_model
from tagscope.sources.workspace import materialize

SOLVERS = ("ridge", "sgd")


def run(
    spark: SparkSession,
    csv_dir: str,
    model_path: str,
    solver: str = "ridge",
    test_share: float = 0.2,
    seed: int = 42,
    max_features: int = MAX_FEATURES,
    penalty: float = DEFAULT_PENALTY,
    max_terms: int = MAX_TERMS,
    shards: int = SgdSettings.shards,
) -> DataFrame:
    """Fit the vocabulary, IDF and weights on the training split only, and save the model.

    Returns the held-out pairs with predictions from the reloaded model. Every row also includes
    the ``train_rows`` count and the ``holdout_rmse``.
    """
    if solver not in SOLVERS:
        raise ValueError(f"unknown solver {solver!r}; the solvers are {list(SOLVERS)}")
    ratings = read_dataset(spark, RATINGS_CSV, csv_dir, MISSING_TOKENS)
    tags = read_dataset(spark, TAGS_CSV, csv_dir, MISSING_TOKENS)
    pairs = train_test_split(
        labelled_pairs(ratings, tags).select(*PAIR_KEY, "tag", "rating"),
        test_share,
        seed,
    )
    train_df, test_df = (
        pairs.filter(F.col("split_name") == name) for name in ("train", "test")
    )

    text_stats = materialize(aggregate_pairs_by_text(train_df))
    vocabulary = fit_vocabulary(
        text_stats, "tag", "pairs", max_features, max_terms=max_terms
    )
    if solver == "ridge":
        model = fit_ridge(text_stats, vocabulary, penalty)
    else:
        progress_path = f"{model_path.rstrip('/')}.progress.json"
        model = fit_sgd(
            text_stats,
            vocabulary,
            SgdSettings(penalty, shards=shards, seed=seed),
            progress_path,
        ).model
    save_model(spark, model, model_path)

    prediction = (
        load_model(spark, model_path, max_terms).predict("tag").alias("prediction")
    )
    scored_df = materialize(test_df.select(*PAIR_KEY, "tag", "rating", prediction))
    return scored_df.withColumns(
        {
            "train_rows": text_stats.agg(total("pairs")).scalar(),
            "holdout_rmse": scored_df.agg(rmse()).scalar(),
        }
    )
