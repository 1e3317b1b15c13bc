"""Save fitted four-effect models and run batch scoring with a saved model."""

import math

from pyspark.sql import DataFrame

from halfstar.models.additive import AdditiveModel
from halfstar.models.genre_fit import FULL_LAMBDA, fit_full_model, fit_genre_model
from halfstar.models.joint_full import (
    minimise_loss,
    build_rating_lookups,
    compute_single_pass_loss,
)
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import create_small_df


@scratch_scope()
def write_full_model(
    ratings: DataFrame, movies: DataFrame, output: str, lam: float = FULL_LAMBDA
) -> str:
    """Fit the four-effect model, save it to `output/model`, and return that path."""
    path = f"{output}/model"
    fit_full_model(ratings, movies, lam).save(path)
    return path


@scratch_scope()
def write_joint_model(
    ratings: DataFrame, movies: DataFrame, output: str, lam: float = FULL_LAMBDA
) -> DataFrame:
    """Save the jointly fitted model to `output/model`; return loss and training RMSE for the joint and single-pass fits."""
    spark = ratings.sparkSession
    with build_rating_lookups(ratings) as lookups:
        single_pass_fit = compute_single_pass_loss(
            fit_genre_model(ratings, movies, lam, lookups), lam
        )
        joint_fit = minimise_loss(ratings, movies, single_pass_fit, lookups=lookups)
    joint_fit.model.save(f"{output}/model")
    rows = [
        (
            method,
            fit.n_rows,
            fit.loss,
            math.sqrt(max(fit.squared_error, 0) / fit.n_rows) if fit.n_rows else None,
        )
        for method, fit in {"single_pass": single_pass_fit, "joint": joint_fit}.items()
    ]
    return create_small_df(
        spark, rows, "method STRING, n_rows BIGINT, loss DOUBLE, train_rmse DOUBLE"
    )


def write_predictions(
    model_path: str, messages: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Score `messages` with a saved model and write the predictions and their effects to `output/predictions`."""
    model = AdditiveModel.load(messages.sparkSession, model_path)
    predictions = model.predict(
        messages.select("message_id", "user_id", "movie_id"), movies
    )
    return write_results(
        predictions.drop("user_id", "movie_id", "release_year"), f"{output}/predictions"
    )
