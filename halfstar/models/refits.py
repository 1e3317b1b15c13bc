"""Cross-validation and backtests that fit the movie and user model many times in one job.

Ratings are split by a numeric `part` column (fold or year). Each split is the holdout set of one `trial`,
whose model is trained on other splits. The trial number is added to the keys of every aggregation and join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_day
from halfstar.functions.numeric import root_mean_square
from halfstar.functions.sql import array, aliased_exprs
from halfstar.models.fitting import (
    MOVIE_USER_LAMBDA,
    user_sums,
    user_terms,
    with_movie_sums,
    with_user_sums,
)
from halfstar.models.tuning import (
    DEFAULT_GRIDS,
    explode_lambda_candidates,
    compute_shared_lambda_errors,
    tuning_curve,
)
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import HotKeys, lookup, lookup_wide_totals
from halfstar.operators.totals import aggregate_ratings
from halfstar.sources.scratch import (
    materialise,
    materialise_with_metrics,
    measured,
    estimate_task_count,
    repartition_small_input,
)


def _compute_movie_sums_per_trial(
    ratings: DataFrame, train_condition: str
) -> tuple[DataFrame, DataFrame]:
    """Return each movie's per-trial sums (`fits`), and the rating count `n` and `total` of each `part`.

    `train_condition` is a SQL predicate on `part` and `trial` that selects each trial's training ratings.
    """
    totals = aggregate_ratings(ratings, ["part", "movie_id"]).select(
        "part", "movie_id", "n", "total"
    )
    totals, metrics = materialise_with_metrics(
        totals, "part-totals", parts="collect_set(part)"
    )
    trials_sql = f"CAST({array(map(str, sorted(metrics['parts'])))} AS ARRAY<INT>)"

    def replicate_per_trial(sums: DataFrame) -> DataFrame:
        return sums.selectExpr("*", f"explode({trials_sql}) AS trial").filter(
            train_condition
        )

    part_totals = totals.groupBy("part").agg(
        *aliased_exprs(n="sum(n)", total="sum(total)")
    )
    means = measured(
        replicate_per_trial(part_totals)
        .groupBy("trial")
        .agg(*aliased_exprs(mu="sum(total) / sum(n)")),
        "trial-means",
    )
    movie_fits = (
        lookup(
            replicate_per_trial(totals.repartition("movie_id")), means, "trial", "inner"
        )
        .groupBy("movie_id", "trial")
        .agg(
            *aliased_exprs(
                mu="max(mu)",
                movie_n="sum(n)",
                movie_sum="sum(total) - sum(n) * max(mu)",
            )
        )
        .groupBy("movie_id")
        .agg(*aliased_exprs(fits="collect_list(struct(trial, mu, movie_n, movie_sum))"))
    )
    return materialise(movie_fits, "movie-fits"), part_totals


def _explode_trials(ratings: DataFrame, condition: str) -> DataFrame:
    """Explode ratings, already joined to their movie's `fits`, into one row per trial that meets `condition`."""
    return ratings.selectExpr("*", "inline(fits)").filter(condition)


def _compute_trial_errors(scorable: DataFrame, lams: Sequence[float]) -> DataFrame:
    return compute_shared_lambda_errors(
        explode_lambda_candidates(scorable, lams), by=["trial"]
    )


def cross_validate(
    ratings: DataFrame,
    n_folds: int = 5,
    lams: Sequence[float] = DEFAULT_GRIDS.movie_user,
) -> DataFrame:
    """Return the tuning curve pooled over all folds. Ratings with the same user and movie share a fold."""
    pair_hash = "CAST(conv(left(md5(concat(string(user_id), ':', string(movie_id))), 8), 16, 10) AS BIGINT)"
    df = repartition_small_input(rated(ratings), "user_id")
    with_folds = df.selectExpr(
        "user_id", "movie_id", "rating", f"CAST({pair_hash} % {n_folds} AS INT) AS part"
    )
    with_folds = materialise(with_folds, "folds")
    train_condition = "part != trial"
    movie_fits, _ = _compute_movie_sums_per_trial(with_folds, train_condition)
    df = with_movie_sums(with_folds, movie_fits)

    def compute_user_sums(train: DataFrame) -> DataFrame:
        """Compute each user's per-trial sums. Ratings are only exploded here, after the shuffle by user."""
        keys = ["user_id", "trial"]
        sums = user_sums(
            user_terms(_explode_trials(train, train_condition), keys), keys, lams
        )
        trial_map_sql = (
            "map_from_entries(collect_list(struct(trial, struct(user_n, user_sums))))"
        )
        return sums.groupBy("user_id").agg(*aliased_exprs(user_fits=trial_map_sql))

    holdout = _explode_trials(df, "part = trial")
    holdout = lookup_wide_totals(
        holdout,
        df,
        compute_user_sums,
        ["user_id"],
        "inner",
        HotKeys(with_folds, "user_id"),
    )
    scorable = holdout.selectExpr(
        "*", *(f"user_fits[trial].{name} AS {name}" for name in ("user_n", "user_sums"))
    )
    return tuning_curve(
        _compute_trial_errors(scorable.filter("user_n IS NOT NULL"), lams), lam=lams
    )


def run_yearly_backtest(
    ratings: DataFrame, lam: float = MOVIE_USER_LAMBDA
) -> DataFrame:
    """Return the RMSE for each UTC year except the first, using a model trained on all earlier years."""
    with_years = (
        rated(ratings)
        .withColumn("part", F.year(utc_day(F.col("rated_at"))))
        .filter("part IS NOT NULL")
    )
    movie_fits, year_totals = _compute_movie_sums_per_trial(with_years, "part < trial")
    n_tasks = estimate_task_count(ratings)
    hot_users, hot_movies = (
        HotKeys(with_years, key, n_partitions=n_tasks)
        for key in ("user_id", "movie_id")
    )
    # A user's effect is only needed up to their last active year, which is often their first.
    year_ranges = with_years.groupBy("user_id").agg(
        *aliased_exprs(first_year="min(part)", last_year="max(part)")
    )
    returning_users = measured(
        year_ranges.filter("first_year < last_year").drop("first_year"),
        "returning-users",
    )
    history = lookup(with_years, returning_users, "user_id", "inner", hot_users).filter(
        "part < last_year"
    )
    train = _explode_trials(
        with_movie_sums(history, movie_fits, hot_movies),
        "part < trial AND trial <= last_year",
    )
    holdout = _explode_trials(
        with_movie_sums(with_years, movie_fits, hot_movies), "part = trial"
    )
    errors = _compute_trial_errors(
        with_user_sums(holdout, train, [lam], "inner", hot_users, by=["trial"]), [lam]
    )
    split_sizes = year_totals.selectExpr(
        "part AS trial", "sum(n) OVER (ORDER BY part) - n AS n_train", "n AS n_rows"
    )
    return (
        split_sizes.filter("n_train > 0")
        .join(errors, "trial", "left")
        .selectExpr(
            "trial AS rating_year",
            "n_train",
            "n_rows",
            "coalesce(n_scored, 0) AS n_scored",
            f"{root_mean_square('squared_error', 'n_scored')} AS rmse",
        )
    )
