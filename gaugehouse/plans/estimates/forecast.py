"""Predict which station requests will fail, so the daily API quota can go to the others first."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.literals import instant_literal
from gaugehouse.operators.columns import aggregate
from gaugehouse.plans.gaps.window import LOOKBACK_DAYS
from gaugehouse.sources.pages import data_requests, page_index, request_outcomes
from gaugehouse.sources.scratch import materialize

_AGE = f"least(abs(datediff(day, start_date)) / {LOOKBACK_DAYS}, 1)"

# Null features (from a new station or a request without dates) are treated as zero.
FEATURES = {
    "share of the station's earlier requests that failed": "failures / (outcomes + 1)",
    "the same, stressing stations that nearly always fail": "pow(failures / (outcomes + 0.5), 3)",
    "its last day failed, and the gap is old": f"last_share * {_AGE}",
    "no earlier outcome, and the gap is old": f"int(last_share IS NULL) * {_AGE}",
    "the whole window is missing": f"int(datediff(day, start_date) = {LOOKBACK_DAYS})",
    "only today is missing": "int(start_date = day)",
    "an extra run, soon after a scheduled one": "int(extra_run)",
}
# Chosen by running `select_features`.
SELECTED_FEATURES = (
    "share of the station's earlier requests that failed",
    "the same, stressing stations that nearly always fail",
    "no earlier outcome, and the gap is old",
)


def forecast_failures(
    requests: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    start: datetime,
    features: Sequence[str] = SELECTED_FEATURES,
) -> DataFrame:
    """Return the `failure_probability` and outcome of each station request from `start` onward.

    Trains a logistic regression on the requests before `start`. No later response is used.
    """
    return _fit_and_score(_build_examples(requests, responses, runs, start), features)


def select_features(
    requests: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    start: datetime,
    candidates: Sequence[str] = tuple(FEATURES),
    validation_period: timedelta = timedelta(days=2),
) -> tuple[str, ...]:
    """Select features by backward elimination, dropping those that do not reduce the log loss.

    Models are evaluated on the `validation_period` ending at `start` and trained on earlier
    requests. Requests from `start` onward are excluded.
    """
    past_requests = requests.where(f"requested_at < {instant_literal(start)}")
    examples = _build_examples(
        past_requests, responses, runs, start - validation_period
    )
    log_loss_sql = "-ln(IF(failed, failure_probability, 1 - failure_probability))"

    @cache
    def compute_log_loss(features: tuple[str, ...]) -> float:
        return (
            _fit_and_score(examples, features)
            .selectExpr(f"coalesce(avg({log_loss_sql}), 0)")
            .first()[0]
        )

    selected = tuple(candidates)
    for name in candidates:
        if remaining := tuple(feature for feature in selected if feature != name):
            selected = min(remaining, selected, key=compute_log_loss)
    return selected


def _build_examples(
    requests: DataFrame, responses: DataFrame, runs: DataFrame, start: datetime
) -> DataFrame:
    request_results = request_outcomes(data_requests(requests), page_index(responses))
    outcomes = request_results.join(runs, "run_id", "left").selectExpr(
        "request_id",
        "station_id",
        "start_date",
        "failed",
        "coalesce(started_by <> 'schedule', false) AS extra_run",
        f"{utc_date('requested_at')} AS day",
        f"IF(requested_at < {instant_literal(start)}, double(failed), NULL) AS label",
    )
    return materialize(_with_history(materialize(outcomes)))


def _fit_and_score(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(double({FEATURES[name]}), 0D)" for name in features
    )
    examples = examples.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
    train_df = examples.where("label IS NOT NULL")
    test_df = examples.where("label IS NULL")

    train_count, failure_count = train_df.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    if 0 < failure_count < train_count:
        model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=50).fit(train_df)
        scored_df = model.transform(test_df).withColumn(
            "chances", vector_to_array("probability")
        )
        probability_sql = "chances[1]"
    else:
        scored_df = test_df
        probability_sql = f"{(failure_count + 1) / (train_count + 2)}D"
    return scored_df.selectExpr(
        "request_id",
        "station_id",
        "failed",
        f"{probability_sql} AS failure_probability",
    )


def _with_history(outcomes: DataFrame) -> DataFrame:
    """Add the station's label history from previous days to each request.

    Unscheduled runs are excluded from the history because they find little new data at any station.
    """
    scheduled_label_sql = "IF(extra_run, NULL, label)"
    daily_counts = aggregate(
        outcomes,
        ["station_id", "day"],
        seen=f"count({scheduled_label_sql})",
        lost=f"sum({scheduled_label_sql})",
    )
    history_window = """(PARTITION BY station_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    history = daily_counts.selectExpr(
        "station_id",
        "day",
        f"sum(seen) OVER {history_window} AS outcomes",
        f"sum(lost) OVER {history_window} AS failures",
        f"last(try_divide(lost, seen), true) OVER {history_window} AS last_share",
    )
    return outcomes.join(history, ["station_id", "day"], "left")
