"""Estimate each editor's effect on first-week views, controlling for channel effects.

The model is a ridge regression with one effect per channel and one per editor. Given the editor
effects, each channel effect has a closed form over its own videos. Eliminating the channel effects
leaves a linear system over editors, which is solved with distributed joins so that neither set of
effects has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, exp, log1p, zeroifnull

from reeltally.functions.columns import all_not_null
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.operators.solvers import conjugate_gradient
from reeltally.operators.unions import union_labelled
from reeltally.session import materialize

_PAIR_KEY = ["channel_key", "editor_name"]
_FIRST_WEEK_DAYS = 7


def _aggregate_channel_editor_pairs(series: DataFrame, penalty: float) -> DataFrame:
    """Aggregate day-7 observations to a count ``n`` and log-view sum ``y`` per channel and editor.

    ``y`` is centred on the global mean. ``channel_y`` is the channel's regularized mean, and
    ``weight`` is the pair's weight in that mean.
    """
    is_first_week_end = datediff("log_date", "published_date") == _FIRST_WEEK_DAYS
    pair_totals = materialize(
        series.filter(is_first_week_end & (col("total_views") >= 0))
        .filter(all_not_null(*_PAIR_KEY))
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n"), F.sum(log1p("total_views")).alias("y")),
        "pair-totals",
    )
    (global_mean,) = pair_totals.agg(zeroifnull(F.sum("y") / F.sum("n"))).first()
    centred = pair_totals.withColumn("y", col("y") - col("n") * global_mean)
    channel_totals = centred.groupBy("channel_key").agg(
        (F.sum("n") + penalty).alias("size"), F.sum("y").alias("channel_y")
    )
    pairs = join_skewed_aggregate(centred, channel_totals, ["channel_key"])
    normalized_columns = {
        "weight": col("n") / col("size"),
        "channel_y": col("channel_y") / col("size"),
    }
    return materialize(pairs.withColumns(normalized_columns), "pairs")


def _solve_editor_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    n = col("n")
    weight = col("weight")
    value = col("value")
    equations = pairs.groupBy("editor_name").agg(
        F.sum(n).alias("observations"),
        F.sum(n * weight).alias("absorbed"),
        (F.sum(n - n * weight) + penalty).alias("diagonal"),
        F.sum(col("y") - n * col("channel_y")).alias("target"),
    )

    def multiply_off_diagonal(editors: DataFrame) -> DataFrame:
        """Return the off-diagonal matrix-vector product terms, coupling editors who share channels."""
        pair_values = pairs.join(editors.select("editor_name", value), "editor_name")
        channel_values = pair_values.groupBy("channel_key").agg(
            F.sum(weight * value).alias("value")
        )
        coupling_terms = pairs.join(channel_values, "channel_key").select(
            "editor_name", -n * value
        )
        diagonal_correction = editors.select("editor_name", col("absorbed") * value)
        return coupling_terms.union(diagonal_correction).toDF("editor_name", "value")

    # Each row is diagonally dominant by a margin of at least `penalty`, which bounds the error.
    return conjugate_gradient(
        equations, "editor_name", multiply_off_diagonal, penalty * tolerance
    )


def editor_channel_effects(
    series: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate each channel's and editor's multiplier (``view_factor``) on first-week views.

    ``penalty`` is the L2 regularization strength, which shrinks channels and editors with few
    videos toward a factor of 1. Every effect is within ``tolerance`` of the exact solution.
    """
    pairs = _aggregate_channel_editor_pairs(series, penalty)
    editor_effects = _solve_editor_effects(pairs, penalty, tolerance).withColumnRenamed(
        "solution", "effect"
    )
    channel_effects = (
        pairs.join(editor_effects.select("editor_name", "effect"), "editor_name")
        .groupBy("channel_key")
        .agg(
            F.sum("n").alias("observations"),
            (F.max("channel_y") - F.sum(col("weight") * col("effect"))).alias("effect"),
        )
    )
    metric_columns = "observations", exp("effect").alias("view_factor")
    effects_by_kind = {
        "channel": channel_effects.select(
            col("channel_key").alias("name"), *metric_columns
        ),
        "editor": editor_effects.select(
            col("editor_name").alias("name"), *metric_columns
        ),
    }
    return union_labelled(effects_by_kind, "kind")
