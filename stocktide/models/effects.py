"""An additive model over categorical features, fitted using only grouped aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, zeroifnull

from stocktide.operators.joins import join_null_safe, lookup_table
from stocktide.workspace import materialize

Term = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveEffects:
    """A mean plus one effect per term, where a term is a combination of categorical columns.

    Effects are stored as DataFrames rather than a coefficient vector, so high-cardinality terms such as
    SKU are supported. Values not seen in training have zero effect.
    """

    mean: float
    effects: tuple[tuple[Term, DataFrame], ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, target: Column, terms: Sequence[tuple[Term, float]]
    ) -> Self:
        """Fit the terms sequentially, each to the residuals of the previous ones.

        Each term is paired with a prior weight: its effects are shrunk as if they had that many
        additional examples with zero effect.
        """
        feature_cols = dict.fromkeys(column for term, _ in terms for column in term)
        cells_df = train_df.groupBy(*feature_cols).agg(
            count("*").alias("examples"), F.sum(target).alias("total")
        )
        cells_df = materialize(cells_df, "cells")
        (mean,) = cells_df.agg(F.sum("total") / F.sum("examples")).first()

        model = cls(mean or 0.0, ())
        residual_sum = F.sum(col("total") - col("examples") * col("prediction"))
        for term, prior_weight in terms:
            model = model._with_term(
                cells_df, term, residual_sum / (F.sum("examples") + prior_weight)
            )
        return model

    @classmethod
    def fit_medians(
        cls, train_df: DataFrame, target: Column, terms: Sequence[tuple[Term, float]]
    ) -> Self:
        """Like ``fit``, but minimize absolute error using medians, which are robust to outliers.

        Medians are computed from counts of the target rounded to three decimals, so a task holds a
        histogram rather than the raw examples.
        """
        feature_cols = dict.fromkeys(column for term, _ in terms for column in term)
        cells_df = materialize(
            train_df.groupBy(*feature_cols, F.round(target, 3).alias("target")).count(),
            "cells",
        )
        model = cls(
            cells_df.agg(percentile("target", 0.5, col("count"))).first()[0] or 0.0, ()
        )
        median_residual = percentile(
            F.round(col("target") - col("prediction"), 3), 0.5, col("count")
        )
        for term, prior_weight in terms:
            model = model._with_term(
                cells_df,
                term,
                median_residual * F.sum("count") / (F.sum("count") + prior_weight),
            )
        return model

    def _with_term(self, cells_df: DataFrame, term: Term, effect: Column) -> Self:
        effects_df = materialize(
            self.predict(cells_df).groupBy(*term).agg(effect.alias("effect")), "effects"
        )
        return type(self)(self.mean, (*self.effects, (term, lookup_table(effects_df))))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``df``."""
        scored_df = df.withColumn("prediction", lit(self.mean))
        for term, effects_df in self.effects:
            joined_df = join_null_safe(scored_df, effects_df, term, "left")
            scored_df = joined_df.withColumn(
                "prediction", col("prediction") + zeroifnull("effect")
            ).drop("effect")
        return scored_df
