"""An additive model with one effect per key in each grouping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from spokewise.workspace import materialise


@dataclass(frozen=True)
class EffectModel:
    """A global mean plus one materialised table per grouping, mapping keys to their ``effect``."""

    mean: float | None
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column ``name``. Keys not seen in training have zero effect.

        Returns an empty DataFrame if the model was fitted on no data.
        """
        predicted = df.withColumn(name, lit(self.mean).cast("double"))
        if self.mean is None:
            return predicted.filter(lit(False))
        for table in self.effects:
            joined = predicted.join(table, table.drop("effect").columns, "left")
            predicted = joined.withColumn(name, col(name) + zeroifnull("effect")).drop(
                "effect"
            )
        return predicted


def fit_effects(
    stats: DataFrame,
    groupings: Sequence[Sequence[str]],
    source: str,
    prior_count: float = 20.0,
) -> EffectModel:
    """Fit each grouping in turn to the residuals of the previous ones.

    ``stats`` contains the keys and the ``count`` and ``mean`` of their observations. Within a key,
    a ``source`` with n observations has weight ``n / (n + prior_count)``, which is 0.5 at
    ``prior_count`` and never reaches 1. This stops one large source from dominating, and shrinks
    the effect towards zero for keys whose total weight is below 1.
    """
    stats = materialise(stats)
    count, weight = col("count"), col("vote")
    model = EffectModel(stats.agg(F.sum(count * col("mean")) / F.sum(count)).first()[0])
    for keys in groupings:
        residuals = (
            model.predict(stats, "fitted")
            .groupBy(*dict.fromkeys([*keys, source]))
            .agg(
                (F.sum(count * (col("mean") - col("fitted"))) / F.sum(count)).alias(
                    "error"
                ),
                (F.sum(count) / (F.sum(count) + prior_count)).alias("vote"),
            )
        )
        effect = F.sum(weight * col("error")) / greatest(F.sum(weight), lit(1))
        table = materialise(residuals.groupBy(*keys).agg(effect.alias("effect")))
        model = EffectModel(model.mean, (*model.effects, table))
    return model
