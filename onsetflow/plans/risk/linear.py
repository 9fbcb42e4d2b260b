"""The supplied linear risk model, with score attribution by vital and time window."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from onsetflow.codes import VitalItems
from onsetflow.functions.numeric import count_non_null, sigmoid
from onsetflow.functions.times import MINUTE, window_start
from onsetflow.operators.joins import collect_small
from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.readings import (
    join_within_lookback,
    get_vital_readings,
    vital_values,
)

_BASELINE_LOG_ODDS = -3.0
# Clip z-scores so that a single charting error cannot dominate a risk score.
_Z_LIMIT = 5.0
# Round to this many decimals before ranking to ignore floating-point noise.
_RANK_DECIMALS = 9


@dataclass(frozen=True)
class RiskTerm:
    """A row of the ``risk_weights`` table."""

    vital: str
    itemid: int
    weight: float
    center: float
    spread: float

    @property
    def column(self) -> str:
        """The value column name. Uses the item ID, as vital names may not be valid column names."""
        return f"item_{self.itemid}".replace("-", "minus_")

    def z(self, value: Column) -> Column:
        """Return the clipped z-score of ``value``, or 0 if it is null."""
        z = (coalesce(value, lit(self.center)) - self.center) / self.spread
        return least(greatest(z, lit(-_Z_LIMIT)), lit(_Z_LIMIT))

    def contribution(self, value: Column) -> Column:
        return self.z(value) * self.weight


@dataclass(frozen=True)
class LinearModel:
    """Models log odds as a weighted sum of standardized vitals. Missing vitals contribute 0."""

    terms: tuple[RiskTerm, ...]

    @classmethod
    def load(cls, weights: DataFrame) -> "LinearModel":
        rows = sorted(
            collect_small(weights, "model weights"), key=lambda row: row.vital
        )
        if not rows:
            raise ValueError("the table of model weights is empty")
        return cls(tuple(RiskTerm(**row.asDict()) for row in rows))

    @property
    def items(self) -> VitalItems:
        """A mapping from each term's column name to its chart item ID."""
        return {term.column: (term.itemid,) for term in self.terms}

    def risk(self, get_value: Callable[[str], Column] = col) -> Column:
        """Build the risk score expression. ``get_value`` maps a term's column name to its value."""
        contributions = (
            term.contribution(get_value(term.column)) for term in self.terms
        )
        return sigmoid(sum(contributions, start=lit(_BASELINE_LOG_ODDS)))

    def ranked_contributions(self) -> Column:
        """Return an array of ``vital``, ``value`` and ``contribution`` structs.

        The array is sorted by absolute contribution in descending order.
        """

        def build_entry(term: RiskTerm) -> Column:
            value = col(term.column)
            contribution = term.contribution(value)
            magnitude = F.round(F.abs(contribution), _RANK_DECIMALS)
            return struct(
                when(value.isNull(), 1).otherwise(-magnitude).alias("sort_key"),
                lit(term.vital).alias("vital"),
                value.alias("value"),
                contribution.alias("contribution"),
            )

        ranked = sort_array(array(*map(build_entry, self.terms)))
        # Missing vitals sort last, so the slice drops them.
        return F.slice(ranked, 1, count_non_null(self.items))


def get_top_contributors(
    latest_values: DataFrame, model: LinearModel, k: int
) -> DataFrame:
    """Return each point's top ``k`` vitals by absolute contribution, using its latest values."""
    top_entries = posexplode(F.slice(model.ranked_contributions(), 1, k)).alias(
        "position", "entry"
    )
    return latest_values.select("point_id", top_entries).select(
        "point_id",
        (col("position") + 1).alias("rank_no"),
        "entry.vital",
        "entry.value",
        "entry.contribution",
    )


def get_top_windows(
    onsets: DataFrame,
    chart: DataFrame,
    model: LinearModel,
    k: int,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Return the ``k`` most important bins before each onset, with each bin's top vital.

    Importance is the sum of the absolute contributions of the bin's mean vital values.
    """
    bin_means = (
        join_within_lookback(
            get_vital_readings(chart, model.items), onsets, "onset_time"
        )
        .groupBy(
            "stay_id",
            window_start("charttime", bin_minutes * MINUTE).alias("bin_start"),
        )
        .agg(
            *(
                avg(value).alias(name)
                for name, value in vital_values(model.items).items()
            )
        )
    )
    importance = sum(F.abs(term.contribution(col(term.column))) for term in model.terms)
    order_by = F.round("importance", _RANK_DECIMALS).desc(), desc("bin_start")
    return (
        bin_means.withColumn("importance", importance)
        .withColumn(
            "rank_no",
            row_number().over(Window.partitionBy("stay_id").orderBy(*order_by)),
        )
        .filter(col("rank_no") <= k)
        .select(
            "stay_id",
            "rank_no",
            "bin_start",
            "importance",
            model.ranked_contributions()[0]["vital"].alias("lead_vital"),
        )
    )
