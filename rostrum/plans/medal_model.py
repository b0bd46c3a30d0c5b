"""How likely an entry is to win a medal.

The model adds up, in log-odds, what an entry's committee, sport, age and height say about its
chances. It is learnt from counts alone, so training is a single pass and exactly repeatable.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    isnull,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rostrum.functions.numbers import parse_number
from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.duplicates import drop_duplicates
from rostrum.operators.reshape import fan_out
from rostrum.operators.skew import Lookup
from rostrum.plans.entries import MEASURE_TYPES, PLAUSIBLE, won_medal

# Editions from this year on are scored; only earlier ones are learnt from.
FIRST_SCORED_YEAR = 2009

_BAND_WIDTHS = {"age": 4, "height": 6}
_SCORE_BINS = 10_000


class Factor(NamedTuple):
    """Features whose combinations each get a medal rate.

    A rate is pulled towards that of the ``parent`` factor, as if ``prior_entries`` further entries
    had won at that rate. Without a parent it is pulled towards the plain mean over combinations:
    a rarely seen committee resembles the typical committee, not the few that enter and win most.
    """

    name: str
    features: tuple[str, ...]
    prior_entries: int
    parent: str | None = None


# The priors are those that did best on 1993 to 2008 after learning from the years before.
FACTORS = (
    Factor("committee", ("noc",), 10),
    Factor("discipline", ("sport", "sex"), 100),
    Factor("age", ("age_band",), 10),
    Factor("build", ("sport", "sex", "height_band"), 100, parent="discipline"),
)


class MedalModel:
    """Medal rates learnt from the distinct rows of raw ``entries``."""

    def __init__(self, entries: DataFrame):
        rows = drop_duplicates(
            entries, ["noc", "sport", "sex", "age", "height", "medal"]
        )
        variants = [
            {"factor": index, "level": _factor_level_hash(f)}
            for index, f in enumerate(FACTORS)
        ]
        counts = conditional_counts(
            fan_out(_with_bands(rows), variants, keep=["medal"]),
            ["factor", "level"],
            {"seen": lit(True), "won": won_medal()},
        )
        per_factor = array(*[_factor_totals(index) for index in range(len(FACTORS))])
        self._counts = Lookup(counts, ["level"], factors=per_factor)
        totals = self._counts.totals["factors"]
        # Half a medal keeps the rate off 0 and 1, where log-odds do not exist.
        self.overall_rate = (totals[0].won + 0.5) / (totals[0].seen + 1)
        self._typical_rates = {
            factor.name: (float(total.rate) + self.overall_rate) / (total.levels + 1)
            for factor, total in zip(FACTORS, totals)
        }

    def score(self, entries: DataFrame) -> DataFrame:
        """Add ``medal_probability``, and ``baseline_probability``: the committee's plain rate."""
        rows = _with_bands(entries)
        overall = lit(self.overall_rate)
        rates = {None: overall}
        log_odds = _log_odds(overall)
        for factor in FACTORS:
            seen = f"{factor.name}_seen"
            won = f"{factor.name}_won"
            rows = self._counts.join(
                rows.withColumn("level", _factor_level_hash(factor)), "left"
            )
            rows = rows.drop("factor").withColumnsRenamed({"seen": seen, "won": won})
            prior = (
                rates[factor.parent]
                if factor.parent
                else self._typical_rates[factor.name]
            )
            prior_medals = factor.prior_entries * prior
            rate = (zeroifnull(won) + prior_medals) / (
                zeroifnull(seen) + factor.prior_entries
            )
            log_odds += _log_odds(rate) - _log_odds(rates[factor.parent])
            rates[factor.name] = rate
        baseline = coalesce(col("committee_won") / col("committee_seen"), overall)
        return rows.select(
            *entries.columns,
            (1 / (1 + exp(-log_odds))).alias("medal_probability"),
            baseline.alias("baseline_probability"),
        )


def score_later_editions(
    entries: DataFrame, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Learn from the editions before ``first_year`` and score each distinct entry from then on."""
    model = MedalModel(entries.where(col("year") < first_year))
    return model.score(drop_duplicates(entries.where(col("year") >= first_year)))


def compute_roc_auc(
    scored: DataFrame,
    scores: Sequence[str] = ("medal_probability", "baseline_probability"),
) -> dict[str, float | None]:
    """The area under the ROC curve of each score; ``None`` unless some entries won and some lost.

    Scores are counted in 10,000 steps, so nothing is sorted and only that histogram is fetched.
    """
    steps = scored.unpivot("medal", list(scores), "score", "probability").withColumn(
        "step", floor(col("probability") * _SCORE_BINS)
    )
    outcomes = {"won": won_medal(), "lost": ~won_medal()}
    counts = (
        conditional_counts(steps, ["score", "step"], outcomes).toArrow().to_pandas()
    )
    areas = dict.fromkeys(scores)
    for score, histogram in counts.sort_values("step").groupby("score"):
        won = histogram["won"].to_numpy(float)
        lost = histogram["lost"].to_numpy(float)
        if won.any() and lost.any():
            areas[score] = float(
                won @ (np.cumsum(lost) - lost / 2) / (won.sum() * lost.sum())
            )
    return areas


def _with_bands(entries: DataFrame) -> DataFrame:
    def band(measure: str) -> Column:
        value = parse_number(col(measure), MEASURE_TYPES[measure])
        return when(
            value.between(*PLAUSIBLE[measure]), floor(value / _BAND_WIDTHS[measure])
        )

    return entries.withColumns(
        {f"{measure}_band": band(measure) for measure in _BAND_WIDTHS}
    )


def _factor_level_hash(factor: Factor) -> Column:
    return xxhash64(lit(factor.name), *factor.features, *map(isnull, factor.features))


def _factor_totals(factor_index: int) -> Column:
    """An aggregate over one factor's levels. Rates add up as decimals, in any order alike."""
    terms = {
        "levels": lit(1),
        "seen": col("seen"),
        "won": col("won"),
        "rate": (col("won") / col("seen")).cast("decimal(16, 12)"),
    }
    is_own = col("factor") == factor_index
    sums = [coalesce(F.sum(when(is_own, term)), lit(0)) for term in terms.values()]
    return struct(*[total.alias(name) for total, name in zip(sums, terms)])


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
