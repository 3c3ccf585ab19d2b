"""Fit lexicon term weights so that toxic texts score 1 and clean texts score 0.

A term's gain comes from toxic texts that other terms do not explain, and its cost from occurrences
in clean texts. Each iteration multiplies the weight by a fractional power of the gain-to-cost
ratio, which keeps it non-negative, until the weights converge. Inputs within the size limits are
fitted on the driver. Larger inputs run the same updates as joins, so that mentions and weights stay
on the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortkeep.functions.columns import exprs
from cohortkeep.llm.corpus import stage
from cohortkeep.operators.relational import skew_join

# Regularization strengths for the L1 (weight) and L2 (weight**2 / 2) penalties.
_LASSO, _RIDGE = 0.03, 0.03
_FIRST_WEIGHT, _ROOT = 0.1, 0.15
_MOST_STEPS, _SETTLED = 300, 1e-5
# Clipping bounds for a text's rate and for a weight's gain-to-cost ratio.
_RATES, _RATIOS = (1e-9, 50), (0.01, 100)
_MAX_MENTIONS_IN_MEMORY = 1_000_000


def fit_weights(mentions: DataFrame, terms: DataFrame, max_examples: int) -> DataFrame:
    """Fit and return a ``weight`` for each ``term_id``.

    Args:
        mentions: Materialized table with the ``dose`` of each ``term_id`` per toxic ``text_id``.
        terms: Materialized table with each of those terms' ``clean_dose`` across all clean texts.
        max_examples: Maximum number of toxic texts to fit in driver memory.
    """
    n_texts, n_mentions = mentions.selectExpr(
        "count(DISTINCT text_id)", "count(*)"
    ).first()
    fits_in_memory = n_texts <= max_examples and n_mentions <= _MAX_MENTIONS_IN_MEMORY
    fit = _fit_in_memory if fits_in_memory else _fit_distributed
    return fit(mentions, terms.select("term_id", "clean_dose"))


def _fit_in_memory(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    terms_table = terms.toArrow().sort_by("term_id")
    mentions_table = mentions.toArrow()
    term_ids, clean_doses = (column.to_numpy() for column in terms_table.columns)
    _, text_indices = np.unique(
        mentions_table["text_id"].to_numpy(), return_inverse=True
    )
    term_indices = term_ids.searchsorted(mentions_table["term_id"].to_numpy())
    doses = mentions_table["dose"].to_numpy()
    weights = np.full(len(term_ids), _FIRST_WEIGHT)
    for _ in range(_MOST_STEPS):
        rates = np.bincount(text_indices, doses * weights[term_indices]).clip(*_RATES)
        gains = np.bincount(
            term_indices, doses / np.expm1(rates)[text_indices], len(weights)
        )
        ratios = gains / (clean_doses + _LASSO + _RIDGE * weights)
        prev_weights = weights
        weights = weights * ratios.clip(*_RATIOS) ** _ROOT
        if (abs(weights - prev_weights) <= _SETTLED).all():
            break
    return terms.sparkSession.createDataFrame(
        pa.table({"term_id": term_ids, "weight": weights})
    )


def _fit_distributed(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    def clip_sql(expr: str, bounds: tuple[float, float]) -> str:
        return f"least(greatest({expr}, {bounds[0]}), {bounds[1]})"

    rate_sql = clip_sql("sum(dose * weight)", _RATES)
    mentions_sql = "collect_list(struct(term_id, dose))"
    ratio_sql = clip_sql(f"gain / (clean_dose + {_LASSO} + {_RIDGE} * weight)", _RATIOS)
    weights = terms.withColumn("weight", lit(_FIRST_WEIGHT))
    for _ in range(_MOST_STEPS):
        gains = (
            skew_join(mentions, weights, ["term_id"], "inner")
            .groupBy("text_id")
            .agg(*exprs(f"{rate_sql} AS rate", f"{mentions_sql} AS found"))
            .selectExpr("rate", "inline(found)")
            .groupBy("term_id")
            .agg(F.expr("sum(dose / expm1(rate)) AS gain"))
        )
        update_exprs = (
            *terms.columns,
            "weight AS before",
            f"weight * pow({ratio_sql}, {_ROOT}) AS weight",
        )
        weights = stage(weights.join(gains, "term_id").selectExpr(*update_exprs))
        if weights.filter(f"abs(weight - before) > {_SETTLED}").isEmpty():
            break
    return weights.select("term_id", "weight")
