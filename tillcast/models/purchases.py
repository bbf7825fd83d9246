"""Estimate each customer's probability of buying each label in the next period, from order frequency and recency."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from tillcast.functions.dates import wall_clock
from tillcast.operators.customers import (
    OrderRules,
    OrderTables,
    get_eligible_customers,
    get_qualifying_lines,
)
from tillcast.operators.joins import lookup_join
from tillcast.operators.labels import with_product_labels
from tillcast.sources.workspace import materialize

# Exponential decay time constants: a past order's weight falls by a factor of e over this many days.
DECAY_DAYS = {"lately": 60, "this_year": 365}
COUNT_COLUMNS = ("order_count", *DECAY_DAYS)

L2_PENALTY = 1e-4


def purchase_pairs(
    tables: OrderTables, cutoffs: Sequence[datetime], rules: OrderRules
) -> DataFrame:
    """Build candidate customer-label pairs at each of the ascending ``cutoffs`` except the last.

    Every customer with a purchase so far is paired with every label purchased so far. Each pair has its own
    ``COUNT_COLUMNS``, the customer's totals over all labels, the label's market share, and whether it was ``bought``
    by the next cutoff. The number of labels is bounded by the catalogue, so per-customer rows stay small.
    """
    orders = tables.orders.filter(rules.invoiced_by(cutoffs[-1]))
    orders = lookup_join(
        orders,
        get_eligible_customers(tables, cutoffs[-2], rules),
        ["doctor_id"],
        "inner",
    )
    label = explode(array("product_group", "product_line")).alias("label")
    labels = (
        with_product_labels(get_qualifying_lines(tables, rules))
        .select("order_id", label)
        .dropna()
        .distinct()
    )
    periods = array(*[struct(*map(wall_clock, period)) for period in pairwise(cutoffs)])
    is_past = col("date_invoiced") <= col("cutoff")
    age = datediff("cutoff", "date_invoiced")
    decayed_counts = [
        F.sum(when(is_past, exp(-age / days)).otherwise(0.0)).alias(name)
        for name, days in DECAY_DAYS.items()
    ]
    purchases = materialize(
        labels.join(orders, "order_id")
        .select("*", inline(periods).alias("cutoff", "until"))
        .filter("eligible_since <= cutoff AND date_invoiced <= until")
        .groupBy("cutoff", "doctor_id", "label")
        .agg(
            count_if(is_past).alias("order_count"),
            *decayed_counts,
            bool_or(~is_past).alias("bought")
        ),
        "purchases",
    )

    def sum_counts(name: str) -> Column:
        return struct(*[F.sum(column).alias(column) for column in COUNT_COLUMNS]).alias(
            name
        )

    label_totals = (
        purchases.filter("order_count > 0")
        .groupBy("cutoff", "label")
        .agg(sum_counts("market"))
    )
    candidate_labels = label_totals.groupBy("cutoff").agg(
        collect_list(struct("label", "market")).alias("labels"),
        F.sum("market.this_year").alias("market_size"),
    )
    counts_by_label = map_from_entries(
        collect_list(struct("label", struct(*COUNT_COLUMNS, "bought")))
    ).alias("own")
    customers = (
        purchases.groupBy("cutoff", "doctor_id")
        .agg(sum_counts("customer"), counts_by_label)
        .filter("customer.order_count > 0")
    )
    label_share = coalesce(
        try_divide(col("market.this_year"), col("market_size")), lit(0.0)
    )
    return (
        lookup_join(customers, candidate_labels, ["cutoff"], "inner")
        .select("*", inline("labels"))
        .withColumn("own", col("own")[col("label")])
        .select(
            "cutoff",
            "doctor_id",
            "label",
            "own.*",
            "customer",
            label_share.alias("label_share"),
        )
        .fillna({**dict.fromkeys(COUNT_COLUMNS, 0), "bought": False})
    )


def fit_purchase_probability(history: DataFrame) -> Column:
    """Fit a logistic regression on historical ``purchase_pairs`` and return a column expression that scores new pairs.

    If the history has only one class, predict that class. If it is empty, predict 0.5.
    """
    (positive_rate,) = history.agg(avg(col("bought").cast("double"))).first()
    if positive_rate in (None, 0, 1):
        return lit(0.5 if positive_rate is None else positive_rate)
    features = _build_features()
    train_df = history.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought").cast("double"),
    )
    model = LogisticRegression(labelCol="bought", regParam=L2_PENALTY).fit(train_df)
    logit = sum(
        (
            x * float(weight)
            for x, weight in zip(features, model.coefficients, strict=True)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))


def _build_features() -> list[Column]:
    """Build log features from the label share, the observed counts and the expected counts.

    Expected counts are smoothed with the label's market share as a prior, to compensate for short customer histories.
    """
    features = [log(col("label_share") + 1e-6)]
    for name in COUNT_COLUMNS:
        pair_count = col(name)
        customer_count = col("customer")[name]
        affinity = (col("order_count") + 10 * col("label_share")) / (
            col("customer.order_count") + 10
        )
        features += [
            log1p(pair_count),
            log1p(customer_count),
            log(customer_count * affinity + 1e-3),
        ]
    return features
