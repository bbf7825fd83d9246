"""Encode item and store attributes as numeric model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.functions.scales import sample_weight
from tillcast.operators.joins import lookup_join
from tillcast.operators.ordering import with_position

# Map each categorical column to the name of its encoded column.
ITEM_CODES = {"item_family": "family_code"}
STORE_CODES = {
    "city": "city_code",
    "state_name": "state_code",
    "store_type": "type_code",
}

ATTRIBUTE_COLUMNS = (
    "family_code",
    "item_class",
    "perishable",
    "city_code",
    "state_code",
    "type_code",
    "store_cluster",
)


def encode_labels(items: DataFrame, stores: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct values of each categorical column, in code point order."""
    labels = (
        _unpivot_labels(items, list(ITEM_CODES))
        .unionByName(_unpivot_labels(stores, list(STORE_CODES)))
        .distinct()
    )
    return with_position(labels, ["column_name"], ["label"], "code").withColumn(
        "code", col("code").cast("int")
    )


def with_attributes(df: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the item and store ``ATTRIBUTE_COLUMNS`` (null where unknown) and the sample ``weight`` to each row."""
    codes = encode_labels(items, stores)
    for dim_df, join_key, code_columns in (
        (items, "item_nbr", ITEM_CODES),
        (stores, "store_nbr", STORE_CODES),
    ):
        for column, code_column in code_columns.items():
            code_lookup = (
                codes.filter(col("column_name") == column)
                .select("label", "code")
                .toDF(column, code_column)
            )
            dim_df = dim_df.join(code_lookup, column, "left").drop(column)
        df = lookup_join(df, dim_df, [join_key])
    return df.withColumn("weight", sample_weight(col("perishable")))


def with_weight(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add only the sample ``weight`` of each row's item."""
    df = lookup_join(df, items.select("item_nbr", "perishable"), ["item_nbr"])
    return df.withColumn("weight", sample_weight(col("perishable"))).drop("perishable")


def _unpivot_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], columns, "column_name", "label").filter(
        col("label").isNotNull()
    )
