"""Allocation of new subscriptions with a missing channel or country."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from daybook.functions.dates import day_of, month_of
from daybook.functions.labels import is_new_subscription
from daybook.plans.subscriptions import (
    deduplicate_records,
    with_one_channel,
    with_one_country,
)
from daybook.sources.schemas import DIMENSION_TABLES, START
from daybook.sources.warehouse import Source, Warehouse

ALLOCATION_SCHEMA = "start_month date, channel string, country string, known_starts bigint, allocated_starts double"


def unattributed_start_allocation(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Return monthly starts per channel and country, including allocated unattributed starts.

    Uses expectation-maximisation: each unattributed start is distributed over the cells matching
    its known dimensions, in proportion to their current estimates. Each month is fitted separately
    on aggregated counts, which the two lookups limit to one row per channel and country.
    """
    warehouse = Warehouse.open(spark, source).check("subscriptions", *DIMENSION_TABLES)

    def allocate_month(month_pdf: pd.DataFrame) -> pd.DataFrame:
        has_channel = month_pdf["channel"].notna()
        has_country = month_pdf["country"].notna()
        attributed_pdf = month_pdf[has_channel & has_country]
        known_starts = attributed_pdf["starts"].to_numpy(float)
        # Each pool holds every cell's group ID and the unattributed starts to split in that group.
        pools = [
            (
                np.zeros(len(attributed_pdf), int),
                month_pdf["starts"][~has_channel & ~has_country].sum(),
            )
        ]
        for dimension, is_other_missing in (
            ("channel", ~has_country),
            ("country", ~has_channel),
        ):
            pool_starts = attributed_pdf[dimension].map(
                month_pdf[is_other_missing].set_index(dimension)["starts"]
            )
            pools.append(
                (
                    pd.factorize(attributed_pdf[dimension])[0],
                    pool_starts.fillna(0).to_numpy(float),
                )
            )
        estimates = known_starts
        for _ in range(iterations):
            rates = (
                pool_starts / np.bincount(group_ids, estimates)[group_ids]
                for group_ids, pool_starts in pools
            )
            estimates = known_starts + estimates * sum(rates)
        return attributed_pdf.rename(columns={"starts": "known_starts"}).assign(
            allocated_starts=estimates
        )

    starts_df = warehouse.subscriptions.where(is_new_subscription() & isnotnull(START))
    start_month = month_of(day_of(START)).alias("start_month")
    return (
        deduplicate_records(
            starts_df, start_month, "dim_channel_key", "dim_geo_network_key"
        )
        .transform(with_one_channel, warehouse)
        .transform(with_one_country, warehouse)
        .groupBy("start_month", "channel", "country")
        .agg(count("*").alias("starts"))
        .groupBy("start_month")
        .applyInPandas(allocate_month, ALLOCATION_SCHEMA)
    )
