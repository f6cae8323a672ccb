"""Marketing channel attribution using a Markov chain of visitor journeys."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
)

from daybook.functions.dates import day_of
from daybook.operators.skew import deal_out, get_shuffle_partitions
from daybook.plans.sessions import join_sessions, get_known_channels
from daybook.shipping import ship_package
from daybook.sources.schemas import TRAFFIC_TABLES
from daybook.sources.warehouse import Source, Warehouse

# Convergence tolerance: bounds both the unabsorbed and the total pruned probability mass.
TOLERANCE = 1e-14
# Channel removals are batched so that the flow matrix (removals x transitions) is about this size.
MAX_FLOWS_PER_BATCH = 1 << 19


def count_channel_transitions(warehouse: Warehouse) -> DataFrame:
    """Count transitions from each `previous` channel (null at journey start) to each `channel`.

    `signups` counts the `steps` that are the last transition before a signup. Touches are
    deduplicated per visitor, day and channel, which keeps even bot journeys short.
    """
    signup_days_df = warehouse.signups.groupBy("sessionid").agg(
        F.min(day_of("signup_date")).alias("signup_day")
    )
    visits_df = warehouse.web_sessions.where(
        isnotnull("fullvisitorid") & isnotnull("sessionid")
    )
    journey_window = Window.partitionBy("fullvisitorid").orderBy("date_aest", "channel")
    full_journey_window = journey_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = col("date_aest")
    signup_day = col("signup_day")
    previous_channel = lag("channel").over(journey_window)
    next_channel = lead("channel").over(journey_window)
    return (
        join_sessions(visits_df, get_known_channels(warehouse), warehouse)
        .transform(join_sessions, signup_days_df, warehouse)
        .groupBy("fullvisitorid", day, "channel")
        .agg(F.min(signup_day).alias("signup_day"))
        .withColumn("signup_day", F.min(signup_day).over(full_journey_window))
        .where(isnotnull("channel") & (day <= coalesce(signup_day, day)))
        .withColumns({"previous": previous_channel, "next": next_channel})
        .groupBy("previous", "channel")
        .agg(
            F.count("*").alias("steps"),
            count_if(isnull("next") & signup_day.isNotNull()).alias("signups"),
        )
    )


class MarkovChain:
    """Sparse Markov chain of channel transitions, with signup and drop-off as absorbing states."""

    def __init__(self, transitions_pdf: pd.DataFrame) -> None:
        transitions_pdf = transitions_pdf.sort_values(["channel", "previous"])
        target, self.channels = pd.factorize(transitions_pdf["channel"])
        origin = self.channels.get_indexer(transitions_pdf["previous"])
        counts = transitions_pdf["steps"].to_numpy()
        is_first_touch = origin < 0
        is_self_loop = origin == target
        self.touches = np.bincount(target, counts)
        self._start = (
            np.bincount(target, counts * is_first_touch) / counts[is_first_touch].sum()
        )
        # Self-loops do not affect absorption probabilities, so normalise over exits only.
        exit_counts = self.touches - np.bincount(target, counts * is_self_loop)
        self._signs_up = np.bincount(target, transitions_pdf["signups"]) / exit_counts
        is_channel_change = ~(is_first_touch | is_self_loop)
        self._origin = origin[is_channel_change]
        self._target = target[is_channel_change]
        self._chance = (
            counts[is_channel_change] / exit_counts[origin[is_channel_change]]
        )

    def signup_chances(self, removed_indices: np.ndarray) -> np.ndarray:
        """Return the signup probability with each channel index removed in turn; -1 removes none.

        Probability mass is propagated one step at a time. States with negligible mass are pruned,
        using a threshold that shrinks each step, so long journeys only process the channels they
        visit.
        """
        num_channels = len(self.channels)
        states = np.arange(num_channels)
        signup_probs = np.zeros(len(removed_indices))
        state_probs = np.repeat(self._start[None, :], len(removed_indices), axis=0)
        for step in count(2):
            state_probs[removed_indices[:, None] == states] = 0
            signup_probs += state_probs @ self._signs_up[states]
            active_columns = np.flatnonzero(
                state_probs.max(axis=0) > TOLERANCE / num_channels / step**2
            )
            state_to_column = np.full(num_channels, -1)
            state_to_column[states[active_columns]] = active_columns
            active_edges = np.flatnonzero(state_to_column[self._origin] >= 0)
            if not len(active_edges):
                break
            flows = (
                state_probs.take(state_to_column[self._origin[active_edges]], axis=1)
                * self._chance[active_edges]
            )
            states, group_offsets = np.unique(
                self._target[active_edges], return_index=True
            )
            state_probs = np.add.reduceat(flows, group_offsets, axis=1)
            if state_probs.sum(axis=1).max() < TOLERANCE:
                break
        return signup_probs


def _solve_removal_shard(
    transitions_pdf: pd.DataFrame, num_shards: int
) -> pd.DataFrame:
    """Compute removal probabilities for one shard, which covers every `num_shards`-th channel."""
    chain = MarkovChain(transitions_pdf)
    channel_indices = np.arange(
        transitions_pdf["share"].iloc[0], len(chain.channels), num_shards
    )
    batch_size = MAX_FLOWS_PER_BATCH // len(transitions_pdf) + 1
    batches = [
        np.array([-1]),
        *(
            channel_indices[i : i + batch_size]
            for i in range(0, len(channel_indices), batch_size)
        ),
    ]
    base_prob, *removal_probs = np.concatenate(
        [chain.signup_chances(batch) for batch in batches]
    )
    return pd.DataFrame(
        {
            "channel": chain.channels[channel_indices],
            "touches": chain.touches[channel_indices].astype("int64"),
            "base_probability": base_prob,
            "probability_without": np.minimum(removal_probs, base_prob),
        }
    )


def channel_removal_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's removal effect: the share of signups lost if journeys stopped there.

    Journeys are aggregated into transition counts, which are replicated to every shard. Each shard
    computes a subset of the removals, so the job scales to any number of channels.
    """
    transitions_df = count_channel_transitions(
        Warehouse.open(spark, source).check(*TRAFFIC_TABLES)
    )
    num_shards = get_shuffle_partitions(transitions_df)
    ship_package(spark)
    replicated_df = transitions_df.withColumn(
        "share", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    probabilities_df = (
        deal_out(replicated_df, "share")
        .groupBy("share")
        .applyInPandas(
            lambda shard_pdf: _solve_removal_shard(shard_pdf, num_shards),
            "channel string, touches bigint, base_probability double, probability_without double",
        )
    )
    retained_fraction = try_divide("probability_without", "base_probability")
    return probabilities_df.withColumn("removal_effect", 1 - retained_fraction)
