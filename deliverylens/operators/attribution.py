"""Conversion revenue credited to every campaign on the way to it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hour_index, round_half_up


def campaign_moves(campaign_interactions: DataFrame) -> DataFrame:
    """How often customers went from one campaign to the next, over all their touches.

    A row per pair that occurs: origin (NULL where a path begins), campaign_id,
    touches, converted (touches that end their path with a conversion), lost
    (paths that end at this campaign without one; on rows of their own) and
    revenue.

    A customer's touches are put in order within each hour, and the hours then
    joined end to end, so that a shared account with a large part of all touches
    is spread over many tasks.
    """
    start = F.lit(None).cast("long")
    touches = campaign_interactions.dropDuplicates(["interaction_id"]).select(
        "customer_id",
        "interaction_id",
        "campaign_id",
        hour_index(F.col("interaction_datetime")).alias("hour"),
        F.struct("interaction_datetime", "interaction_id").alias("at"),
        (F.col("event_type") == "conversion").alias("converts"),
        F.when(F.col("event_type") == "conversion", F.col("revenue")).alias("revenue"),
    )
    touch = F.struct("campaign_id", "converts", "revenue")
    within = Window.partitionBy("customer_id", "hour").orderBy("at")
    inside = touches.select(F.lag(touch).over(within).alias("before"), touch.alias("touch")).where("before IS NOT NULL")

    hours = touches.groupBy("customer_id", "hour").agg(F.min_by(touch, "at").alias("touch"), F.max_by(touch, "at").alias("last"))
    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    borders = hours.select(F.lag("last").over(by_hour).alias("before"), "touch", "last", F.lead("hour").over(by_hour).isNull().alias("ends"))

    arrivals = inside.union(borders.select("before", "touch")).select(
        F.when(F.col("before.converts"), start).otherwise(F.col("before.campaign_id")).alias("origin"),
        "touch.campaign_id",
        F.lit(1).alias("touches"),
        F.col("touch.converts").cast("int").alias("converted"),
        F.lit(0).alias("lost"),
        "touch.revenue",
    )
    ends = borders.where("ends AND NOT last.converts").select(
        start.alias("origin"), "last.campaign_id", F.lit(0).alias("touches"), F.lit(0).alias("converted"), F.lit(1).alias("lost"), F.lit(None).cast("decimal(18,2)").alias("revenue")
    )
    return arrivals.union(ends).groupBy("origin", "campaign_id").agg(*(F.sum(c).alias(c) for c in ("touches", "converted", "lost", "revenue")))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve the Markov chain that :func:`campaign_moves` describes: campaign_id, touches, removal_effect and credit_share.

    Without a campaign, exactly those paths fail that come to it and would have
    converted from there.
    """
    campaigns, at = np.unique(moves["campaign_id"].to_numpy(np.int64), return_inverse=True)
    k = len(campaigns)
    origin = np.full(len(moves), k)  # the last state is the start
    known = moves["origin"].notna().to_numpy()
    origin[known] = np.searchsorted(campaigns, moves["origin"][known].to_numpy(np.int64))
    step, touches, converted, lost = np.zeros((k + 1, k + 1)), np.zeros(k), np.zeros(k + 1), np.zeros(k + 1)
    np.add.at(step, (origin, at), moves["touches"].to_numpy(float))
    for total, column in ((touches, "touches"), (converted, "converted"), (lost, "lost")):
        np.add.at(total, at, moves[column].to_numpy(float))
    out = step.sum(axis=1) + converted + lost
    visits = np.linalg.inv(np.eye(k + 1) - step / out[:, None])  # expected visits to each state from each other one
    chance = visits @ (converted / out)  # of converting, from each state
    reached = visits[k, :k] / np.diag(visits)[:k]
    effect = reached * chance[:k] / chance[k] if converted.any() else np.full(k, np.nan)
    return pd.DataFrame({"campaign_id": campaigns, "touches": touches.astype(np.int64), "removal_effect": effect, "credit_share": effect / effect.sum()})


def campaign_path_attribution(campaign_interactions: DataFrame) -> DataFrame:
    """Conversion revenue shared among all campaigns on the customers' paths.

    A customer's touches, in order of time, form paths; each ends with a
    conversion or, after the last touch, without one.  ``removal_effect`` is the
    part of all conversions that would be missing if every path that comes to the
    campaign failed there.  Revenue is credited in proportion to it.  One row per
    campaign touched: campaign_id, touches, removal_effect, credit_share and
    credited_revenue.  The last three are NULL if nothing converted.

    One task solves the chain from one row per pair of campaigns.
    """

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        return removal_effects(pairs).assign(total=float(sum(pairs["revenue"].dropna())))

    solved = campaign_moves(campaign_interactions).groupBy().applyInPandas(solve, "campaign_id BIGINT, touches BIGINT, removal_effect DOUBLE, credit_share DOUBLE, total DOUBLE")
    places = lambda c: round_half_up(F.nanvl(c, F.lit(None).cast("double")), 8)
    return solved.select(
        "campaign_id",
        "touches",
        places(F.col("removal_effect")).alias("removal_effect"),
        places(F.col("credit_share")).alias("credit_share"),
        places(F.col("credit_share") * F.col("total")).alias("credited_revenue"),
    )
