"""Spreading travellers of unknown areas over the known areas of the same countries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE
from skylanes.operators.joins import LOOKUP_BROADCAST_ROWS, bounded_broadcast
from skylanes.schemas import parse_level
from skylanes.session import work_dir
from skylanes.sinks.layout import stage

GROUP = ("year", "orig_country", "dest_country")
# Largest relative error of a pair's travellers, and rounds until a solution counts as not found.
TOLERANCE, ROUNDS = 1e-10, 1_000_000


def known_areas(admins: DataFrame, level: str) -> DataFrame:
    """``iata_code, area``: airports whose lookup rows all hold the same area of ``level``."""
    area = F.col(f"id_{parse_level(level)}")
    same = (F.count(area) == F.count(F.lit(1))) & (F.min(area) == F.max(area))
    return admins.groupBy("iata_code").agg(F.when(same, F.min(area)).alias("area")).where(F.col("area").isNotNull())


def spread_unknown(group: pd.DataFrame, tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> pd.DataFrame:
    """Fit one group of flows between two countries: ``orig, dest, observed`` with NULL for unknown areas.

    Each round hands the travellers of a known origin, of a known destination
    and of neither to the matching pairs, in proportion to what these had the
    round before. Raises ``ValueError`` if the pairs do not settle.
    """
    pairs = group[group.orig.notna() & group.dest.notna()]
    others = group.drop(pairs.index)
    from_known = others.orig.isin(pairs.orig) & others.dest.isna()
    to_known = others.dest.isin(pairs.dest) & others.orig.isna()
    neither = others.orig.isna() & others.dest.isna() & bool(len(pairs))
    observed = pairs.observed.to_numpy(float)
    row, origins = pd.factorize(pairs.orig)
    column, destinations = pd.factorize(pairs.dest)
    from_origin = others[from_known].set_index("orig").observed.reindex(origins, fill_value=0).to_numpy(float)
    to_destination = others[to_known].set_index("dest").observed.reindex(destinations, fill_value=0).to_numpy(float)
    anywhere = float(others[neither].observed.sum())
    now = observed
    for _ in range(rounds if len(pairs) and (from_known.any() or to_known.any() or anywhere) else 0):
        factor = (from_origin / np.bincount(row, now))[row] + (to_destination / np.bincount(column, now))[column] + anywhere / now.sum()
        following = observed + now * factor
        # What is still to come shrinks at least by the largest share that a pair was handed.
        handed = float((1 - observed / following).max())
        settled = float((np.abs(following - now) / following).max()) * handed <= tolerance * (1 - handed)
        now = following
        if settled:
            break
    else:
        if now is not observed:
            raise ValueError(f"travellers of unknown areas are not placed within {tolerance} after {rounds} rounds")
    placed = pairs.assign(travellers=now)
    left = others[~(from_known | to_known | neither)]
    return pd.concat([placed, left.assign(travellers=left.observed.astype(float))])


def place_unknown_areas(traffic: DataFrame, admins: DataFrame, level: str = "admin1", tolerance: float = TOLERANCE) -> DataFrame:
    """Yearly travellers between areas, those of unknown areas spread over known ones.

    A group is a year and a pair of countries. Travellers with an unknown area
    go to the group's pairs of known areas that have travellers, keep the area
    that is known, and are split in proportion to what these pairs have in the
    end. Without such a pair they stay in a row with NULL. Group totals stay
    the same.

    The traffic is summed by pair of areas first, so one group holds as many
    rows as two countries have pairs of areas with travellers. Only groups
    that have something to place leave the JVM.
    """
    if not parse_level(level):
        raise ValueError("countries have no areas to place travellers in")
    areas = known_areas(admins, level)
    ends = traffic.where(F.col(MEASURE) > 0)
    for end, airport in (("orig", "origin_airport"), ("dest", "destination_airport")):
        known = bounded_broadcast(areas.select(F.col("iata_code").alias(airport), F.col("area").alias(end)), LOOKUP_BROADCAST_ROWS)
        ends = ends.join(known, airport, "left")
    observed = ends.groupBy(
        "year", F.col("origin_country").alias("orig_country"), F.col("destination_country").alias("dest_country"), "orig", "dest"
    ).agg(F.sum(MEASURE).alias("observed"))
    observed = stage(observed, work_dir(traffic.sparkSession, "area-pairs"))
    known = F.col("orig").isNotNull() & F.col("dest").isNotNull()
    mixed = observed.groupBy(*GROUP).agg(F.bool_or(known).alias("some"), F.bool_and(known).alias("all")).where("some AND NOT all")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"m.{c}")) for c in GROUP]
    to_fit = observed.alias("o").join(mixed.alias("m"), same, "left_semi")
    settled = observed.alias("o").join(mixed.alias("m"), same, "left_anti").withColumn("travellers", F.col("observed").cast("double"))
    kind = "year int, orig_country string, dest_country string, orig string, dest string, observed bigint, travellers double"
    return settled.unionByName(to_fit.groupBy(*GROUP).applyInPandas(lambda group: spread_unknown(group, tolerance), kind))
