"""Channel lists: resolving a request's channel text and naming a file's channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendlist.functions.text import comma_items
from sendlist.schemas import CHANNELS

# Channels run for ALL, in order; merged (Doordash) requests add APPTNESS.
ALL_CHANNELS = ("GREEN", "BLUE", "ARCAMAX", "ORANGE")
MERGED_ONLY_CHANNEL = "APPTNESS"
# Channel names a request may submit.
SUBMITTABLE_CHANNELS = ("ALL", "GREEN", "BLUE", "ORANGE", "ARCAMAX", "APPTNESS")
MERGED_REQUEST_TYPE = "Doordash"


def channel_items(channel_text: Column) -> Column:
    """Trimmed, upper-cased, non-empty channel items with repeats removed (first position kept)."""
    return F.array_distinct(comma_items(channel_text))


def resolve_channels(channel_text: Column, request_type: Column) -> Column:
    """The channels a request's flow actually runs, in run order.

    ``ALL`` expands to GREEN, BLUE, ARCAMAX, ORANGE (plus APPTNESS for merged
    requests); otherwise known channel names are kept in order, APPTNESS only
    for merged requests, and unknown names drop out.
    """
    items = channel_items(channel_text)
    merged = F.coalesce(F.trim(request_type) == F.lit(MERGED_REQUEST_TYPE), F.lit(False))
    every = F.when(merged, F.array(*[F.lit(c) for c in (*ALL_CHANNELS, MERGED_ONLY_CHANNEL)])).otherwise(
        F.array(*[F.lit(c) for c in ALL_CHANNELS])
    )
    known = F.filter(
        items,
        lambda x: x.isin(*ALL_CHANNELS) | ((x == F.lit(MERGED_ONLY_CHANNEL)) & merged),
    )
    return F.when(F.array_contains(items, F.lit("ALL")), every).otherwise(known)


def channel_from_file(filename: Column) -> Column:
    """First channel name (in fixed channel order) found in the upper-cased file name, else NULL."""
    upper = F.upper(filename)
    expr = None
    for name in CHANNELS:
        hit = upper.contains(name)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))
