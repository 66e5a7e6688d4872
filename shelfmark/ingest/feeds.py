"""Shared ingestion steps for feeds with one JSON body per row."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull

from shelfmark.functions.documents import parse_json_document
from shelfmark.sources.sinks import WriteResult

log = logging.getLogger(__name__)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class FeedLandingResult:
    """Write result for one feed, with counts of total and skipped (unreadable) bodies."""

    stored: WriteResult
    bodies: int
    unreadable: int


def select_feed_bodies(feeds: DataFrame, *sources: str) -> DataFrame:
    """Filter to the given sources (all if none are given) and configure the session for parsing.

    Duplicate keys are valid JSON, but by default Spark rejects any body that contains them. This can only
    be changed through a session config, which is enabled here unless it has already been set.
    """
    if feeds.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        feeds.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return feeds.filter(col("source").isin(*sources)) if sources else feeds


def parse_bodies(feeds: DataFrame, *sources: str) -> DataFrame:
    """Filter to the given sources (all if none are given) and parse ``body`` into a ``document`` column.

    ``document`` is null if the body is unreadable, meaning null or not exactly one valid JSON value.
    """
    return select_feed_bodies(feeds, *sources).withColumn(
        "document", parse_json_document("body")
    )


def land_feed(
    parsed_df: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame], WriteResult],
) -> FeedLandingResult:
    """Flatten and write parsed bodies, counting the unreadable ones in the same pass."""
    metrics = [
        count("*").alias("bodies"),
        count_if(isnull("document")).alias("unreadable"),
    ]
    observation = Observation()
    write_result = write(flatten(parsed_df.observe(observation, *metrics)))
    # Spark prunes empty stages from the plan along with their observed metrics, so fall back to an aggregation.
    counts = (
        observation.get
        if write_result.row_count
        else parsed_df.agg(*metrics).first().asDict()
    )
    result = FeedLandingResult(write_result, **counts)
    if result.unreadable:
        log.warning(
            "Skipped %d unreadable of %d bodies for %s",
            result.unreadable,
            result.bodies,
            write_result.path,
        )
    return result
