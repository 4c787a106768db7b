"""Parse landed responses once and report the failed and malformed ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from reeltally.session import materialize
from reeltally.sources.responses import (
    page_count_aggregates,
    parse_pages,
    filter_unreadable_pages,
    explode_records,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParsedFeed:
    """A feed's parsed records, with all their fields, and the responses that could not be parsed.

    Attributes:
        records: One row per record.
        unreadable: The failed and malformed responses, with their ``page_state``.
        counts: The ``responses``, ``failed``, ``malformed`` and ``records`` counts.
    """

    records: DataFrame
    unreadable: DataFrame
    counts: dict[str, int]


def parse_feed(responses: DataFrame) -> ParsedFeed:
    """Parse and materialize responses to shared scratch storage, counting errors in the same pass."""
    observation = Observation()
    pages = materialize(
        parse_pages(responses)
        .drop("body")
        .observe(observation, *page_count_aggregates()),
        "pages",
    )
    counts = observation.get
    if counts["failed"] or counts["malformed"]:
        log.warning(
            "of %(responses)d responses %(failed)d failed, %(malformed)d malformed",
            counts,
        )
    return ParsedFeed(explode_records(pages), filter_unreadable_pages(pages), counts)
