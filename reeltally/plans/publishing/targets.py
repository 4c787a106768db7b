"""Load the channel targets table. Targets rarely change, so this is separate from the refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from reeltally.plans.ingest.pages import parse_feed
from reeltally.plans.ingest.targets import dedup_targets
from reeltally.sources.database import Database
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_targets(responses: DataFrame, store: Warehouse | Database) -> dict[str, int]:
    """Overwrite the data and schema of ``channel_targets`` with the feed's deduplicated records.

    An empty feed leaves the table unchanged. Failed and malformed responses are written to
    ``unreadable_target_responses``. Returns the response and record counts.
    """
    feed = parse_feed(responses)
    store.replace_table("unreadable_target_responses", feed.unreadable)
    if feed.counts["records"]:
        store.replace_table("channel_targets", dedup_targets(feed.records))
    else:
        log.warning("the target feed has no records; channel_targets stays as it is")
    return feed.counts
