"""Publish municipal results to a message log."""

import logging

from pyspark.sql import DataFrame

from cartilha.domain import RECEIVED_AT, REVISION_ID
from cartilha.sources.messages import write_messages
from cartilha.streaming.payload import encode

log = logging.getLogger(__name__)


def publish_revisions(
    revisions: DataFrame, destination: str, source: str = "revisions"
) -> int:
    """Publish each revised result as a JSON message to a topic or directory; return the count."""
    messages = encode(revisions, REVISION_ID, RECEIVED_AT, source)
    n_messages = write_messages(messages, destination)
    log.info("published %d messages to %s", n_messages, destination)
    return n_messages
