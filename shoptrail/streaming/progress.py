"""Streaming query listeners that monitor throughput, state size, dropped late rows and idle streams."""

import json
import logging
from datetime import datetime, timedelta
from uuid import UUID, uuid4

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from shoptrail.storage import Folder

LOG = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Logs progress for every streaming query in the session. Batches that drop late rows are logged as warnings.

    Spark counts dropped rows after pre-aggregation, so one row may represent many events.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        LOG.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        LOG.log(
            logging.WARNING if dropped_count else logging.INFO,
            "%s: batch=%d rows=%d millis=%d watermark=%s state_bytes=%d dropped_late=%d",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            progress.eventTime.get("watermark"),
            sum(operator.memoryUsedBytes for operator in progress.stateOperators),
            dropped_count,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            LOG.error("query %s failed: %s", event.id, event.exception)


class IdleStreamListener(StreamingQueryListener):
    """Alerts when a query in the session receives no input for longer than ``idle_timeout`` in wall-clock time.

    A full outage stalls the watermark, so event-time logic cannot detect it while it lasts. Each idle period is logged
    once as an error and written to ``alerts_dir`` as a JSON file with ``silent_since`` and ``alerted_at``.
    """

    def __init__(self, alerts_dir: Folder, idle_timeout: timedelta) -> None:
        self._alerts = alerts_dir
        self._silence = idle_timeout
        self._last_input: dict[UUID, str] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._last_input[event.id] = event.timestamp

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.numInputRows:
            self._last_input[event.progress.id] = event.progress.timestamp
        self._check(event.progress.id, event.progress.timestamp)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._check(event.id, event.timestamp)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._last_input.pop(event.id, None)

    def _check(self, query_id: UUID, now: str) -> None:
        last_input_ts = self._last_input.get(query_id, now)
        if (
            datetime.fromisoformat(now) - datetime.fromisoformat(last_input_ts)
            > self._silence
        ):
            del self._last_input[query_id]
            LOG.error("query %s has had no input since %s", query_id, last_input_ts)
            self._alerts.write(
                f"{uuid4().hex}.json",
                json.dumps({"silent_since": last_input_ts, "alerted_at": now}).encode(),
            )
