"""Quarantine rejected input rows to prevent silent data loss."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame

from pairscope.sources.tables import append_rows

log = logging.getLogger(__name__)


def quarantine_rows(rows: DataFrame, quarantine_dir: str) -> int:
    """Write ``rows`` to a new ``<quarantine_dir>/run=<run_id>`` partition and return the count."""
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    row_count = append_rows(rows, f"{quarantine_dir}/run={run_id}")
    log.info("set %d rows aside in %s", row_count, quarantine_dir)
    return row_count
