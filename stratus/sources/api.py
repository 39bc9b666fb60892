"""Fetch weather-API responses for many requests in parallel.

Requests are rows (one per run and location). They are spread over a chosen
number of partitions, which caps how many calls run at once, and each
partition calls the transport for its rows inside ``mapInPandas`` (Arrow
batches). The transport is an argument: ``HttpTransport`` calls the live API,
adding the credential itself so that it never appears in a column or a plan;
``RecordedTransport`` replays responses stored earlier.

Any non-200 status fails the whole run's batch: ``assert_runs_complete``
raises before anything is landed.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's transports and batch function by value, so executors do
# not need the package installed to run a fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = ("run_id BIGINT, address STRING, start_date DATE, end_date DATE, batch_id STRING, "
                  "request_path STRING, status_code INT, body STRING, requested_at TIMESTAMP")


class HttpTransport:
    """GET ``<base_url>/<request_path>`` with metric daily data; retries with backoff.

    ``key_env`` names an environment variable holding the API key on the
    executors; it is read at call time and added only to the outgoing URL.
    """

    def __init__(self, base_url: str, key_env: str | None = None, params: str = "unitGroup=metric&include=days",
                 timeout: float = 30.0, attempts: int = 3, backoff: float = 2.0):
        self.base_url = base_url.rstrip("/")
        self.key_env = key_env
        self.params = params
        self.timeout = timeout
        self.attempts = attempts
        self.backoff = backoff

    def __call__(self, request: dict) -> tuple[int, str | None]:
        query = self.params
        if self.key_env:
            query += "&key=" + os.environ.get(self.key_env, "")
        url = f"{self.base_url}/{request['request_path']}?{query}"
        status, body = 0, None
        for attempt in range(self.attempts):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if err.code < 500 and err.code != 429:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 0, str(err)
            time.sleep(self.backoff * (2 ** attempt))
        return status, body


class RecordedTransport:
    """Replays responses recorded earlier; request rows carry ``recorded_status`` and ``recorded_body``."""

    def __call__(self, request: dict) -> tuple[int, str | None]:
        status = request.get("recorded_status")
        if status is None or pd.isna(status):
            return 404, "no recorded response"
        return int(status), request.get("recorded_body")


def fetch_responses(requests: DataFrame, transport, partitions: int) -> DataFrame:
    """Call ``transport`` once per request row; ``partitions`` bounds the concurrent calls."""
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for request in pdf.to_dict("records"):
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
                status, body = transport(request)
                statuses.append(status)
                bodies.append(body)
            out = pdf[["run_id", "address", "start_date", "end_date", "batch_id", "request_path"]].copy()
            out["status_code"] = pd.Series(statuses, dtype="int32")
            out["body"] = bodies
            out["requested_at"] = times
            yield out
    return requests.repartition(partitions).mapInPandas(call, FETCHED_SCHEMA)


def run_status(fetched: DataFrame) -> DataFrame:
    """Per run: requests, non-200 responses and whether the batch may land."""
    return (fetched.groupBy("run_id", "batch_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status_code") != 200).alias("failed_requests"))
            .withColumn("batch_ok", F.col("failed_requests") == 0))


def assert_runs_complete(fetched: DataFrame) -> None:
    """Raise when any run received a non-200 response (nothing of that batch may land)."""
    bad = run_status(fetched).where(~F.col("batch_ok"))
    count, first = bad.agg(F.count(F.lit(1)), F.min("run_id")).first()
    if count:
        raise RuntimeError(f"{count} runs have failed requests, the first is {first}; run_status lists them all")
