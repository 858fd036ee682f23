"""Fetching current-conditions documents from a weather API on the executors.

One request per catalog location, spread over a bounded number of tasks so
the API sees limited concurrency.  Failures are rows, not exceptions: the
``error`` column says ``HTTP nnn`` or names the failure class, never the URL
(which may carry an API key).  Because Spark may rerun a task, land the
result once (``sources.landing``) and read the landing, rather than using
this frame twice.
"""

from __future__ import annotations

import sys

import datetime as dt
import time
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_RESULT = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        text = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return exc.code, text, f"HTTP {exc.code}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
        return None, None, type(exc).__name__


def _fetcher(url_template: str, timeout: float, retries: int, backoff: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                url = url_template.format(**{name: urllib.parse.quote("" if value is None else str(value), safe="") for name, value in row.items()})
                for attempt in range(retries + 1):
                    status, body, error = _get(url, timeout)
                    retryable = status is None or status == 429 or status >= 500
                    if not retryable or attempt == retries:
                        break
                    time.sleep(backoff * (attempt + 1))
                out.append(
                    {
                        "location_id": row["location_id"],
                        "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                        "http_status": status,
                        "body": body,
                        "error": error,
                    }
                )
            yield pd.DataFrame(out, columns=FETCH_RESULT.fieldNames())

    return fetch


def fetch_conditions(
    locations: DataFrame,
    url_template: str,
    concurrency: int = 8,
    timeout: float = 10.0,
    retries: int = 1,
    backoff: float = 1.0,
) -> DataFrame:
    """Fetch one document per location row; ``url_template`` is formatted with the row's columns, percent-encoded.

    ``concurrency`` bounds the number of tasks (and so of simultaneous
    requests).  Server errors, throttling and network failures are retried
    ``retries`` times.
    """
    return locations.repartition(concurrency).mapInPandas(_fetcher(url_template, timeout, retries, backoff), FETCH_RESULT)


def as_payloads(fetched: DataFrame, batch_id: str) -> DataFrame:
    """Fetched documents as rows of the raw payload table, ready for landing as one batch."""
    return fetched.select(
        F.xxhash64("location_id", "fetched_at").alias("payload_id"),
        F.lit(batch_id).alias("batch_id"),
        F.col("fetched_at").alias("landed_at"),
        "location_id",
        "http_status",
        "body",
        "error",
    )


def fetch_active_locations(catalog: DataFrame, url_template: str, **options) -> DataFrame:
    """Fetch current conditions for every active catalog location."""
    active = catalog.where("active").select("location_id", "name", "region", "country", "lat", "lon")
    return fetch_conditions(active, url_template, **options)


# Python workers run functions of this module; pickling the module by value ships their code
# with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
