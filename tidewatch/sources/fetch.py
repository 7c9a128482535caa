"""Fetching pages from a table of URLs.

Each URL is fetched once, on an executor, with a timeout; the body is decoded
as UTF-8 whatever the server declares. A failure keeps its row with a null
body and the error text, so one bad fetch never stops the capture. Fetched
pages should be written out before they are parsed: a lazy plan would
otherwise fetch them again for every action.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

FETCH_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("url", StringType(), True),
        StructField("captured_ts", TimestampNTZType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("html", StringType(), True),
        StructField("error", StringType(), True),
    ]
)


def fetch_one(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one GET."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            # Schemes other than HTTP (file://, ftp://) carry no status; a
            # completed read is a success there.
            status = resp.status if resp.status is not None else 200
            return int(status), body, None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return int(exc.code), body, str(exc)
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_pages(urls: DataFrame, *, timeout: float = 30.0, clock=None) -> DataFrame:
    """Fetch every row's ``url``; ``page_id`` is kept when the table has one.

    ``captured_ts`` is the executor's wall-clock time at the fetch (``clock``
    can supply another clock, for example the stations' time zone).
    """
    now = clock or dt.datetime.now
    has_id = "page_id" in urls.columns
    cols = ["page_id", "url"] if has_id else ["url"]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            ids = batch["page_id"] if has_id else [None] * len(batch)
            for page_id, url in zip(ids, batch["url"]):
                ts = now().replace(tzinfo=None)
                status, body, error = fetch_one(url, timeout) if url else (None, None, "no url")
                out.append((None if page_id is None else int(page_id), url, ts, status, body, error))
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields])

    parallelism = urls.sparkSession.sparkContext.defaultParallelism
    return urls.select(*cols).repartition(max(parallelism, 1)).mapInPandas(fetch, FETCH_SCHEMA)
