"""The statistics service as a Spark data source: one request per month, fetched on executors.

``spark.read.format("statistics_service")`` plans one input partition per requested month, so the
months are fetched in parallel by the executors and every attempt's raw response comes back as a
row (status, content type, body), ready to be saved before anything parses it. Each request asks
for a single month: the year and month range of the request template are narrowed to it.

Options:

* ``months``   -- JSON list of ``[year, month]`` pairs to request.
* ``request``  -- JSON request template (the service's ``filter`` object); or ``requests``, a JSON
                  object mapping ``"YYYY-MM"`` to a full request per month.
* ``url``      -- service endpoint; the request is sent as its ``filter`` query parameter.
* ``timeout``  -- seconds per attempt (default 60); ``attempts`` -- tries per month (default 3);
                  responses with status 429 or 5xx and failed connections are retried.

Certificates are verified and every attempt has a timeout.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "requested_year int, requested_month int, attempt int, fetched_at timestamp, http_status int, "
    "content_type string, body string, request_filter string, error string"
)


def month_request(template: dict, year: int, month: int) -> dict:
    """The request template narrowed to one month."""
    req = dict(template)
    req.update(yearStart=str(year), yearEnd=str(year), monthStart=f"{month:02d}", monthEnd=f"{month:02d}")
    return req


class MonthPartition(InputPartition):
    def __init__(self, year: int, month: int, request: str):
        super().__init__(f"{year:04d}-{month:02d}")
        self.year, self.month, self.request = year, month, request


class StatisticsServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        months = json.loads(self.options.get("months", "[]"))
        per_month = json.loads(self.options.get("requests", "{}"))
        template = json.loads(self.options.get("request", "{}"))
        parts = []
        for year, month in months:
            key = f"{int(year):04d}-{int(month):02d}"
            request = per_month.get(key) or json.dumps(month_request(template, int(year), int(month)))
            parts.append(MonthPartition(int(year), int(month), request if isinstance(request, str) else json.dumps(request)))
        return parts

    def read(self, partition: MonthPartition):
        p = partition
        url = self.options["url"] + "?filter=" + urllib.parse.quote(p.request)
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        timeout = float(self.options.get("timeout", "60"))
        attempts = int(self.options.get("attempts", "3"))
        for attempt in range(1, attempts + 1):
            status = ctype = body = error = None
            try:
                with _reply(request, timeout) as r:
                    body = r.read().decode("utf-8", errors="replace")
                    status, ctype = r.status, r.headers.get("Content-Type")
            except (http.client.HTTPException, OSError) as e:  # no connection, a timeout, or a reply that broke off
                error = str(e)
            yield (p.year, p.month, attempt, dt.datetime.now(dt.timezone.utc), status, ctype, body, p.request, error)
            if status is not None and status != 429 and status < 500:
                return
            if attempt < attempts:
                time.sleep(min(30.0, 2.0 ** attempt))


def _reply(request: urllib.request.Request, timeout: float):
    """The service's reply, whatever its status."""
    try:
        return urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as e:
        return e


class StatisticsServiceDataSource(DataSource):
    """``spark.read.format("statistics_service")``: the export request fetched month by month."""

    @classmethod
    def name(cls) -> str:
        return "statistics_service"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return StatisticsServiceReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("statistics_service")`` available in this session."""
    from starlayer.config import ensure_workers_import

    ensure_workers_import(spark)
    spark.dataSource.register(StatisticsServiceDataSource)
