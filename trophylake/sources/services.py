"""Call web services from executors.

A service is any picklable callable. It must be idempotent, because it runs inside tasks that Spark
retries on executor loss. A call that raises is recorded as having no response.
"""

import logging
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Response bodies can be large, so tasks emit them in small batches.
_RESPONSES_PER_BATCH = 500


class ServiceResponse(NamedTuple):
    """The result of one service call. Both fields are ``None`` if no response was received."""

    http_status: int | None
    body: str | None


@dataclass(frozen=True)
class HttpService:
    """A service that handles ``service(endpoint=..., ...)`` by sending an HTTP GET request.

    ``urls`` maps each endpoint to a URL template. Templates may reference other call arguments, such as
    ``{appid}`` or ``{page}``, and ``{key}`` for the API key stored in ``keys`` under ``caller_id``.
    A ``file:`` URL replays a saved response with status 200.
    """

    urls: Mapping[str, str]
    keys: Mapping[int, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(
        self, endpoint: str, caller_id: int | None = None, **arguments: object
    ) -> ServiceResponse:
        params = {**arguments, "key": self.keys.get(caller_id, "")}
        encoded_params = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in params.items()
        }
        try:
            response = urllib.request.urlopen(
                self.urls[endpoint].format_map(encoded_params),
                timeout=self.timeout_seconds,
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return ServiceResponse(
                response.status or 200,
                response.read().decode("utf-8", errors="replace"),
            )


def call_service(
    requests: DataFrame,
    service: Callable[..., ServiceResponse],
    workers: int,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Call ``service(**row)`` for each row and add ``fetched_at``, ``http_status`` and ``body`` columns.

    At most ``workers`` calls run concurrently, and each worker pauses after every call. The calls
    are repeated each time the result is evaluated, so materialize it before reuse.
    """
    schema = StructType(
        [
            *requests.schema,
            *StructType.fromDDL("fetched_at timestamp, http_status int, body string"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_response(request: dict, error_counts: Counter) -> dict:
        fetched_at = datetime.now(timezone.utc)
        try:
            http_status, body = service(**request)
        except Exception as error:
            # Record only the exception type, because the message may contain a URL with an API key.
            error_counts[type(error).__name__] += 1
            http_status = body = None
        if pause_seconds:
            time.sleep(pause_seconds)
        return {
            **request,
            "fetched_at": fetched_at,
            "http_status": http_status,
            "body": body,
        }

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error_counts = Counter()
        responses = (
            fetch_response(request, error_counts)
            for batch in batches
            for request in batch.to_pylist()
        )
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
        if error_counts:
            log.warning("calls without a reply: %s", dict(error_counts))

    return requests.repartition(workers, *requests.columns).mapInArrow(
        fetch_partition, schema
    )
