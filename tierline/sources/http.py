"""HTTP JSON source and a retrying caller for external lookups.

Both run as ``mapInPandas`` over a table of requests: Spark spreads the
requests over tasks (``partitions`` bounds the concurrency), each task opens
one client and reuses it for its whole partition, and results come back as
rows.  Calls have side effects, so store the result (``materialize`` or a
written table) before using it twice; a recomputed task repeats its calls,
which must therefore be safe to repeat.
"""

from __future__ import annotations

import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Tasks run functions and classes of this module; ship them by value so the
# executors' Python need not have the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error kinds a lookup may raise that are worth retrying.
TRANSIENT_ERRORS = ("ServiceException", "ProviderException", "SdkClientException",
                    "TooManyRequestsException")


@dataclass(frozen=True)
class FetchResult:
    status: int | None
    body: str | None
    error: str | None
    elapsed_ms: int


def urllib_get(url: str, timeout: float) -> FetchResult:
    """GET ``url`` with the standard library; non-2xx statuses are results, not errors."""
    start = time.monotonic()
    if not url.lower().startswith(("http://", "https://")):  # urllib would also read local files
        return FetchResult(None, None, "ValueError: only http and https addresses are fetched", 0)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            body = response.read().decode("utf-8", errors="replace")
            return FetchResult(response.status, body, None, int((time.monotonic() - start) * 1000))
    except urllib.error.HTTPError as exc:
        return FetchResult(exc.code, None, f"HTTPError: {exc.code}",
                           int((time.monotonic() - start) * 1000))
    except Exception as exc:
        return FetchResult(None, None, f"{type(exc).__name__}: {exc}",
                           int((time.monotonic() - start) * 1000))


FETCH_FIELDS = [
    T.StructField("status_code", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]


def fetch_json(urls: DataFrame, url_col: str = "url", timeout: float = 30.0,
               accept_status: int = 200, partitions: int | None = None,
               transport: Callable[[str, float], FetchResult] = urllib_get) -> DataFrame:
    """One GET per row of ``urls``; adds status_code, payload, error and elapsed_ms.

    Only ``accept_status`` keeps its body as ``payload``; other statuses and
    timeouts leave payload NULL and say why in ``error``.  No paging, auth or
    retry.  ``transport`` is injectable so tests run without a network.
    """
    schema = T.StructType(urls.schema.fields + FETCH_FIELDS)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [transport(u, timeout) for u in pdf[url_col]]
            out = pdf.copy()
            out["status_code"] = pd.array([r.status for r in results], dtype="Int32")
            out["payload"] = [r.body if r.status == accept_status else None for r in results]
            out["error"] = [r.error if r.error else (None if r.status == accept_status
                                                      else f"status {r.status}") for r in results]
            out["elapsed_ms"] = pd.array([r.elapsed_ms for r in results], dtype="Int32")
            yield out

    source = urls.repartition(partitions) if partitions else urls
    return source.mapInPandas(fetch_partition, schema)


@dataclass(frozen=True)
class RetryPolicy:
    """Retries after the first call: ``max_retries`` with exponential backoff and full jitter.

    The n-th retry waits a uniform random time in [0, interval * backoff**(n-1)].
    """

    max_retries: int = 3
    interval_s: float = 1.0
    backoff: float = 2.0
    retry_on: tuple[str, ...] = TRANSIENT_ERRORS
    seed: int | None = None

    def delay(self, retry: int, rng: random.Random) -> float:
        return rng.uniform(0.0, self.interval_s * self.backoff ** (retry - 1))


@dataclass(frozen=True)
class CallResult:
    payload: str | None = None
    error: str | None = None


CALL_FIELDS = [
    T.StructField("payload", T.StringType()),
    T.StructField("function_error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("delays", T.ArrayType(T.DoubleType())),
]


@dataclass
class _Caller:
    call: Callable[[dict], CallResult]
    policy: RetryPolicy
    sleep: Callable[[float], None] = field(default=time.sleep)

    def __call__(self, row: dict, rng: random.Random) -> tuple[CallResult, int, list[float]]:
        delays: list[float] = []
        attempt = 1
        while True:
            try:
                result = self.call(row)
            except Exception as exc:
                result = CallResult(None, type(exc).__name__)
            retryable = result.error in self.policy.retry_on
            if not retryable or attempt > self.policy.max_retries:
                return result, attempt, delays
            wait = self.policy.delay(attempt, rng)
            delays.append(wait)
            self.sleep(wait)
            attempt += 1


def call_with_retry(requests: DataFrame, call: Callable[[dict], CallResult],
                    policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call ``call(row)`` for each request row, retrying transient errors by ``policy``.

    Adds payload, function_error (the last error, NULL on success), attempts
    and the waits taken before each retry.  Non-transient errors are not
    retried; a transient error that outlasts the retries is returned as is.
    """
    schema = T.StructType(requests.schema.fields + CALL_FIELDS)
    caller = _Caller(call, policy, sleep)

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = random.Random(policy.seed)
        for pdf in batches:
            outcomes = [caller(row, rng) for row in pdf.to_dict("records")]
            out = pdf.copy()
            out["payload"] = [o[0].payload for o in outcomes]
            out["function_error"] = [o[0].error for o in outcomes]
            out["attempts"] = pd.array([o[1] for o in outcomes], dtype="Int32")
            out["delays"] = [o[2] for o in outcomes]
            yield out

    source = requests.repartition(partitions) if partitions else requests
    return source.mapInPandas(call_partition, schema)
