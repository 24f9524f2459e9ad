"""Quote pages for page requests: from a stored crawl, or fetched live.

The stored path is a left join of the requests with the crawl archive.  The live path spreads
the requests over partitions and fetches each URL inside `mapInPandas` with an injected fetcher
function, so the HTTP client (and its timeout) is the caller's choice and tests can fake it.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seconds a live fetch may take.
FETCH_TIMEOUT = 10.0

Fetcher = Callable[[str], tuple]


def http_fetch(url: str, timeout: float = FETCH_TIMEOUT) -> tuple:
    """Fetch one page: (status, html text, error).  Non-200 answers and failures keep no page."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            body = answer.read()
            charset = answer.headers.get_content_charset() or "utf-8"
            return answer.status, body.decode(charset, errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, None, str(err)
    except Exception as err:
        return None, None, repr(err)


def load_pages(requests: DataFrame, crawl: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Requests with their stored page (`html` and `http_status` null where none was stored)."""
    wanted = requests.select(*keys).distinct()
    pages = crawl.join(wanted, list(keys), "left_semi")
    return requests.join(pages, list(keys), "left")


def fetch_pages(requests: DataFrame, fetcher: Fetcher = http_fetch,
                partitions: int | None = None) -> DataFrame:
    """Requests with a live fetch of their `url`: + http_status, html, error, fetched_at.

    `partitions` sets how many fetch tasks run at once (default: the cluster's parallelism).
    A fetch is not repeatable, so write the result out (a crawl archive) before using it more
    than once; a lost executor would otherwise fetch its pages again.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    schema = (requests.schema.simpleString()[len("struct<"):-1] +
              ",http_status:int,html:string,error:string,fetched_at:timestamp")

    def fetch_all(batches):
        for pdf in batches:
            results = [fetcher(u) for u in pdf["url"]]
            now = dt.datetime.now(dt.timezone.utc)
            yield pdf.assign(
                http_status=pd.array([r[0] for r in results], dtype="Int32"),
                html=[r[1] for r in results], error=[r[2] for r in results],
                fetched_at=pd.Timestamp(now))
    return requests.repartition(n).mapInPandas(fetch_all, schema)
