"""Fetching users' repository listings and repositories' stargazer pages.

Two ways to obtain listing responses for a set of ``repos_url`` values:

* ``lookup_responses`` answers from a stored response table with a join (the
  replayable form: the same input always gives the same responses).
* ``fetch_responses`` calls a remote API from the executors. Each distinct URL is
  fetched once, pages are followed until an empty or failed page, and the
  concurrency is the number of partitions. Task retries repeat requests, so
  callers should write the result once and read it back rather than recompute.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.functions.json import is_json_array
from asterion.operators.joins import keyed_join
from asterion.sources.tables import append_table, finished_loads, new_version, scan_table

RESPONSE_SCHEMA = "url string, page int, status int, body string"
STORED_RESPONSE = "fetch_id long, url string, page int, status int, fetched_at timestamp, body string"
#: How often a refused request is repeated.
MOST_WAITS = 5
PAGE_SIZE = 30
PAGE_RESPONSE_SCHEMA = "run_id long, repo_full_name string, page int, status int, body string"
STARGAZERS_PER_PAGE = 100
#: Media type that makes the API add the star time to every stargazer.
WITH_STAR_TIMES = "application/vnd.github.star+json"


def http_fetcher(
    token: str | None = None, timeout: float = 10.0, page_size: int = PAGE_SIZE, accept: str | None = None
) -> Callable[[str, int], tuple[int, str | None]]:
    """A ``fetch(url, page) -> (status, body)`` for a REST listing endpoint.

    The token is captured in the function, never placed in a column or a plan.
    Network failures give status 0 and the error text as the body. Where the API refuses a
    request for its quota, the function waits as long as the API says and asks again.
    """

    def ask(url: str, page: int) -> tuple[int, str | None, float | None]:
        req = urllib.request.Request(f"{url}?per_page={page_size}&page={page}")
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        if accept:
            req.add_header("Accept", accept)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), quota_wait(e.code, e.headers, time.time())
        except (urllib.error.URLError, OSError) as e:
            return 0, str(e), None

    def fetch(url: str, page: int) -> tuple[int, str | None]:
        for _ in range(MOST_WAITS):
            status, body, wait = ask(url, page)
            if wait is None:
                break
            time.sleep(wait)
        return status, body

    return fetch


def quota_wait(status: int, headers: Mapping[str, str], now: float) -> float | None:
    """Seconds until the API answers again, if it refused a request for its quota; else None."""
    if status not in (403, 429):
        return None
    if (after := headers.get("Retry-After", "")).isdigit():
        return float(after)
    if headers.get("X-RateLimit-Remaining") == "0":
        return max(1.0, float(headers.get("X-RateLimit-Reset", now)) - now)
    return 60.0 if status == 429 else None


def stargazer_fetcher(api: str, token: str | None = None, timeout: float = 10.0) -> Callable[[str, int], tuple[int, str | None]]:
    """A ``fetch(repo_full_name, page)`` for the stargazers of a repository, with star times.

    ``api`` is the address of the REST API; a page holds 100 stargazers."""
    fetch = http_fetcher(token, timeout, STARGAZERS_PER_PAGE, WITH_STAR_TIMES)
    return lambda repo, page: fetch(f"{api.rstrip('/')}/repos/{repo}/stargazers", page)


def _page_count(body: str | None) -> int | None:
    try:
        data = json.loads(body) if body is not None else None
    except ValueError:
        return None
    return len(data) if isinstance(data, list) else None


def fetch_responses(
    urls: DataFrame,
    fetch: Callable[[str, int], tuple[int, str | None]],
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every page of each distinct ``url``: ``url, page, status, body``.

    Paging stops after a page that failed or lists nothing, whatever size pages have. So many tasks call
    the API at a time as ``partitions`` says, by default as the session has cores. Each
    user's responses are handed on before the next user is fetched.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:
                out, more = [], True
                while more:
                    status, body = fetch(url, len(out) + 1)
                    out.append((url, len(out) + 1, int(status), body))
                    more = status == 200 and bool(_page_count(body))
                yield pd.DataFrame(out, columns=["url", "page", "status", "body"])

    distinct = urls.select(F.col("url").cast("string")).where(F.col("url").isNotNull()).distinct()
    partitions = partitions or urls.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(partitions, "url").mapInPandas(run, RESPONSE_SCHEMA)


def asking(fetch: Callable[[str, int], tuple[int, str | None]], partitions: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """Answers requests (``url, page``) by calling ``fetch`` once for each, from so many tasks at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url, page in zip(pdf["url"], pdf["page"], strict=True):
                status, body = fetch(url, int(page))
                yield pd.DataFrame([(url, page, int(status), body)], columns=["url", "page", "status", "body"])

    def ask(requests: DataFrame) -> DataFrame:
        tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
        return requests.select("url", "page").repartition(tasks, "url").mapInPandas(run, RESPONSE_SCHEMA)

    return ask


def answers_from(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers requests (``url, page``) with the earliest stored response, and with an empty listing where there is none."""
    first = responses.groupBy("url", "page").agg(F.min_by(F.struct("status", "body"), F.struct("fetched_at", "fetch_id")).alias("answer"))

    def ask(requests: DataFrame) -> DataFrame:
        found = requests.join(first, ["url", "page"], "left")
        none = F.col("answer").isNull()
        return found.select(
            "url", "page", F.when(none, 200).otherwise(F.col("answer.status")).alias("status"),
            F.when(none, "[]").otherwise(F.col("answer.body")).alias("body"),
        )

    return ask


def fetch_all_pages(urls: DataFrame, ask: Callable[[DataFrame], DataFrame], path: str, budget: int | None = None) -> DataFrame:
    """Ask for the pages of every ``url`` up to the first that failed or lists nothing; return all responses below ``path``.

    All urls are asked for the same page number at once, and the responses are stored before the
    next one, in the form of stored listings. What is stored below ``path`` already, by a job that
    was cut short or ran out of its ``budget`` of requests, isn't asked for again.
    """
    spark = urls.sparkSession
    wanted, page, left = urls.select("url").distinct(), 1, budget

    def stored() -> DataFrame:
        loads = finished_loads(spark, path)
        return scan_table(spark, path, loads) if loads else spark.createDataFrame([], STORED_RESPONSE)

    while True:
        known = stored().where(F.col("page") == page).select("url")
        requests = wanted.join(known, "url", "left_anti").select("url", F.lit(page).alias("page"))
        if left is not None:
            requests = requests.orderBy("url").limit(left)
        answers = ask(requests).select(
            F.xxhash64("url", "page").alias("fetch_id"), "url", F.col("page").cast("int").alias("page"), F.col("status").cast("int").alias("status"),
            F.current_timestamp().alias("fetched_at"), "body",
        )
        load = f"{page:06d}-{new_version()}"
        append_table(answers, path, load)
        if left is not None:
            left -= scan_table(spark, path, [load]).count()
        more = (F.col("page") == page) & (F.col("status") == 200) & (F.json_array_length("body") > 0) & is_json_array(F.col("body"))
        wanted = stored().where(more).select("url").join(urls, "url", "left_semi").distinct()
        if left == 0 or wanted.isEmpty():
            return stored()
        page += 1


def fetch_stargazer_responses(
    runs: DataFrame,
    fetch: Callable[[str, int], tuple[int, str | None]],
    partitions: int | None = None,
) -> DataFrame:
    """Fetch the stargazer pages of each run (``run_id, repo_full_name``) from page 1 on.

    A run ends after its first page that failed or holds no stargazers; other runs go on.
    Each response is handed on before the next page is asked for.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for run_id, repo in zip(pdf["run_id"], pdf["repo_full_name"], strict=True):
                page, more = 0, True
                while more:
                    page += 1
                    status, body = fetch(repo, page)
                    yield pd.DataFrame([(run_id, repo, page, int(status), body)], columns=["run_id", "repo_full_name", "page", "status", "body"])
                    more = status == 200 and bool(_page_count(body))

    partitions = partitions or runs.sparkSession.sparkContext.defaultParallelism
    return runs.select("run_id", "repo_full_name").distinct().repartition(partitions, "run_id").mapInPandas(run, PAGE_RESPONSE_SCHEMA)


def lookup_responses(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored responses for each distinct ``url`` (every page and fetch on record).

    A join with the distinct wanted urls (one row each, so it keeps each response
    once); adaptive execution splits urls with very many stored pages.
    """
    wanted = (
        urls.select(F.col("url").cast("string").alias("_wanted"))
        .where(F.col("_wanted").isNotNull()).distinct()
    )
    return keyed_join(responses, wanted, "url", "_wanted").drop("_wanted")


def fetch_and_store(
    urls: DataFrame,
    fetch: Callable[[str, int], tuple[int, str | None]],
    path: str,
    load_id: str,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch listings once, append them to the response table at ``path``, and
    return them read back, so no later stage (or task retry downstream) calls
    the remote API again."""
    append_table(fetch_responses(urls, fetch, partitions), path, load_id)
    return scan_table(urls.sparkSession, path, loads=[load_id])
