"""Paging through a remote vacancy search, several searches at a time."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.schemas import VACANCY_PAGES


class Answer(NamedTuple):
    """What the service answered to one call."""

    status: int
    body: str
    received_at: dt.datetime


#: Asks for a page, by number from 0; may raise.
Ask = Callable[[int], Answer]


def _ask_again(ask: Ask, page: int, attempts: int, pause: float) -> tuple[Answer, dict] | None:
    """The first answer that is a search page, or None after ``attempts`` failures."""
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause)
        try:
            answer = ask(page)
            found = json.loads(answer.body) if answer.status == 200 else None
        except Exception:  # whatever went wrong, the page is asked for again
            continue
        if isinstance(found, dict):
            return answer, found
    return None


def search_pages(ask: Ask, max_pages: int = 20, attempts: int = 3, pause: float = 1.0) -> Iterator[tuple[int, Answer]]:
    """The pages of one search that hold items, in order.

    A page that fails ``attempts`` times is skipped. The search ends at a page without
    items, after the last page that the service names, or after ``max_pages``; a service
    that names no number of pages has one.
    """
    for page in range(max_pages):
        got = _ask_again(ask, page, attempts, pause)
        if got is None:
            continue
        answer, found = got
        if not found.get("items"):
            return
        yield page, answer
        if page + 1 >= (found.get("pages") or 1):
            return


def read_vacancy_search(
    searches: DataFrame,
    connect: Callable[[dict[str, Any]], Ask],
    parallel_searches: int | None = None,
    max_pages: int = 20,
    attempts: int = 3,
    pause: float = 1.0,
) -> DataFrame:
    """One row per page found, with the columns of landed search pages.

    ``searches`` has a row per search, with ``fetch_id``, ``keyword_pos`` and whatever
    ``connect`` needs to make the function that asks for this search's pages.
    ``parallel_searches`` run at a time, by default one on each core. Write the result
    before using it, since a task that runs again asks the service again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for search in batch.to_dict("records"):
                for page, answer in search_pages(connect(search), max_pages, attempts, pause):
                    row = (search["fetch_id"], answer.received_at, search["keyword_pos"], page, answer.body)
                    yield pd.DataFrame([row], columns=["fetch_id", "fetched_at", "keyword_pos", "page", "body"])

    parts = parallel_searches or searches.sparkSession.sparkContext.defaultParallelism
    return searches.repartition(parts, "fetch_id", "keyword_pos").mapInPandas(run, VACANCY_PAGES)


def http_search(url: str, parameters: dict[str, Any], timeout: float = 10.0) -> Ask:
    """Asks a search service over HTTP; the page number is sent as ``page``."""
    from urllib.parse import urlencode
    from urllib.request import urlopen

    def ask(page: int) -> Answer:
        with urlopen(f"{url}?{urlencode({**parameters, 'page': page})}", timeout=timeout) as response:
            return Answer(response.status, response.read().decode("utf-8"), dt.datetime.now(dt.UTC).replace(tzinfo=None))

    return ask
