"""Run slow, independent test cases concurrently in a thread pool."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_ahead(request, test_name, check):
    """Submit ``check`` for each selected case of a parametrised test and yield futures by case.

    Jobs on small tables spend most of their time in query planning, so they parallelise well.
    """
    cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and item.originalname == test_name
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
