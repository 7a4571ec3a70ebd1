"""Run a test module's jobs concurrently, since each spends most of its time waiting."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_jobs(request, run):
    """Submit each distinct ``job`` parameter of the requesting module's selected tests and yield futures by job."""
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(
        test.callspec.params.get("job") for test in tests if hasattr(test, "callspec")
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {job: pool.submit(run, job) for job in jobs if job}
    finally:
        pool.shutdown(cancel_futures=True)
