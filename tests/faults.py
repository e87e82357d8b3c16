"""Fault injection helpers that simulate failed steps, job crashes and executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest


class SimulatedCrash(BaseException):
    """Simulates a killed process. No job catches it, so their error cleanup does not run."""


@contextmanager
def failing(owner, method, error=OSError, after=False, when=lambda *args: True):
    """Patch ``owner.method`` to raise ``error`` instead of running, or after running if ``after`` is set."""
    original_method = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if not when(*args):
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise error(f"{method} was made to fail")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_method)
        yield


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once for each active stage observed within the context.

    To Spark, this is equivalent to losing the executors that held it. Yields the affected stage ids.
    """
    sc = spark.sparkContext
    affected_stages = set()
    stop_event = Event()
    map_output_tracker = sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = sc.getConf().get("spark.executor.id")

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            if (
                new_stages := set(sc.statusTracker().getActiveStageIds())
                - affected_stages
            ):
                affected_stages.update(new_stages)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_stages
        finally:
            stop_event.set()
        future.result()
