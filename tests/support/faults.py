"""Fault injection helpers that simulate mid-job failures and lost shuffle output."""

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a method's nth call and expect the block to raise."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def losing_shuffle_output(spark, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so the job can finish even on a slow machine.
        delays = (every_seconds * 1.1**i for i in itertools.count())
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
