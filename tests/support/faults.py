"""Fault injection for simulating cluster failures in a local Spark session."""

from __future__ import annotations

from contextlib import contextmanager
from threading import Event, Thread


@contextmanager
def losing_shuffle_output(spark, times: int, every_seconds: float):
    """Simulate executor loss by unregistering all shuffle output up to ``times`` times."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
