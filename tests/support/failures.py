"""Fault injection helpers that simulate mid-write crashes and executor loss."""

from __future__ import annotations

import threading
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark.sql import DataFrameWriter

from shelflens.sources import folders


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_write(nth: int):
    """Crash the ``nth`` durable write after its data files are written, leaving no ``_SUCCESS`` marker."""
    original_factory = folders.new_folder_writer
    call_counter = count(1)

    def make_crashing_write(writer: DataFrameWriter, method: str):
        def write_then_crash(*args, **kwargs):
            getattr(DataFrameWriter, method)(writer, *args, **kwargs)
            raise SimulatedCrash

        return write_then_crash

    def new_folder_writer(df):
        writer = original_factory(df)
        if next(call_counter) == nth:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            for method in ("parquet", "text", "json", "csv"):
                setattr(writer, method, make_crashing_write(writer, method))
        return writer

    with mock.patch.object(folders, "new_folder_writer", new_folder_writer):
        yield


@contextmanager
def losing_shuffle_output(spark, every_seconds: float = 0.3, times: int = 10):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
