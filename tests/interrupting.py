"""Fault injection helpers that fail a job between writes or drop its shuffle output mid-run."""

from collections.abc import Callable
from concurrent.futures import Future, wait
from threading import Semaphore

from pyspark.sql import SparkSession

from footfall.sources.warehouse import Warehouse

_INTERRUPT_MESSAGE = "stopped on purpose"
MAX_EXECUTOR_LOSSES = 40
SECONDS_BETWEEN_LOSSES = 0.5


class _FailingWarehouse(Warehouse):
    """Commits up to ``max_writes`` writes; later writes fail and leave uncommitted files behind."""

    def __init__(self, warehouse: Warehouse, max_writes: int):
        super().__init__(warehouse.spark, warehouse.root.path)
        self.allowance = Semaphore(max_writes)

    def _publish(self, *args) -> None:
        if not self.allowance.acquire(blocking=False):
            raise OSError(_INTERRUPT_MESSAGE)
        super()._publish(*args)


def interrupt_after_writes(
    max_writes: int, warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> bool:
    """Run a job, failing any commit beyond ``max_writes``; return whether it was interrupted."""
    try:
        job(_FailingWarehouse(warehouse, max_writes))
    except Exception as error:
        if _INTERRUPT_MESSAGE not in str(error):
            raise
        return True
    return False


def restart_after_each_write(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> None:
    """Run a job to completion, interrupting and restarting it after every write."""
    for _ in range(20):
        if not interrupt_after_writes(1, warehouse, job):
            return
    raise AssertionError("the job makes no progress between restarts")


def simulate_executor_loss(spark: SparkSession, futures: list[Future]) -> None:
    """Simulate executor loss by repeatedly dropping all shuffle output."""
    spark_context = spark._jsc.sc()
    host = spark_context.env().blockManager().blockManagerId().host()
    for _ in range(MAX_EXECUTOR_LOSSES):
        wait(futures, timeout=SECONDS_BETWEEN_LOSSES)
        spark_context.dagScheduler().workerRemoved("worker", host, "lost for the test")
