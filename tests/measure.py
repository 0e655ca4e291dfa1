"""Capture Spark execution metrics, for testing costs that are not visible in query results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Input and shuffle-write row counts, and the physical plan of every executed query.

    ``rows_per_task`` is the maximum, across stages, of the mean shuffle-read rows per task.
    """

    rows_read: int = 0
    rows_shuffled: int = 0
    rows_per_task: float = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. Nothing else may use Spark concurrently."""
    metrics, start_stage_id, start_execution_id = (
        ExecutionMetrics(),
        *_next_stage_and_execution_ids(spark),
    )
    yield metrics
    end_stage_id, end_execution_id = _next_stage_and_execution_ids(spark)
    app_store = spark._jsc.sc().statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id, end_stage_id),
    ):
        stage = app_store.lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_per_task = max(
            metrics.rows_per_task, stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        )
    executions = map(sql_store.execution, range(start_execution_id, end_execution_id))
    metrics.plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _next_stage_and_execution_ids(spark: SparkSession) -> tuple[int, int]:
    sc = spark._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    spark.sql(
        "SELECT 1"
    ).collect()  # Marker query: its stage ID is higher than all earlier ones.
    sc.listenerBus().waitUntilEmpty()
    last_stage_id = sc.statusStore().jobsList(None).head().stageIds().head()
    return last_stage_id + 1, sql_store.executionsList().last().executionId() + 1
