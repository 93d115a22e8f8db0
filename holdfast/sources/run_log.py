"""Results table that tracks the hyperparameters and metrics of training runs."""

import json
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from holdfast.schema import Columns
from holdfast.sources.partitioned_table import PartitionedTable
from holdfast.sources.summaries import summary_table
from holdfast.sources.workspace import Workspace

RESULT_COLUMNS: Columns = {
    "run_id": "bigint",
    "metric": "string",
    "run_name": "string",
    "params": "string",
    "value": "double",
}


@dataclass(frozen=True)
class Run:
    """A training run. Its ID is random so that jobs can log runs concurrently."""

    name: str
    settings: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    run_id: int = field(default_factory=lambda: secrets.randbits(63))


class RunLog(PartitionedTable):
    """A table with one row per run and metric. Re-recording a run overwrites only its partition."""

    def __init__(self, workspace: Workspace):
        super().__init__(
            workspace.spark, workspace.path("run_results"), RESULT_COLUMNS, "run_id"
        )

    def record(self, run: Run) -> None:
        """Write the run's metrics, skipping any whose value is None."""
        records = [
            {
                "run_id": run.run_id,
                "metric": metric,
                "run_name": run.name,
                "params": json.dumps(run.settings),
                "value": value,
            }
            for metric, value in run.metrics.items()
            if value is not None
        ]
        self.replace_partitions(summary_table(self.spark, records, RESULT_COLUMNS))
