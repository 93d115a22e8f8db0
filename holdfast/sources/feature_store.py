"""Store feature tables, one per gender encoding, with their fitted preprocessing steps."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.operators.features import FeatureSet
from holdfast.operators.preprocessing import (
    GENDER_CODE,
    GENDER_COLUMNS,
    GENDER_ONEHOT,
    ONEHOT,
    Step,
    steps_from_json,
    steps_to_json,
)
from holdfast.schema import SPLIT, FeatureLayout
from holdfast.sources.workspace import Workspace


class FeatureStore:
    """One stage of features in a workspace, stored as ``<stage>/<encoding>/split=<split>``.

    The key, label and features are stored in the same row, so they cannot become misaligned.
    """

    def __init__(self, workspace: Workspace, stage: str, layout: FeatureLayout):
        self.work = workspace
        self.stage = stage
        self.layout = layout

    def has(self, *encodings: str) -> bool:
        return self.work.has(*map(self._table, encodings))

    def write(self, features: FeatureSet, encodings: Sequence[str]) -> None:
        encoding_by_table = {self._table(encoding): encoding for encoding in encodings}
        self.write_steps(features.steps)
        write_jobs = [
            partial(
                self.work.write, name, features.table(GENDER_COLUMNS[encoding]), [SPLIT]
            )
            for name, encoding in encoding_by_table.items()
        ]
        run_concurrently(self.work.spark, write_jobs)

    def read(self, encoding: str) -> FeatureSet:
        """Read the stored features. For one-hot encoding, also derive the ordinal gender code."""
        df = self.work.read(self._table(encoding))
        if encoding == ONEHOT:
            onehot_position = F.array_position(F.array_append(GENDER_ONEHOT, 1), 1)
            df = df.withColumn(GENDER_CODE, (onehot_position - 1).cast("int"))
        return FeatureSet(df, self.layout, self.read_steps(), encoding)

    def write_steps(self, steps: Iterable[Step]) -> None:
        self.work.write_json(f"{self.stage}/preprocessing.json", steps_to_json(steps))

    def read_steps(self) -> tuple[Step, ...]:
        """Return the saved preprocessing steps, or an empty tuple if none were saved."""
        return steps_from_json(
            self.work.read_json(f"{self.stage}/preprocessing.json") or ()
        )

    def _table(self, encoding: str) -> str:
        if encoding not in GENDER_COLUMNS:
            choices = ", ".join(GENDER_COLUMNS)
            raise ValueError(f"unknown encoding {encoding!r}; choose from {choices}")
        return f"{self.stage}/{encoding}"
