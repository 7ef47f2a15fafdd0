"""Step-level logging for ETL runs."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.layers import Draft, Layer
from tillhouse.sources.schemas import INPUT_SCHEMAS

logger = logging.getLogger(__name__)

RUN_LOG_TABLE = "etl_run_log"

# Ops metadata key that maps each unfinished run to its current layer and that layer's start time.
_OPEN_RUNS = "open_runs"


class StepFailedError(Exception):
    """Raised when a step fails. The original error is available as `__cause__`."""

    def __init__(self, step: "Step") -> None:
        super().__init__(
            f"{step.layer} step {step.procedure_name} failed: {step.error_message}"
        )
        self.step = step


@dataclass
class Step:
    """One row of the run log."""

    run_id: str
    layer: str
    procedure_name: str
    status: str = "running"
    started_at: datetime = field(default_factory=utc_now)
    ended_at: datetime | None = None
    row_count: int | None = None
    error_message: str | None = None


StepListener = Callable[[Step], None]


class RunLog:
    """Context manager that times a run's steps and appends them to the ops layer on exit.

    `on_step` is called at the start and end of each step. If it raises an error at the start, the
    step fails.
    """

    def __init__(self, ops: Layer, on_step: StepListener | None = None) -> None:
        self.run_id = str(uuid4())
        self.steps: list[Step] = []
        self._ops = ops
        self._on_step = on_step or (lambda step: None)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        with self._ops.draft() as draft:
            draft.append(
                RUN_LOG_TABLE,
                _steps_to_dataframe(self._ops.spark, self.steps).coalesce(1),
            )
            draft.notes.get(_OPEN_RUNS, {}).pop(self.run_id, None)
            draft.publish()

    def announce(self, layer: str) -> None:
        """Persist the run's current layer, so the run is recorded even if it is killed."""
        with self._ops.draft() as draft:
            draft.notes.setdefault(_OPEN_RUNS, {})[self.run_id] = (
                layer,
                utc_now().isoformat(),
            )
            draft.publish()

    @contextmanager
    def step(self, layer: str, name: str) -> Iterator[Step]:
        """Run a block as a named step. Errors are logged and re-raised as StepFailedError."""
        step = Step(self.run_id, layer, name)
        self.steps.append(step)
        try:
            self._on_step(step)
            yield step
            step.status = "succeeded"
        except Exception as error:
            step.status, step.error_message = (
                "failed",
                f"{type(error).__name__}: {error}",
            )
            raise StepFailedError(step) from error
        finally:
            step.ended_at = utc_now()
            row_count_suffix = (
                "" if step.row_count is None else f" with {step.row_count} rows"
            )
            elapsed_seconds = (step.ended_at - step.started_at).total_seconds()
            logger.info(
                "%s %s %s%s after %.1fs",
                layer,
                name,
                step.status,
                row_count_suffix,
                elapsed_seconds,
            )
            self._on_step(step)

    def run(
        self, layer: str, actions: Mapping[str, Callable[[], int | None]]
    ) -> list[int | None]:
        """Run actions concurrently as named steps and return the row count loaded by each."""

        def run_step(name: str) -> int | None:
            with self.step(layer, name) as step:
                step.row_count = actions[name]()
            return step.row_count

        return run_concurrently(
            self._ops.spark, *(partial(run_step, name) for name in actions)
        )


def read_run_log(ops: Layer) -> DataFrame:
    """Return the steps of all finished runs, plus one running step per active or killed run."""
    release = ops.current()
    unfinished = [
        Step(
            run_id,
            layer,
            f"load_{layer}",
            started_at=datetime.fromisoformat(started_at),
        )
        for run_id, (layer, started_at) in release.notes.get(_OPEN_RUNS, {}).items()
    ]
    return release.read(RUN_LOG_TABLE).unionByName(
        _steps_to_dataframe(ops.spark, unfinished)
    )


def build_load_actions(
    draft: Draft, tables: Mapping[str, DataFrame]
) -> dict[str, Callable[[], int]]:
    """Build actions for `RunLog.run` that each replace one table in a draft."""
    return {
        f"load_{table}": partial(draft.replace, table, df)
        for table, df in tables.items()
    }


def _steps_to_dataframe(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    rows = [{**asdict(step), "created_at": utc_now()} for step in steps]
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS[RUN_LOG_TABLE])
