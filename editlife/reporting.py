"""Job reporting: metrics and stage durations."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from time import perf_counter

from pyspark.sql import Column, DataFrame

log = logging.getLogger("editlife")


@dataclass
class RunReport:
    """Metrics and stage durations for one run. Each is logged when recorded, so it is available if the run fails."""

    job: str
    figures: dict[str, object] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)
    # Elapsed time from report creation to the end of the latest stage, including time between stages.
    total_seconds: float = 0.0
    _began: float = field(default_factory=perf_counter, repr=False)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a block. Spark evaluates lazily, so the block must contain the action that triggers the work."""
        start_time = perf_counter()
        yield
        end_time = perf_counter()
        self.seconds[name], self.total_seconds = (
            end_time - start_time,
            end_time - self._began,
        )
        log.info(
            "%s: %s took %.2f s; %.2f s in total",
            self.job,
            name,
            self.seconds[name],
            self.total_seconds,
        )

    def record(self, metrics: Mapping[str, object]) -> None:
        self.figures.update(metrics)
        for name, value in metrics.items():
            log.info("%s: %s = %s", self.job, name, value)

    def preview(
        self, df: DataFrame, order_by: Sequence[Column] = (), count: int = 20
    ) -> None:
        """Record and log the first ``count`` rows, one per line. Ties in ``order_by`` are broken by all columns."""
        self.figures["first rows"] = first_rows = df.orderBy(
            *order_by, *df.columns
        ).take(count)
        lines = (" | ".join(map(str, row)) for row in [df.columns, *first_rows])
        log.info("%s: first rows\n%s", self.job, "\n".join(lines))
