"""Settings shared across jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Configuration for a job's output location and the source data it processes.

    Attributes:
        warehouse_dir: Shared directory for output tables. Rerunning a job with the same directory
            resumes or overwrites its previous run. If unset, the job is a trial run that writes
            to a new scratch directory, deleted when the Spark application exits.
        start_date: Earliest policy version date from which staging is rebuilt.
        source_system: Source system code of the staging tables.
        reuse_stored: Whether reports read the tables written to `warehouse_dir` by the last
            validation or pizza load, instead of recomputing them from the sources.
        stream_batches: Minimum number of micro-batches a streaming job splits its backlog into,
            provided there are enough files.
    """

    warehouse_dir: str | None = None
    start_date: date = date(2024, 3, 15)
    source_system: str = "GIS"
    reuse_stored: bool = False
    stream_batches: int = 3

    def __post_init__(self) -> None:
        if self.reuse_stored and not self.warehouse_dir:
            raise ValueError(
                "reuse_stored needs the warehouse_dir that holds the stored tables"
            )
        if self.stream_batches < 1:
            raise ValueError("stream_batches must be at least 1")


DEFAULTS = Settings()
