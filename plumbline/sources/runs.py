"""Run tracking that distinguishes a restart from a new run when no run time is given."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from plumbline.operators.rows import constant_rows
from plumbline.settings import Settings
from plumbline.sources.schemas import TIMESTAMP
from plumbline.sources.warehouse import Warehouse, make_load_id

JOURNAL_TABLE = "job_config.run_journal"
JOURNAL_SCHEMA = {"parameters_id": "string", "run_time": TIMESTAMP, "event": "string"}
TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


class Run(NamedTuple):
    """A run's timestamp and the load ID used for its table writes."""

    time: datetime
    id: str


@contextmanager
def resumable_run(
    warehouse: Warehouse,
    settings: Settings,
    parameters: Sequence[object],
    time: datetime | None,
) -> Iterator[Run]:
    """Yield the run for `time`, or resume or start a run if `time` is None.

    Without `time`, an unfinished run with the same parameters is resumed if there is one. Such
    runs, resumed or new, are recorded in the journal on start and when the block succeeds. A trial
    run has no persistent warehouse, so it is always new.
    """
    if time or not settings.warehouse_dir:
        time = time or datetime.now()
        yield Run(time, make_load_id(time, *parameters))
        return

    journal = warehouse.log(JOURNAL_TABLE, JOURNAL_SCHEMA)
    params_id = make_load_id(*parameters)
    events = [
        load.load_id.split("-")
        for load in journal.loads()
        if load.load_id.startswith(params_id)
    ]
    is_unfinished = events and events[-1][2] == "started"
    time = (
        datetime.strptime(events[-1][1], TIME_FORMAT)
        if is_unfinished
        else datetime.now()
    )

    def record_event(event: str) -> None:
        entry = {
            "parameters_id": params_id,
            "run_time": time.isoformat(),
            "event": event,
        }
        load_id = f"{params_id}-{time.strftime(TIME_FORMAT)}-{event}"
        journal.append(constant_rows(warehouse.spark, [entry]), load_id)

    record_event("started")
    yield Run(time, make_load_id(time, *parameters))
    record_event("finished")
