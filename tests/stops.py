"""Fault injection that interrupts jobs mid-run to simulate a node failure."""

from collections.abc import Callable
from pathlib import Path
from string import digits
from typing import TypeVar

from barflow.sources import writes

Result = TypeVar("Result")

_INJECTED_FAILURE_MESSAGE = "stopped by the test"
_MAX_ATTEMPTS = 20


class FaultInjector:
    """Injects failures by wrapping `barflow.sources.writes.save`. Jobs in separate directories may run concurrently."""

    def __init__(self):
        self._reached: dict[Path, set] = {}

    def save(self, spark, writer, root, mode, label=None, note=None):
        attempted_writes = self._reached.get(Path(root).parent)
        # A summary's label is a number that increases with every attempt, so it cannot identify a write across retries.
        write_key = root, mode, (label or "").lstrip(digits)
        if attempted_writes is not None and write_key not in attempted_writes:
            attempted_writes.add(write_key)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return writes.save(spark, writer, root, mode, label, note)

    def run(self, output_dir: Path, job: Callable[[], Result]) -> Result:
        """Fail `job` once before each of its writes to a table in `output_dir`, retrying until it completes."""
        self._reached[output_dir] = set()
        for _ in range(_MAX_ATTEMPTS):
            try:
                result = job()
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert self._reached.pop(output_dir), "the job wrote nothing"
                return result
        raise AssertionError("the job never ends")
