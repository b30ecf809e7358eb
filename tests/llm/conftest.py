"""Stand-ins for a cluster: executors without the library, and tasks that are lost halfway."""

import pickle
import subprocess
import sys
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import pytest
from pyspark import Broadcast, SparkContext, TaskContext
from pyspark.serializers import CloudPickleSerializer

_UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["doorgrid"] = None
for part in pickle.load(sys.stdin.buffer):
    pickle.loads(part)
"""


@pytest.fixture
def bare_executors(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail unless all functions and broadcasts of the test load in a Python without the library."""
    shipped = []
    dumps = CloudPickleSerializer.dumps
    broadcast = SparkContext.broadcast

    def record_function(serializer: CloudPickleSerializer, value: object) -> bytes:
        pickled = dumps(serializer, value)
        # A large function is followed by the handle of its broadcast, which only a task can load.
        if not isinstance(value, Broadcast):
            shipped.append(pickled)
        return pickled

    def record_broadcast(context: SparkContext, value: object) -> object:
        shipped.append(pickle.dumps(value))
        return broadcast(context, value)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", record_function)
    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    yield
    subprocess.run(
        [sys.executable, "-c", _UNPICKLE_SCRIPT],
        input=pickle.dumps(shipped),
        check=True,
    )


@pytest.fixture
def lose_tasks(
    monkeypatch: pytest.MonkeyPatch, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[ModuleType, str], Path]:
    """End every task's first attempt where it calls a function; each loss leaves a file."""
    losses = tmp_path_factory.mktemp("losses")

    def at_function(module: ModuleType, name: str) -> Path:
        original = getattr(module, name)

        def failing_once(*arguments: object) -> object:
            if (task := TaskContext.get()) and task.attemptNumber() == 0:
                (losses / str(task.taskAttemptId())).touch()
                raise RuntimeError("made-up loss of a task")
            return original(*arguments)

        monkeypatch.setattr(module, name, failing_once)
        return losses

    return at_function
