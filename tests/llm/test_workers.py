"""Test that worker memory is released when a task ends, not between calls."""

from __future__ import annotations

from unittest.mock import patch

from cupel.llm import workers


def test_memory_is_released_once_when_used_task_is_garbage_collected():
    with patch.object(
        workers, "release_memory", wraps=workers.release_memory
    ) as release_spy:
        used_task, unused_task = workers.MemoryReleasingTask(
            max
        ), workers.MemoryReleasingTask(max)
        assert (used_task(1, 2), used_task(4, 3)) == (2, 4)
        release_spy.assert_not_called()
        del used_task, unused_task
        release_spy.assert_called_once()
