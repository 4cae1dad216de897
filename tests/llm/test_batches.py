import threading

import pytest

from tarnmill.llm import batches


def test_prefetches_input_only_while_output_is_stalled(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.2)
    third_item_read = threading.Event()

    def generate_input():
        yield from "ab"
        third_item_read.set()
        yield from "cd"
        raise OSError("the connection broke")

    results = batches.prefetch_on_stall(
        lambda items: map(str.upper, items), generate_input()
    )
    assert next(results) == "A" and not third_item_read.is_set()
    assert third_item_read.wait(10)
    assert [next(results) for _ in range(3)] == ["B", "C", "D"]
    with pytest.raises(OSError, match="broke"):
        next(results)
