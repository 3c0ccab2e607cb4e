import json
from uuid import uuid4

import pytest

from keyloom.sources.delivery import deliver


def test_sends_each_row_once_and_fills_batches_per_partition(spark, tmp_path):
    def send(batch: list[dict]) -> None:
        (tmp_path / uuid4().hex).write_text(json.dumps([row["id"] for row in batch]))

    assert deliver(
        spark.range(0, 100, 1, 4).filter("id < 32"), send, batch_size=10
    ) == (32, 4)
    batches = sorted(json.loads(path.read_text()) for path in tmp_path.iterdir())
    assert [len(batch) for batch in batches] == [10, 10, 5, 7]
    assert sum(batches, []) == list(range(32))


def test_send_error_fails_delivery(spark):
    def failing_send(batch: list[dict]) -> None:
        raise ConnectionError("the store is down")

    assert deliver(spark.range(0), failing_send) == (0, 0)
    with pytest.raises(Exception, match="the store is down"):
        deliver(spark.range(5), failing_send)
