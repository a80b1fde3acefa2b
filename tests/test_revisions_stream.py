"""Live revisions against the batch replay, whatever the batches and wherever the job stops."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.test_lateness import CLOCK, made_up_stream, timed_records
from tickwise.operators import arrival, trades
from tickwise.streaming import revisions


def rows_without_clock(df):
    return sorted(map(str, df.drop(*CLOCK).collect()))


@pytest.mark.parametrize("batches", [1, 7])
def test_live_revisions_equal_the_replay(spark, tmp_path, batches):
    records = timed_records(spark, made_up_stream(seed=batches)).persist()
    wanted = rows_without_clock(arrival.late_revisions(trades.parse_trades(records)))
    ordered = [r.offset for r in records.orderBy("timestamp", "partition", "offset").select("offset").collect()]
    topic, work = str(tmp_path / "raw"), str(tmp_path / "work")
    publish = revisions.PublishRevisions(work, str(tmp_path / "results"), arrival.SIZE_S)

    def stop_after_writing(batch, batch_id):
        publish(batch, batch_id)
        raise RuntimeError("planned stop")

    for k in range(batches):
        part = ordered[k * len(ordered) // batches:(k + 1) * len(ordered) // batches]
        records.where(F.col("offset").isin(part)).coalesce(1).write.mode("append").parquet(topic)
        if k == batches // 2:
            with pytest.raises(StreamingQueryException, match="planned stop"):
                revisions.run_revisions(spark, topic, work, str(tmp_path / "results"), publish=stop_after_writing)
        revisions.run_revisions(spark, topic, work, str(tmp_path / "results"))
    assert rows_without_clock(revisions.published_revisions(spark, work)) == wanted
