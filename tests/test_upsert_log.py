"""The upsert log stays cheap to read however many micro-batches it has seen."""

from __future__ import annotations

from vinrecon.streaming import upsert


def test_reads_open_the_base_and_recent_batches_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_AFTER", 3)
    frame = spark.createDataFrame([("a", 0)], "vin string, n int")
    log = upsert.UpsertLog(spark, str(tmp_path / "log"), "vin", frame.schema)
    want = {}
    for batch in range(9):
        rows = [("a", batch), (f"v{batch % 4}", batch)]
        want.update(rows)
        log.write_batch(spark.createDataFrame(rows, frame.schema), batch)
        assert len(log._folders(None)) <= 4
    assert {r.vin: r.n for r in log.current().collect()} == want
    # A replay of the newest batch replaces it; an earlier state can still be read.
    log.write_batch(spark.createDataFrame([("a", 100)], frame.schema), 8)
    assert {r.vin: r.n for r in log.current().collect()} == want | {"a": 100, "v0": 4}
    assert {r.vin: r.n for r in log.current(up_to=1).collect()} == {"a": 1, "v0": 0, "v1": 1}
