"""Python steps over long texts hand results on in small parts."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from martops.functions import long_texts
from martops.functions.long_texts import SLICE_CHARS, convert_texts
from martops.operators.events import EVENT_COLUMNS
from martops.plans.events import ingest_events
from martops.sources import event_pages


def test_every_text_gives_one_result_in_order():
    texts = [*["x" * 10] * 7, None, "y" * 50, ""]
    size = lambda text: None if text is None else len(text)
    parts = list(convert_texts(iter([pa.array(texts), pa.array([], pa.string())]), size, pa.int64(), most=25))
    assert [len(part) for part in parts] == [3, 3, 3, 1, 0]
    assert pa.concat_arrays(parts).to_pylist() == [size(text) for text in texts]


def long_bodies(n: int) -> pa.Array:
    """Made-up page bodies, each about half as long as the texts that are held at once."""
    return pa.array([json.dumps({"items": [{"id": f"e{k}", "note": "x" * (SLICE_CHARS // 2)}]}) for k in range(n)])


def test_flattened_events_of_long_pages_leave_in_parts():
    parts = list(event_pages._events_udf("last", ("id",)).func(iter([long_bodies(6)])))
    assert max(len(part) for part in parts) == 2
    assert [entry["values"] for part in parts for page in part.to_pylist() for entry in page] == [[f'"e{k}"'] for k in range(6)]


def test_entry_texts_of_long_pages_leave_in_parts():
    parts = list(event_pages.body_items.func(iter([long_bodies(6)])))
    assert max(len(part) for part in parts) == 2
    assert [json.loads(entry)["id"] for part in parts for page in part.to_pylist() for entry in page] == [f"e{k}" for k in range(6)]


def test_event_load_hands_few_pages_to_python_at_a_time(spark, tmp_path, monkeypatch):
    def watched(batches, *args):
        def checked():
            for batch in batches:
                assert batch.nbytes < 8 << 20, "too many pages at a time"
                yield batch

        return convert_texts(checked(), *args)

    monkeypatch.setattr(long_texts, "convert_texts", watched)
    event = F.format_string('{"items": [{"id": "e%d", "event": "opened", "timestamp": 1795219203, "note": "%s"}]}', "page_id", F.repeat(F.lit("x"), 1 << 20))
    # Pages made up for this test, a megabyte each.
    made_up = spark.range(0, 20, 1, 1).select(F.col("id").alias("page_id"), F.lit(200).alias("status_code")).withColumn("body", event)
    loaded = spark.createDataFrame([], ", ".join(f"{c} {'timestamp_ntz' if c == 'timestamp' else 'string'}" for c in EVENT_COLUMNS))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    rows = ingest_events(spark, made_up, loaded, *(str(tmp_path / name) for name in ("out", "quarantine", "stage"))).collect()
    assert sorted(r.id for r in rows) == sorted(f"e{k}" for k in range(20))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
