"""Versions of synced records against a record-by-record model. All records are made up for the test."""

import datetime as dt
import json
import random

from deliverylens.plans.sync_history import extended_history, record_history, run_sync_record_history

UTC = dt.timezone.utc


def message(stream, key, cursor, emitted, note=""):
    field = {"jira__issues": "fields", "jira__sprints": "none"}.get(stream, "updated_at")
    data = {"id": key, "note": note, field: {"updated": cursor} if field == "fields" else cursor}
    return json.dumps({"type": "RECORD", "record": {"stream": f"main__{stream}", "data": data, "emitted_at": emitted}})


def slow_history(lines):
    versions = {}
    for line in lines:
        record = json.loads(line)["record"]
        _, source, stream = record["stream"].split("__")
        data, emitted = record["data"], record["emitted_at"]
        text = {"issues": lambda: data["fields"]["updated"], "pull_requests": lambda: data["updated_at"]}.get(stream)
        at = emitted if text is None else None
        if text and text() and text() != "soon":
            at = dt.datetime.fromisoformat(text()).timestamp() * 1000
        of_key = versions.setdefault((source, stream, str(data["id"])), {})
        of_key[at] = max(of_key.get(at, (0, "")), (emitted, line))
    rows = set()
    for key, of_key in versions.items():
        times = sorted(of_key, key=lambda t: (t is not None, t))
        for at, following in zip(times, [*times[1:], None]):
            rows.add((*key, at, following, of_key[at][1]))
    return rows


def found(history):
    millis = lambda t: None if t is None else t.replace(tzinfo=t.tzinfo or UTC).timestamp() * 1000
    return {(r.source, r.stream, r.record_key, millis(r.valid_from), millis(r.valid_to), r.line) for r in history.collect()}


def made_up_lines(seed, size=150):
    rng = random.Random(seed)
    times = [None, "soon", *(f"2025-03-0{day}T10:00:00Z" for day in range(1, 8))]
    return [message(rng.choice(["github__pull_requests", "jira__issues", "jira__sprints"]), rng.randrange(12),
                    rng.choice(times), 1_740_000_000_000 + 1000 * rng.randrange(9), rng.choice("ab")) for _ in range(size)]


def test_history_in_one_batch_or_several(spark):
    table = lambda lines: spark.createDataFrame([(x,) for x in lines], "line string")
    first, second = made_up_lines(1), made_up_lines(2)
    history = record_history(table(first))
    assert found(history) == slow_history(first)
    both = extended_history(history, table(second))
    assert found(both) == slow_history(first + second)
    assert found(extended_history(both, table(first))) == found(both)
    assert record_history(table([])).count() == 0
