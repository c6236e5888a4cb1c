"""A one-call-at-a-time Python model of the write endpoints, used as a test oracle."""

import datetime as dt
import json

import duckdb

from deliverylens.sources.api_calls import ENDPOINTS


def load_calls(root):
    rows = duckdb.sql(f"select call_id, endpoint, posted_at, body from '{root}/api_calls.parquet'").fetchall()
    out = []
    for call_id, endpoint, posted_at, body in rows:
        out.append((call_id, endpoint, posted_at.astimezone(dt.timezone.utc).replace(tzinfo=None), body))
    return out


def deliveries(calls):
    best = {}
    for c in calls:
        k = c[0]
        if k not in best or (c[2], c[3]) < (best[k][2], best[k][3]):
            best[k] = c
    return list(best.values())


def parse_ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _type_ok(v, kind):
    if kind == "timestamp":
        return parse_ts(v) is not None
    if kind == "category":
        return isinstance(v, dict)
    if kind == "task_type":
        return isinstance(v, (dict, str))
    if kind == "float":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "boolean":
        return isinstance(v, bool)
    return True


def reason(endpoint, body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if endpoint not in ENDPOINTS:
        return "unknown_endpoint", obj
    spec = ENDPOINTS[endpoint]
    if any(req and obj.get(p) is None for p, _, req in spec):
        return "missing_required", obj
    if any(obj.get(p) is not None and not _type_ok(obj[p], kind) for p, kind, _ in spec):
        return "bad_type", obj
    return None, obj


def valid(calls, endpoints):
    out = []
    for call_id, endpoint, posted_at, body in deliveries(calls):
        if endpoint not in endpoints:
            continue
        r, obj = reason(endpoint, body)
        if r is None:
            out.append((posted_at, call_id, endpoint, obj))
    return sorted(out, key=lambda x: (x[0], x[1]))


def key(*parts):
    return "|".join("" if p is None else str(p) for p in parts)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def cat(v, field):
    return v.get(field) if isinstance(v, dict) else None
