import hashlib
import json

import pandas as pd

from stockwise.operators import accounts
from stockwise.sources import read_feed, read_table


def python_entries(docs: pd.DataFrame) -> set[tuple]:
    """Plain-Python reading of the registry documents, the behaviour to match."""
    out = set()
    for path, value in zip(docs.path, docs.value):
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for user, entry in doc.items():
            if isinstance(entry, dict) and "password" in entry:
                pw = entry["password"]
                pw = pw if isinstance(pw, str) else json.dumps(pw, separators=(",", ":"), ensure_ascii=False)
                role = entry.get("role")
                role = role if isinstance(role, str) else "user"
            elif isinstance(entry, str):
                pw, role = entry, "user"
            else:
                pw, role = json.dumps(entry, separators=(",", ":"), ensure_ascii=False), "user"
            out.add((path, user, pw, role))
    return out


def test_registry_fixture(spark):
    # made-up registry documents and secrets for this test
    docs = spark.createDataFrame(
        [
            ("r1.json", '{"ana": {"password": "h1", "role": "nurse"}, "bo": "h2", "cy": {"password": "h3"}, '
                        '"di": 42, "ed": null, "fay": true, "gus": {"role": "admin"}}'),
            ("r2.json", "{x"),
            ("r3.json", "[1,2]"),
            ("r4.json", '{"h\\u00e9": "a", "hé": "b"}'),
        ],
        "path string, value string",
    )
    got = {(r.username, r.password, r.role) for r in accounts.normalize_accounts(docs).collect()}
    assert got == {
        ("ana", "h1", "nurse"), ("bo", "h2", "user"), ("cy", "h3", "user"), ("di", "42", "user"),
        ("ed", "null", "user"), ("fay", "true", "user"), ("gus", '{"role":"admin"}', "user"),
        ("hé", "b", "user"),
    }


def test_registry_keeps_json_as_written(spark):
    # made-up registry documents for this test
    entries = {
        "a": '{"z": 1.0, "b": 1e3,\n "c": [1.50, -0, "x \\"n5\\" 7", {}]}', "b": '"{\\"password\\": 1}"', "c": '{"password": {"y": 2E-1, "x": "1"}}',
        "d": "-1.10", "e": '"s n1"', "f": '{"password": null, "role": 5}', "g": '{"password": 1, "password": 2.0, "role": "a", "role": "n b"}',
    }
    text = "{" + ", ".join(f'"{k}": {v}' for k, v in entries.items()) + "}"
    bad = ['{"a": 01}', '{"a": 1} x', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": NaN}', '{"a": 1-2}', '{"a": 1,}', "", None, "5", '"{}"']
    long = "{" + ", ".join(f'"u{i}": "{i}"' for i in range(20_000)) + ', "last": 1.0}'
    docs = spark.createDataFrame([("x", text), ("long", long), *((f"bad{i}", b) for i, b in enumerate(bad))], "path string, value string")
    got = accounts.normalize_accounts(docs).collect()
    assert {r.username: (r.password, r.role) for r in got if r.path != "long"} == {
        "a": ('{"z":1.0,"b":1e3,"c":[1.50,-0,"x \\"n5\\" 7",{}]}', "user"), "b": ('{"password": 1}', "user"),
        "c": ('{"y":2E-1,"x":"1"}', "user"), "d": ("-1.10", "user"), "e": ("s n1", "user"), "f": ("null", "user"), "g": ("2.0", "n b"),
    }
    assert {r.path for r in got} == {"x", "long"} and len(got) == 7 + 20_001


def test_registry_matches_python_reading(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = read_feed(spark, f"{data_root}/{folder}", "account_docs")
        got = {tuple(r) for r in accounts.normalize_accounts(docs).collect()}
        assert got == python_entries(docs.toPandas())


def test_sync_and_roles_match_python(spark, sf001):
    docs = read_feed(spark, sf001, "account_docs")
    feed = read_feed(spark, sf001, "account_feed")
    users = read_table(spark, sf001, "users")
    entries = sorted(python_entries(docs.toPandas()))
    registry = {}
    for path, user, pw, role in entries:
        registry[user] = (pw, role)
    want = dict(registry)
    for row in feed.toPandas().sort_values("seq").itertuples():
        if row.username and row.password and isinstance(row.username, str) and isinstance(row.password, str):
            role = row.role if isinstance(row.role, str) else "user"
            want[row.username] = (hashlib.sha256(row.password.encode()).hexdigest(), role)
    got = {r.username: (r.password, r.role) for r in accounts.upsert_accounts(docs, feed).collect()}
    assert got == want

    table_roles = dict(zip(users.toPandas().username, users.toPandas().role))
    asked = {u for u in feed.toPandas().username if isinstance(u, str)}
    want_roles = {
        u: registry[u][1] if u in registry else table_roles.get(u, "user") for u in asked
    }
    got_roles = {r.username: r.role for r in accounts.account_roles(docs, users, feed).collect()}
    assert got_roles == want_roles
