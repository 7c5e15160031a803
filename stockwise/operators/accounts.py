"""Account records: the JSON registry, sign-up feeds and role lookup.

A registry document maps usernames to entries of mixed shape. An object
with a ``password`` key gives that password (strings as they are, other
values as compact JSON) and its ``role`` when that is a string, else
``user``; a string is a password with role ``user``; anything else (a
number, boolean, null, or object without a password) becomes its compact
JSON text as the password, with role ``user``. Compact text keeps the order
of keys and every number as written (``1.0``, ``1e3``). A document that is
not one JSON object gives no rows, and a username, ``password`` or ``role``
repeated inside one object keeps its last value.

Parsing is Spark's own JSON reader, so documents never leave the JVM; one
document is one row, and the job scales with the number of documents.

Secrets are stored as unsalted SHA-256 digests for compatibility with the
existing registry; that is not safe password storage and nothing here
authenticates anyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions import sha256_hex
from stockwise.schemas import DEFAULT_ROLE

# The reader would rewrite numbers and forget whether a text was a JSON string.
# So every string starts with ``s`` and every number is a string that starts
# with ``n`` before a document is read. Possessive patterns need no call stack.
_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OTHER = r'[^"\d-]*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\w.+-])"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _mark(text: Column) -> Column:
    """JSON text with the kind of every string and number in front of it."""
    text = F.regexp_replace(text, f'"({_BODY})', '"s$1')
    return F.regexp_replace(text, rf'\G({_OTHER}(?:"{_BODY}{_OTHER})*+)({_NUMBER})', '$1"n$2"')


def _as_text(value: Column) -> Column:
    """A marked JSON string as its text, any other value as compact JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(value.rlike("^[sn]"), F.substr(value, F.lit(2)))
        .otherwise(F.regexp_replace(value, f'"n([^"]*+)"|(")s({_BODY})', "$1$2$3"))
    )


def _members(value: Column) -> Column:
    """Marked keys and values of a marked JSON object, in order."""
    return F.map_entries(F.from_json(value, "map<string,string>", _STRICT))


def _last(members: Column, key: str) -> Column:
    """The last member of that name; NULL without one."""
    return F.try_element_at(F.filter(members, lambda m: m["key"] == f"s{key}"), F.lit(-1))


def normalize_accounts(docs: DataFrame) -> DataFrame:
    """``(path, username, password, role)``, one row per top-level key of
    every document that parses as one JSON object."""
    text = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    # The reader ignores what follows a value. So the text is read as the
    # first item of a list whose second is the text's digest: anything after
    # the object hides the digest or breaks the list.
    digest = sha256_hex(text)
    listed = docs.select(
        "path", digest.alias("digest"),
        F.from_json(F.concat(F.lit("["), _mark(text), F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT).alias("list"),
    )
    whole = listed.where((F.size("list") == 2) & (F.get("list", 1) == F.col("digest")) & F.get("list", 0).startswith("{"))
    # Sorted by name and place, the last value of a name comes before another name.
    placed = whole.select("path", F.array_sort(F.transform(
        _members(F.get("list", 0)), lambda m, i: F.struct(m["key"].alias("key"), i.alias("at"), m["value"].alias("value"))
    )).alias("placed"))
    entries = placed.select("path", F.explode(F.filter(
        "placed", lambda m, i: ~F.get("placed", i + 1)["key"].eqNullSafe(m["key"])
    )).alias("entry"))
    value = F.col("entry.value")
    fields = entries.select(
        "path", F.substr("entry.key", F.lit(2)).alias("username"), value.alias("value"),
        F.when(value.startswith("{"), _members(value)).alias("members"),
    )
    fields = fields.select("path", "username", "value", _last(F.col("members"), "password").alias("secret"), _last(F.col("members"), "role").alias("role"))
    has_password, role = F.col("secret").isNotNull(), F.col("role.value")
    return fields.select(
        "path", "username",
        F.when(has_password, _as_text(F.col("secret.value"))).otherwise(_as_text(F.col("value"))).alias("password"),
        F.when(has_password & role.startswith("s"), F.substr(role, F.lit(2))).otherwise(F.lit(DEFAULT_ROLE)).alias("role"),
    )


def registry_entries(docs: DataFrame) -> DataFrame:
    """One entry per username across documents: the greatest path wins.

    ``max_by`` is a partial aggregate, so a username repeated in many
    documents is reduced before its shuffle.
    """
    return (
        normalize_accounts(docs)
        .groupBy("username")
        .agg(F.max_by(F.struct("password", "role"), F.col("path")).alias("e"))
        .select("username", "e.password", "e.role")
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """The last change per username (highest seq) among feed rows with a
    username and a password, digested, role defaulting to ``user``."""
    usable = feed.where(
        F.coalesce((F.col("username") != "") & (F.col("password") != ""), F.lit(False))
    )
    return (
        usable.groupBy("username")
        .agg(F.max_by(F.struct("password", "role"), F.col("seq")).alias("c"))
        .select(
            "username",
            sha256_hex("c.password").alias("password"),
            F.coalesce(F.col("c.role"), F.lit(DEFAULT_ROLE)).alias("role"),
        )
    )


def upsert_accounts(docs: DataFrame, feed: DataFrame) -> DataFrame:
    """The merged registry: a change replaces the whole record of its
    username; registry passwords are kept as they are."""
    current = registry_entries(docs)
    changes = latest_changes(feed).select(
        "username", F.col("password").alias("new_password"), F.col("role").alias("new_role")
    )
    merged = current.join(changes, "username", "full_outer")
    changed = F.col("new_password").isNotNull()
    return merged.select(
        "username",
        F.when(changed, F.col("new_password")).otherwise(F.col("password")).alias("password"),
        F.when(changed, F.col("new_role")).otherwise(F.col("role")).alias("role"),
    )


def account_roles(docs: DataFrame, users: DataFrame, feed: DataFrame) -> DataFrame:
    """Role per distinct requesting username: registry, then the accounts
    table, then ``user``. Nobody is authenticated."""
    asked = feed.where(F.col("username").isNotNull()).select("username").distinct()
    registry = registry_entries(docs).select("username", F.col("role").alias("registry_role"))
    table = (
        users.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.min_by("role", "id").alias("table_role"))
    )
    return (
        asked.join(registry, "username", "left")
        .join(table, "username", "left")
        .select(
            "username",
            F.coalesce("registry_role", "table_role", F.lit(DEFAULT_ROLE)).alias("role"),
        )
    )
