"""First-wins unique keys, as if feed rows were inserted one at a time.

A feed row is rejected when one of its unique keys is already stored or
was taken by an earlier *accepted* row; rejected rows claim nothing, and
NULL keys never collide. With one key the first row per key wins. With
several keys (a product's SKU and barcode) the outcome of a row depends
on whether earlier rows were accepted, so the decision runs in rounds:

1. a row that has the smallest sequence number among the undecided rows
   on every one of its keys is certainly accepted;
2. every undecided row sharing a key with a row accepted this round is
   certainly rejected;
3. repeat on the rest. Each round accepts at least the earliest undecided
   row, and the round's result is checkpointed so a lost executor never
   replays earlier rounds.

The reason of a rejected row is the first key, in the given order, that
is stored or held by an accepted row with a smaller sequence number.

All groupings are partial aggregates (min per key) and every join has one
row per key on its lookup side, so a key shared by a third of the feed is
pre-reduced before its shuffle and adaptive execution splits the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.joins import lookup_join
from stockwise.sources.store import cut_lineage


def _stored_flag(key: str) -> str:
    return f"__stored_{key}"


def _winner_seq(key: str) -> str:
    return f"__won_{key}"


def first_wins(
    candidates: DataFrame,
    keys: list[str],
    reasons: list[str],
    stored: DataFrame | None,
    seq: str = "seq",
) -> DataFrame:
    """``(seq, reject_reason)`` for every candidate row; NULL when accepted.

    ``keys`` are checked in order and ``reasons[i]`` names a collision on
    ``keys[i]``; ``stored`` holds the keys already in the table (may be
    None). Candidates must have unique ``seq`` values.
    """
    rows = candidates.select(seq, *keys)
    for key in keys:
        flag = _stored_flag(key)
        if stored is None:
            rows = rows.withColumn(flag, F.lit(False))
            continue
        # Only stored keys that the feed carries matter. Semi-joining first
        # lets adaptive execution broadcast the feed's (usually far smaller)
        # key set, so the stored table is filtered in a map-only scan instead
        # of being shuffled and de-duplicated whole.
        feed_keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
        taken = (
            stored.select(F.col(key))
            .where(F.col(key).isNotNull())
            .join(feed_keys, key, "left_semi")
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        rows = lookup_join(rows, taken, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    rows = cut_lineage(rows)

    blocked = F.lit(False)
    for key in keys:
        blocked = blocked | F.col(_stored_flag(key))
    undecided = rows.where(~blocked).select(seq, *keys)

    accepted = _accept_single_key(undecided, keys[0], seq) if len(keys) == 1 else _accept_in_rounds(
        undecided, keys, seq
    )

    # Reason: first key that is stored or held by an earlier accepted row.
    out = rows.join(accepted.select(seq, F.lit(True).alias("__accepted")), seq, "left")
    reason = F.lit(None).cast("string")
    for key, why in reversed(list(zip(keys, reasons))):
        holder = accepted.where(F.col(key).isNotNull()).select(
            key, F.col(seq).alias(_winner_seq(key))
        )
        out = lookup_join(out, holder, key, "left")
        hit = F.col(_stored_flag(key)) | F.coalesce(
            F.col(_winner_seq(key)) < F.col(seq), F.lit(False)
        )
        reason = F.when(hit, F.lit(why)).otherwise(reason)
    return out.select(
        seq,
        F.when(F.col("__accepted").isNull(), reason).alias("reject_reason"),
    )


def _accept_single_key(undecided: DataFrame, key: str, seq: str) -> DataFrame:
    firsts = (
        undecided.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(seq).alias(seq))
    )
    unkeyed = undecided.where(F.col(key).isNull()).select(key, seq)
    return firsts.unionByName(unkeyed)


def _accept_in_rounds(undecided: DataFrame, keys: list[str], seq: str) -> DataFrame:
    accepted_parts: list[DataFrame] = []
    pending = undecided  # already a filter over stored rows
    while True:
        if pending.isEmpty():
            break
        marked = pending
        for key in keys:
            first = (
                pending.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.min(seq).alias(f"__min_{key}"))
            )
            marked = lookup_join(marked, first, key, "left")
        wins = F.lit(True)
        for key in keys:
            wins = wins & (F.col(key).isNull() | (F.col(f"__min_{key}") == F.col(seq)))
        winners = cut_lineage(marked.where(wins).select(seq, *keys))
        accepted_parts.append(winners)

        rest = pending.join(winners.select(seq), seq, "left_anti")
        for key in keys:
            claimed = winners.where(F.col(key).isNotNull()).select(key)
            rest = rest.join(claimed, key, "left_anti")
        pending = cut_lineage(rest.select(seq, *keys))

    out = undecided.limit(0)
    for part in accepted_parts:
        out = out.unionByName(part)
    return out
