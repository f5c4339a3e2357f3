"""Type-2 history (slowly changing dimensions) on immutable files.

A history row is a version of a dimension row with four columns added:
``scd_id`` (hash of key and ``valid_from``), ``scd_updated_at`` (the run that
wrote it), ``valid_from`` and ``valid_to`` (half-open; null while current).
Versions change only when a tracked column changes (null-safe); untracked
columns keep the values of the version's first run, and keys that leave the
dimension stay open.

``run_changes`` performs one run against a history and returns only what it
adds: the versions it opens, and an end (``scd_id`` and ``valid_to`` alone) for
each version it closes.  ``merged`` puts the ends into their versions, and
``apply`` does both.  ``replay`` computes the history of a whole series of runs
in one pass from the dimension's state at each run; both give the same
versions, and ``span_changes`` gives what such a series adds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.timeutil import instant
from starmart.operators.latest import latest_by

HISTORY_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]

#: Versions with the ends that later runs gave them; ``{log}`` is the table of both.
MERGED_SQL = """
select v.* except (valid_to), coalesce(e.ended, v.valid_to) as valid_to
from {log} v left join (
  select scd_id as ended_id, min(valid_to) as ended from {log} where valid_from is null group by scd_id
) e on v.scd_id = e.ended_id
where v.valid_from is not null"""


def _differs(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _version_id(key: str, valid_from: Column) -> Column:
    return surrogate_key(F.col(key), F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def one_row_per_key(incoming: DataFrame, key: str) -> DataFrame:
    """Collapse repeated rows of a key: copies merge; differing rows pick a deterministic winner."""
    return latest_by(incoming, [key], [c for c in incoming.columns if c != key])


def initial(incoming: DataFrame, key: str, run_ts: datetime | str) -> DataFrame:
    """First run: every incoming row opens a version valid from ``run_ts``.

    Copies in the dimension stay copies in the history.
    """
    ts = instant(run_ts)
    return incoming.withColumns({
        "scd_id": _version_id(key, ts),
        "scd_updated_at": ts,
        "valid_from": ts,
        "valid_to": F.lit(None).cast("timestamp"),
    })


def changes(open_versions: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str],
            natural_key: str | None = None) -> DataFrame:
    """Classify each key as ``new``, ``changed``, ``unchanged`` or ``absent``."""
    h = open_versions.select(key, *([natural_key] if natural_key else []), *tracked).alias("h")
    i = one_row_per_key(incoming.select(key, *([natural_key] if natural_key else []), *tracked), key).alias("i")
    j = h.join(i, F.col(f"h.{key}") == F.col(f"i.{key}"), "full_outer")
    kind = (
        F.when(F.col(f"h.{key}").isNull(), "new")
        .when(F.col(f"i.{key}").isNull(), "absent")
        .when(_differs(tracked, "h", "i"), "changed")
        .otherwise("unchanged")
    )
    out = [F.coalesce(F.col(f"h.{key}"), F.col(f"i.{key}")).alias(key)]
    if natural_key:
        out.append(F.coalesce(F.col(f"i.{natural_key}"), F.col(f"h.{natural_key}")).alias(natural_key))
    return j.select(*out, kind.alias("change_type"))


def merged(log: DataFrame) -> DataFrame:
    """The versions among opened versions and ends, each with its ``valid_to``."""
    return log.sparkSession.sql(MERGED_SQL, log=log)


def run_changes(history: DataFrame | None, incoming: DataFrame, key: str, tracked: Sequence[str],
                run_ts: datetime | str) -> DataFrame:
    """What one run adds: versions of new and changed keys, and the ends of those that changed.

    The decision is made per key, on one representative of its open version
    and one of its incoming rows (copies of a row are identical); a changed
    key closes all its open copies and opens all its incoming rows.  Only open
    versions take part.  A run repeated on its own result adds nothing.  A run
    before the latest version is refused, as it would end versions before they
    began.
    """
    if history is None:
        return initial(incoming, key, run_ts)
    ts = instant(run_ts)
    later = history.agg(F.max("valid_from").alias("last")).where(F.col("last") > ts).select(F.col("last").cast("string")).first()
    if later:
        raise ValueError(f"run {run_ts} is older than the history's latest version ({later[0]})")
    open_v = history.where(F.col("valid_to").isNull())
    h = one_row_per_key(open_v.select(key, *tracked, "scd_id"), key).alias("h")
    i = one_row_per_key(incoming.select(key, *tracked), key).alias("i")
    has_h = F.col(f"h.{key}").isNotNull()
    moving = i.join(h, F.col(f"h.{key}") == F.col(f"i.{key}"), "left").where(
        F.col(f"i.{key}").isNotNull() & (~has_h | _differs(tracked, "h", "i"))
    ).select(F.col(f"i.{key}").alias("_key"), F.col("h.scd_id").alias("_ended"))
    opened = initial(incoming.join(moving, F.col(key) == F.col("_key"), "left_semi"), key, run_ts)
    ends = moving.where(F.col("_ended").isNotNull()).select(F.col("_ended").alias("scd_id"), ts.alias("valid_to"))
    return opened.unionByName(ends, allowMissingColumns=True)


def apply(history: DataFrame | None, incoming: DataFrame, key: str, tracked: Sequence[str],
          run_ts: datetime | str) -> DataFrame:
    """The history after one run (see ``run_changes``)."""
    added = run_changes(history, incoming, key, tracked, run_ts)
    if history is None:
        return added
    return merged(history.select(*incoming.columns, *HISTORY_COLUMNS).unionByName(added))


def _live_versions(states: DataFrame, key: str, tracked: Sequence[str], run_ts_col: str,
                   history: DataFrame | None) -> DataFrame:
    """Versions that were open in ``history`` (``_seed``) or that the runs of ``states`` open (see ``replay``)."""
    cols = [c for c in states.columns if c != run_ts_col]
    rows = states.select(*cols, F.col(run_ts_col).alias("_ts"), F.lit(False).alias("_seed"),
                         *[F.lit(None).cast(t) for t in ["string", "timestamp", "timestamp"]])
    rows = rows.toDF(*cols, "_ts", "_seed", "scd_id", "scd_updated_at", "valid_from")
    if history is not None:
        seed = history.where(F.col("valid_to").isNull()).select(
            *cols, F.col("valid_from").alias("_ts"), F.lit(True).alias("_seed"), "scd_id", "scd_updated_at", "valid_from")
        rows = seed.unionByName(rows)
    w = Window.partitionBy(key).orderBy("_ts")
    prev = [F.lag(F.col(c)).over(w).alias(f"_prev_{c}") for c in tracked]
    s = rows.select("*", F.row_number().over(w).alias("_pos"), *prev)
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    versions = s.where(F.col("_seed") | (F.col("_pos") == 1) | differs)
    ts = F.col("_ts")
    return versions.select(
        *cols,
        F.when(F.col("_seed"), F.col("scd_id")).otherwise(_version_id(key, ts)).alias("scd_id"),
        F.when(F.col("_seed"), F.col("scd_updated_at")).otherwise(ts).alias("scd_updated_at"),
        ts.alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
        F.col("_seed"),
    )


def replay(states: DataFrame, key: str, tracked: Sequence[str], run_ts_col: str = "run_ts",
           history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a series of runs in one pass; returns ``(new_history, new_versions)``.

    ``states`` holds a key's dimension row at each run where it is present and
    may have changed (``run_ts_col`` is that run's instant), for runs later
    than everything in ``history``.  A version opens at a key's first row and
    whenever a tracked value differs from the key's previous row (or from its
    open version in ``history``); it ends where the key's next version begins.
    Closed versions of ``history`` pass through untouched; the window per key
    spans at most the open version plus one row per run.
    """
    out = _live_versions(states, key, tracked, run_ts_col, history)
    new_versions = out.where(~F.col("_seed")).drop("_seed")
    result = out.drop("_seed")
    if history is not None:
        result = history.where(F.col("valid_to").isNotNull()).select(*result.columns).unionByName(result)
    return result, new_versions


def span_changes(states: DataFrame, key: str, tracked: Sequence[str], history: DataFrame | None = None) -> DataFrame:
    """What the runs of ``states`` (see ``replay``) add to a history: opened versions and ends.

    A version that opens and ends within these runs gives a row of each kind.
    """
    live = _live_versions(states, key, tracked, "run_ts", history)
    kinds = F.array_compact(F.array(F.when(~F.col("_seed"), "opened"), F.when(F.col("valid_to").isNotNull(), "end")))
    is_end = F.col("_kind") == "end"
    return live.withColumn("_kind", F.explode(kinds)).select(*[
        F.col(c) if c == "scd_id" else F.when(is_end if c == "valid_to" else ~is_end, F.col(c)).alias(c)
        for c in live.columns if c != "_seed"])


def as_of(history: DataFrame, at: datetime | str) -> DataFrame:
    """The version of each key valid at instant ``at``; keys not yet opened are absent."""
    t = instant(at)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def split_archive(history: DataFrame, cutoff: datetime | str) -> tuple[DataFrame, DataFrame]:
    """(archived, live): closed versions with ``valid_to <= cutoff`` move to the archive."""
    c = instant(cutoff)
    old = F.col("valid_to").isNotNull() & (F.col("valid_to") <= c)
    return history.where(old), history.where(~old)
