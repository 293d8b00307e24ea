"""Key-value state from a log of writes: latest value, lookups, point-in-time
replay and merging a batch of writes into a stored state table.

Keys compare exactly (case, spaces, Unicode; the empty string is a key).
Writes with equal ``seq`` are the same write, so every rule here is
"largest ``seq`` wins", which is idempotent under repeated rows and
independent of arrival order. The latest write per key is
``max(struct(seq, ...))``: partial aggregation keeps one candidate per key
and task, so a hot key is reduced map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.stats import floor_div

STATE_COLUMNS = ("key", "value", "seq", "written_at")


def _latest(order: str = "seq") -> Column:
    return F.max(F.struct(F.col(order).alias("seq"), F.col("value").alias("value"),
                          F.col("written_at").alias("written_at"))).alias("_w")


def kv_latest(writes: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """One row per key: value, seq and written_at of its largest-``seq`` write."""
    return (writes.groupBy(F.col(key).alias("key")).agg(_latest(order))
            .select("key", "_w.value", "_w.seq", "_w.written_at"))


def kv_lookup(probes: DataFrame, state: DataFrame, key: str = "key") -> DataFrame:
    """Each probe with the key's current value (null on a miss) and ``found``.

    A shuffle join on the key; adaptive execution splits the partition of a
    hot probe key and broadcasts the state when it turns out small.
    """
    current = state.select(F.col("key").alias("_k"), F.col("value"), F.col("seq").alias("_seq"))
    return (probes.join(current, probes[key] == current["_k"], "left")
            .withColumn("found", F.col("_seq").isNotNull())
            .drop("_k", "_seq"))


# Nested time buckets for the point-in-time replay, in seconds (hours, then
# seconds within the hour); each divides the one before it.
REPLAY_LEVELS = (3_600, 1)


def kv_get_replay(reads: DataFrame, writes: DataFrame,
                  levels: tuple[int, ...] = REPLAY_LEVELS, key: str = "key") -> DataFrame:
    """For every read, the write it would have seen: the largest ``seq`` among
    writes of its key with ``written_at <= read_at`` (an as-of join).

    A hierarchical prefix scan over nested time buckets (by default hours,
    then seconds within the hour), so that no task ever orders a key's whole
    history or even a busy hour of it:

    * for every level, the best write per (key, bucket) is pre-aggregated and
      a running max over the buckets of the same parent bucket (at most the
      fan-out, e.g. 3,600 seconds of an hour) gives, for each bucket holding
      reads, the best write in the earlier sibling buckets;
    * the best write before a read's finest bucket is the largest of those
      prefixes over all levels (the coarsest level runs over the key's active
      hours, one pre-aggregated row each);
    * inside the finest bucket, reads and writes are merged in time order
      (writes first on equal times) and a running max finishes the job.

    Only ``seq`` goes through these steps; the values are looked up by it at the end.
    """
    seen = _replay(reads, writes, levels, key, counts=False)
    values = writes.select("seq", "value").distinct()
    return (seen.join(values, "seq", "left")
            .select("read_id", "key", "value", "seq", F.col("seq").isNotNull().alias("found")))


def kv_read_staleness(reads: DataFrame, writes: DataFrame,
                      levels: tuple[int, ...] = REPLAY_LEVELS, key: str = "key") -> DataFrame:
    """For every read: the ``seq`` it saw (as in :func:`kv_get_replay`), the
    key's current ``seq``, and how many distinct writes of the key came after
    the read time - zero when the read is still current.

    Counts ride along the same prefix scan as the visible write (a running
    sum of distinct writes per bucket); the key's totals are one partial
    aggregation joined on the key.
    """
    seen = _replay(reads, writes, levels, key, counts=True)
    totals = (writes.groupBy(F.col(key).alias("key"))
              .agg(F.max("seq").alias("current_seq"),
                   F.count_distinct("seq").alias("_total")))
    return (seen.join(totals, "key", "left")
            .select("read_id", "key", F.col("seq").alias("seen_seq"), "current_seq",
                    (F.coalesce(F.col("_total"), F.lit(0)) - F.col("_n"))
                    .alias("writes_since")))


def _replay(reads: DataFrame, writes: DataFrame, levels: tuple[int, ...], key: str,
            counts: bool) -> DataFrame:
    """(read_id, key, seq[, _n]): the best write and, with ``counts``, the
    number of distinct writes at or before each read's time."""
    widths = [int(sec) * 1_000_000 for sec in levels]
    if any(a % b for a, b in zip(widths, widths[1:])):
        raise ValueError(f"each replay level must divide the previous one: {levels}")
    names = [f"_b{i}" for i in range(len(widths))]

    def buckets(us: Column) -> list[Column]:
        return [floor_div(us, width).alias(name) for width, name in zip(widths, names)]

    w = writes.select(F.col(key).alias("key"), "seq", "written_at",
                      *buckets(F.unix_micros("written_at")))
    r = reads.select("read_id", F.col(key).alias("key"), "read_at",
                     *buckets(F.unix_micros("read_at")))
    finest = names[-1]
    targets = r.select("key", *names).distinct()

    # Earlier sibling buckets, per level, for the buckets that hold reads.
    # Copies of a write share its time, hence its bucket: distinct counts per
    # bucket add up exactly.
    before = targets
    for i, name in enumerate(names):
        parent = ["key", *names[:i]]
        aggs = [F.max("seq").alias("_best")]
        if counts:
            aggs.append(F.count_distinct("seq").alias("_cnt"))
        best = w.groupBy(*parent, name).agg(*aggs)
        # The finest level wants exactly the target buckets (already distinct).
        wanted = (targets if i == len(names) - 1
                  else targets.select(*parent, name).distinct())
        siblings = Window.partitionBy(*parent).orderBy(name) \
            .rowsBetween(Window.unboundedPreceding, -1)
        prefix = (best.join(wanted, [*parent, name], "full")
                  .withColumn(f"_p{i}", F.max("_best").over(siblings)))
        if counts:
            prefix = prefix.withColumn(f"_c{i}", F.coalesce(F.sum("_cnt").over(siblings),
                                                            F.lit(0)))
        before = before.join(prefix.drop("_best", "_cnt"), [*parent, name], "left")
    prefixes = [F.col(f"_p{i}") for i in range(len(names))]
    before_cols = [(F.greatest(*prefixes) if len(prefixes) > 1 else prefixes[0])
                   .alias("_before")]
    if counts:
        total = F.lit(0)
        for i in range(len(names)):
            total = total + F.col(f"_c{i}")
        before_cols.append(total.alias("_before_n"))
    before = before.select("key", finest, *before_cols)

    # Inside the finest bucket: reads and writes merged in time order; copies
    # of a write sit next to each other and count once.
    events = (w.select("key", finest, F.col("written_at").alias("_t"), F.lit(0).alias("_kind"),
                       F.col("seq").alias("_seq"), F.lit(None).cast("bigint").alias("read_id"))
              .unionByName(r.select("key", finest, F.col("read_at").alias("_t"),
                                    F.lit(1).alias("_kind"), F.lit(None).cast("bigint")
                                    .alias("_seq"), "read_id")))
    order = Window.partitionBy("key", finest).orderBy("_t", "_kind", "_seq", "read_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.withColumn("_in", F.max("_seq").over(running))
    if counts:
        first = (F.col("_kind") == 0) & ~F.coalesce(
            (F.lag("_seq").over(order) == F.col("_seq"))
            & (F.lag("_t").over(order) == F.col("_t")), F.lit(False))
        inside = inside.withColumn("_in_n", F.sum(first.cast("long")).over(running))
    keep = ["read_id", "key", finest, "_in"] + (["_in_n"] if counts else [])
    inside = inside.filter(F.col("_kind") == 1).select(*keep)

    out = inside.join(before, ["key", finest], "left")
    cols = ["read_id", "key", F.greatest(F.col("_in"), F.col("_before")).alias("seq")]
    if counts:
        cols.append((F.col("_in_n") + F.coalesce(F.col("_before_n"), F.lit(0))).alias("_n"))
    return out.select(*cols)


def kv_merge(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` writes into ``state`` (one row per key): a key's row is
    replaced when the batch holds a larger ``seq`` for it, new keys are added."""
    incoming = kv_latest(batch)
    s = state.select("key", F.struct("seq", "value", "written_at").alias("_s"))
    b = incoming.select("key", F.struct("seq", "value", "written_at").alias("_n"))
    merged = s.join(b, "key", "full").select("key", F.greatest("_s", "_n").alias("_w"))
    return merged.select("key", "_w.value", "_w.seq", "_w.written_at")


def kv_hot_keys(writes: DataFrame, k: int = 20, key: str = "key") -> DataFrame:
    """The ``k`` keys with the most writes: writes (distinct ``seq``), writing
    clients, first and last write time; ties by key. Sizes skew handling."""
    per_key = (writes.groupBy(F.col(key).alias("key"))
               .agg(F.count_distinct("seq").alias("writes"),
                    F.count_distinct("client").alias("clients"),
                    F.min("written_at").alias("first_write"),
                    F.max("written_at").alias("last_write")))
    return per_key.orderBy(F.col("writes").desc(), F.col("key")).limit(k)


def value_history(writes: DataFrame, range_writes: int = 1_000_000) -> DataFrame:
    """(key, version, value, first_seq, writes, valid_from, valid_to): every value that a
    key has had, in the order of ``seq``.

    Neighbouring writes of equal values are one version. Writes are put in order within
    ranges of ``seq``, so no task orders all writes of a hot key; each range starts with
    the key's last write before it. Versions are then numbered, which leaves only one
    row per version and range.
    """
    span = floor_div(F.col("seq"), range_writes)
    distinct = (writes.groupBy("key", "seq").agg(F.min(F.struct("value", "written_at")).alias("w"))
                .select("key", "seq", "w.*").withColumn("range", span))
    lasts = distinct.groupBy("key", "range").agg(F.max(F.struct("seq", "value")).alias("last"))
    earlier = F.lag("last.value").over(Window.partitionBy("key").orderBy("range"))
    carried = lasts.select("key", "range", earlier.alias("carried"))
    within = Window.partitionBy("key", "range").orderBy("seq")
    value_before = F.coalesce(F.lag("value").over(within), "carried")
    starts = ~F.col("value").eqNullSafe(F.col("value_before"))
    runs = (distinct.join(carried, ["key", "range"]).withColumn("value_before", value_before)
            .withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(within))
            .groupBy("key", "range", "run")
            .agg(F.max("starts").alias("starts"), F.count("*").alias("writes"),
                 F.min(F.struct("seq", "value", "written_at")).alias("first")))
    by_key = Window.partitionBy("key").orderBy("range", "run")
    versions = (runs.withColumn("version", F.sum("starts").over(by_key)).groupBy("key", "version")
                .agg(F.sum("writes").alias("writes"), F.min("first").alias("first")))
    following = F.lead("first.written_at").over(Window.partitionBy("key").orderBy("version"))
    return versions.select("key", "version", "first.value", F.col("first.seq").alias("first_seq"), "writes",
                           F.col("first.written_at").alias("valid_from"), following.alias("valid_to"))


def merge_history(history: DataFrame, writes: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``history`` and the ``writes`` that it rests on, after ``late`` writes, whatever
    their order. Only keys that the late writes touch are gone through again."""
    touched = late.select("key").distinct()
    columns = ["key", "seq", "value", "written_at"]
    writes = writes.select(columns).unionByName(late.select(columns)).distinct()
    again = value_history(writes.join(touched, "key", "left_semi"))
    return history.join(touched, "key", "left_anti").unionByName(again), writes
