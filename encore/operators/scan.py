"""Skew-safe running values per group in a total order.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task,
so one hot group (or a log partition, when the group is the partition)
would be sorted and scanned by a single core. This operator instead:

1. range-partitions the rows on (group, order). The range boundaries are
   sampled on the full sort key, so a hot group is split across many tasks;
2. scans each task's sorted rows once (Arrow batches through pandas) and
   computes running values that are local to the task;
3. summarises every task in one row (first group, last group and the last
   group's local totals). That table has at most one row per task, which is
   the proven bound that lets it be collected and broadcast;
4. derives each task's carry-in for its first group and adds it with a
   broadcast join on (task, group).

The scanned rows are checkpointed (to ``spark.checkpoint.dir``) between
steps 2 and 3, so the summaries and the final join see the same rows even if
executors are lost and stages recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import checkpoint_root

PID = "_scan_pid"
POS = "_scan_pos"


def _local_scan(group_cols, sum_cols, max_cols):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key = None
        carry_pos = 0
        carry_sum = {c: 0 for c in sum_cols}
        carry_max = {c: None for c in max_cols}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pd.Series(list(zip(*[pdf[c] for c in group_cols])), index=pdf.index) if len(group_cols) > 1 \
                else pdf[group_cols[0]]
            change = keys.ne(keys.shift())
            if last_key is not None:
                change.iloc[0] = keys.iloc[0] != last_key
            run_id = change.cumsum()
            continues = not bool(change.iloc[0])
            first_run = run_id == run_id.iloc[0]
            g = pdf.groupby(run_id, sort=False)
            pos = g.cumcount() + 1
            if continues:
                pos = pos + first_run * carry_pos
            pdf[PID] = pid
            pdf[POS] = pos.astype("int64")
            for c in sum_cols:
                s = pdf[c].fillna(0).astype("int64").groupby(run_id, sort=False).cumsum()
                if continues:
                    s = s + first_run * carry_sum[c]
                pdf["_scan_sum_" + c] = s.astype("int64")
            for c in max_cols:
                inclusive = pdf[c].groupby(run_id, sort=False).cummax()
                prev = inclusive.groupby(run_id, sort=False).shift(1)
                if continues and carry_max[c] is not None:
                    cm = carry_max[c]
                    prev = prev.where(~first_run | (prev.notna() & (prev >= cm)), cm)
                    inclusive = inclusive.where(~first_run | (inclusive.notna() & (inclusive >= cm)), cm)
                pdf["_scan_prevmax_" + c] = prev
                pdf["_scan_max_" + c] = inclusive
            last_key = keys.iloc[-1]
            carry_pos = int(pdf[POS].iloc[-1])
            for c in sum_cols:
                carry_sum[c] = int(pdf["_scan_sum_" + c].iloc[-1])
            for c in max_cols:
                carry_max[c] = pdf["_scan_max_" + c].iloc[-1]
            yield pdf.drop(columns=["_scan_max_" + c for c in max_cols])

    return run


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running values per group, in the order given by ``order_cols``.

    Adds ``_scan_pos`` (1-based position in the group), ``_scan_sum_<c>``
    (inclusive running sum of each integer column in ``sum_cols``) and
    ``_scan_prevmax_<c>`` (greatest value of ``c`` among the group's earlier
    rows, null for the first row). ``order_cols`` must make the order total.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols, order_cols = list(group_cols), list(order_cols)
    # Without a fixed count AQE sizes the range partitions from the data; it
    # only merges adjacent ranges, so every task still holds one contiguous
    # range of (group, order).
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *group_cols, *order_cols)
    else:
        ranged = df.repartitionByRange(*group_cols, *order_cols)
    sorted_rows = ranged.sortWithinPartitions(*group_cols, *order_cols)

    fields = list(df.schema.fields) + [T.StructField(PID, T.IntegerType()), T.StructField(POS, T.LongType())]
    fields += [T.StructField("_scan_sum_" + c, T.LongType()) for c in sum_cols]
    fields += [T.StructField("_scan_prevmax_" + c, df.schema[c].dataType) for c in max_cols]
    scanned = sorted_rows.mapInPandas(_local_scan(group_cols, list(sum_cols), list(max_cols)), T.StructType(fields))
    scanned = scanned.checkpoint(eager=True)

    order_key = F.struct(*[F.col(c) for c in group_cols + order_cols])
    tail_vals = [F.col(c) for c in group_cols] + [F.col(POS)] + [F.col("_scan_sum_" + c) for c in sum_cols]
    tail_vals += [F.greatest(F.col(c), F.col("_scan_prevmax_" + c)).alias("_max_" + c) for c in max_cols]
    summary = scanned.groupBy(PID).agg(
        F.min_by(F.struct(*[F.col(c) for c in group_cols]), order_key).alias("head"),
        F.max_by(F.struct(*tail_vals), order_key).alias("tail"),
    )
    # At most one row per task of the scan: bounded by the partition count.
    parts = sorted(summary.collect(), key=lambda r: r[PID])

    carries = []
    prev_group, prev_totals = None, None
    for r in parts:
        head = tuple(r["head"])
        tail = r["tail"]
        tail_group = tuple(tail[c] for c in group_cols)
        totals = [tail[POS]] + [tail["_scan_sum_" + c] for c in sum_cols] + [tail["_max_" + c] for c in max_cols]
        carry = prev_totals if prev_group == head else None
        if carry is not None:
            carries.append((r[PID], *head, *carry))
        if tail_group == head and carry is not None:
            k = 1 + len(sum_cols)
            merged = [a + b for a, b in zip(carry[:k], totals[:k])]
            for a, b in zip(carry[k:], totals[k:]):
                merged.append(b if a is None else (a if b is None else max(a, b)))
            prev_totals = merged
        else:
            prev_totals = totals
        prev_group = tail_group

    carry_schema = T.StructType(
        [T.StructField(PID, T.IntegerType())]
        + [T.StructField(c, df.schema[c].dataType) for c in group_cols]
        + [T.StructField("_c_pos", T.LongType())]
        + [T.StructField("_c_sum_" + c, T.LongType()) for c in sum_cols]
        + [T.StructField("_c_max_" + c, df.schema[c].dataType) for c in max_cols]
    )
    carry_df = spark.createDataFrame(carries, carry_schema)
    joined = scanned.join(F.broadcast(carry_df), [PID, *group_cols], "left")
    out = [F.col(c) for c in df.columns]
    out.append((F.col(POS) + F.coalesce(F.col("_c_pos"), F.lit(0))).alias(POS))
    for c in sum_cols:
        out.append((F.col("_scan_sum_" + c) + F.coalesce(F.col("_c_sum_" + c), F.lit(0))).alias("_scan_sum_" + c))
    for c in max_cols:
        # greatest() skips nulls: a task's first row of a group takes the carry.
        out.append(F.greatest(F.col("_scan_prevmax_" + c), F.col("_c_max_" + c)).alias("_scan_prevmax_" + c))
    return joined.select(*out)
