"""Ordered prefix values within groups, without one task per group.

A window ``PARTITION BY patient ORDER BY day`` sends every row of a patient
to one task; a placeholder patient holding a large share of the rows would
then run alone. Here the rows are range-partitioned on (group, order), so a
hot group spans several consecutive chunks. Each chunk computes its local
prefix values, a small per-(chunk, group) summary carries the totals of
earlier chunks forward, and the two are combined. Results equal the
single-window ones. Rows are numbered by their place in their chunk, so a
mere count needs no window, and its rows keep their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.operators.joins import null_safe_join
from chartaudit.session import broadcast_if_small, materialize

_KINDS = ("sum", "max", "min", "lag", "count")


def _agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def prefix_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  values: dict[str, tuple[str, Column | str | None, bool]],
                  partitions: int | None = None) -> DataFrame:
    """Add prefix values per group in the given order.

    ``values`` maps an output name to ``(kind, column, inclusive)``:
    ``sum``/``max``/``min`` over the preceding rows (and the current one when
    inclusive), ``count`` (the 1-based row number when inclusive), or
    ``lag`` (the column's value on the previous row). Ties in ``order`` are
    broken arbitrarily, so make the order total."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    chunked = (df.repartitionByRange(parts, *[F.col(g) for g in group], *order_cols)
               .sortWithinPartitions(*group, *order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    # Planned a second time, the ranges would come from another sample.
    chunked = materialize(chunked, "ordered-chunks")
    local = Window.partitionBy("_part", *group).orderBy("_mono")
    incl = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = local.rowsBetween(Window.unboundedPreceding, -1)
    summary_aggs = [F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_start")]
    for name, (kind, col, inclusive) in values.items():
        if kind not in _KINDS:
            raise ValueError(f"unknown prefix kind {kind}")
        c = F.col(col) if isinstance(col, str) else col
        if kind == "lag":
            chunked = chunked.withColumn(f"_l_{name}", F.lag(c).over(local))
            summary_aggs.append(F.max_by(c, F.col("_mono")).alias(f"_s_{name}"))
        elif kind != "count":
            chunked = chunked.withColumn(f"_l_{name}", _agg(kind, c).over(incl if inclusive else excl))
            summary_aggs.append(_agg(kind, c).alias(f"_s_{name}"))

    summary = chunked.groupBy("_part", *group).agg(*summary_aggs)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy(*group).orderBy("_part")
    carries = ["_start", F.sum("_n").over(before).alias("_c_n")]
    for name, (kind, _col, _inc) in values.items():
        if kind == "lag":
            carries.append(F.lag(f"_s_{name}").over(prev).alias(f"_c_{name}"))
        elif kind != "count":
            carries.append(_agg(kind, F.col(f"_s_{name}")).over(before).alias(f"_c_{name}"))
    carry = materialize(summary.select("_part", *group, *carries), "chunk-totals")

    joined = null_safe_join(chunked, broadcast_if_small(carry), ["_part", *group])
    outputs = {}
    for name, (kind, _col, inclusive) in values.items():
        lo, ca = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "count":
            # Ids are consecutive within a chunk, whose rows are in order.
            outputs[name] = (F.col("_mono") - F.col("_start") + int(inclusive) + F.coalesce(F.col("_c_n"), F.lit(0))).cast("long")
        elif kind == "sum":
            outputs[name] = F.when(lo.isNull() & ca.isNull(), None).otherwise(
                F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0)))
        elif kind == "max":
            outputs[name] = F.greatest(lo, ca)
        elif kind == "min":
            outputs[name] = F.least(lo, ca)
        else:
            outputs[name] = F.when(F.col("_mono") == F.col("_start"), ca).otherwise(lo)
    helper = [c for c in joined.columns if c.startswith(("_l_", "_c_", "_s_"))] + ["_part", "_mono", "_start"]
    return joined.withColumns(outputs).drop(*helper)
