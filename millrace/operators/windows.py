"""Time-bucketed window building blocks that stay parallel on hot keys.

A plain ``Window.partitionBy(device, series)`` puts a whole series into one
task; one device carrying a large share of all rows would then bound the job.
The helpers here split every key further by a time bucket:

* ``trailing_moments`` computes counts, means and products over a trailing
  time frame ``[t - w, t]``.  Each row is also copied, as history, into the
  next bucket.  A frame is then an end of the history and a beginning of the
  bucket itself, and both come from frames that only grow, which Spark
  evaluates in one pass.  The two are merged; nothing is ever subtracted, so
  tiny, huge and very many values keep their precision.
* ``carry`` (``carry_forward`` / ``carry_backward``) finishes "latest so
  far" or "next from here" values that were computed inside buckets, by
  carrying the last (first) value of earlier (later) buckets through a small
  per-bucket table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialize

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def trailing_moments(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column], window_us: int,
                     products: Sequence[tuple[str, str]] = (), ts_col: str = "ts", row_order: Sequence[str] | None = None,
                     once: bool = False) -> DataFrame:
    """Add, per row, moments of ``values`` over the same key's rows in ``[ts - window, ts]``.

    New columns: ``n`` (rows that have all values), ``mean_<v>`` and, for each of
    ``products``, ``sum_<a>_<b>``: the sum of ``(a - mean a) * (b - mean b)``,
    exactly 0 where either doesn't vary.  Values are all null or all set.

    ``row_order=None`` frames by time only, so rows with equal ``ts`` see each
    other.  With ``row_order`` (tie-break columns) the frame ends at the row
    itself in ``(ts, *row_order)`` order.  ``once`` drops repeated copies of a
    row inside the same shuffle.

    Rows are shuffled once by ``keys`` plus a time bucket as wide as the
    window, so no key is held by one task.
    """
    part, order = [*keys, "_bucket"], list(row_order or ())
    # Rows grow to many times their shuffled size here, so small partitions are not put together again.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = (df.withColumn("_t", F.unix_micros(F.col(ts_col).cast("timestamp")))
         .withColumn("_old", F.explode(F.array(F.lit(False), F.lit(True))))
         .withColumn("_bucket", F.floor(F.col("_t") / F.lit(window_us)) + F.col("_old").cast("long"))
         .repartition(tasks, *part))
    if once:
        # Copies are whole-row identical: a hash distinct, clustered by the same partitioning.
        x = x.distinct()
    x = x.select("*", *[v.alias(f"_v_{name}") for name, v in values.items()])
    # The bucket's own rows add up from its start, history from its end.
    sums = Window.partitionBy(*part, "_old").orderBy(F.when(F.col("_old"), -F.col("_t")).otherwise(F.col("_t")), *order)
    sums = (sums.rowsBetween if row_order else sums.rangeBetween)(Window.unboundedPreceding, Window.currentRow)
    v = {name: F.col(f"_v_{name}") for name in values}
    n = F.count(next(iter(v.values()))).over(sums)
    parts = {"n": n}
    for name, c in v.items():
        parts |= {f"mean_{name}": F.avg(c).over(sums), f"low_{name}": F.min(c).over(sums), f"high_{name}": F.max(c).over(sums)}
    for a, b in products:
        spread = F.var_pop(v[a]) if a == b else F.covar_pop(v[a], v[b])
        parts[f"sum_{a}_{b}"] = spread.over(sums) * n
    x = x.select("*", F.struct(*[c.alias(name) for name, c in parts.items()]).alias("_own")).drop(*[f"_v_{name}" for name in values])
    # Going back in time, the last history row met is the oldest one that the frame reaches.
    reach = F.col("_t") + F.when(F.col("_old"), F.lit(window_us)).otherwise(F.lit(0))
    back = Window.partitionBy(*part).orderBy(reach.desc(), F.col("_old").desc(), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select("*", F.last(F.when(F.col("_old"), F.col("_own")), ignorenulls=True).over(back).alias("_past")).where(~F.col("_old"))

    own, past = F.col("_own"), F.col("_past")
    n1, n2 = own["n"], F.coalesce(past["n"], F.lit(0))
    total = n1 + n2

    def either(name: str, both: Column) -> Column:
        return F.when(n2 == 0, own[name]).when(n1 == 0, past[name]).otherwise(both)

    apart = {name: past[f"mean_{name}"] - own[f"mean_{name}"] for name in values}
    still = {name: F.least(own[f"low_{name}"], past[f"low_{name}"]) == F.greatest(own[f"high_{name}"], past[f"high_{name}"]) for name in values}
    out = [total.alias("n")]
    for name in values:
        out.append(F.when(still[name], F.coalesce(own[f"low_{name}"], past[f"low_{name}"])).otherwise(
            either(f"mean_{name}", own[f"mean_{name}"] + apart[name] * (n2 / total))).alias(f"mean_{name}"))
    for a, b in products:
        merged = own[f"sum_{a}_{b}"] + past[f"sum_{a}_{b}"] + apart[a] * apart[b] * (n1 / total) * n2
        out.append(F.when(still[a] | still[b], F.lit(0.0)).otherwise(either(f"sum_{a}_{b}", merged)).alias(f"sum_{a}_{b}"))
    return x.select("*", *out).drop("_t", "_old", "_own", "_past")


def with_time_bucket(df: DataFrame, bucket_us: int, ts_col: str = "ts",
                     name: str = "_bucket") -> DataFrame:
    return df.withColumn(name, F.floor(F.unix_micros(F.col(ts_col).cast("timestamp")) / F.lit(bucket_us)))


def carry(df: DataFrame, entity: Sequence[str], bucket: str, order: Sequence[str],
          forward: Sequence[str] | Mapping[str, str] = (), backward: Sequence[str] = (), fill: bool = True,
          last: str | None = None) -> DataFrame:
    """Complete running items computed inside buckets from the neighbouring buckets.

    ``forward`` items were computed as ``last(..., ignorenulls)`` within
    ``(entity, bucket)`` in ``order``; a null one takes the last value of the
    earlier buckets, or of another column there if ``forward`` maps the item
    to one.  ``backward`` items (``first(...)`` over the rest of the
    bucket) take the first value of the later buckets.  One small per-bucket
    table carries both; ``df`` feeds that summary and the join, so it is
    materialized once.  Only rows that lack an item are joined.  With
    ``fill=False`` the carried values are added to all rows as
    ``_cf_<item>`` / ``_cb_<item>`` instead.

    ``last`` names a column that is true on one row of each bucket, the last in
    ``order``.  It saves sorting all rows again to find what ``forward`` items
    have come to, and is dropped.
    """
    df = materialize(df)
    sources = dict(forward) if isinstance(forward, Mapping) else {i: i for i in forward}
    if last and not backward:
        summary = df.where(last).select(*entity, bucket, *[F.col(c).alias(f"_cf_{i}") for i, c in sources.items()])
    else:
        order_key = F.struct(*[F.col(c) for c in order])
        summary = df.groupBy(*entity, bucket).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_cf_{i}") for i, c in sources.items()],
            *[F.min_by(F.col(i), F.when(F.col(i).isNotNull(), order_key)).alias(f"_cb_{i}") for i in backward])
    df = df.drop(last) if last else df
    before = Window.partitionBy(*entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*entity).orderBy(F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *entity, bucket,
        *[F.last(F.col(f"_cf_{i}"), ignorenulls=True).over(before).alias(f"_cf_{i}") for i in sources],
        *[F.last(F.col(f"_cb_{i}"), ignorenulls=True).over(after).alias(f"_cb_{i}") for i in backward])
    if not fill:
        return df.join(carried, [*entity, bucket], "left")
    items = {**{i: f"_cf_{i}" for i in sources}, **{i: f"_cb_{i}" for i in backward}}
    lacking = reduce(or_, [F.col(i).isNull() for i in items])
    filled = df.where(lacking).join(carried, [*entity, bucket], "left").select(
        *[F.coalesce(F.col(c), F.col(items[c])).alias(c) if c in items else F.col(c) for c in df.columns])
    return df.where(~lacking).unionByName(filled)


def carry_forward(df: DataFrame, entity: Sequence[str], bucket: str,
                  order: Sequence[str], items: Sequence[str] | Mapping[str, str], fill: bool = True,
                  last: str | None = None) -> DataFrame:
    """Fill each null running item with the last value of earlier buckets (see ``carry``)."""
    return carry(df, entity, bucket, order, forward=items, fill=fill, last=last)


def carry_backward(df: DataFrame, entity: Sequence[str], bucket: str,
                   order: Sequence[str], items: Sequence[str]) -> DataFrame:
    """Fill each null item with the first value of later buckets (see ``carry``)."""
    return carry(df, entity, bucket, order, backward=items)


def numbered(df: DataFrame, entity: Sequence[str], order: Sequence, bucket_us: int,
             ts_col: str = "ts", name: str = "position", descending: bool = False) -> DataFrame:
    """Row number per entity in ``order`` (which must start with ``ts_col``), computed in parallel.

    Rows are numbered within (entity, time bucket) and offset by the row
    counts of earlier buckets, taken from a small per-bucket table, so one
    entity's rows are never gathered into a single task.  ``descending``
    numbers from the newest row.
    """
    bucket = F.floor(F.unix_micros(F.col(ts_col).cast("timestamp")) / F.lit(bucket_us))
    x = df.withColumn("_nb", -bucket if descending else bucket)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if descending:
        cols = [c.desc() for c in cols]
    w = Window.partitionBy(*entity, "_nb").orderBy(*cols)
    # Bucket sizes come from the unsorted rows (a map-side partial count),
    # so the sort and row numbering run once, in the main branch only.
    counts = x.groupBy(*entity, "_nb").agg(F.count(F.lit(1)).alias("_cnt"))
    x = x.withColumn("_local", F.row_number().over(w))
    before = Window.partitionBy(*entity).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*entity, "_nb", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    return (x.join(offsets, [*entity, "_nb"])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_nb", "_local", "_offset"))
