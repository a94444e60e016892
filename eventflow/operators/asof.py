"""Skew-safe as-of join.

For every left row, find the right row with the same key that is nearest in time on one side:
``backward`` takes the latest right row at or before the left time, ``forward`` the earliest at
or after it (``inclusive=False`` makes both strict).  Among right rows at the same instant the
one with the larger ``tie_breakers`` wins.

Plan, chosen so that no key is ever processed as one group:

0. The left rows of each ``(key, bucket)`` are estimated from a sample.  Those of the largest groups are
   cut into slices of about ``slice_rows``, and their right rows are copied to every slice.
1. Both sides get a time bucket (``bucket_seconds`` wide).  They are unioned and shuffled once
   on ``(key, bucket, slice)``; one sorted window pass gives each left row the nearest right row
   inside its own bucket.  A hot key is thus spread over its busy buckets and their slices.
2. The same shuffled rows are reduced to one summary row per ``(key, bucket, slice)``: the bucket's
   best right row and whether it holds left rows.  A window over the key on this small table
   carries the nearest right row across buckets; its size per key is bounded by the number of
   buckets the key touches, not by the key's row count.
3. Left rows with no match inside their bucket take the carried row, through an equi-join on
   ``(key, bucket, slice)`` that reuses the partitioning of step 1.

No pairs are formed.  Only the list of sliced groups is broadcast, at most ``MOST_SLICED`` rows; a
group that is not among them holds less than that fraction of all left rows.  Optional ``left_id`` columns drop repeated left
rows (exact copies sharing those columns) in the same window pass, without an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INTERNAL = ("_k", "_o", "_b", "_s", "_slices", "_kind", "_m", "_tb", "_lid")
SLICE_ROWS = 1_000_000
SAMPLED_ROWS = 10_000          # rows of a group of ``slice_rows`` that its estimate rests on
MOST_SLICED = 10_000
# Left rows without a key match nothing, so they are spread without being counted.
KEYLESS_SLICES = 1024


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds))


def _large_groups(left: DataFrame, key: str, bucket: Column, slice_rows: int, ids: Sequence[str]) -> DataFrame:
    """``_k, _b, _slices`` of the groups with about ``slice_rows`` left rows or more, the largest first.

    They are estimated from every n-th row by the hash of ``ids``.  Spark applies that filter where
    it reads those columns, so what ``left`` computes is computed for the sample only.
    """
    nth = max(1, slice_rows // SAMPLED_ROWS)
    return (left.where(F.pmod(F.xxhash64(*ids), F.lit(nth)) == 0)
            .select(F.col(key).alias("_k"), bucket.alias("_b")).where("_k is not null and _b is not null")
            .groupBy("_k", "_b").agg((F.count("*") * nth).alias("_n")).where(F.col("_n") > slice_rows)
            .orderBy(F.desc("_n")).limit(MOST_SLICED)
            .select("_k", "_b", F.ceil(F.col("_n") / slice_rows).cast("int").alias("_slices")))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str | Column,
    right_time: str,
    payload: Sequence[str] = (),
    direction: str = "backward",
    inclusive: bool = True,
    tie_breakers: Sequence[str] = (),
    left_id: Sequence[str] | None = None,
    bucket_seconds: int = 3600,
    max_gap_seconds: int | None = None,
    slice_rows: int = SLICE_ROWS,
    match: str = "match",
) -> DataFrame:
    """Return ``left`` with one extra struct column ``match``.

    ``match`` holds ``right_time``, the ``tie_breakers`` and the ``payload`` columns of the
    matched right row, or is null.  ``left_time`` may be an expression (e.g. a shifted time).
    Left rows with a null key or time get a null match.

    ``max_gap_seconds`` bounds how far apart a useful match can be (a TTL, a band).  Then each
    right row is also copied into the following ``ceil(max_gap / bucket)`` buckets (preceding,
    for ``forward``) and steps 2-3 are skipped: one shuffle and one window pass in total.  A match
    farther away than the gap may then be reported as null, never as a wrong row.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    clash = [c for c in left.columns if c in _INTERNAL or c == match]
    if clash:
        raise ValueError(f"left columns clash with internal names: {clash}")
    sign = 1 if direction == "backward" else -1
    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    left_cols = list(left.columns)
    match_fields = [right_time, *tie_breakers, *[p for p in payload if p not in (right_time, *tie_breakers)]]

    # At equal instants the first kind in sort order is visible to the second.
    left_kind, right_kind = (1, 0) if inclusive else (0, 1)

    m_struct = F.struct(*[F.col(c) for c in match_fields])
    tb_struct = F.struct(*[F.col(c) for c in tie_breakers]) if tie_breakers else F.lit(0)
    right_clean = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    r = right_clean.select(
        F.col(key).alias("_k"),
        (F.unix_micros(F.col(right_time)) * sign).alias("_o"),
        _bucket(F.col(right_time), bucket_seconds).alias("_b"),
        tb_struct.alias("_tb"),
        m_struct.alias("_m"),
    )
    if max_gap_seconds is not None:
        copies = -(-int(max_gap_seconds) // int(bucket_seconds))
        r = r.withColumn("_b", F.explode(F.sequence(F.col("_b"), F.col("_b") + F.lit(copies * sign), F.lit(sign))))
    large = F.broadcast(_large_groups(left, key, _bucket(lt, bucket_seconds), slice_rows, left_id or left_cols))
    r = (r.join(large, ["_k", "_b"], "left")
         .withColumn("_s", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))).drop("_slices"))
    m_type = r.schema["_m"].dataType
    tb_type = r.schema["_tb"].dataType
    lid = F.struct(*[F.col(c) for c in left_id]) if left_id else F.lit(None).cast("int")
    lsel = left.select(
        *[F.col(c) for c in left_cols],
        F.col(key).alias("_k"),
        (F.unix_micros(lt) * sign).alias("_o"),
        _bucket(lt, bucket_seconds).alias("_b"),
        F.lit(left_kind).alias("_kind"),
        F.lit(None).cast(m_type).alias("_m"),
        F.lit(None).cast(tb_type).alias("_tb"),
        lid.alias("_lid"),
    ).join(large, ["_k", "_b"], "left")
    slices = F.when(F.col("_k").isNull(), KEYLESS_SLICES).otherwise(F.coalesce("_slices", F.lit(1)))
    lsel = lsel.withColumn("_s", F.pmod(F.xxhash64(*(left_id or left_cols)), slices).cast("int")).drop("_slices")
    lid_type = lsel.schema["_lid"].dataType
    rsel = r.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
        "_k", "_o", "_b", "_s", F.lit(right_kind).alias("_kind"), "_m", "_tb",
        F.lit(None).cast(lid_type).alias("_lid"),
    )

    # One shuffle of both sides on (key, bucket, slice); the window pass and the per-bucket summary
    # below both read this exchange.
    union = lsel.unionByName(rsel).repartition("_k", "_b", "_s")

    # Step 1: nearest right row inside the bucket, one sorted pass per (key, bucket, slice).
    w = Window.partitionBy("_k", "_b", "_s").orderBy("_o", "_kind", "_tb", "_lid")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = union.select(
        "*",
        F.last("_m", ignorenulls=True).over(running).alias("_in"),
        (F.lag("_lid").over(w).eqNullSafe(F.col("_lid")) & F.col("_lid").isNotNull()).alias("_dup")
        if left_id else F.lit(False).alias("_dup"),
    ).where((F.col("_kind") == left_kind) & ~F.col("_dup"))

    if max_gap_seconds is not None:
        return inside.select(*[F.col(c) for c in left_cols], F.col("_in").alias(match))

    # Step 2: nearest right row in an earlier (backward) or later (forward) bucket, carried over
    # one summary row per (key, bucket, slice): the bucket's best right row and whether it has left
    # rows.  The range ends before the row's own bucket, whose slices all hold the same right rows.
    is_right = F.col("_kind") == right_kind
    summary = (union.where(F.col("_k").isNotNull() & F.col("_b").isNotNull())
               .groupBy("_k", "_b", "_s")
               .agg(F.max_by(F.when(is_right, F.col("_m")), F.when(is_right, F.struct("_o", "_tb"))).alias("_m"),
                    F.max((~is_right).cast("int")).alias("_has_left")))
    carried_w = (Window.partitionBy("_k").orderBy(F.col("_b") * sign)
                 .rangeBetween(Window.unboundedPreceding, -1))
    carried = (summary.select("_k", "_b", "_s", "_has_left",
                              F.last("_m", ignorenulls=True).over(carried_w).alias("_fb"))
               .where(F.col("_has_left") == 1)
               .drop("_has_left"))

    # Step 3: fall back to the carried row where the bucket had none.
    joined = inside.join(carried, ["_k", "_b", "_s"], "left")
    return joined.select(*[F.col(c) for c in left_cols], F.coalesce("_in", "_fb").alias(match))
