"""Exact order statistics and exact-size seeded samples without a global sort.

Both problems ask for the k-th smallest element of a (possibly huge) group.
Sorting the group in one task does not scale, and a window partitioned by a
binary label sorts the whole table in two tasks.  Instead we narrow a value
range with counting passes: each pass is a narrow map plus a partial
aggregate into at most ``targets x buckets`` rows, and only the last, small
band is ranked exactly.  What reaches the driver is bounded by the bucket
count, never by the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtriage.functions import seeded_hash
from flowtriage.schema import DEFAULT_SEED
from flowtriage.session import stored

# Buckets per refinement pass, and the band size that is ranked directly.
PASS_BUCKETS = 1024
SMALL_BAND = 20_000


@dataclass
class _Target:
    tid: int
    group: int
    k: int  # 0-based rank wanted within the group
    lo: float
    hi: float
    below: int  # values of the group strictly below lo
    count: int  # values of the group in [lo, hi]
    result: float | None = None


# Accuracy of the approximate quantile sketch that brackets a median before the exact pass.
SKETCH_ACCURACY = 10_000
# Rows that enter the sketch, about.  It only says where to look: all rows are then counted.
SKETCH_ROWS = 400_000


def column_order_statistics(df: DataFrame, cols: list[str], ranks: dict[int, list[int]] | None = None
                            ) -> dict[str, tuple[int, dict[int, float]]]:
    """Exact order statistics of each column over its non-null, non-NaN values.

    Returns ``{col: (m, {rank: value})}`` with 0-based ranks.  By default the
    ranks are the one or two middle positions (the median's operands), which
    an approximate-quantile sketch of some rows brackets first.  One pass over
    all rows then counts the values below and inside the brackets; a column
    whose bracket misses its ranks is searched as a whole.  Both keep a row per
    row; only values inside a bracket, few in each column, become rows of their own.
    """
    values = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols]
    nowhere = (math.inf, -math.inf)
    bracket = dict.fromkeys(range(len(cols)), nowhere)
    if ranks is None:
        n_rows = df.count()
        some = df if n_rows <= SKETCH_ROWS else df.where(F.rand(DEFAULT_SEED) < SKETCH_ROWS / n_rows)
        # Four standard errors of a median's rank among the rows drawn.
        margin = min(0.5, 3.0 / SKETCH_ACCURACY + (0 if some is df else 2.0 / math.sqrt(SKETCH_ROWS)))
        near = some.agg(*[F.percentile_approx(v, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY).alias(f"q{g}") for g, v in enumerate(values)]).first()
        bracket = {g: tuple(map(float, q)) if q else nowhere for g, q in enumerate(near)}

    def inside(g: int) -> Column:
        return values[g].between(*map(F.lit, bracket[g]))

    stats = df.agg(*[F.struct(
        F.count(v).alias("m"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.count_if(v < bracket[g][0]).alias("below"), F.count_if(inside(g)).alias("n")).alias(f"s{g}") for g, v in enumerate(values)]).first()
    full = {g: (float(r["lo"]), float(r["hi"])) for g, r in enumerate(stats) if r["m"]}
    targets: list[_Target] = []
    below: dict[int, int] = {}
    for g in full:
        m = int(stats[g]["m"])
        wanted = sorted(set(ranks[g])) if ranks is not None and g in ranks else sorted({(m - 1) // 2, m // 2})
        below[g], n = int(stats[g]["below"]), int(stats[g]["n"])
        if not all(below[g] <= k < below[g] + n for k in wanted):  # the bracket missed: take the whole column
            bracket[g], below[g], n = full[g], 0, m
        lo, hi = bracket[g]
        targets += [_Target(len(targets) + i, g, k - below[g], lo, hi, 0, n, lo if lo == hi else None) for i, k in enumerate(wanted)]
    open_groups = {t.group for t in targets if t.result is None}
    if open_groups:
        found = F.array_compact(F.array(*[F.when(inside(g), F.struct(F.lit(g).alias("g"), values[g].alias("v"))) for g in sorted(open_groups)]))
        # Few values, read by several passes: written once.
        _refine(stored(df.select(F.inline(found)), "near-ranks"), [t for t in targets if t.result is None], bracket)
    out: dict[str, tuple[int, dict[int, float]]] = {}
    for g, c in enumerate(cols):
        out[c] = (int(stats[g]["m"]), {t.k + below[g]: t.result for t in targets if t.group == g})
    return out


def _refine(long: DataFrame, targets: list[_Target], full: dict[int, tuple[float, float]]) -> None:
    """Narrow each target's value range until it is one value or a small band, then rank the band.

    A pass handles one range per column (targets that share a range share the
    pass) with a literal CASE expression: values below the range count into
    bucket -1, values inside fall into PASS_BUCKETS equal-width buckets.
    """
    while True:
        pending = [t for t in targets if t.result is None and (t.count < 0 or t.count > SMALL_BAND)]
        if not pending:
            break
        ranges: dict[int, tuple[float, float]] = {}
        for t in pending:
            ranges.setdefault(t.group, (t.lo, t.hi))
        v, g = F.col("v"), F.col("g")
        bucket = F.lit(None).cast("int")
        for gi, (lo, hi) in ranges.items():
            width = (hi - lo) if hi > lo else 1.0
            inside = F.least(F.floor((v - F.lit(lo)) / F.lit(width) * F.lit(PASS_BUCKETS)),
                             F.lit(PASS_BUCKETS - 1)).cast("int")
            b = F.when(v < F.lit(lo), F.lit(-1)).when(v <= F.lit(hi), inside)
            bucket = F.when(g == F.lit(gi), b).otherwise(bucket)
        rows = (
            long.where(g.isin(list(ranges)))
            .select("g", "v", bucket.alias("b"))
            .where(F.col("b").isNotNull())
            .groupBy("g", "b")
            .agg(F.count("*").alias("n"), F.min("v").alias("b_lo"), F.max("v").alias("b_hi"))
            .collect()
        )
        per: dict[int, list] = {}
        for r in rows:
            per.setdefault(r["g"], []).append(r)
        for t in pending:
            if (t.lo, t.hi) != ranges[t.group]:
                continue  # another range of this column went first; this one waits a pass
            buckets = sorted(per.get(t.group, []), key=lambda x: x["b"])
            below = sum(r["n"] for r in buckets if r["b"] < 0)
            inside = [r for r in buckets if r["b"] >= 0]
            if not (below <= t.k < below + sum(r["n"] for r in inside)):
                # The sketch's bracket missed: start again from the whole column.
                t.lo, t.hi = full[t.group]
                t.below, t.count = -1, -1
                continue
            seen = below
            for r in inside:
                if seen + r["n"] > t.k:
                    t.lo, t.hi, t.below, t.count = float(r["b_lo"]), float(r["b_hi"]), seen, int(r["n"])
                    if t.lo == t.hi:
                        t.result = t.lo
                    break
                seen += r["n"]
    rest = [t for t in targets if t.result is None]
    if not rest:
        return
    spark = long.sparkSession
    tf = F.broadcast(_targets_frame(spark, rest))
    want_col = F.lit(None).cast("long")
    for t in rest:
        want_col = F.when(F.col("tid") == t.tid, F.lit(t.k - t.below + 1)).otherwise(want_col)
    # Each band holds at most SMALL_BAND values, so ranking it in one task is bounded.
    band = (
        long.join(tf, "g")
        .where((F.col("v") >= F.col("t_lo")) & (F.col("v") <= F.col("t_hi")))
        .select("tid", "v")
    )
    w = Window.partitionBy("tid").orderBy("v")
    picked = band.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == want_col).select("tid", "v").collect()
    got = {r["tid"]: float(r["v"]) for r in picked}
    for t in rest:
        t.result = got.get(t.tid)


def _targets_frame(spark: SparkSession, targets: list[_Target]) -> DataFrame:
    schema = T.StructType([
        T.StructField("tid", T.IntegerType()), T.StructField("g", T.IntegerType()),
        T.StructField("t_lo", T.DoubleType()), T.StructField("t_hi", T.DoubleType()),
    ])
    return spark.createDataFrame([(t.tid, t.group, t.lo, t.hi) for t in targets], schema)


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values when even).

    Null and NaN are not values; a column with no value gets ``None``.
    """
    stats = column_order_statistics(df, cols)
    out: dict[str, float | None] = {}
    for c in cols:
        m, vals = stats[c]
        if m == 0:
            out[c] = None
        else:
            a, b = vals[(m - 1) // 2], vals[m // 2]
            out[c] = a if (m % 2 == 1) else (a + b) / 2.0
    return out


# ---------------------------------------------------------------------------
# Seeded exact-size samples
# ---------------------------------------------------------------------------

HASH_BITS = 60
SAMPLE_BUCKET_BITS = 12
_ALL = (1 << HASH_BITS, 0)  # a cutoff above every hash: draw the whole group


def _hash_with_tag(seed: int, tag: Column, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), tag, key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def _tag(tag: str | Column) -> Column:
    return F.lit(tag) if isinstance(tag, str) else tag


def _group(group_col: str | Column) -> Column:
    return F.col(group_col) if isinstance(group_col, str) else group_col


def seeded_cutoffs(df: DataFrame, id_col: str, group_col: str | Column, quotas: dict, seed: int,
                   tag: str | Column) -> dict:
    """Per group, the ``quota``-th smallest ``(hash, id)`` pair.

    A row is drawn when its ``(hash, id)`` is at most its group's cutoff.  That
    draws exactly ``min(quota, group size)`` rows with every subset equally
    likely, since the hash is a uniform function of seed, tag and id alone, so
    partitioning never changes the draw.  ``None`` means draw nothing.

    Each pass counts rows per (group, hash bucket) -- a partial aggregate into
    at most groups x 4096 rows -- and narrows every group to the one bucket that
    holds its cutoff; only a band of at most ``SMALL_BAND`` rows is ranked.
    """
    keyed = df.select(
        _group(group_col).alias("_grp"),
        F.col(id_col).alias("_id"),
        _hash_with_tag(seed, _tag(tag), F.col(id_col)).alias("_h"),
    )
    cut: dict = {}
    active: dict = {}  # group -> (rank wanted within range, lo, hi)
    for g, q in quotas.items():
        if q <= 0:
            cut[g] = None
        else:
            active[g] = (int(q), 0, (1 << HASH_BITS) - 1)
    first = True
    while active:
        cond = None
        bexpr = F.lit(0).cast("long")
        for g, (_, lo, hi) in active.items():
            c = F.col("_grp").eqNullSafe(F.lit(g)) & F.col("_h").between(lo, hi)
            cond = c if cond is None else (cond | c)
            sh = max(0, (hi - lo + 1).bit_length() - 1 - SAMPLE_BUCKET_BITS)
            bexpr = F.when(F.col("_grp").eqNullSafe(F.lit(g)),
                           F.shiftright(F.col("_h") - F.lit(lo), sh)).otherwise(bexpr)
        rows = (
            keyed.where(cond)
            .groupBy("_grp", bexpr.alias("_b"))
            .agg(F.count("*").alias("n"), F.min("_h").alias("h_lo"), F.max("_h").alias("h_hi"))
            .collect()
        )
        per: dict = {}
        for r in rows:
            per.setdefault(r["_grp"], []).append(r)
        nxt: dict = {}
        band: dict = {}
        for g, (k, lo, hi) in active.items():
            buckets = sorted(per.get(g, []), key=lambda x: x["_b"])
            total = sum(r["n"] for r in buckets)
            if first and total <= k:
                cut[g] = _ALL if total else None
                continue
            seen = 0
            for r in buckets:
                if seen + r["n"] >= k:
                    rem = k - seen
                    st = (rem, int(r["h_lo"]), int(r["h_hi"]))
                    if r["n"] <= SMALL_BAND or r["h_lo"] == r["h_hi"]:
                        band[g] = st
                    else:
                        nxt[g] = st
                    break
                seen += r["n"]
        active = nxt
        first = False
        if band:
            cut.update(_rank_in_band(keyed, band))
    return cut


def _rank_in_band(keyed: DataFrame, band: dict) -> dict:
    """The r-th smallest (hash, id) of each group within its small hash band."""
    cond = None
    want = F.lit(None).cast("long")
    for g, (r, lo, hi) in band.items():
        c = F.col("_grp").eqNullSafe(F.lit(g)) & F.col("_h").between(lo, hi)
        cond = c if cond is None else (cond | c)
        want = F.when(F.col("_grp").eqNullSafe(F.lit(g)), F.lit(r)).otherwise(want)
    # Bands are at most SMALL_BAND rows each, so this window is bounded.
    w = Window.partitionBy("_grp").orderBy("_h", "_id")
    rows = (
        keyed.where(cond)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == want)
        .select("_grp", "_h", "_id")
        .collect()
    )
    return {r["_grp"]: (int(r["_h"]), int(r["_id"])) for r in rows}


def drawn(group_col: str | Column, cutoffs: dict, id_col: str, seed: int, tag: str | Column) -> Column:
    """Boolean column: the row's (hash, id) is within its group's cutoff."""
    h = _hash_with_tag(seed, _tag(tag), F.col(id_col))
    expr = F.lit(False)
    for g, c in cutoffs.items():
        if c is None:
            continue
        hc, ic = c
        # Compared as a pair, so that each row's hash is computed once.
        inside = F.struct(h.alias("h"), F.col(id_col).cast("long").alias("id")) <= F.struct(F.lit(hc).cast("long").alias("h"), F.lit(ic).cast("long").alias("id"))
        expr = F.when(_group(group_col).eqNullSafe(F.lit(g)), inside).otherwise(expr)
    return expr


def draw_flag(df: DataFrame, id_col: str, group_col: str, quotas: dict, seed: int,
              tag: str | Column) -> Column:
    """Compute the cutoffs for ``quotas`` (an action) and return the draw predicate."""
    return drawn(group_col, seeded_cutoffs(df, id_col, group_col, quotas, seed, tag), id_col, seed, tag)


__all__ = [
    "column_order_statistics",
    "exact_medians",
    "seeded_cutoffs",
    "drawn",
    "draw_flag",
    "seeded_hash",
]
