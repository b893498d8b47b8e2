"""Path-dependent TreeSHAP for stored forests, as a vectorised Spark job.

For a leaf with value v reached through the distinct features P of its path,
merge the conditions on each feature j into one interval and let

* ``o_j`` be 1 when the row lies in that interval (the walk would follow it),
* ``z_j`` be the product of ``cover(child) / (cover(left) + cover(right))``
  over j's splits on the path (the share of training cover that went there).

The leaf's part of v(S) is the product game ``v * prod_{k in P} (o_k if k in S
else z_k)``, whose Shapley value for j has a closed form (Lundberg et al.,
2020; leaf-path form as in GPUTreeShap, Mitchell et al., 2022):

    v * (o_j - z_j) * integral_0^1 prod_{k != j} (z_k (1 - t) + o_k t) dt

The integrand is a polynomial of degree |P| - 1, so Gauss-Legendre quadrature
with ceil(|P| / 2) nodes is exact.  Summing over leaves and averaging over
trees gives each feature's contribution; ``base_value`` is the mean over
trees of the cover-weighted leaf value.

The leaf paths are computed once on the driver from the (small) node table
and broadcast; the rows never leave their partitions and never meet a
cross join with the leaves.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf, pandas_udf

from flowtriage.sources.models import Forest

# The kernels below use only NumPy; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_BLOCK = 1024
CELL_BUDGET = 500_000
# Splits whose outcomes together look up the contributions of one group of leaves: one byte.
GROUP_BITS = 8
# Largest table of contributions (groups x 2^8 outcomes x features doubles, 32 MB) broadcast with
# a forest; deeper or larger forests use the direct quadrature per row instead.
TABLE_BUDGET = 4_000_000


class LeafPaths:
    """Padded per-leaf arrays of one forest."""

    def __init__(self, forest: Forest):
        F_ = len(forest.features)
        leaves = []
        #: Per leaf, its tree and the splits on its way: (node, feature, went left).
        self.ways = []
        base = 0.0
        for number, t in enumerate(forest.trees):
            stack = [(0, {}, ())]
            while stack:
                node, conds, way = stack.pop()
                f = int(t.feature[node])
                if f < 0:
                    leaves.append((float(t.value[node]), conds))
                    self.ways.append((number, way))
                    w = 1.0
                    for (_, _, z) in conds.values():
                        w *= z
                    base += float(t.value[node]) * w
                    continue
                l, r = int(t.left[node]), int(t.right[node])
                tot = float(t.cover[l]) + float(t.cover[r])
                zl = float(t.cover[l]) / tot if tot > 0 else 0.5
                zr = float(t.cover[r]) / tot if tot > 0 else 0.5
                thr = float(t.threshold[node])
                lo, hi, z = conds.get(f, (-math.inf, math.inf, 1.0))
                left_c = dict(conds)
                left_c[f] = (lo, min(hi, thr), z * zl)
                right_c = dict(conds)
                right_c[f] = (max(lo, thr), hi, z * zr)
                stack.append((r, right_c, (*way, (node, f, False))))
                stack.append((l, left_c, (*way, (node, f, True))))
        D = max([len(c) for _, c in leaves] + [1])
        L = len(leaves)
        self.thresholds = [t.threshold for t in forest.trees]
        self.n_features = F_
        self.n_trees = len(forest.trees)
        self.base_value = base / max(1, self.n_trees)
        self.depth = D
        self.value = np.array([v for v, _ in leaves])
        self.feat = np.zeros((L, D), dtype=np.int32)
        self.lo = np.full((L, D), -np.inf)
        self.hi = np.full((L, D), np.inf)
        self.z = np.ones((L, D))
        self.real = np.zeros((L, D), dtype=bool)
        for i, (_, conds) in enumerate(leaves):
            for j, (f, (lo, hi, z)) in enumerate(sorted(conds.items())):
                self.feat[i, j], self.lo[i, j], self.hi[i, j], self.z[i, j] = f, lo, hi, z
                self.real[i, j] = True
        # Maps each (leaf, slot) to its feature, so one matrix product scatters contributions.
        self.onehot = np.zeros((L * D, F_))
        self.onehot[np.arange(L * D), self.feat.reshape(-1)] = self.real.reshape(-1)
        q = max(1, math.ceil(D / 2))
        x, w = np.polynomial.legendre.leggauss(q)
        self.t = (x + 1.0) / 2.0
        self.w = w / 2.0

    def arrays(self) -> dict:
        """Plain NumPy arrays and numbers, safe to broadcast (with the pattern table when it fits)."""
        keys = ("n_features", "n_trees", "value", "feat", "lo", "hi", "z", "real", "onehot", "t", "w")
        out = {k: getattr(self, k) for k in keys}
        groups = leaf_groups(self.ways)
        if groups is None or len(groups) * (1 << GROUP_BITS) * self.n_features > TABLE_BUDGET:
            return out
        # Row 0 of the tests never holds: it fills groups of fewer splits.
        tests = {split: i for i, split in enumerate(sorted({(t, node) for t, _, _, nodes in groups for node in nodes}), 1)}
        features = {(t, node): f for t, way in self.ways for node, f, _ in way}
        return out | {
            "test_feature": np.array([0, *[features[x] for x in tests]]),
            "test_threshold": np.array([np.nan, *[float(self.thresholds[t][node]) for t, node in tests]]),
            "group_tests": np.array([[tests[t, node] for node in nodes] + [0] * (GROUP_BITS - len(nodes)) for t, _, _, nodes in groups]),
            "table": np.stack([group_table(out, self.ways, a, b, nodes) for _, a, b, nodes in groups]),
        }


def _inside(p: dict, X: np.ndarray, a: int, b: int) -> np.ndarray:
    """o[row, leaf, slot]: the row satisfies the leaf's merged condition on that slot's feature."""
    lo, hi = p["lo"][a:b], p["hi"][a:b]
    x = X[:, p["feat"][a:b]]  # (B, l, D)
    with np.errstate(invalid="ignore"):
        return (np.isneginf(lo) | ~(x <= lo)) & (np.isposinf(hi) | (x <= hi))


def _contributions(p: dict, o: np.ndarray, a: int, b: int) -> np.ndarray:
    """Per (row, leaf, slot) Shapley contribution of leaves a:b, given the indicators o."""
    D = p["feat"].shape[1]
    z = p["z"][a:b]
    t = p["t"]
    # factor[b, l, d, q] = z (1 - t) + o t
    fac = z[None, :, :, None] * (1.0 - t) + o[:, :, :, None] * t
    pre = np.ones_like(fac)
    suf = np.ones_like(fac)
    for d in range(1, D):
        pre[:, :, d] = pre[:, :, d - 1] * fac[:, :, d - 1]
    for d in range(D - 2, -1, -1):
        suf[:, :, d] = suf[:, :, d + 1] * fac[:, :, d + 1]
    integral = np.tensordot(pre * suf, p["w"], axes=([3], [0]))  # (B, l, D)
    contrib = p["value"][a:b][None, :, None] * (o - z[None]) * integral
    return np.where(p["real"][a:b][None], contrib, 0.0)


def leaf_groups(ways: list[tuple]) -> list[tuple[int, int, int, list[int]]] | None:
    """Neighbouring leaves a:b of one tree whose ways have at most GROUP_BITS splits together: (tree, a, b, splits).

    None when a single way is longer than that.
    """
    groups: list[tuple[int, int, int, list[int]]] = []
    for i, (tree, way) in enumerate(ways):
        nodes = [node for node, _, _ in way]
        if len(nodes) > GROUP_BITS:
            return None
        if groups and groups[-1][0] == tree:
            _, a, _, held = groups[-1]
            both = held + [n for n in nodes if n not in held]
            if len(both) <= GROUP_BITS:
                groups[-1] = (tree, a, i + 1, both)
                continue
        groups.append((tree, i, i + 1, nodes))
    return groups


def group_table(p: dict, ways: list[tuple], a: int, b: int, nodes: list[int]) -> np.ndarray:
    """table[outcomes, feature]: what leaves a:b contribute for every outcome of the splits ``nodes``.

    A row's contribution from a leaf depends only on which way it goes at the leaf's splits, so
    all 2^8 cases are computed once.  Bit i is set when the row goes left at split i.
    """
    left = (np.arange(1 << GROUP_BITS)[:, None] >> np.arange(GROUP_BITS)) & 1 == 1
    o = np.ones((len(left), b - a, p["feat"].shape[1]), bool)
    for leaf in range(a, b):
        slot = {f: j for j, f in enumerate(p["feat"][leaf][p["real"][leaf]])}
        for node, f, went_left in ways[leaf][1]:
            o[:, leaf - a, slot[f]] &= left[:, nodes.index(node)] == went_left
    D = p["feat"].shape[1]
    return _contributions(p, o.astype(np.float64), a, b).reshape(len(left), -1) @ p["onehot"][a * D:b * D]


def shap_matrix(p: dict, X: np.ndarray) -> np.ndarray:
    """Shapley contributions (rows x features) for a block of rows."""
    B = X.shape[0]
    L, D = p["feat"].shape
    Q = len(p["t"])
    phi = np.zeros((B, p["n_features"]))
    if "table" in p:
        left = np.ascontiguousarray(X.T)[p["test_feature"]] <= p["test_threshold"][:, None]
        outcomes = np.packbits(left[p["group_tests"]], axis=1, bitorder="little")[:, 0]  # (groups, B)
        for table, outcome in zip(p["table"], outcomes):
            phi += table.take(outcome, axis=0)
        return phi / float(p["n_trees"])
    step = max(1, CELL_BUDGET // max(1, B * D * Q))
    for a in range(0, L, step):
        b = min(L, a + step)
        o = _inside(p, X, a, b).astype(np.float64)
        phi += _contributions(p, o, a, b).reshape(B, -1) @ p["onehot"][a * D:b * D]
    return phi / float(p["n_trees"])


def shap_block(p: dict, X: np.ndarray) -> np.ndarray:
    out = np.empty((X.shape[0], p["n_features"]))
    for s in range(0, X.shape[0], ROW_BLOCK):
        out[s:s + ROW_BLOCK] = shap_matrix(p, X[s:s + ROW_BLOCK])
    return out


def shap_column(df: DataFrame, forest: Forest, cols: list[str] | None = None) -> Column:
    """``array<double>`` of Shapley contributions in the forest's feature order."""
    cols = cols or forest.columns
    bc = df.sparkSession.sparkContext.broadcast(LeafPaths(forest).arrays())

    @arrow_udf(T.ArrayType(T.DoubleType()))
    def tree_shap(*values: pa.Array) -> pa.Array:
        phi = shap_block(bc.value, np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]))
        return pa.ListArray.from_arrays(np.arange(len(phi) + 1, dtype=np.int32) * phi.shape[1], phi.reshape(-1))

    return tree_shap(*[F.col(c).cast("double") for c in cols])


def base_value(forest: Forest) -> float:
    return LeafPaths(forest).base_value


def shap_values(clean: DataFrame, forest: Forest) -> DataFrame:
    """flow_id, base_value, shap: per-flow contributions of the 19 features."""
    return clean.select(
        "flow_id",
        F.lit(base_value(forest)).alias("base_value"),
        shap_column(clean, forest).alias("shap"),
    )


def multi_model_shap_column(df: DataFrame, forests: dict[str, Forest], model_col: str,
                            cols: list[str]) -> Column:
    """Contributions under the model named in ``model_col`` (null when it is unknown).

    All forests go out in one broadcast; each Arrow batch is split by model.
    """
    paths = {v: LeafPaths(f).arrays() for v, f in forests.items()}
    # Column positions of each forest's own feature order within ``cols``.
    perms = {v: np.array([cols.index(c) for c in f.columns]) for v, f in forests.items()}
    bc = df.sparkSession.sparkContext.broadcast((paths, perms, len(cols)))

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def tree_shap_by_model(model: pd.Series, *series: pd.Series) -> pd.Series:
        X = np.column_stack([s.to_numpy(dtype="float64", na_value=np.nan) for s in series])
        out = [None] * len(model)
        known, perm, width = bc.value
        for v in pd.unique(model):
            if v not in known:
                continue
            idx = np.flatnonzero((model == v).to_numpy())
            phi = np.zeros((len(idx), width))
            phi[:, perm[v]] = shap_block(known[v], X[idx][:, perm[v]])
            for i, row in zip(idx, phi):
                out[i] = row
        return pd.Series(out, dtype=object)

    return tree_shap_by_model(F.col(model_col), *[F.col(c).cast("double") for c in cols])
