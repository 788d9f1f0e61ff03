"""Fit the classifier, projection and prototype heads on pooled features.

Model: logits = W_c x + b_c; embedding = unit(W_o gelu(W_h x + b_h) + b_o);
prototype logits = cosine(embedding, P_c).  Objective: the composite loss
(class-weighted cross-entropy of both heads plus their consistency).

Distributed training: every optimisation step is one Spark job.  Each task
computes the gradient *sums* of its rows with NumPy; Spark adds the partial
vectors position by position, and only the parameter-sized gradient reaches
the driver, which applies one AdamW update.  Steps are full-batch.  Rows are dealt into
blocks by a hash of their content and summed block by block, and blocks add up in
whole numbers, so a fit gives the same parameters however its rows are partitioned.
Validation rows ride in the same cached table and the same jobs, so an
epoch's validation metrics cost no extra pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.operators.scoring import Heads

ship_by_value(__name__)

PROTO_WEIGHT = 0.2
CONSISTENCY_WEIGHT = 0.05
NORM_EPS = 1e-12
BLOCK_ROWS = 4096
# Block sums are rounded to this fraction, which makes adding them exact in any order.
UNIT = 2.0 ** -40


@dataclass
class FitConfig:
    hidden: int = 12
    embed: int = 8
    epochs: int = 5
    steps_per_epoch: int = 8
    lr: float = 0.1
    weight_decay: float = 1e-4
    betas: tuple = (0.9, 0.999)
    eps: float = 1e-8
    seed: int = 42
    threshold: float = 0.5
    plateau_patience: int = 2
    plateau_factor: float = 0.5


@dataclass
class FitResult:
    heads: Heads
    best_epoch: int
    history: list = field(default_factory=list)
    per_epoch: dict = field(default_factory=dict)


def init_heads(dims: int, classes: int, cfg: FitConfig) -> Heads:
    """Xavier-uniform weights, zero biases, N(0, 0.02^2) prototypes, seeded."""
    rng = np.random.default_rng(cfg.seed)

    def xavier(out_d, in_d):
        a = math.sqrt(6.0 / (in_d + out_d))
        return rng.uniform(-a, a, size=(out_d, in_d))
    return Heads(xavier(classes, dims), np.zeros(classes), xavier(cfg.hidden, dims), np.zeros(cfg.hidden),
                 xavier(cfg.embed, cfg.hidden), np.zeros(cfg.embed), rng.normal(0, 0.02, size=(classes, cfg.embed)))


_ORDER = ["classifier_w", "classifier_b", "hidden_w", "hidden_b", "out_w", "out_b", "prototypes"]


def flatten(h: Heads) -> np.ndarray:
    return np.concatenate([getattr(h, n).ravel() for n in _ORDER])


def unflatten(v: np.ndarray, like: Heads) -> Heads:
    parts, pos = {}, 0
    for n in _ORDER:
        shape = getattr(like, n).shape
        size = int(np.prod(shape))
        parts[n] = v[pos:pos + size].reshape(shape)
        pos += size
    return Heads(**parts)


def _sig(z):
    return 1.0 / (1.0 + np.exp(-z))


def _softplus(z):
    return np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))


def _erf(x):
    return np.vectorize(math.erf, otypes=[np.float64])(x)


def forward_backward(h: Heads, x: np.ndarray, y: np.ndarray, w: np.ndarray, n_total: int, grad: bool = True):
    """Loss sum contribution and gradient sums for rows (x, y).

    Means are taken over ``n_total`` rows of the whole batch, so partial
    results from different tasks add up to the full-batch values.
    """
    c = y.shape[1]
    denom = float(n_total * c)
    z = x @ h.classifier_w.T + h.classifier_b
    a = x @ h.hidden_w.T + h.hidden_b
    cdf = 0.5 * (1.0 + _erf(a / math.sqrt(2.0)))
    g = a * cdf
    e = g @ h.out_w.T + h.out_b
    en = np.maximum(np.linalg.norm(e, axis=1, keepdims=True), NORM_EPS)
    u = e / en
    pnorm = np.maximum(np.linalg.norm(h.prototypes, axis=1, keepdims=True), NORM_EPS)
    pn = h.prototypes / pnorm
    p = u @ pn.T
    sz, sp = _sig(z), _sig(p)
    main = (w * y * _softplus(-z) + (1 - y) * _softplus(z)).sum()
    proto = (w * y * _softplus(-p) + (1 - y) * _softplus(p)).sum()
    cons = ((sz - sp) ** 2).sum()
    loss = (main + PROTO_WEIGHT * proto + CONSISTENCY_WEIGHT * cons) / denom
    if not grad:
        return loss, None
    dz = (-w * y * _sig(-z) + (1 - y) * sz) / denom + CONSISTENCY_WEIGHT * 2 * (sz - sp) * sz * (1 - sz) / denom
    dp = PROTO_WEIGHT * (-w * y * _sig(-p) + (1 - y) * sp) / denom \
        - CONSISTENCY_WEIGHT * 2 * (sz - sp) * sp * (1 - sp) / denom
    d_cw, d_cb = dz.T @ x, dz.sum(axis=0)
    du = dp @ pn
    d_pn = dp.T @ u
    d_p = (d_pn - pn * (pn * d_pn).sum(axis=1, keepdims=True)) / pnorm
    de = (du - u * (u * du).sum(axis=1, keepdims=True)) / en
    d_ow, d_ob = de.T @ g, de.sum(axis=0)
    dg = de @ h.out_w
    pdf = np.exp(-0.5 * a * a) / math.sqrt(2 * math.pi)
    da = dg * (cdf + a * pdf)
    d_hw, d_hb = da.T @ x, da.sum(axis=0)
    gh = Heads(d_cw, d_cb, d_hw, d_hb, d_ow, d_ob, d_p)
    return loss, flatten(gh)


def confusion(h: Heads, x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """tp, fp, fn per class (3 * C values) of thresholded classifier output."""
    prob = _sig(x @ h.classifier_w.T + h.classifier_b).astype(np.float32)
    pred = prob >= np.float32(threshold)
    act = y == 1.0
    return np.concatenate([(pred & act).sum(0), (pred & ~act).sum(0), (~pred & act).sum(0)]).astype(np.float64)


def macro_f1(counts: np.ndarray, c: int) -> float:
    tp, fp, fn = counts[:c], counts[c:2 * c], counts[2 * c:]
    with np.errstate(divide="ignore", invalid="ignore"):
        p = np.where(tp + fp > 0, tp / np.where(tp + fp > 0, tp + fp, 1), 0.0)
        r = np.where(tp + fn > 0, tp / np.where(tp + fn > 0, tp + fn, 1), 0.0)
        f = np.where(p + r > 0, 2 * p * r / np.where(p + r > 0, p + r, 1), 0.0)
    return float(f.mean())


def _matrix(col: pa.Array) -> np.ndarray:
    """A fixed-width list column as a float64 matrix, without Python objects."""
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(col), -1)


def _blocks(batches):
    """Tables of at most ``BLOCK_ROWS`` rows of one block, cut at the same rows whatever the batches."""
    held, block, size = [], None, 0
    for batch in batches:
        own = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
        for at, end in zip(cuts, cuts[1:]):
            if at < end and own[at] != block:
                if held:
                    yield pa.Table.from_batches(held).combine_chunks()
                held, block, size = [], own[at], 0
            while at < end:
                part = batch.slice(at, min(end - at, BLOCK_ROWS - size))
                held, at, size = [*held, part], at + part.num_rows, size + part.num_rows
                if size == BLOCK_ROWS:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _step_job(rows: DataFrame, h: Heads, w: np.ndarray, n_train: int, threshold: float, grad: bool) -> np.ndarray:
    """One pass: [train loss, gradient sums..., val confusion counts...]."""
    size = len(flatten(h))
    c = h.classifier_w.shape[0]

    def run(batches):
        sums, counts = np.zeros(1 + size, np.int64), np.zeros(3 * c)
        for b in _blocks(batches):
            x = _matrix(b.column("features").chunk(0))
            y = _matrix(b.column("target").chunk(0))
            is_train = b.column("is_train").to_numpy().astype(bool)
            if is_train.any():
                loss, gv = forward_backward(h, x[is_train], y[is_train], w, n_train, grad)
                sums[0] += np.rint(loss / UNIT).astype(np.int64)
                if gv is not None:
                    sums[1:] += np.rint(gv / UNIT).astype(np.int64)
            if (~is_train).any():
                counts += confusion(h, x[~is_train], y[~is_train], threshold)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tolist()], "counts": [counts.tolist()]})
    # One parameter-sized partial per partition; the partition count is
    # bounded (see fit_heads), so summing them on the driver is cheap.
    found = rows.mapInArrow(run, "sums array<bigint>, counts array<double>").collect()
    sums = np.sum([r.sums for r in found], axis=0, dtype=np.int64) if found else np.zeros(1 + size)
    return np.concatenate([sums * UNIT, np.sum([r.counts for r in found], axis=0) if found else np.zeros(3 * c)])


def fit_heads(train: DataFrame, val: DataFrame, class_weights: np.ndarray, dims: int,
              cfg: FitConfig | None = None, on_epoch=None) -> FitResult:
    """Fit the heads on ``train`` (features, target) and pick the best epoch on ``val``.

    Both inputs carry ``features`` (array<float>) and ``target``
    (array<float>), and ``image`` where many rows may be equal.  The best epoch has the highest validation macro F1; the
    earliest wins ties.  ``on_epoch(epoch, heads, record)`` is called after
    every epoch (used to persist parameters).
    """
    cfg = cfg or FitConfig()
    c = len(class_weights)
    rows = (train.withColumn("is_train", F.lit(True)).unionByName(val.withColumn("is_train", F.lit(False)))
            .filter(F.col("features").isNotNull()))
    n_train, n_rows = rows.agg(F.count_if("is_train"), F.count(F.lit(1))).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    blocks = -(-n_rows // BLOCK_ROWS) or 1
    key = [c for c in ("image", "features", "target", "is_train") if c in rows.columns]
    rows = (rows.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
            .repartition(min(blocks, parallelism), "block").sortWithinPartitions("block", *key).persist())
    heads = init_heads(dims, c, cfg)
    theta = flatten(heads)
    size = len(theta)
    m1, m2 = np.zeros_like(theta), np.zeros_like(theta)
    st = {"lr": cfg.lr, "best_f1": None, "bad": 0, "best": (None, heads)}
    result = FitResult(heads, 0)

    def close_epoch(epoch, theta_end, loss_sum, out):
        # ``out`` was computed at ``theta_end``: its loss is the epoch's final
        # training loss and its validation counts score the epoch.
        val_f1 = macro_f1(out[1 + size:], c)
        if st["best_f1"] is None or val_f1 > st["best_f1"]:
            st["best_f1"], st["bad"] = val_f1, 0
            st["best"] = (epoch, unflatten(theta_end, heads))
        else:
            st["bad"] += 1
            if st["bad"] > cfg.plateau_patience:
                st["lr"] *= cfg.plateau_factor
                st["bad"] = 0
        record = {"epoch": int(epoch), "lr": float(st["lr"]), "train_loss": float(loss_sum / cfg.steps_per_epoch),
                  "final_train_loss": float(out[0]), "val_macro_f1": float(val_f1)}
        result.history.append(record)
        result.per_epoch[epoch] = unflatten(theta_end, heads)
        if on_epoch is not None:
            on_epoch(epoch, result.per_epoch[epoch], record)

    pending, t = None, 0
    for epoch in range(1, cfg.epochs + 1):
        loss_sum = 0.0
        for _ in range(cfg.steps_per_epoch):
            out = _step_job(rows, unflatten(theta, heads), class_weights, max(n_train, 1), cfg.threshold, True)
            if pending is not None:
                # The first step of an epoch runs at the previous epoch's final
                # parameters, so it also closes that epoch (and may lower the rate).
                close_epoch(*pending, out)
                pending = None
            g = out[1:1 + size]
            loss_sum += out[0]
            t += 1
            lr = st["lr"]
            theta = theta * (1 - lr * cfg.weight_decay)
            m1 = cfg.betas[0] * m1 + (1 - cfg.betas[0]) * g
            m2 = cfg.betas[1] * m2 + (1 - cfg.betas[1]) * g * g
            mh = m1 / (1 - cfg.betas[0] ** t)
            vh = m2 / (1 - cfg.betas[1] ** t)
            theta = theta - lr * mh / (np.sqrt(vh) + cfg.eps)
        pending = (epoch, theta.copy(), loss_sum)
    if pending is not None:
        close_epoch(*pending, _step_job(rows, unflatten(theta, heads), class_weights, max(n_train, 1),
                                        cfg.threshold, False))
    rows.unpersist()
    result.best_epoch, result.heads = st["best"][0], st["best"][1]
    return result
