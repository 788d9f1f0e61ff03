"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns a rotation under which the signs of a vector's
coordinates make a balanced binary code.  Codes are indexed in several hash
tables, each over some of their bits; vectors that meet in a table are compared
by the cosine of the original vectors, so no false link remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import map_arrow, read_table
from canopy.llm.components import connected_components
from canopy.llm.pairing import compare, deal_buckets, local_roots
from canopy.session import materialize

ship_by_value(__name__)

COSINE = 0.98
BITS = 64
SAMPLE = 20_000
MISSED = 0.002
ENTRY_WORK = 8
PAIRS_AT_ONCE = 50_000


def learn_rotation(vectors: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dims x 64) fitted by iterative quantisation.

    The data's principal directions are rotated until the codes' signs lie as
    close as possible to the projected vectors.  Vectors shorter than 64
    values get random directions for the remaining bits.
    """
    rng = np.random.default_rng(seed)
    dims = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    width = min(dims, BITS)
    _, axes = np.linalg.eigh(np.cov(unit - mean, rowvar=False).reshape(dims, dims) + 1e-12 * np.eye(dims))
    axes = axes[:, ::-1][:, :width]
    flat = (unit - mean) @ axes
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, np.hstack([axes @ turn, rng.normal(size=(dims, BITS - width))])


def changed_bits(vectors: np.ndarray, fitted: tuple[np.ndarray, np.ndarray], cosine: float = COSINE, seed: int = 7) -> np.ndarray:
    """Whether each code bit differs between a vector and one at the threshold from it.

    Every vector is turned once towards another of the sample and once to a
    random side (2 x vectors x 64).  Codes come from centred vectors, which lie
    further apart than the vectors themselves if these share a direction.
    """
    rng = np.random.default_rng(seed)
    mean, directions = fitted
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    code = (unit - mean) @ directions >= 0
    changed = []
    for side in (unit[rng.permutation(len(unit))], rng.normal(size=unit.shape)):
        side = side - (side * unit).sum(axis=1, keepdims=True) * unit
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
        changed.append(code != ((cosine * unit + np.sqrt(1 - cosine ** 2) * side - mean) @ directions >= 0))
    return np.stack(changed)


def table_bits(largest: int, cosine: float = COSINE, changed: np.ndarray | None = None, seed: int = 7) -> list[np.ndarray]:
    """Bit positions of each hash table for groups of up to ``largest`` vectors.

    There are enough tables for a pair at the threshold to be missed with a
    chance of 0.2 %: by the angle of such a pair, and by the share of the pairs
    in ``changed`` that meet in no table.  Wider tables need to be more but
    compare fewer vectors; the width with the least work for a vector is taken,
    counted in comparisons.  With no bits, all vectors of a group are compared.
    """
    best, least_work = [np.zeros(0, np.int64)], largest / 2
    for width in range(1, 33):
        agree = (1 - np.arccos(cosine) / np.pi) ** width
        least = int(np.ceil(np.log(MISSED) / np.log(1 - agree)))
        rng = np.random.default_rng(seed)
        tables, apart, work = [], np.ones((1, 1) if changed is None else changed.shape[:2], bool), 0.0
        while work < least_work and (len(tables) < least or changed is not None and apart.mean(axis=1).max() > MISSED):
            if len(tables) % (BITS // width) == 0:
                order = rng.permutation(BITS)
            tables.append(order[:width])
            order = order[width:]
            if changed is not None:
                apart &= changed[:, :, tables[-1]].any(axis=2)
            # An entry carries the vector and its keys in all tables.
            work = len(tables) * (ENTRY_WORK + len(tables) / 8 + largest / 2 ** (width + 1))
        if work < least_work:
            best, least_work = tables, work
    return best


def _keys(code: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Table entries of each code (rows x tables), with the table's number in the low bits."""
    return np.stack([(code[:, bits] @ (1 << np.arange(len(bits), dtype=np.int64)) << 16) | i for i, bits in enumerate(tables)], axis=1)


def _usable(vector: str) -> str:
    return (f"{vector} is not null and size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) "
            f"and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)")


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """Number of links and component of every vector.

    Vectors of one label and length are linked if their cosine, in double
    precision, is at least ``cosine``.  Returns ``key, n_links, component_id,
    kept``.  Vectors that are null, zero or not finite throughout, and rows
    without a label or key, have no links and are kept.  Equal vectors are compared once and
    counted by their number.  The rotation is fitted on about ``sample``
    vectors of the most frequent length; every vector is indexed.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("string").alias("label"))
    usable = rows.where(_usable("vector")).where("label is not null and id is not null")
    # Adding zero turns -0.0 into 0.0, so that equal vectors group together.
    same = F.xxhash64("label", F.transform("vector", lambda x: x + F.lit(0.0)))
    members = materialize(usable.select("id", same.alias("same")))
    distinct = materialize(usable.withColumn("same", same).groupBy("same")
                           .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min_by("vector", "id").alias("vector"),
                                F.first("label").alias("label")))
    shape = distinct.groupBy(F.size("vector").alias("dims"), "label").count().groupBy("dims").agg(F.sum("count").alias("n"), F.max("count").alias("largest"))
    common = shape.orderBy(F.desc("n"), "dims").first()
    single = F.lit(0).cast("bigint")
    if common is None:
        return rows.select(F.col("id").alias(key), single.alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    share = int(min(1.0, sample / common.n) * 1_000_000)
    drawn = (distinct.where(F.size("vector") == common.dims).where(F.pmod(F.xxhash64("same", F.lit("sample")), F.lit(1_000_000)) < share)
             .select("vector").toPandas()["vector"])
    fitted = learn_rotation(np.stack(drawn)) if len(drawn) > 1 else None
    tables = table_bits(common.largest, cosine, None if fitted is None else changed_bits(np.stack(drawn), fitted, cosine))

    def index(batch: pa.RecordBatch):
        lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
        for dims in np.unique(lengths):
            at = np.flatnonzero(lengths == dims)
            part = batch.take(pa.array(at))
            full = part.column("vector").flatten().to_numpy().reshape(-1, dims)
            unit = full / np.abs(full).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            mean, directions = (fitted if fitted is not None and dims == common.dims
                                else (0.0, np.random.default_rng(int(dims)).normal(size=(dims, BITS))))
            keys = _keys(((unit - mean) @ directions >= 0).astype(np.int64), tables)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("copies"), part.column("label"),
                 pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * dims, unit.ravel()),
                 pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(tables), keys.ravel())],
                ["node", "copies", "label", "unit", "keys"])

    schema = "node bigint, copies bigint, label string, unit array<double>, keys array<bigint>"
    entries = (map_arrow(distinct.select(F.col("node").cast("bigint").alias("node"), "copies", "label", "vector"), index, schema)
               .withColumn("entry", F.explode("keys"))
               .withColumn("bucket", F.expr("(xxhash64(label, size(unit), entry) & -65536L) | (entry & 65535L)")))
    deal = deal_buckets(entries.select("bucket", "node", "copies", "unit", "keys", F.xxhash64("label").alias("label")), "bucket", "node", ["node"])

    def links_of(table: pa.Table, starts: np.ndarray) -> pa.Table:
        n = table.num_rows
        node, copies, side, group = (table.column(c).to_numpy() for c in ("node", "copies", "side", "label"))
        number = table.column("bucket").to_numpy() & 65535
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(n, -1)
        units = table.column("unit").combine_chunks()
        offsets, values = units.offsets.to_numpy(), units.values.to_numpy()
        length = np.diff(offsets)
        size = np.diff(np.append(starts, n))
        end, seconds = np.repeat(np.append(starts[1:], n), size), np.concatenate([[0], np.cumsum(side)])
        across = (table.column("first").to_numpy() != table.column("second").to_numpy())
        middle = end - (seconds[end] - seconds[np.repeat(starts, size)])
        begin = np.where(across, np.where(side == 1, end, middle), np.arange(n) + 1)
        partners = end - begin
        links, ends_a, ends_b = np.zeros(n, np.int64), [], []
        upto = np.cumsum(partners)
        row = 0
        while row < n:
            last = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + PAIRS_AT_ONCE, "right")))
            count = partners[row:last]
            a = np.repeat(np.arange(row, last), count)
            b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[row:last], count)
            # A pair that meets in several tables counts in the first of them.
            ok = ((keys[a] == keys[b]).argmax(axis=1) == number[a]) & (group[a] == group[b]) & (length[a] == length[b])
            a, b = a[ok], b[ok]
            for dims in np.unique(length[a]):
                x, y = a[length[a] == dims], b[length[a] == dims]
                steps = np.arange(dims)
                near = np.einsum("ij,ij->i", values[offsets[x][:, None] + steps], values[offsets[y][:, None] + steps]) >= cosine
                x, y = x[near], y[near]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                ends_a.append(x)
                ends_b.append(y)
            row = last
        root = local_roots(n, np.concatenate([*ends_a, []]).astype(np.int64), np.concatenate([*ends_b, []]).astype(np.int64))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "peer": node[root[linked]], "links": links[linked]})

    links = materialize(compare(deal, "bucket", links_of, "node bigint, peer bigint, links bigint"))
    groups = connected_components(links.select("node", "peer"))
    found = (distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .select("same", (F.coalesce("links", single) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    linked = members.join(found, "same").select(F.col("id").alias("member"), "n_links", "component_id")
    return (rows.select("id").join(linked.dropDuplicates(["member"]), F.col("id") == F.col("member"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", single).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every stored embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
