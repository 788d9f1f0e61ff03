"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; documents whose
fingerprints differ in few bits are near copies.  Close fingerprints are found
by walking a binary trie of them against itself: two nodes are followed
together, each branch that differs costs one bit, and a pair of nodes is
dropped as soon as it has cost more than the allowed distance.

To spread the walk over a cluster, the 64 bits are cut into three more blocks
than bits may differ.  Close fingerprints agree in at least three whole blocks, so
one trie per choice of three, with their bits first, starts from the subtrees in
which these agree; each such subtree is a bucket of its own.  Three of six blocks are about
32 bits, so buckets stay small in very large corpora.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import free_name, map_arrow, read_table, text_slices
from canopy.llm.components import connected_components
from canopy.llm.pairing import compare, deal_buckets, local_roots
from canopy.session import materialize

ship_by_value(__name__)

SHINGLE = 3
DISTANCE = 3
BITS = 64


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's lower-cased word shingles; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 values;
    a shingle counts as often as it occurs.  Only A-Z are lower-cased, and
    words end at ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    begins = [0, *ends[:n - 1].tolist()]
    ends = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins, ends)], ">u8")
    return int.from_bytes(np.packbits(_bit_counts(hashes) * 2 > n).tobytes())


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the big-endian values have each bit, highest bit first."""
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        rows = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8)).reshape(-1, BITS)
        total += rows.sum(axis=0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint holding the 64 bits) of every row; null texts count as empty."""
    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text):
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(values)], [key, "fingerprint"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"`{key}` {kind}, fingerprint bigint")


def trie_links(values: np.ndarray, left: np.ndarray, right: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints within ``budget`` differing bits.

    ``values`` are uint64, distinct and sorted within each node.  ``left`` and ``right`` are
    (start, end) columns of the trie nodes to walk against each other; a node
    walked against itself gives each pair once.
    """
    a0, a1, b0, b1 = left[:, 0], left[:, 1], right[:, 0], right[:, 1]
    cost = np.zeros(len(a0), np.int8)
    found = []
    for bit in range(BITS + 1):
        alone = (a1 - a0 == 1) & (b1 - b0 == 1)
        same = (a0 == b0) & (a1 == b1)
        # Two single fingerprints left: compare all their remaining bits at once.
        pair = alone & ~same
        x, y = a0[pair], b0[pair]
        near = np.bitwise_count(values[x] ^ values[y]) <= budget
        found.append((x[near], y[near]))
        go = ~alone
        a0, a1, b0, b1, cost, same = (v[go] for v in (a0, a1, b0, b1, cost, same))
        if not len(a0) or bit == BITS:
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        nodes = [(a0, am, b0, bm, cost), (am, a1, bm, b1, cost), (a0, am, bm, b1, cost + 1),
                 tuple(v[~same] for v in (am, a1, b0, bm, cost + 1))]
        a0, a1, b0, b1, cost = (np.concatenate(v) for v in zip(*nodes))
        keep = (a1 > a0) & (b1 > b0) & (cost <= budget)
        a0, a1, b0, b1, cost = (v[keep] for v in (a0, a1, b0, b1, cost))
    return tuple(np.concatenate(v) for v in zip(*found))


def rearranged(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each choice of three blocks: their bits of every fingerprint, and the fingerprint with these first."""
    count = distance + 3
    edges = [BITS * i // count for i in range(count + 1)]
    widths = np.diff(edges).tolist()
    parts = [values << np.uint64(a) >> np.uint64(BITS - w) for a, w in zip(edges, widths)]
    found = []
    for chosen in combinations(range(count), 3):
        turned = np.zeros_like(values)
        for i in [*chosen, *(i for i in range(count) if i not in chosen)]:
            turned = turned << np.uint64(widths[i]) | parts[i]
        found.append((turned >> np.uint64(BITS - sum(widths[i] for i in chosen)), turned))
    return found


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``node, peer`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` values and their ``node`` ids.  Of
    the close pairs in a task group only those needed to connect it are returned.
    """
    def deal(batch: pa.RecordBatch):
        for i, (shared, turned) in enumerate(rearranged(batch.column("fingerprint").to_numpy().view(np.uint64), distance)):
            # The low bits name the choice, so that differently arranged fingerprints never meet.
            bucket = (shared * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFFFFFF0000) | np.uint64(i)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bucket.view(np.int64)), pa.array(turned.view(np.int64))],
                                             ["node", "bucket", "turned"])
    kind = prints.schema["node"].dataType.simpleString()
    rows = map_arrow(prints.select("node", "fingerprint"), deal, f"node {kind}, bucket bigint, turned bigint")

    def links_of(table: pa.Table, starts: np.ndarray) -> pa.Table:
        values = table.column("turned").to_numpy().view(np.uint64)
        node, side = table.column("node").to_numpy(), table.column("side").to_numpy()
        ends = np.append(starts[1:], len(values))
        seconds = np.concatenate([[0], np.cumsum(side)])
        middle = ends - (seconds[ends] - seconds[starts])
        across = table.column("second").to_numpy()[starts] != table.column("first").to_numpy()[starts]
        left = np.stack([starts, np.where(across, middle, ends)], axis=1)
        right = np.stack([np.where(across, middle, starts), ends], axis=1)
        there = (left[:, 1] > left[:, 0]) & (right[:, 1] > right[:, 0])
        a, b = trie_links(values, left[there], right[there], distance)
        root = local_roots(len(values), a, b)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": node[linked], "peer": node[root[linked]]})

    # Unsigned order: flip the sign bit for sorting.
    dealt = deal_buckets(rows.withColumn("place", F.expr("turned ^ shiftleft(1L, 63)")), "bucket", "node", ["place"])
    return compare(dealt, "bucket", links_of, f"node {kind}, peer {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and group of near copies of every document.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key reachable over links of at most ``distance`` differing bits.
    Null and blank texts have fingerprint zero and are linked like any other.
    Rows that repeat a key are one document's; rows without a key get no group.
    Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, key, text, shingle))
    nodes = materialize(prints.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("node")))
    groups = connected_components(close_fingerprints(nodes, distance).unionByName(_repeated_keys(prints, nodes, key)))
    of_print = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(of_print, "fingerprint", "left")
            .select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id")))


def _repeated_keys(prints: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Links between the different fingerprints of rows that repeat a key."""
    repeated = (prints.groupBy(key).agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a <> b").select(key)
                .join(prints, key).select(F.col(key).alias("k"), "fingerprint"))
    linked = repeated.join(nodes, "fingerprint").select("k", "node")
    return linked.join(linked.groupBy("k").agg(F.min("node").alias("peer")), "k").select("node", "peer")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                         distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest key.

    Rows without a key are kept.
    """
    groups = near_duplicates(docs, key, text, shingle, distance)
    mark = free_name(docs, "copy")
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(mark)).distinct()
    return docs.join(copies, docs[key] == copies[mark], "left_anti")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
