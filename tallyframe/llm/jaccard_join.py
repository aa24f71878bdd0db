"""N-gram Jaccard join: groups documents whose sets of word shingles overlap enough.

Two documents link when ``100 * |A & B| >= percent * |A | B|``.  The result is
exact, up to collisions of 48-bit hashes within a pair, and has one row per document with
the component it belongs to, so groups of copies are never spread into pairs.

1. Each document becomes a set of shingle hashes.  Equal sets have equal digests
   and count once from here on.
2. Tasks send their distinct shingles to buckets, which answer with those that
   other sets also hold.  A document can only link with another if at least
   ``percent`` of its own shingles are shared, which leaves copies and near
   copies.  A shingle that a task holds many times is sent once, so common
   passages are no hot keys.
3. Among ``s`` shared shingles of which ``m`` must be common, the ``s - m + 1``
   rarest hold at least one common one.  Documents that meet there are candidates.
4. Candidates are brought together in blocks of bounded size and joined by a
   signature tree (``signature_tree.py``).  Documents of a group too large for
   one block are first held against the group's first document; only those
   that this leaves apart are compared across blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.shingles import SHINGLE_WORDS, distinct, shingle_lists, slices
from tallyframe.llm.signature_tree import link_sets
from tallyframe.operators.graph import connected_components
from tallyframe.session import reliable_checkpoint

#: Shingles that one task holds at a time while counting and while comparing.
COUNT_BLOCK = 2_000_000
TREE_BLOCK = 2_000_000
#: Bytes of text for each shingle, about, by which the number of counting blocks is chosen.
SHINGLE_BYTES = 6


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """A set of shingles as ascending 48-bit tokens."""
    return distinct(hashes & np.uint64((1 << 48) - 1))


def _pack(tokens: np.ndarray) -> bytes:
    """Six bytes for each token, as tokens make up most of what is shuffled."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel().astype(np.uint64, copy=False)


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


#: What is known of a document before any comparison; the digest counts only if there are shingles.
_DOCUMENT = np.dtype([("named", "?"), ("doc_id", "<i8"), ("n_shingles", "<i8"), ("digest", "V16")])


_SENT = pa.schema(
    [
        ("bucket", pa.int32()),
        ("part", pa.int64()),
        ("tokens", pa.binary()),  # those that one set of the part holds, then those that several do
        ("owners", pa.binary()),  # which set holds each of the former
        ("weights", pa.binary()),  # how many sets hold each of the latter
        ("ids", pa.binary()),
        ("sizes", pa.binary()),
        ("held", pa.binary()),
        ("documents", pa.binary()),  # every document of the part, copies and empty ones included
    ]
)
_SENT_SQL = "bucket int, part long, tokens binary, owners binary, weights binary, ids binary, sizes binary, held binary, documents binary"


#: Documents in a part, so that two bytes say which of them holds a token.
PART_DOCS = 1 << 16


def _parts(batch: pa.RecordBatch):
    for piece in slices(batch, "text"):
        for start in range(0, piece.num_rows, PART_DOCS):
            yield piece.slice(start, PART_DOCS)


def _send(n: int, buckets: int):
    """Distinct shingles of each run of documents, by bucket, and one row that says whose they are.

    What is sent grows with the shingles alone: a bucket hears only of documents that have some in it.
    """

    def run(batches):
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in _parts(batch):
                first: dict[bytes, tuple[int, np.ndarray]] = {}
                documents = np.zeros(piece.num_rows, _DOCUMENT)
                for i, (doc, found) in enumerate(zip(piece.column("doc_id").to_pylist(), shingle_lists(piece.column("text"), n))):
                    tokens = _distinct(found)
                    key = _digest(tokens)
                    documents[i] = (doc is not None, doc or 0, len(tokens), key)
                    if doc is not None and len(tokens) and (key not in first or doc < first[key][0]):
                        first[key] = (doc, tokens)
                part += 1
                ids = np.array([d for d, _ in first.values()], np.int64)
                sizes = np.array([len(t) for _, t in first.values()], np.int64)
                tokens = np.concatenate([np.zeros(0, np.uint64), *(t for _, t in first.values())])
                owners = np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
                order = np.argsort(tokens)
                ranked = tokens[order]
                same = ranked[1:] == ranked[:-1]
                several = np.zeros(len(tokens), bool)
                several[order[1:]] |= same
                several[order[:-1]] |= same
                held, held_by = tokens[several], owners[several]
                common, weights = np.unique(held, return_counts=True)
                single, single_by = tokens[~several], owners[~several]
                everything = np.concatenate([single, common])
                bucket = (everything >> np.uint64(12)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint32 if buckets > 65535 else np.uint16), kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                weights = weights.astype(np.int32)
                rows = []
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = order[cuts[k] : cuts[k + 1]]
                    ones = int(np.searchsorted(own, len(single)))
                    rows.append((k, part, _pack(everything[own]), single_by[own[:ones]].tobytes(), weights[own[ones:] - len(single)].tobytes(), None, None, None, None))
                rows.append((part % buckets, part, None, held_by.tobytes(), None, ids.tobytes(), sizes.tobytes(), _pack(held), documents.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SENT)], schema=_SENT)

    return run


def _count(table: pa.Table) -> pa.Table:
    """Answer each part with those of its shingles that other sets hold, and how common they are."""
    rows = table.to_pylist()
    asked = [r for r in rows if r["tokens"] is not None]
    out = [r for r in rows if r["tokens"] is None]
    if asked:
        tokens = np.concatenate([_unpack(r["tokens"]) for r in asked])
        weights = np.ones(len(tokens), np.int64)
        ends = np.cumsum([len(r["tokens"]) // 6 for r in asked])
        for r, end in zip(asked, ends.tolist()):
            many = np.frombuffer(r["weights"], np.int32)
            weights[end - len(many) : end] = many
        order = np.argsort(tokens)
        ranked = tokens[order]
        begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        spread = np.add.reduceat(weights[order], begins)
        total = np.empty(len(tokens), np.int64)
        total[order] = np.repeat(spread, np.diff(np.append(begins, len(tokens))))
        rank = np.minimum(255, 8 * np.log2(total)).astype(np.uint8)
        start = 0
        for r, end in zip(asked, ends.tolist()):
            shared = total[start:end] > 1
            owners = np.frombuffer(r["owners"], np.uint16)
            r["owners"] = owners[shared[: len(owners)]].tobytes()
            r["tokens"] = _pack(tokens[start:end][shared])
            r["weights"] = rank[start:end][shared].tobytes()
            start = end
            if shared.any():
                out.append(r)
    return pa.Table.from_pylist(out, _SENT)


_GATHERED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),  # of every document that has shingles
        ("tokens", pa.binary()),  # this and the next two of candidates only, which have rows of their own
        ("near", pa.int64()),
        ("keys", pa.list_(pa.int64())),
    ]
)
_GATHERED_SQL = "doc_id long, size long, digest binary, tokens binary, near long, keys array<long>"


def _listed(documents: np.ndarray) -> pa.Table:
    """One row for each document of a part, without anything to compare it by."""
    n = len(documents)
    digests = [d.tobytes() if size else None for d, size in zip(documents["digest"], documents["n_shingles"].tolist())]
    ids = pa.array(documents["doc_id"], pa.int64(), mask=~documents["named"])
    empty = [pa.nulls(n, _GATHERED.field(name).type) for name in ("tokens", "near", "keys")]
    return pa.Table.from_arrays([ids, pa.array(documents["n_shingles"], pa.int64()), pa.array(digests, pa.binary()), *empty], schema=_GATHERED)


def _gather(percent: int):
    """All documents of a part, then those that could link with another one and the rare shingles to find it by.

    Documents of the part that meet in such a shingle name the first of them
    as ``near``, and only that one carries their keys.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(r for r in rows if r["ids"] is not None)
        listed = _listed(np.frombuffer(about["documents"], _DOCUMENT))
        ids, sizes = np.frombuffer(about["ids"], np.int64), np.frombuffer(about["sizes"], np.int64)
        tokens, owners, ranks, common, common_ranks = [], [], [], [], []
        for r in rows:
            if r["tokens"] is not None:
                by = np.frombuffer(r["owners"], np.uint16)
                found, rank = _unpack(r["tokens"]), np.frombuffer(r["weights"], np.uint8)
                single = len(by)
                tokens.append(found[:single])
                ranks.append(rank[:single])
                owners.append(by.astype(np.int64))
                common.append(found[single:])
                common_ranks.append(rank[single:])
        held = _unpack(about["held"])
        if len(held):
            known, rank = np.concatenate(common), np.concatenate(common_ranks)
            order = np.argsort(known)
            tokens.append(held)
            owners.append(np.frombuffer(about["owners"], np.uint16).astype(np.int64))
            ranks.append(rank[order][np.searchsorted(known[order], held)])
        if not tokens:
            return listed
        tokens, owners, ranks = np.concatenate(tokens), np.concatenate(owners), np.concatenate(ranks)
        needed = -(-percent * sizes // 100)
        shared = np.bincount(owners, minlength=len(ids))
        able = shared >= needed
        keep = able[owners]
        tokens, owners, ranks = tokens[keep], owners[keep], ranks[keep]
        order = np.lexsort((tokens, ranks, owners))
        tokens, owners = tokens[order], owners[order]
        starts = np.searchsorted(owners, np.arange(len(ids) + 1))
        rare = np.arange(len(tokens)) - starts[owners] <= (shared - needed)[owners]
        keys, key_owners = tokens[rare], owners[rare]
        order = np.argsort(keys, kind="stable")
        keys, key_owners = keys[order], key_owners[order]
        near = np.arange(len(ids))
        a, b = key_owners[:-1], key_owners[1:]
        met = keys[1:] == keys[:-1]
        links = np.unique(np.stack([a[met], b[met]], axis=1), axis=0)
        for i, j in links.tolist():
            while near[i] != i:
                i = near[i]
            while near[j] != j:
                j = near[j]
            if ids[i] > ids[j]:
                i, j = j, i
            near[j] = i
        while not np.array_equal(near[near], near):
            near = near[near]
        by_root = np.lexsort((keys, near[key_owners]))
        keys, roots = keys[by_root], near[key_owners][by_root]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (roots[1:] != roots[:-1])
        keys, roots = keys[fresh].view(np.int64), roots[fresh]
        cuts = np.searchsorted(roots, np.arange(len(ids) + 1))
        out = np.flatnonzero(able).tolist()
        able_ones = pa.Table.from_arrays(
            [
                pa.array(ids[out], pa.int64()),
                pa.array(sizes[out], pa.int64()),
                pa.nulls(len(out), pa.binary()),
                pa.array([_pack(np.sort(tokens[starts[i] : starts[i + 1]])) for i in out], pa.binary()),
                pa.array(ids[near[out]], pa.int64()),
                pa.array([keys[cuts[i] : cuts[i + 1]] for i in out], pa.list_(pa.int64())),
            ],
            schema=_GATHERED,
        )
        return pa.concat_tables([listed, able_ones])

    return run


_ROOT = pa.schema([("cluster", pa.int64()), ("doc_id", pa.int64()), ("root", pa.int64())])


def _join_block(percent: int):
    """Link the documents of a block, cluster by cluster; ``root`` is the smallest id each one reaches there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        cluster, ids = table["cluster"].to_numpy(), table["doc_id"].to_numpy()
        sizes, known = table["size"].to_numpy(), table["root"].to_numpy()
        sets = [_unpack(t) for t in table["tokens"].to_pylist()]
        cuts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]])).tolist()
        roots = np.empty(len(ids), np.int64)
        for a, b in zip(cuts, cuts[1:]):
            _, first, group = np.unique(known[a:b], return_index=True, return_inverse=True)
            roots[a:b] = known[a:b][link_sets(sets[a:b], sizes[a:b], percent, first[group])]
        return pa.Table.from_arrays([table["cluster"], table["doc_id"], pa.array(roots)], schema=_ROOT)

    return run


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included.  A null or empty text has no shingles and links with nothing.
    Rows that repeat an id are one document for linking and stay separate rows;
    a row without an id links with nothing and has a null component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // (SHINGLE_BYTES * COUNT_BLOCK)))

    sent = texts.mapInArrow(_send(shingle_words, buckets), _SENT_SQL)
    answered = sent.groupBy("bucket").applyInArrow(_count, _SENT_SQL)
    gathered = reliable_checkpoint(answered.groupBy("part").applyInArrow(_gather(percent), _GATHERED_SQL))
    sets = gathered.filter("tokens is null").select("doc_id", F.col("size").alias("n_shingles"), "digest")
    candidates = gathered.filter("tokens is not null").drop("digest")

    keys = candidates.select("doc_id", F.explode("keys").alias("key"))
    met = keys.select("doc_id", F.min("doc_id").over(Window.partitionBy("key")).alias("near"))
    edges = reliable_checkpoint(candidates.select("doc_id", "near").unionByName(met).filter("doc_id != near").distinct())
    clusters = connected_components(edges, "doc_id", "near")
    roots = _roots(candidates, clusters, percent)

    first = sets.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return (
        sets.join(first, "digest", "left")
        .join(roots.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id")).alias("component_id"))
    )


def _roots(candidates: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, root)`` for every document of a cluster of candidates, exact over blocks."""
    # Where each document goes is settled on ids and sizes; the tokens follow once.
    load = (F.length("tokens") / 6 + 64).cast("long")
    named = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = reliable_checkpoint(candidates.select("doc_id", load.alias("load")).join(named, "doc_id"))
    loads = members.groupBy("cluster").agg(F.ceil(F.sum("load") / TREE_BLOCK).cast("int").alias("blocks"))
    tasks = int((members.agg(F.sum("load")).first()[0] or 0) // TREE_BLOCK) + int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = F.col("blocks") == 1
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    block = F.when(~small & (F.col("doc_id") == F.col("cluster")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.when(small, -1).otherwise(own)))
    places = members.join(loads, "cluster").select(
        "doc_id", "cluster", F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.col("cluster")).alias("lead"), block.alias("block")
    )
    sets = candidates.select("doc_id", "size", "tokens")
    spots = sets.join(places, "doc_id").withColumn("block", F.explode("block")).withColumn("root", F.col("doc_id"))
    joined = spots.groupBy("lead", "block").applyInArrow(_join_block(percent), "cluster long, doc_id long, root long")
    roots = reliable_checkpoint(joined.groupBy("doc_id", "cluster").agg(F.min("root").alias("root")))
    large = loads.filter("blocks > 1")
    apart = roots.join(large, "cluster").filter("root != cluster")
    if apart.isEmpty():
        return roots.select("doc_id", "root")

    # Whatever is not linked with its cluster's first document meets every block of the cluster.
    placed = sets.join(members.join(roots, ["cluster", "doc_id"]).join(large, "cluster"), "doc_id")
    rest = placed.filter("root != cluster")
    rest_blocks = rest.groupBy("cluster").agg(F.ceil(F.sum("load") / TREE_BLOCK).cast("int").alias("rest_blocks"))
    columns = ["cluster", "a", "b", "doc_id", "size", "tokens", "root"]
    every = placed.join(rest_blocks, "cluster").withColumn("a", own).withColumn("b", F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)))
    across = (
        rest.join(rest_blocks, "cluster")
        .withColumn("b", F.pmod(F.xxhash64("doc_id"), F.col("rest_blocks")).cast("int"))
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    pairs = every.select(columns).unionByName(across.filter(F.col("a") != own).select(columns))
    # These few bytes take long to compare, so Spark must not merge them into fewer tasks.
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "cluster", "a", "b")
    met = spread.groupBy("cluster", "a", "b").applyInArrow(_join_block(percent), "cluster long, doc_id long, root long")
    links = met.join(roots.select("doc_id", F.col("root").alias("was")), "doc_id").select("was", F.col("root").alias("via")).filter("was != via").distinct()
    final = connected_components(reliable_checkpoint(links), "was", "via").withColumnRenamed("node", "root")
    return roots.select("doc_id", "root").join(final, "root", "left").select("doc_id", F.coalesce("component", "root").alias("root"))
