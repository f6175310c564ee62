"""Group documents whose shingle sets have a Jaccard similarity of at least 0.75, exactly.

Two such sets share some of the first quarter of their shingles in any common order, so
only documents that meet at enough such leading shingles are compared. Shingles that many
documents share come last in the order, which keeps common passages out of the lead.

1. At each shingle the set that shares most of its own is the centre. Sets that often meet
   the same centre are compared with it, which joins groups of near copies of any size
   with few comparisons.
2. Where a shingle still holds sets from different groups, signature trees find the rest:
   leaves are bitmaps of a set's shingles, inner nodes hold the combined bitmaps and size
   range of their children. Both sides of a pair of nodes are followed only while the
   overlap that their bitmaps allow could reach the threshold.

Every pair found is checked on the whole sets. Shingles with very many sets are dealt to
blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.components import connected_components
from asterion.llm.shingles import mixed, shingle_sets
from asterion.llm.storage import FILTER_BEFORE_JOIN, stored

#: A shingle is common if more than this share of documents has it.
COMMON_SHARE = 1 / 1000
#: So many common shingles at most are put last; the order changes the work, not the result.
MOST_COMMON = 500_000
DOCS_COUNTED_TOGETHER = 4000
#: Similar sets share one more leading shingle for every so many shingles. Fewer make the
#: lead longer, but spare comparing documents that have no more than a passage in common.
SHINGLES_PER_LEAD = 25
BITS = 2048
FAN = 8
BLOCK_SETS = 2000
PAIRS_AT_ONCE = 1 << 15
# Conditions marked "always" hold for every row. They make Spark filter the other side of the
# join by these rows before it shuffles it, where FILTER_BEFORE_JOIN is set.


def shared_leads(size: int) -> int:
    """How many leading shingles a set shares with any similar set that has no fewer shingles."""
    return 1 + size // SHINGLES_PER_LEAD


def lead(size: int) -> int:
    """How many shingles lead, so that similar sets share at least :func:`shared_leads` of them.

    Similar sets miss at most a quarter of their shingles in each other. So of one shingle
    more than that quarter at least one is shared, of two more at least two, and so on.
    """
    return min(size, size - -(-3 * size // 4) + shared_leads(size)) if size else 0


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that many documents share, by counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_COUNTED_TOGETHER):
                part = batch["text"].slice(at, DOCS_COUNTED_TOGETHER)
                found = np.sort(np.concatenate([*shingle_sets(part), np.zeros(0, np.uint64)]))
                least = max(3, int(COMMON_SHARE * len(part)))
                first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, int)
                counts = np.diff(first, append=len(found))
                often = counts >= least
                yield pa.record_batch([pa.array(found[first[often]].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > COMMON_SHARE * texts.count() / 2).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def signature(found: np.ndarray) -> bytes:
    """Bitmap with the bit of every shingle set."""
    bits = np.zeros(BITS, bool)
    bits[found % np.uint64(BITS)] = True
    return np.packbits(bits).tobytes()


def profiles(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Two hashes of the whole set, its size, leading shingles (first the ``rare`` ones) and signature for every document."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            hashes, others, sizes, leads, rare, bits = [], [], [], [], [], []
            for found in shingle_sets(batch["text"]):
                hashes.append(int(mixed(found).sum().view(np.int64)))
                others.append(int(mixed(found + np.uint64(1)).sum().view(np.int64)))
                sizes.append(len(found))
                last = np.zeros(len(found), bool)
                if len(common):
                    last = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
                leads.append(np.concatenate([found[~last], found[last]])[: lead(len(found))])
                rare.append(min(len(leads[-1]), int((~last).sum())))
                bits.append(signature(found))
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in leads])]).astype(np.int32)
            flat = np.concatenate([*leads, np.zeros(0, np.uint64)]).view(np.int64)
            columns = [
                batch["doc_id"],
                pa.array(hashes, pa.int64()),
                pa.array(others, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                pa.array(rare, pa.int32()),
                pa.array(bits, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "hash", "other_hash", "size", "lead", "rare", "bits"])

    return texts.mapInArrow(profile, "doc_id long, hash long, other_hash long, size long, lead array<long>, rare int, bits binary")


def overlap_allows(a_size: np.ndarray, b_size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes reach the threshold with this overlap."""
    return 100 * overlap >= 75 * (a_size + b_size - overlap)


class SignatureTree:
    """Levels of nodes over sets sorted by label and size; a node has up to ``FAN`` children."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray):
        hidden = sizes - np.bitwise_count(bits).sum(1)  # shingles that share a bit with another
        self.levels = [(bits, hidden, sizes, sizes, labels, labels)]
        while len(bits) > FAN:
            starts = np.arange(0, len(bits), FAN)
            bits, hidden, low, high, first, last = self.levels[-1]
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, starts),
                    np.maximum.reduceat(hidden, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.minimum.reduceat(first, starts),
                    np.maximum.reduceat(last, starts),
                )
            )
            bits = self.levels[-1][0]

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` may hold similar sets with different labels."""
        bits, hidden, low, high, first, last = self.levels[level]
        most = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(hidden[a], hidden[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        least = np.maximum(low[a], low[b])
        one_label = ((first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b]))
        return overlap_allows(low[a], low[b], most) & (100 * most >= 75 * least) & ~one_label

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves that may be similar, by traversal of the tree with itself."""
        top = len(self.levels) - 1
        waiting = [(top, *np.triu_indices(len(self.levels[top][0])))]
        found = [(np.zeros(0, int), np.zeros(0, int))]
        steps = np.arange(FAN)
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting += [(level, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            keep = self.possible(level, a, b)
            a, b = a[keep], b[keep]
            if not level:
                found.append((a[a < b], b[a < b]))
            elif len(a):
                size = len(self.levels[level - 1][0])
                a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * FAN + steps)[:, :, None], (b[:, None] * FAN + steps)[:, None, :]))
                keep = (a <= b) & (b < size)
                waiting.append((level - 1, a[keep], b[keep]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Possible pairs of each (shingle, low, high) group, the lesser size and how often they met.

    Rows come sorted by group; ``weight`` tells for how many shingles a group stands."""
    keys = ["shingle", "low", "high"]
    rest: pd.DataFrame | None = None

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(1)]))
        ids, sizes = rows["set_id"].to_numpy(), rows["size"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        component, block, weight = rows["component"].to_numpy(), rows["block"].to_numpy(), rows["weight"].to_numpy()
        left, right, least, times = ([np.zeros(0, np.int64)] for _ in range(4))
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            order = start + np.lexsort((sizes[start:end], component[start:end], block[start:end]))
            a, b = SignatureTree(sizes[order], bits[order], component[order]).pairs()
            across = (values[start][1] == values[start][2]) | (block[order[a]] != block[order[b]])  # else found elsewhere
            left.append(ids[order[a[across]]])
            right.append(ids[order[b[across]]])
            least.append(np.minimum(sizes[order[a[across]]], sizes[order[b[across]]]))
            times.append(np.full(int(across.sum()), weight[start]))
        a, b = np.concatenate(left), np.concatenate(right)
        found = pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b), "size": np.concatenate(least), "n": np.concatenate(times)})
        return found.groupby(["a", "b", "size"], as_index=False).sum()

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        open_group = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        rest = rows[open_group]
        if not open_group.all():
            yield search(rows[~open_group])
    if rest is not None:
        yield search(rest)


def whole_sets(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """All shingles of the documents ``chosen`` (doc_id), and how many they are."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"]))
            sizes, sets = pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.record_batch([batch["doc_id"], sizes, sets], names=["set_id", "size", "shingles"])

    chosen = chosen.where("links > 0")  # always
    return texts.join(chosen, "doc_id").select("doc_id", "text").mapInArrow(collect, "set_id long, size long, shingles binary")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_set"], batch["b_set"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                overlap = int((both[1:] == both[:-1]).sum())
                keep.append(bool(overlap_allows(len(a), len(b), overlap)))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "possible_pairs", FILTER_BEFORE_JOIN).where("a > b")  # always
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("links"))
    whole = stored(whole_sets(texts, stored(involved, "involved_sets")), "whole_sets", FILTER_BEFORE_JOIN)
    a, b = (whole.select(F.col("set_id").alias(c), F.col("size").alias(f"{c}_size"), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    fits = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * 75
    return pairs.join(a, "a").join(b, "b").where(fits).select("a", "b", "a_set", "b_set").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least id that can be reached over links between documents whose
    shingle sets have a Jaccard similarity of at least 0.75. Null and empty texts, and those
    without words, have no shingles and are linked with nothing. Repeated rows are linked like
    other copies. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(profiles(texts, common_shingles(texts)), "shingle_profiles")
    # Documents with the same set count as one, under the least id among them.
    whole = ["hash", "other_hash", "size"]
    same = stored(found.where("size > 0").groupBy(*whole).agg(F.min("doc_id").alias("set_id")), "equal_sets")

    # One document stands for its set. Common shingles are known to be shared; each of the others has few sets.
    leads = found.join(same.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi").select(
        F.posexplode("lead").alias("at", "shingle"), F.col("doc_id").alias("set_id"), "size", "rare"
    )
    own = Window.partitionBy("shingle")
    columns = ["shingle", "set_id", "size"]
    rare = leads.where("at < rare").select(*columns, F.min("set_id").over(own).alias("first"), F.max("set_id").over(own).alias("last"))
    meeting = rare.where("first <> last").select(*columns).union(leads.where("at >= rare").select(*columns))
    # A similar set may have a quarter fewer shingles, and then shares fewer of them.
    enough = 1 + F.floor(F.ceil(F.col("size") * 3 / 4) / SHINGLES_PER_LEAD)
    met = F.count(F.lit(1)).over(Window.partitionBy("set_id"))
    members = stored(meeting.withColumn("met", met).where(F.col("met") >= enough), "shingle_members")

    # Shingles of one passage have the same sets. One of them is searched and counts for all.
    # The text that others were copied from shares the largest part of its shingles.
    own, other = F.xxhash64("set_id"), F.xxhash64("set_id", F.lit(1))
    passages = (
        members.groupBy("shingle")
        .agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(own).alias("own"), F.bit_xor(other).alias("other"),
            F.max(F.struct(F.col("met") / F.col("size"), "set_id"))["set_id"].alias("centre"),
        )
        .where("n > 1")
        .groupBy("n", "own", "other", "centre")
        .agg(F.min("shingle").alias("shingle"), F.count(F.lit(1)).alias("weight"))
        .select("shingle", "n", "centre", "weight")
    )
    searched_once = stored(passages, "passages").where("n > 1")  # always
    sharing = stored(members.select("shingle", "set_id", "size").join(searched_once, "shingle"), "passage_members", FILTER_BEFORE_JOIN)
    stars = sharing.where("set_id <> centre").groupBy("set_id", "size", "centre").agg(F.sum("weight").alias("met"))
    near = stars.where("met >= size / 8").select(F.greatest("set_id", "centre").alias("a"), F.least("set_id", "centre").alias("b")).distinct()
    groups = connected_components(stored(similar_pairs(near, texts), "set_links", FILTER_BEFORE_JOIN)).withColumnRenamed("node", "set_id")

    grouped = stored(sharing.drop("centre").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "grouped_members")
    split = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    open_members = stored(
        grouped.join(stored(split, "split_shingles"), "shingle")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")),
        "open_members",
    )
    bits = found.select(F.col("doc_id").alias("set_id"), "bits").join(open_members.where("n > 1"), "set_id", "left_semi").dropDuplicates(["set_id"])
    dealt = (
        open_members.join(bits, "set_id")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "weight", "block", "set_id", "component", "size", "bits")
    )
    searched = dealt.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
    possible = searched.mapInPandas(search_groups, "a long, b long, size long, n long").groupBy("a", "b", "size").agg(F.sum("n").alias("n"))
    met_enough = possible.where(F.col("n") >= 1 + F.floor(F.col("size") / SHINGLES_PER_LEAD)).select("a", "b")
    joined = groups.select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    all_links = stored(joined.union(similar_pairs(met_enough, texts)), "set_links", FILTER_BEFORE_JOIN)
    components = connected_components(all_links).withColumnRenamed("node", "set_id")
    named = same.join(components, "set_id", "left").select(*whole, F.coalesce("component", "set_id").alias("component_id"))
    return found.join(named, whole, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that are near duplicates of one with a lesser id.

    Where ids repeat, rows are told apart by a number of their own, so that none goes or
    stays for the text of another.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    rows = stored(docs.withColumn("_row_number", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(rows, "_row_number").withColumnRenamed("doc_id", "_row_number")
    members = rows.select("_row_number", "doc_id").join(groups, "_row_number")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row_number"))["_row_number"].alias("_row_number"))
    return rows.join(kept, "_row_number", "left_semi").select(*docs.columns)
