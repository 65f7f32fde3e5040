"""Join documents whose sets of word n-grams are nearly equal.

The n-gram sets are stored in prefix trees under a global order.  A set is
compared with a whole tree at once: sets that begin alike share one partial
overlap, and a subtree is left as soon as the n-grams still to come can't
make up the wanted similarity, or once all its sets are known to be linked.

To spread the work, the order is drawn at random several times.  Under each
order a tree splits by its leading n-grams, and a task gets whole branches.
Two sets of similarity 0.8 share the two leading n-grams of an order with
chance 0.64, so the chance that no order brings them together is below
0.36 ** 20, about one in a billion for a pair at the very limit.

The first orders settle nearly all groups.  Later ones only look at branches
that still hold sets of different components.  Equal sets count as one.

A branch that is too full for a task is split by further leading n-grams.
That links most of a large group at little cost but separates similar sets
too.  So if it leaves several components, the branch's sets meet again by
their rarest n-grams, of which any two similar sets share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import mix, shingles, slices, word_hashes
from tallyspark.llm.staging import staged
from tallyspark.operators.components import connected_components

WORDS = 5
SIMILAR = 80        # per cent
ORDERS = 20
FIRST_ORDERS = 3
BRANCH_GRAMS = 4_000_000  # n-grams a task holds at once: 32 MB, and several times that to look them up
DEPTHS = 4          # how often a full branch can be split
TREE_GRAMS = 4_000_000  # n-grams looked up at once: several sets go through a small tree together
COUNTERS = 1 << 20  # for the frequencies of n-grams: those that share a counter count as equally rare
RUN = 64            # n-grams of a node at most: after each, a subtree can be left

_random = np.random.default_rng(77)
_FACTORS = _random.integers(1, 2**63, ORDERS * 2 ** DEPTHS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text."""
    for first, last, data, at in slices(column):
        hashes, _, _, word_at = word_hashes(data, at)
        grams, gram_at = shingles(hashes, word_at, words)
        for i in range(last - first):
            held = np.sort(grams[gram_at[i]:gram_at[i + 1]])
            yield first + i, held[np.concatenate([[True], held[1:] != held[:-1]])] if len(held) else held


def _leading(held: np.ndarray, order: int, depth: int) -> int:
    """Key of the branch of ``order`` that holds the set, ``2 ** depth`` n-grams deep."""
    key = np.uint64(order + 1)
    for factor in _FACTORS[order * 2 ** DEPTHS:order * 2 ** DEPTHS + 2 ** depth]:
        lowest = (held * factor).min()
        key = mix(np.array([key * np.uint64(31) + lowest]))[0]
    return int(key.astype(np.int64))


def _signatures(words: int):
    """Size, identity and branch keys of every document's set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = _FACTORS.reshape(ORDERS, -1)[:, :2].ravel()
        salt = np.arange(1, ORDERS + 1, dtype=np.uint64)
        for batch in batches:
            sizes, sets, keys = [], [], []
            for _, held in gram_sets(batch.column(1), words):
                sizes.append(len(held))
                if not len(held):
                    sets.append(None)
                    keys.append([])
                    continue
                sets.append(np.array([held.sum(), mix(held).sum()], np.uint64).tobytes())
                lowest = np.fromiter(((held * f).min() for f in lead), np.uint64, len(lead)).reshape(ORDERS, 2)
                keys.append(mix(mix(lowest[:, 0] + salt) * np.uint64(31) + lowest[:, 1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "text_hash", "size", "set", "branches"])
    return sign


class PrefixTree:
    """Distinct sets under one global order, one node per run of n-grams that the same sets share.

    The sets lie sorted, so those below a node are neighbours, and a node's
    n-grams are read from the first of them.  Nodes are numbered level by
    level: the children of one node follow each other.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.at = np.cumsum(self.sizes) - self.sizes
        vocabulary, grams = np.unique(np.concatenate(sets), return_inverse=True)
        self.grams, self.n_grams = grams.astype(np.int64), len(vocabulary)
        common = np.zeros(len(sets), np.int64)  # n-grams a set shares with the one before
        for i in range(1, len(sets)):
            n = min(len(sets[i - 1]), len(sets[i]))
            apart = sets[i - 1][:n] != sets[i][:n]
            common[i] = apart.argmax() if apart.any() else n
        tops = [*np.flatnonzero(common == 0).tolist(), len(sets)]
        nodes = [(first, last, 0) for first, last in zip(tops, tops[1:])]
        ends, children, members = [], [], []
        for first, last, begin in nodes:  # grows while it is read
            end = min(begin + RUN, int(common[first + 1:last].min() if last - first > 1 else self.sizes[first]))
            cuts = [first, *(np.flatnonzero(common[first + 1:last] == end) + first + 1).tolist(), last]
            whole = int(self.sizes[first] == end)  # the first set ends here
            ends.append(end)
            members.append(first if whole else -1)
            children.append((len(nodes), len(cuts) - 1 - whole))
            nodes.extend((a, b, end) for a, b in zip(cuts[whole:], cuts[whole + 1:]))
        self.first, self.last, self.begin = np.array(nodes).T
        self.end, self.member, (self.child, self.n_children) = np.array(ends), np.array(members), np.array(children).T
        self.n_tops = len(tops) - 1
        below = np.stack([self.first, self.last], axis=1).ravel()
        self.fewest = self._below(np.minimum, self.sizes, below)
        self.most = self._below(np.maximum, self.sizes, below)
        self.mark_linked(np.arange(len(sets)))

    @staticmethod
    def _below(best, values: np.ndarray, below: np.ndarray) -> np.ndarray:
        return best.reduceat(np.append(values, values[-1]), below)[::2]

    def mark_linked(self, component: np.ndarray) -> None:
        """Note each set's component; subtrees of one component are left out for its sets."""
        below = np.stack([self.first, self.last], axis=1).ravel()
        low = self._below(np.minimum, component, below)
        self.component, self.one = component, np.where(low == self._below(np.maximum, component, below), low, -1)

    def similar(self, sets: np.ndarray, per_cent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``sets`` (neighbours) and a later, similar set, if not known to be linked."""
        size, width = self.sizes[sets], self.n_grams
        mine = self.grams[self.at[sets[0]]:self.at[sets[-1]] + size[-1]] + np.repeat(np.arange(len(sets)) * width, size)
        start = np.cumsum(size) - size
        held = np.zeros(len(sets) * width, bool)
        held[mine] = True
        who, node = np.repeat(np.arange(len(sets)), self.n_tops), np.tile(np.arange(self.n_tops), len(sets))
        overlap = passed = np.zeros(len(node), np.int64)
        found = [(who[:0], who[:0])]
        while len(node):
            left = np.minimum(self.most[node] - self.begin[node], size[who] - passed)
            stay = ((100 + per_cent) * (overlap + left) >= per_cent * (size[who] + self.fewest[node])) \
                & (self.last[node] > sets[who] + 1) & (self.one[node] != self.component[sets[who]])
            who, node, overlap = who[stay], node[stay], overlap[stay]
            if not len(node):
                break
            begin, end, at = self.begin[node], self.end[node], self.at[self.first[node]]
            grams, run = _ranges(at + begin, end - begin)
            asked = self.grams[grams] + np.repeat(who * width, end - begin)
            overlap = overlap + np.add.reduceat(held[asked], run, dtype=np.int64)
            passed = np.searchsorted(mine, self.grams[at + end - 1] + who * width, "right") - start[who]
            member = self.member[node]
            hit = (100 * overlap >= per_cent * (size[who] + end - overlap)) & (member > sets[who])
            found.append((sets[who[hit]], member[hit]))
            n = self.n_children[node]
            node, who, overlap, passed = _ranges(self.child[node], n)[0], *(np.repeat(x, n) for x in (who, overlap, passed))
        return tuple(map(np.concatenate, zip(*found)))


def _ranges(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``start`` and hold ``n`` each, and where each range begins among them."""
    at = np.cumsum(n) - n
    return np.repeat(start - at, n) + np.arange(n.sum()), at


def link_sets(sets: list[np.ndarray], per_cent: int) -> list[int]:
    """For each of the distinct, sorted sets one that stands for its component."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
    tree = PrefixTree([sets[i] for i in order])
    parent = np.arange(len(sets))
    at_once = min(100, TREE_GRAMS // len(tree.grams) + 1)
    for first in range(0, len(sets) - 1, at_once):
        links = tree.similar(np.arange(first, min(first + at_once, len(sets))), per_cent)
        for one, other in zip(*(x.tolist() for x in links)):
            a, b = _top(parent, one), _top(parent, other)
            parent[max(a, b)] = min(a, b)
        if len(links[0]):
            while (parent != parent[parent]).any():
                parent = parent[parent]
            tree.mark_linked(parent.copy())
    found = [0] * len(sets)
    for k, i in enumerate(order):
        found[i] = order[_top(parent, k)]
    return found


def _top(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return int(i)


def _join_branches(per_cent: int):
    """Link the sets of each branch; branches arrive sorted, one after the other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, names, sets = None, [], []

        def links() -> pa.RecordBatch:
            first = link_sets(sets, per_cent)
            hit = [i for i, f in enumerate(first) if f != i]
            return pa.RecordBatch.from_arrays([pa.array([names[i] for i in hit], pa.binary()),
                                               pa.array([names[first[i]] for i in hit], pa.binary())], ["set", "with"])
        for batch in batches:
            for key, name, grams in zip(*(batch.column(c) for c in ("branch", "set", "grams"))):
                if key.as_py() != branch:
                    if len(sets) > 1:
                        yield links()
                    branch, names, sets = key.as_py(), [], []
                names.append(name.as_py())
                sets.append(np.frombuffer(grams.as_py(), np.uint64))
        if len(sets) > 1:
            yield links()
    return join


def _split_full(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Give the sets of branches that are too full for a task a longer, narrower key."""
    for depth in range(2, DEPTHS + 1):
        full = members.groupBy("branch").agg(F.sum("size").alias("grams")).where(F.col("grams") > BRANCH_GRAMS)
        if full.isEmpty():
            return members
        full = staged(full.select("branch", F.lit(True).alias("full")), "full")

        def rekey(batches: Iterator[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = [_leading(np.frombuffer(g.as_py(), np.uint64), o.as_py(), depth)
                        for o, g in zip(batch.column("order"), batch.column("grams"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), *(batch.column(c) for c in ("order", "set", "size"))],
                    ["branch", "order", "set", "size"])
        marked = members.join(full, "branch", "left")
        narrow = marked.where("full").join(sets, "set").select("order", "set", "size", "grams") \
            .mapInArrow(rekey, "branch bigint, order int, set binary, size bigint")
        members = staged(marked.where("full is null").drop("full").unionByName(narrow), "branches")
    return members


def _by_rarest(crowd: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """Branches in which every two similar sets of ``crowd(set, size, component)`` meet, if not known to be linked.

    Similar sets of n n-grams share at least ``per_cent`` of them, so under any
    one order they share one of the first n - (per_cent of n) + 1.  With the
    rarest first, few other sets have it too.
    """
    crowd = crowd.join(sets, "set")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for grams in batch.column(0):
                np.add.at(total, (np.frombuffer(grams.as_py(), np.uint64) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["counter", "n"])
    counted = crowd.select("grams").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for grams in batch.column(3):
                held = np.frombuffer(grams.as_py(), np.uint64)
                order = np.lexsort((held, often[(held % np.uint64(COUNTERS)).astype(np.int64)]))
                keys.append(held[order[:len(held) * (100 - per_cent) // 100 + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in range(3)), pa.array(keys, pa.list_(pa.int64()))],
                                             ["set", "size", "component", "branches"])
    keyed = staged(crowd.select("set", "size", "component", "grams").mapInArrow(
        rarest, "set binary, size bigint, component binary, branches array<bigint>"), "rarest")
    return _dealt(keyed.select("set", "size", "component", F.explode("branches").alias("branch")))


def _dealt(members: DataFrame) -> DataFrame:
    """Deal branches of several components out to tasks, so that only sets of one component may fail to meet.

    A full branch is cut into parts, and every two parts meet in a task.  The
    parts of its largest component needn't meet each other.
    """
    half = BRANCH_GRAMS / 2
    plan = members.groupBy("branch", "component").agg(F.sum("size").alias("grams")) \
        .groupBy("branch").agg(F.count(F.lit(1)).alias("n"), F.sum("grams").alias("grams"), F.max(F.struct("grams", "component")).alias("main")) \
        .where("n > 1").withColumn("full", F.col("grams") > BRANCH_GRAMS).select(
            "branch", F.when(F.col("full"), F.col("main.component")).alias("main"),
            F.when(F.col("full"), F.ceil(F.col("main.grams") / half)).otherwise(0).alias("mains"),
            F.when(F.col("full"), F.ceil((F.col("grams") - F.col("main.grams")) / half)).otherwise(1).alias("others"))
    drawn, is_main = F.xxhash64("set"), F.col("component").eqNullSafe(F.col("main"))
    every = F.col("mains") + F.col("others") - 1
    return members.join(plan, "branch") \
        .withColumn("part", F.when(is_main, F.expr("pmod(xxhash64(set), greatest(mains, 1))")).otherwise(F.col("mains") + F.pmod(drawn, "others"))) \
        .withColumn("with", F.explode(F.sequence(F.when(is_main, F.col("mains")).otherwise(F.lit(0).cast("bigint")), every))) \
        .select(F.xxhash64("branch", F.least("part", "with"), F.greatest("part", "with")).alias("branch"), "set")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    per_cent: int = SIMILAR) -> DataFrame:
    """One row per document: the size of its n-gram set and its component.

    Two documents are linked if their sets of distinct ``words``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of ``per_cent`` or more; a
    component is all that links reach, named ``component_id`` after its
    smallest id.  A text of fewer words is one shingle.  Null and blank texts
    have no shingle and stand alone.  Rows that repeat an id share a component
    if their texts do; rows without an id keep their component's name.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    signed = staged(docs.select(F.col(id_col).alias("id"), text_col, F.xxhash64(text_col)).mapInArrow(
        _signatures(words), f"id {kind}, text_hash bigint, size bigint, set binary, branches array<bigint>"), "signatures")
    distinct = staged(signed.where("set is not null").groupBy("set").agg(
        F.first("size").alias("size"), F.first("branches").alias("branches"),
        F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "text_hash")).alias("from")), "distinct-sets")
    spread = distinct.select("set", "size", F.posexplode("branches").alias("order", "branch"))
    crowded = spread.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("branch")
    members = staged(spread.join(crowded, "branch"), "branches")

    # Equal sets have one text to stand for them: that of the set's smallest id, if any has one.
    wanted = members.select("set").distinct().join(distinct.select("set", "from"), "set") \
        .select(F.col("from.id").alias("from_id"), F.col("from.text_hash").alias("from_hash"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [h for _, h in gram_sets(batch.column(0), words) if len(h)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.array([h.sum(), mix(h).sum()], np.uint64).tobytes() for h in held], pa.binary()),
                 pa.array([h.tobytes() for h in held], pa.binary())], ["set", "grams"])
    texts = docs.select(F.col(id_col).alias("id"), text_col, F.xxhash64(text_col).alias("text_hash")) \
        .join(wanted, F.col("id").eqNullSafe(F.col("from_id")) & (F.col("text_hash") == F.col("from_hash")), "left_semi")
    sets = staged(texts.select(text_col).mapInArrow(build, "set binary, grams binary").dropDuplicates(["set"]), "sets")

    links, component = None, members.select("set", F.col("set").alias("component")).distinct()
    for orders in (F.col("order") < FIRST_ORDERS, F.col("order") >= FIRST_ORDERS, None):
        now = (members if orders is None else members.where(orders)).join(component, "set", "left") \
            .withColumn("component", F.coalesce("component", "set"))
        mixed = now.groupBy("branch").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.sum("size").alias("grams")) \
            .where("a != b")
        if orders is None:
            crowd = staged(now.join(mixed.where(F.col("grams") > BRANCH_GRAMS).select("branch"), "branch")
                           .select("set", "size", "component").distinct(), "crowd")
            if crowd.isEmpty():
                break
            now = _by_rarest(crowd, sets, per_cent)
        else:
            now = _split_full(staged(now.join(mixed.select("branch"), "branch").drop("component"), "open-branches"), sets)
        found = now.select("branch", "set").join(sets, "set").repartition("branch").sortWithinPartitions("branch") \
            .select("branch", "set", "grams").mapInArrow(_join_branches(per_cent), "set binary, with binary")
        found = staged(found, "links")
        links = found if links is None else links.unionByName(found)
        ends = links.select(F.explode(F.array("set", "with")).alias("set"), F.col("with").alias("key"))
        component = connected_components(ends, "set", "key")
    named = signed.select("id", "size", "set").join(component, "set", "left") \
        .withColumn("component", F.coalesce("component", "set"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
