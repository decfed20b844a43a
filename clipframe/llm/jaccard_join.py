"""Near duplicates by an exact Jaccard join on word n-grams.

Two sets with a Jaccard similarity of t or more share an element among the
first few of each, if both are sorted alike and rare elements come first.  The
join looks for such shared elements in steps that each leave less to do:

1. Documents with the same set are one class; classes with the same prefix and
   size are one group.
2. An element of one group only cannot be shared.  Groups with too many such
   elements are dropped, and pairs are held against what remains of both.  For
   this, half as many elements again are looked at as the prefix has.
3. In each bucket (the groups that share an element) every member is compared
   with the one that has the fewest elements of its own, the likely original.
   Links found make components.
4. Only members outside the original's component are compared with the rest of
   their bucket, so the many copies of one text are never all paired, and no
   link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.llm.components import connected_components
from clipframe.llm.frames import small_batches, stored
from clipframe.llm.hash_filter import key_filter, may_contain
from clipframe.llm.words import LOWER, NOT_SPACE, mix, ngram_hashes, run_hashes, runs, text_slices

WORDS = 3
PERCENT = 90
STAGE_WORDS = 5  # to clean a corpus, near duplicates have 80 % of five-word shingles in common
STAGE_PERCENT = 80
LOAD_BITS = 16
SHORT = np.uint64(24)  # bits of an element left out in the first count


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams.  A text
    with fewer words has one, of all its words; one without words has none."""
    for s in text_slices(texts):
        s = s._replace(data=LOWER[s.data])
        starts, ends, first = runs(s, NOT_SPACE)
        each = run_hashes(s.data, starts, ends)
        grams = ngram_hashes(each, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield ngram_hashes(each[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0]


def element_loads(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """How often elements occur over all ``docs(doc_id, text)``, summed into
    2**16 counters by their hash.  Frequent elements stand out however large
    the corpus is, and that is all the sort order needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(1 << LOAD_BITS, np.int64)
        for b in batches:
            held, size = [], 0
            for x in shingle_sets(b.column(0), words):
                held.append(x)
                size += len(x)
                if size > 1 << 20:
                    loads += np.bincount((np.concatenate(held) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), minlength=len(loads))
                    held, size = [], 0
            if size:
                loads += np.bincount((np.concatenate(held) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), minlength=len(loads))
        at = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(loads[at])], ["at", "n"])

    got = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    loads = np.zeros(1 << LOAD_BITS, np.int64)
    loads[got.column("at").to_numpy()] = got.column("n").to_numpy()
    return loads


def prefix_size(n: int, percent: int) -> int:
    """How many of a set's first elements must hold a common one."""
    return (100 - percent) * n // 100 + 1


def list_size(n: int, percent: int) -> int:
    """How many of a set's first elements are looked at: those of the prefix and
    half as many more, rounded up.  Rounded down, short sets that link could
    seem to have too many elements of their own."""
    return -(-3 * prefix_size(n, percent) // 2)


def signatures(docs: DataFrame, loads: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: a number of its own (``row``), a
    hash of its text (``content``), the size ``n`` of its set, two sums that
    tell sets apart, its ``rarest`` elements (those of the prefix, and half as
    many more), a hash of these (``start``), and the last one's place in the
    order of all elements (``end``)."""
    ranks = np.empty(len(loads), np.uint64)
    ranks[np.argsort(loads, kind="stable")] = np.arange(len(loads), dtype=np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        down, low = np.uint64(64 - LOAD_BITS), np.uint64((1 << 64 - LOAD_BITS) - 1)
        for b in small_batches(batches):
            n, one, two, start, end, rarest = [], [], [], [], [], []
            for x in shingle_sets(b.column(1), words):
                h = mix(x)
                order = shared.value[(x >> down).astype(np.int64)] << down | x & low
                x = x[(first := np.argsort(order))[:list_size(len(x), percent)]]
                end.append(int(order[first[len(x) - 1]]) - (1 << 63) if len(x) else 0)
                n.append(len(h))
                one.append(signed_sum(h))
                two.append(signed_sum(h * h))
                start.append(signed_sum(mix(x) * np.arange(1, 2 * len(x), 2, dtype=np.uint64)))
                rarest.append(x.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(n))), b.column(0), b.column(2), *(pa.array(x, pa.int64()) for x in (n, one, two, start, end)),
                 pa.array(rarest, pa.list_(pa.int64()))], ["row", "doc_id", "content", "n", "one", "two", "start", "end", "rarest"])
            row += len(n)

    return docs.select("doc_id", "text", content_hash()).mapInArrow(
        run, "row long, doc_id long, content long, n long, one long, two long, start long, end long, rarest array<long>")


def signed_sum(hashes: np.ndarray) -> int:
    return int(hashes.sum(dtype=np.uint64).view(np.int64))


def enough(percent: int, common: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many common elements link."""
    return 100 * common >= percent * (a + b - common)


def linked_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: ``doc_id``, ``content`` (a hash of
    its text), the size ``n`` of its set, its ``component``, and ``component_id``,
    the smallest doc_id there.  Rows without words have neither of the last two."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(signatures(docs, element_loads(docs, words), words, percent), "signatures")
    same = ["n", "one", "two"]
    classes = stored(rows.where("n > 0").groupBy(*same).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least"), F.any_value("start").alias("start")), "classes")
    links = find_links(docs, classes, shared_elements(rows, classes, percent), words, percent)
    found = connected_components(links)
    named = classes.select(*same, "node", "least").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named, "named")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(*same, "component", "component_id")
    return rows.select("doc_id", "content", *same).join(named, same, "left").select("doc_id", "content", "n", "component", "component_id")


def link_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` for
    every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Texts that are null or have no words link with nothing.  Rows
    that repeat a doc_id are kept, each with its own text's links.
    """
    return linked_rows(docs, words, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = STAGE_WORDS, percent: int = STAGE_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document
    with the smallest doc_id stays, once.  Texts without words all stay, and so
    do rows without doc_id.  Different texts may share a doc_id, so a document
    is told by its id and its text."""
    key = ["doc_id", "content"]
    found = linked_rows(docs, words, percent).where("n > 0 and doc_id is not null")
    found = stored(found.groupBy("component", *key).agg(F.count("*").alias("times")), "members")
    first = found.groupBy("component").agg(F.min(F.struct(*key)).alias("first"))
    gone = found.join(first, "component").where(F.struct(*key) != F.col("first")).select(*key)
    rows = docs.select("doc_id", content_hash().alias("content"), F.struct("*").alias("row"))  # whatever its columns are called
    rest = rows.join(gone, key, "left_anti")
    again = found.where("times > 1").select(*key)
    once = rest.join(again, key, "left_semi").dropDuplicates(key)
    return rest.join(again, key, "left_anti").unionByName(once).select("row.*")


def content_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def find_links(docs: DataFrame, classes: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that together reach the same
    components as all links do."""
    sets = class_sets(docs, classes.join(index.select("node").distinct(), "node").select("node", "least", "n", "one"), words)
    # Elements that only one list has can be in the other set beyond its list's
    # end.  So they count for the list that ends first, and only places for the other.
    most = lambda x, y: F.least(f"{x}.after", f"{y}.left")
    can = lambda x, y: enough(percent, F.when(F.col(f"{x}.end") < F.col(f"{y}.end"), most(x, y)).otherwise(most(y, x)),
                              F.col(f"{x}.n"), F.col(f"{y}.n"))

    # The member with the fewest elements of its own stands for each bucket.
    first = index.groupBy("element").agg(F.min(F.struct(
        (F.col("n") - F.col("common")).alias("own"), "node", "n", "after", "left", "end")).alias("y"))
    pairs = index.alias("x").join(first, "element").where(F.col("x.node") != F.col("y.node")).where(can("x", "y"))
    stars = stored(verified(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent), "stars")

    # Everything outside that member's component meets the whole bucket.
    component = connected_components(stars)
    placed = index.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = first.select("element", F.col("y.node").alias("node")).join(component, "node", "left").select(
        "element", F.coalesce("component", "node").alias("head"))
    placed = stored(placed.join(heads, "element"), "placed")
    others = placed.where("component != head")
    pairs = others.alias("x").join(placed.alias("y"), F.col("x.element") == F.col("y.element")).where(
        (F.col("x.component") != F.col("y.component")) & can("x", "y")
        & ((F.col("y.component") == F.col("y.head")) | (F.col("x.node") < F.col("y.node"))))
    return stars.unionByName(verified(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent))


def shared_elements(rows: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The prefix elements that may link classes: ``element``, ``node``, the
    set's size ``n``, how many of its elements others can have (``common``), how
    many a set can have that shares this one first (``after``), how many there
    are from this one on (``left``), and where the set's list ends (``end``)."""
    groups = stored(rows.where("n > 0").groupBy("n", "start").agg(
        F.min("row").alias("group"), F.any_value("end").alias("end"), F.min_by("row", "one").alias("least"), F.max_by("row", "one").alias("most"),
        F.when(F.min("one") == F.max("one"), 1).otherwise(2).alias("members")), "groups")
    often = lambda index, of: index.groupBy(of).agg(F.sum("members").alias("times")).where("times > 1").select(of)
    # One row of each group gives its list, which is read where it was written.
    # Of groups with several sets two are counted, so that these find each other.
    # The filter lets some other rows through; these go in the join with the groups.
    broadcast = rows.sparkSession.sparkContext.broadcast
    counted = groups.select(F.explode(F.when(F.col("members") > 1, F.array("group", "least", "most")).otherwise(F.array("group"))).alias("row"))
    one = broadcast(key_filter(counted, F.xxhash64("row")))
    lists = rows.select("row", "n", "rarest", F.xxhash64("row"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            b = b.filter(pa.array(may_contain(one.value, b.column(3).to_numpy().view(np.uint64))))
            short = (b.column(2).flatten().to_numpy().view(np.uint64) >> SHORT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(short)], ["short"])

    # Counted by a part of their bits: a chance match only keeps an element for the exact count below.
    shared = stored(often(lists.mapInArrow(count, "short long").withColumn("members", F.lit(1)), "short"), "shared")
    keys = broadcast(key_filter(shared, F.col("short")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            b = b.filter(pa.array(may_contain(one.value, b.column(3).to_numpy().view(np.uint64))))
            elements, ends = b.column(2).flatten().to_numpy(), b.column(2).value_lengths().to_numpy()
            of = np.repeat(np.arange(len(ends)), ends)
            place = np.arange(len(of)) - np.repeat(np.cumsum(ends) - ends, ends)
            short = elements.view(np.uint64) >> SHORT
            at = np.flatnonzero(may_contain(keys.value, short))
            rest = b.select(["row", "n"]).take(pa.array(of[at]))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(ends[of[at]].astype(np.int64)), pa.array(place[at]), pa.array(elements[at]), pa.array(short[at].astype(np.int64))],
                ["group", "n", "all", "place", "element", "short"])

    index = lists.mapInArrow(run, "group long, n long, all long, place long, element long, short long")
    index = index.join(shared, "short").drop("short").join(groups.select("group", "members"), "group")
    shared = None
    for _ in range(2):  # dropping groups leaves more elements to a single one
        index = stored(index if shared is None else index.join(shared, "element"), "elements")
        kept = (index.groupBy("group").agg((F.first("n") - F.first("all") + F.count("*")).alias("common"), F.first("n").alias("size"))
                .where(100 * F.col("common") >= percent * F.col("size")).select("group", "common"))
        index = index.drop("common").join(kept, "group")
        shared = often(index, "element")
    members = classes.select("node", "n", "start").join(groups.select("n", "start", "group", "end"), ["n", "start"]).select("group", "node", "end")
    earlier = F.row_number().over(Window.partitionBy("group").orderBy("place")) - 1  # a text's own elements
    index = index.withColumns({"after": F.col("common") - earlier, "left": F.col("n") - F.col("place")}).where(100 * F.col("place") < (100 - percent) * F.col("n") + 100)
    index = stored(index.join(members, "group").select("element", "node", "n", "common", "after", "left", "end"), "index")
    one.destroy()
    keys.destroy()
    return index


def class_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``node``, ``n`` and the whole set of each of ``classes``, from the text
    of a document that has it."""
    keys = docs.sparkSession.sparkContext.broadcast(key_filter(classes, F.xxhash64("least")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            b = b.filter(pa.array(may_contain(keys.value, b.column(2).to_numpy().view(np.uint64))))
            sets = list(shingle_sets(b.column(1), words))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([signed_sum(mix(x)) for x in sets], pa.int64()),
                 pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["least", "n", "one", "elements"])

    found = docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(run, "least long, n long, one long, elements array<long>")
    # Repeated rows have the same set.
    sets = stored(found.join(classes, ["least", "n", "one"]).select("node", "n", "elements").dropDuplicates(["node"]), "sets")
    keys.destroy()
    return sets


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose whole sets link."""
    of = lambda k: sets.select(F.col("node").alias(k), F.col("n").alias(f"n{k}"), F.col("elements").alias(f"e{k}"))
    # Stored, as a few pairs can then go to the sets instead of the sets to them.
    return stored(pairs.distinct(), "pairs").join(of("a"), "a").join(of("b"), "b").where(
        enough(percent, F.size(F.array_intersect("ea", "eb")), F.col("na"), F.col("nb"))).select("a", "b")
