"""Near-duplicate documents by a blocked sparse product of documents and word n-grams.

Documents with equal sets of n-grams are one row of the incidence matrix. Two rows
are similar if their overlap reaches a share of their union, so each needs a least
overlap that follows from its size. Rows that can't reach theirs are discarded, first
by a part of their n-grams, then by all of them. What is left is multiplied in blocks:
rows that share a rare n-gram come into the same home, a home is cut into units of
bounded size, and a task adds up the overlaps of a unit's rows column by column. It
returns links that join components, never pairs. All bounds are exact.

First every unit is multiplied with itself and with a few hub rows of its home. That
joins most copies, and units of one component needn't meet each other any more. Then
the units that may still hold links between them are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm import wordhash as wh
from estatelens.llm.components import connected_components
from estatelens.llm.staging import staged

#: Words in an n-gram, and the least similarity in percent.
WORDS, PERCENT = 5, 75
#: The first look at a row finds one in so many of the n-grams that similar rows share.
FIRST_LOOK = 8
#: N-grams of a unit, rows that meet all units of their home at once, and how often
#: rows take over the home of a neighbour.
UNIT, HUBS, SPREADS = 1 << 18, 4, 2

#: Bytes of text for each block of columns in the first look: about 2 ** 20 entries.
COLUMN_BLOCK = 12 << 20
#: Bits of the map that tells rows to leave out before a join; Spark's bitmaps hold 2 ** 15 each.
MAP_BITS, BITMAP = 1 << 25, 1 << 15

_LOOKS = pa.schema([("block", pa.int64()), ("batch", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary()), ("contents", pa.binary())])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text, in lower case.

    A text of fewer words has its whole sequence as its one n-gram; a null or
    a text without words has none.
    """
    out = []
    for _, data, at in wh.slices(texts):
        data = wh.lower(data)
        start, end, first = wh.words(data, at)
        word = wh.span_hashes(wh.prefix_hashes(data), start, end)
        hashes, begin = wh.windows(word, first, WORDS)
        edges = np.searchsorted(begin, first)
        for i in range(len(at) - 1):
            own = word[first[i]:first[i + 1]]
            if 0 < len(own) < WORDS:
                out.append(wh.mix(wh.windows(own, np.array([0, len(own)]), len(own))[0] + np.uint64(len(own))))
            else:
                out.append(np.unique(hashes[edges[i]:edges[i + 1]]))
    return out


def least_overlap(n: int) -> int:
    """N-grams that a row of ``n`` shares at least with any similar row."""
    return -(-n * PERCENT // 100)


def first_look(n: int) -> tuple[int, int]:
    """How many n-grams of smallest hash to look at, and how many of them a similar row shares.

    If two rows share m n-grams, the first k of these stand among the first
    n - m + k of either row. The smaller of both rows sets k.
    """
    k = lambda size: -(-least_overlap(size) // FIRST_LOOK)
    return n - least_overlap(n) + k(n), k(least_overlap(n))


def _heads(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    digest = [np.array([x.sum(dtype=np.uint64), wh.mix(x ^ np.uint64(len(x))).sum(dtype=np.uint64)]).tobytes() for x in sets]
    return pa.StructArray.from_arrays(
        [pa.array([len(x) for x in sets], pa.int64()), pa.array(digest, pa.binary()),
         pa.array([first_look(len(x))[1] for x in sets], pa.int64())], names=["n", "digest", "need"])


def _all_grams(texts: pa.Array) -> pa.Array:
    return pa.array([x.view(np.int64) for x in shingle_sets(texts)], pa.list_(pa.int64()))


def _look_blocks(blocks: int):
    """First n-grams of each batch of rows, dealt into blocks of columns.

    An n-gram goes out once a batch. Rows of one batch that share it are known at
    once, and nobody owns it then (-1), so a frequent n-gram never fills a block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first = [x[:first_look(len(x))[0]] for x in shingle_sets(batch.column("text"))]
            grams, owner = np.concatenate(first), np.repeat(np.arange(len(first), dtype=np.int32), [len(x) for x in first])
            del first
            order = np.argsort(grams)
            grams, owner = grams[order], owner[order]
            fresh = np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)]
            alone = fresh & np.concatenate([fresh[1:], [True]])[:len(grams)]
            known, grams, owner = owner[~alone], wh.mix(grams[fresh]), np.where(alone, owner, np.int32(-1))[fresh]
            block = ((grams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            block, grams, owner = block[order], grams[order].astype(np.uint32), owner[order]
            edges = np.flatnonzero(np.diff(block, prepend=-1, append=blocks))
            name = batch.column("row")[0].as_py()
            rows = [(int(block[x]), name, grams[x:y].tobytes(), owner[x:y].tobytes(), None) for x, y in zip(edges[:-1], edges[1:])]
            rows.append((name % blocks, name, b"", known.tobytes(), batch.column("content").to_numpy().tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LOOKS.types)], schema=_LOOKS)

    return run


def _seen_elsewhere(rows: pa.Table) -> pa.Table:
    """Owners of the n-grams that several entries of a block of columns hold, by batch."""
    names, contents = rows["batch"].to_pylist(), rows["contents"].to_pylist()
    grams = [np.frombuffer(x, np.uint32) for x in rows["grams"].to_pylist()]
    owners = [np.frombuffer(x, np.int32) for x in rows["owners"].to_pylist()]
    _, code, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    several, at, out = count[code] > 1, 0, []
    for own, gram in zip(owners, grams):
        out.append((own[several[at:at + len(gram)] & (own >= 0)] if len(gram) else own).tobytes())
        at += len(gram)
    return pa.table({"batch": pa.array(names, pa.int64()), "owners": pa.array(out, pa.binary()), "contents": pa.array(contents, pa.binary())})


def _shared_of_batch(rows: pa.Table) -> pa.Table:
    """How many n-grams each row of a batch shares."""
    content = np.frombuffer(next(x for x in rows["contents"].to_pylist() if x is not None), np.int64)
    shared = np.zeros(len(content), np.int64)
    for own in rows["owners"].to_pylist():
        shared += np.bincount(np.frombuffer(own, np.int32), minlength=len(content))
    some = shared > 0
    return pa.table({"content": pa.array(content[some]), "shared": pa.array(shared[some])})


def shared_first_grams(docs: DataFrame) -> DataFrame:
    """How many of its first n-grams each row of ``docs`` (content, text) shares with others, at least 1.

    Columns are compared by 32 bits within a block, so a count may be too high, never too low.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    looks = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _look_blocks(size // COLUMN_BLOCK + 1), "block bigint, batch bigint, grams binary, owners binary, contents binary")
    return (looks.groupBy("block").applyInArrow(_seen_elsewhere, "batch bigint, owners binary, contents binary")
            .groupBy("batch").applyInArrow(_shared_of_batch, "content bigint, shared bigint"))


def maybe_among(keys: DataFrame, key: Column) -> Column:
    """True where ``key`` is in the one column of ``keys``, and by chance for a few others.

    The map has a fixed size for any number of keys. Rows that it rules out need
    no shuffle before a join with ``keys``.
    """
    place = F.pmod(keys[keys.columns[0]], F.lit(MAP_BITS)) + 1
    maps = (keys.select(F.bitmap_bucket_number(place).alias("map"), F.bitmap_bit_position(place).alias("bit"))
            .repartition("map").groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits = np.zeros((MAP_BITS // BITMAP, BITMAP // 8), np.uint8)
    for row in maps.collect():
        bits[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    def run(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return F.arrow_udf(run, "boolean")(F.pmod(key, F.lit(MAP_BITS)))


def shared_columns(rows: DataFrame) -> DataFrame:
    """The entries of ``rows`` (node, grams) in columns of several rows: ``node``, ``column``, ``rows``."""
    entries = rows.select("node", F.explode("grams").alias("column"))
    return entries.join(entries.groupBy("column").agg(F.count("*").alias("rows")).where("rows > 1"), "column")


def promising_rows(texts: DataFrame) -> DataFrame:
    """Rows that share enough n-grams with others, from ``node`` and ``text``.

    Returns ``node``, ``n``, the shared ``grams`` from rare to frequent, and
    ``rare``: one of these is shared with any similar row.
    """
    sets = staged(texts.select("node", F.arrow_udf(_all_grams, "array<bigint>")("text").alias("grams")))
    need = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    return (shared_columns(sets).groupBy("node").agg(F.array_sort(F.collect_list(F.struct("rows", "column"))).alias("shared"))
            .join(sets.select("node", F.size("grams").alias("n")), "node").where(F.size("shared") >= need)
            .select("node", "n", F.col("shared.column").alias("grams"), F.slice("shared", F.lit(1), F.size("shared") - need + 1).alias("rare")))


def with_homes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``home`` of each row, and the columns in which rows of several homes meet.

    A home is named by a frequent column among the rare ones of a row or of its neighbours.
    """
    columns = staged(rows.select("node", F.explode("rare").alias("c")).select("node", "c.*"))
    home = columns.groupBy("node").agg(F.max(F.struct("rows", "column")).alias("home"))
    for _ in range(SPREADS):
        taken = columns.join(home, "node").groupBy("column").agg(F.max("home").alias("home"))
        home = columns.join(taken, "column").groupBy("node").agg(F.max("home").alias("home"))
    home = staged(home.select("node", F.xxhash64("home").alias("home")))
    meeting = columns.join(home, "node").select("column", "node", "home")
    several = meeting.groupBy("column").agg(F.min("home").alias("x"), F.max("home").alias("y")).where("x <> y")
    return home, staged(meeting.join(several.select("column"), "column"))


def unit_links(node: np.ndarray, n: np.ndarray, component: np.ndarray, visits: np.ndarray, member: np.ndarray,
               at: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between the rows that visit a unit and its members.

    Of all links only those are returned that join two components.
    """
    label = component.copy()
    if (label == label[0]).all():
        return
    _, code = np.unique(grams, return_inverse=True)
    owner = np.repeat(np.arange(len(node)), np.diff(at))
    inside = member[owner]
    rows = owner[inside][np.argsort(code[inside], kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(code[inside], minlength=code.max(initial=0) + 1))])
    for i in np.flatnonzero(visits):
        other = member & (label != label[i]) & (100 * np.minimum(n, n[i]) >= PERCENT * np.maximum(n, n[i]))
        if not other.any():
            continue
        own = code[at[i]:at[i + 1]]
        many = begin[own + 1] - begin[own]
        entries = np.repeat(begin[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        both = np.bincount(rows[entries], minlength=len(node))
        near = np.flatnonzero(other & (both > 0) & (100 * both >= PERCENT * (n + n[i] - both)))
        joined, first = np.unique(label[near], return_index=True)
        yield from ((node[i], node[j]) for j in near[first])
        label[np.isin(label, joined)] = label[i]


def _task_links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("unit").combine_chunks()
    unit, node, n, component = (rows[c].to_numpy() for c in ("unit", "node", "n", "component"))
    visits, member = (rows[c].to_numpy() > 0 for c in ("visits", "member"))
    lists = rows["grams"].chunk(0)
    at, grams = lists.offsets.to_numpy(), lists.values.to_numpy()
    edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1))
    found = []
    for x, y in zip(edges[:-1], edges[1:]):
        found += unit_links(node[x:y], n[x:y], component[x:y], visits[x:y], member[x:y], at[x:y + 1] - at[x], grams[at[x]:at[y]])
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.Table.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_PAIRS)


def links(rows: DataFrame, members: DataFrame, visits: DataFrame) -> DataFrame:
    """Links (a, b) between the ``visits`` to units and the units' ``members``.

    Both give ``node``, ``weight`` and ``unit``. Visitors of a busy unit are dealt
    over several tasks, each of which has all members.
    """
    tasks = visits.groupBy("unit").agg(F.ceil(F.sum("weight") / UNIT).cast("int").alias("tasks"))
    zero, one = F.lit(0), F.lit(1)
    dealt = staged(
        visits.join(tasks, "unit").select("node", "weight", "unit", F.pmod(F.xxhash64("node"), "tasks").cast("int").alias("part"), one.alias("visits"), zero.alias("member"))
        .unionByName(members.join(tasks, "unit").select("node", "weight", "unit", F.explode(F.sequence(zero, F.col("tasks") - 1)).alias("part"), zero.alias("visits"), one.alias("member")))
        .groupBy("node", "unit", "part").agg(F.max("weight").alias("weight"), F.max("visits").alias("visits"), F.max("member").alias("member")))
    total = dealt.agg(F.sum("weight")).first()[0] or 0
    task = F.pmod(F.xxhash64("unit", "part"), F.lit(total // UNIT + 1))
    return staged(dealt.drop("weight").join(rows.select("node", "n", "component", "grams"), "node").withColumn("unit", F.xxhash64("unit", "part"))
                  .withColumn("task", task).groupBy("task").applyInArrow(_task_links, "a bigint, b bigint"))


def _cut(rows: DataFrame, *group: str) -> DataFrame:
    """``rows`` with the number of ``parts`` that each group is cut into, and a ``part``."""
    sizes = rows.groupBy(*group).agg(F.ceil(F.sum("weight") / UNIT).alias("parts"))
    return rows.join(sizes, list(group))


def first_links(rows: DataFrame) -> DataFrame:
    """Links within units, and between the hubs of a home and all its units."""
    cut = staged(_cut(rows.select("node", "home", F.size("grams").alias("weight")), "home")
                 .withColumn("unit", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts"))))
    members = cut.select("node", "weight", "unit")
    large = cut.where("parts > 1")
    hubs = large.groupBy("home").agg(F.array(*[F.min_by(F.struct("node", "weight"), F.xxhash64("node", F.lit(i))) for i in range(HUBS)]).alias("hubs"))
    visits = hubs.join(large.select("home", "unit").distinct(), "home").select("unit", F.explode("hubs").alias("hub")).select("hub.*", "unit")
    return links(rows.withColumn("component", F.col("node")), members, members.unionByName(visits).distinct())


def later_links(rows: DataFrame, meeting: DataFrame) -> DataFrame:
    """Links that the first round can't have seen, from rows with their ``component``.

    Large components have units of their own, so that they needn't meet themselves.
    """
    slim = rows.select("node", "home", "component", F.size("grams").alias("weight"))
    large = _cut(slim, "home").withColumnRenamed("parts", "in_home")
    sizes = large.groupBy("home", "component").agg((F.sum("weight") / UNIT).alias("units"))
    large = large.join(sizes, ["home", "component"]).withColumn("own", F.when(F.col("units") >= 1, F.col("component")))
    part = F.when(F.col("own").isNull(), F.pmod(F.xxhash64("component"), "in_home")).otherwise(F.pmod(F.xxhash64("node"), F.ceil("units")))
    placed = staged(large.withColumn("unit", F.xxhash64("home", F.coalesce("own", F.lit(-1)), part)))
    units = staged(placed.groupBy("home", "unit").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("in_home").alias("in_home")))
    split, other = units.where("in_home > 1"), units.select("home", *[F.col(c).alias(f"other_{c}") for c in ("unit", "low", "high")])
    one_component = (F.col("low") == F.col("other_high")) & (F.col("high") == F.col("other_low"))
    within = (split.join(other, "home").where((F.col("unit") >= F.col("other_unit")) & ~one_component).select("unit", "other_unit")
              .join(placed.select("unit", "node", "weight"), "unit").select("node", "weight", F.col("other_unit").alias("unit")))
    homes = meeting.select("column", F.col("home").alias("other_home")).distinct()
    away = (meeting.join(homes, "column").where("home > other_home").select("node", F.col("other_home").alias("home")).distinct()
            .join(placed.select("node", "weight", "component"), "node").join(units, "home")
            .where((F.col("component") != F.col("low")) | (F.col("component") != F.col("high"))).select("node", "weight", "unit"))
    return links(rows, placed.select("node", "weight", "unit"), staged(within.unionByName(away)))


def near_duplicates(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is named by the smallest id that links reach. Rows without
    words are linked with nothing and keep their own id. Rows with equal texts
    are linked, repeated ids included; null ids name a component only where
    there is no other.
    """
    content = F.xxhash64(docs[text])
    rows = staged(docs.select(docs[doc_id].alias("doc_id"), content.alias("content"),
                              F.arrow_udf(_heads, "struct<n:bigint,digest:binary,need:bigint>")(docs[text]).alias("s"))
                  .select("doc_id", "content", "s.*"))
    nodes = staged(rows.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("content").alias("content"), F.first("need").alias("need"))
        .withColumn("node", F.monotonically_increasing_id()))
    # Copies find each other here, which keeps one row too many at worst, and no n-gram has to be stored.
    seen = shared_first_grams(docs.select(content.alias("content"), docs[text].alias("text"))).groupBy("content").agg(F.sum("shared").alias("shared"))
    wanted = staged(nodes.join(seen, "content").where("shared >= need").select("node", "content"))
    texts = (docs.select(content.alias("content"), docs[text].alias("text")).where(maybe_among(wanted.select("content"), F.col("content")))
             .join(wanted, "content").groupBy("content", "node").agg(F.min("text").alias("text")))
    left = staged(promising_rows(texts))
    homes, meeting = with_homes(left)
    left = left.drop("rare").join(homes, "node")
    found = first_links(left)
    labels = connected_components(found)
    found = found.unionByName(later_links(left.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), meeting))
    labels = connected_components(found)
    named = nodes.select("digest", "node", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("digest", "component_id")
    return (rows.select("doc_id", "n", "digest").join(names, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
