"""Groups of documents whose word n-grams overlap: an exact set-similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from churnmart.llm.components import connected_components
from churnmart.llm.frames import add_columns, read_table, spread_lookup
from churnmart.llm.words import SLICE_BYTES, HashIndex, byte_classes, hashed_words, mix, run_hashes, text_slices
from churnmart.session import materialize

SHINGLE_WORDS = 3
#: Least intersection in percent of the union.
PERCENT = 90
#: At most this many shingles are known as common; each is in more than a 2**20th of all prefix entries.
MOST_COMMON = 1 << 20
#: A shingle in fewer prefixes than this is never common.
LEAST_COMMON = 32
#: Index entries that are compared in one go, unless more of one list are of similar size; sets of one group held in memory.
LIST_ROWS, BLOCK_SETS = 50_000, 2_000
#: Shingles of one group that are held in memory at once.
BLOCK_SHINGLES = 1_000_000
PIVOTS = 16
#: From about this size on, single shingles and bucket counts no longer tell sets apart, and sections are indexed instead.
LONG_SET = 1_000
#: Buckets of hash values whose shingles are counted, modulo 256, for each set.
BUCKETS = 32


def document_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; one for the whole text if it has fewer words."""
    for low, high, hashes, starts in hashed_words(column, byte_classes(punctuation=False)):
        runs = run_hashes(hashes, size)
        for a, b in zip(starts[:-1], starts[1:]):
            yield np.unique(runs[a:b - size + 1]) if b - a >= size else run_hashes(hashes[a:b], max(1, b - a))


def prefix_length(n: int, percent: int) -> int:
    """Two sets that overlap enough share one of this many first shingles, in any one order of all shingles."""
    return n - -(-n * percent // 100) + 1 if n else 0


def _band_width(percent: int) -> float:
    return math.log(100 / percent) + 0.001


def _band(n: int, percent: int) -> int:
    """Sets that overlap enough are of the same band of sizes or of two neighbouring ones."""
    return int(math.log(max(n, 1)) // _band_width(percent))


def is_long(n: int, percent: int) -> bool:
    return _band(n, percent) >= _band(LONG_SET, percent)


def sections(s: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the sections that the range of hash values is cut into for sets of ``band`` and the next band.

    Also the least number of them that any set which overlaps enough has too.

    There are more sections than places in which two such sets that overlap
    enough can differ, so they have whole sections in common. Empty sections
    would tie unrelated sets. They are left out of sets that have at most
    ``spare`` of them, as then one of the common sections is not empty.
    """
    largest = math.exp((band + 1) * _band_width(percent)) * (1 + 100 / percent)
    places = int(largest * (100 - percent) / (100 + percent)) + 1
    spare = places // 8
    count = places + spare + 1
    section = ((s >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    cuts = np.searchsorted(section, np.arange(count + 1, dtype=np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(mix(s), dtype=np.uint64))
    hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32)))
    filled = cuts[1:] > cuts[:-1]
    empty = int(count - filled.sum())
    # At least spare + 1 sections are equal. A set with more empty ones may meet one that leaves its own out.
    return (hashes[filled], spare + 1 - empty) if empty <= spare else (hashes, 1)


def _name(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def common_shingles(docs: DataFrame, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in many documents, with the logarithm of how many.

    Counted over all documents, in the part of each that its lowest hashes
    make up. They go last in the order of shingles, so index lists stay short
    where many documents share a passage. Long sets are indexed by sections,
    so they are not counted.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [s[:prefix_length(len(s), percent)] for s in document_sets(batch.column(0), size)
                     if not is_long(len(s), percent)]
            keys, times = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.empty(0, np.uint64),) * 2
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(times.astype(np.int64))], ["k", "c"])

    counts = materialize(docs.select("text").mapInArrow(counted, "k long, c long").groupBy("k").agg(
        F.sum("c").alias("c")).where(F.col("c") >= 2), "shingle-counts")
    least = max(LEAST_COMMON, (counts.agg(F.sum("c")).first()[0] or 0) // MOST_COMMON)
    found = counts.where(F.col("c") > least).toPandas()
    return found.k.to_numpy(np.int64).view(np.uint64), np.log2(found.c.to_numpy(float)).astype(np.uint64)


def sketch_documents(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    """doc_id, the name and size of its set, what it is indexed by, and how many shingles each bucket has.

    A set is indexed by its first shingles. A long one is indexed by its
    sections instead, as its own size band and the band below cut them; below
    the lowest such band, that means by first shingles. Only sets up to that
    lowest band have bucket counts. ``least`` has the length of the first of
    these two parts, and how many entries of each part a similar set shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, levels = shared.value
        index, lowest_long = HashIndex(keys), _band(LONG_SET, percent)

        def first_shingles(s: np.ndarray) -> np.ndarray:
            at = index.find(s)
            order = np.where(at >= 0, levels[at], 0) if len(keys) else np.zeros(len(s), np.uint64)
            return s[np.argsort(order, kind="stable")][:prefix_length(len(s), percent)]

        def long_tokens(s: np.ndarray) -> tuple[np.ndarray, list[int]]:
            band = _band(len(s), percent)
            below, shared_below = (first_shingles(s), 0) if band == lowest_long else sections(s, band - 1, percent)
            own, shared_own = sections(s, band, percent)
            return np.concatenate([below, own]), [len(below), shared_below, shared_own]

        for batch in batches:
            names, sizes, prefixes, leasts, maps = [], [], [], [], []
            for s in document_sets(batch.column(1), size):
                first, least = long_tokens(s) if is_long(len(s), percent) else (first_shingles(s), None)
                counts = np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=BUCKETS)
                names.append(_name(s) if len(s) else None)
                sizes.append(len(s))
                prefixes.append(first.view(np.int64))
                leasts.append(least)
                maps.append(counts.astype(np.uint8).tobytes() if _band(len(s), percent) <= lowest_long else None)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(prefixes, pa.list_(pa.int64())), pa.array(leasts, pa.list_(pa.int32())),
                                   pa.array(maps, pa.binary())], ["doc_id", "name", "n", "prefix", "least", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, name long, n long, prefix array<long>, least array<int>, buckets binary")


def name_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, and the name and size of its set."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_name(s) if len(s) else None, len(s)) for s in document_sets(batch.column(1), size)]
            names, sizes = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "name", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(named, "doc_id long, name long, n long")


def without_lone_sections(sets: DataFrame) -> DataFrame:
    """``sets`` without the sections of long sets that share too few of them with all others to be similar to any.

    Long texts that only quote the same passages have a few small sections in
    common. Those would tie thousands of them into one cluster.
    """
    sizes = F.col("least")[0]
    parts = F.array(F.struct(F.lit(0).alias("part"), F.slice("prefix", F.lit(1), sizes).alias("tokens")),
                    F.struct(F.lit(1).alias("part"), F.slice("prefix", sizes + 1, F.size("prefix")).alias("tokens")))
    entries = sets.where("least is not null").select("name", F.inline(parts)).select("name", "part", F.explode("tokens").alias("token"))
    lone = (entries.groupBy("token").agg(F.count("*").alias("sets"), F.min("name").alias("name"), F.min("part").alias("part"))
            .where("sets = 1").groupBy("name").agg(F.count_if(F.col("part") == 0).alias("below"), F.count_if(F.col("part") == 1).alias("own")))
    enough = lambda part, size, least: F.when(size - F.coalesce(part, F.lit(0)) >= F.col("least")[least], size).otherwise(0).cast("int")
    below, own = enough(F.col("below"), sizes, 1), enough(F.col("own"), F.size("prefix") - sizes, 2)
    kept = F.concat(F.slice("prefix", F.lit(1), below), F.slice("prefix", sizes + 1, own))
    cleaned = sets.where("least is not null").join(lone, "name", "left").withColumn("prefix", kept).drop("below", "own")
    return sets.where("least is null").unionByName(cleaned).drop("least")


def may_match(n: np.ndarray, at: np.ndarray, buckets: np.ndarray, a, b, percent: int) -> np.ndarray:
    """Whether entries a and b of an index list can belong to sets that overlap enough.

    By size, by how much of both sets is left from the shared shingle on, and by
    the bucket counts, unless one has none (``at`` is -1): sets that differ in d
    shingles have counts that differ by at most d in all.
    """
    total = n[a] + n[b]
    need = -(-total * percent // (100 + percent))
    left = np.minimum(n[a] - at[a], n[b] - at[b])
    apart = buckets[a] - buckets[b]
    differ = np.minimum(apart, -apart).sum(axis=-1, dtype=np.int64)
    uncounted = (at[a] < 0) | (at[b] < 0)
    return (np.minimum(n[a], n[b]) >= need) & (left >= need) & (uncounted | (differ <= total - 2 * need))


def _list_links(token, name, n, at, buckets, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect, within each list, all entries that may match; rows by token, then n."""
    cuts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    lengths = np.diff(np.append(cuts, len(token)))
    links = []
    small = np.repeat(lengths <= 32, lengths)
    left = np.repeat(cuts + lengths, lengths) - np.arange(len(token)) - 1  # later entries of the same list
    rows = np.flatnonzero(small & (left > 0))
    step = 1
    while len(rows):
        # Lists go by size: once the next entry is too large, all later ones are and the rest is skipped.
        rows = rows[(left[rows] >= step)]
        rows = rows[n[rows] * 100 >= n[rows + step] * percent]
        good = rows[may_match(n, at, buckets, rows, rows + step, percent)] if len(rows) else rows
        links.append((name[good], name[good + step]))
        step += 1
    for cut, length in zip(cuts[lengths > 32], lengths[lengths > 32]):
        sizes, free = n[cut:cut + length], np.ones(length, bool)
        for start in range(length):
            queue = [start] if free[start] else []
            free[start] = False
            while queue:
                a = queue.pop()
                low = np.searchsorted(sizes, -(-sizes[a] * percent // 100))
                high = np.searchsorted(sizes, sizes[a] * 100 // percent, "right")
                near = low + np.flatnonzero(free[low:high])
                near = near[may_match(n, at, buckets, cut + a, cut + near, percent)] if len(near) else near
                free[near] = False
                queue.extend(near.tolist())
                links.append((np.full(len(near), name[cut + a]), name[cut + near]))
    return links


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets that may overlap enough, from the index lists of their first shingles."""
    entries = sets.select("name", "n", "buckets", F.posexplode("prefix").alias("at", "token")).withColumns({
        "at": F.when(F.col("buckets").isNull(), -1).when(F.col("at") > F.col("n") - F.ceil(F.col("n") * percent / 100), 0)
        .otherwise(F.col("at")),  # sections follow the first shingles and have no place among them
        "buckets": F.coalesce("buckets", F.lit(bytes(BUCKETS)))})
    dealt = entries.repartition("token").sortWithinPartitions("token", "n").select("token", "name", "n", "at", "buckets")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, enough = [], 0, LIST_ROWS

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, rows, enough
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            token, name, n, at = (table.column(i).to_numpy().astype(np.int64) for i in range(4))
            buckets = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint8).reshape(-1, BUCKETS)
            # The last list goes on in the next batch. If it is the only one, its entries are compared now, and those
            # that are large enough to match later ones are kept for these.
            cut = keep = len(token) if last else int(np.searchsorted(token, token[-1]))
            if cut == 0:
                cut, keep = len(token), int(np.searchsorted(n, -(-n[-1] * percent // 100)))
            pairs = _list_links(token[:cut], name[:cut], n[:cut], at[:cut], buckets[:cut], percent)
            a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            both = both[:, both[0] != both[1]]
            yield pa.record_batch([pa.array(both[0]), pa.array(both[1])], ["a", "b"])
            rest = table.slice(keep)
            held, rows = (rest.to_batches(), rest.num_rows) if rest.num_rows else ([], 0)
            enough = max(LIST_ROWS, 2 * rows)  # so that kept entries are not compared again for every batch

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= enough:
                yield from flush(False)
        yield from flush(True)
        pa.default_memory_pool().release_unused()  # the process lives on and would keep it for later tasks

    return dealt.mapInArrow(linked, "a long, b long").distinct()


def exact_links(names: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``sets`` that overlap enough, each checked exactly.

    The first set of a component is counted against all others through the
    lists of its elements. Every further one is so similar to a set whose
    counts are known that only the lists of the elements in which the two
    differ are read.
    """
    m, n = len(sets), np.array([len(s) for s in sets])
    element = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    own = np.split(element, np.cumsum(n)[:-1])
    order = np.argsort(element, kind="stable")
    owners = np.repeat(np.arange(m, dtype=np.int32), n)[order]
    starts = np.searchsorted(element[order], np.arange(element.max() + 2))

    def counted(elements: np.ndarray) -> np.ndarray:
        lists = [owners[starts[e]:starts[e + 1]] for e in elements]
        return np.bincount(np.concatenate(lists), minlength=m) if lists else np.zeros(m, np.int64)

    free, links = np.ones(m, bool), []
    for start in range(m):
        if not free[start]:
            continue
        free[start] = False
        queue = [(start, None, None)]
        while queue and free.any():
            a, like, known = queue.pop()
            if known is None:
                shared = counted(own[a])
            else:
                shared = (known + counted(np.setdiff1d(own[a], own[like], assume_unique=True))
                          - counted(np.setdiff1d(own[like], own[a], assume_unique=True)))
            near = np.flatnonzero(free & (100 * shared >= percent * (n + n[a] - shared)))
            free[near] = False
            links += [(a, b) for b in near]
            queue += [(b, a, shared) for b in near]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return names[a], names[b]


def _verified(grouped: DataFrame, percent: int) -> DataFrame:
    """Exact links within each group (cluster, band, part, piece) of sets."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("name").sort_values("name")
        a, b = exact_links(rows.name.to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["elements"]], percent)
        return pd.DataFrame({"a": a, "b": b})

    return grouped.select("cluster", "band", "part", "piece", "name", "elements").groupBy(
        "cluster", "band", "part", "piece").applyInPandas(linked, "a long, b long")


def size_band(n: Column, percent: int) -> Column:
    """_band as a column."""
    return F.floor(F.log(n) / _band_width(percent))


def verify_clusters(clusters: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Exact links that connect what overlaps enough within each cluster of candidates.

    ``clusters`` has cluster, name and n, ``members`` the elements of each
    name. A cluster of more than BLOCK_SETS sets or BLOCK_SHINGLES shingles is
    dealt over parts that share a few pivots; nearly all sets of a large
    cluster hang together through those. The sets that do not are then
    compared with all sets of the cluster that are of similar size. Elements
    are joined by name alone, so a large cluster never meets in one task.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    dealt_to = lambda parts, seed: F.pmod(F.xxhash64("name", F.lit(seed)), parts).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("sets"), blocks.alias("parts"))
    named = spread_lookup(clusters.select("cluster", "name", "n"), sizes, "cluster", "sets", clusters.count())
    dealt = materialize(named.withColumns({
        "band": F.lit(0).cast("long"), "part": dealt_to("parts", 0), "piece": F.lit(0)}).join(members, "name"), "clusters")
    large = dealt.where("parts > 1")
    chosen = large.groupBy("cluster", F.pmod("name", F.lit(PIVOTS)).alias("p")).agg(F.min("name").alias("name"))
    pivots = large.join(chosen.select("name"), "name", "semi").withColumn("part", each("parts"))
    links = materialize(_verified(dealt.unionByName(pivots), percent), "set-links")
    if large.isEmpty():
        return links
    found = connected_components(links)
    named = large.select("cluster", "name", "n", size_band(F.col("n"), percent).alias("band"))
    placed = named.join(found, named["name"] == found["node"], "left").withColumn(
        "component", F.coalesce("component", "name"))
    main = placed.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", "count").alias("main"))
    apart = materialize(placed.join(main, "cluster").where("component != main").select(
        "cluster", "name", "n", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band")), "apart")
    grid = materialize(apart.groupBy("cluster", "band").agg(blocks.alias("pieces")).join(
        named.groupBy("cluster", "band").agg(blocks.alias("parts")), ["cluster", "band"]), "set-blocks")
    every = named.join(grid, ["cluster", "band"]).withColumn("part", dealt_to("parts", 0)).withColumn(
        "piece", each("pieces"))
    others = apart.join(grid, ["cluster", "band"]).withColumn("piece", dealt_to("pieces", 1)).withColumn(
        "part", each("parts"))
    compared = every.drop("pieces", "parts").unionByName(others.drop("pieces", "parts"))
    return links.unionByName(_verified(compared.join(large.select("name", "elements"), "name"), percent))


def group_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with n_shingles, component_id, and the names of their set and component.

    A text's set holds its distinct runs of ``size`` words (A-Z lower-cased);
    a shorter text is one run. Two texts are linked when their intersection is
    at least ``percent`` percent of their union. component_id is the smallest
    doc_id that can be reached over links. Null, empty and blank texts have no
    set and no link; their component is their own doc_id. Null ids are never
    the smallest. Equal sets are joined once, so copies cost one row each.
    """
    docs = docs.select("doc_id", "text")
    # Sketches are made again for the sets: written for every copy of a text, they would take more room than all else.
    rows = materialize(name_sets(docs, size), "names")
    sketches = sketch_documents(docs, common_shingles(docs, size, percent), size, percent)
    sets = materialize(sketches.where("n > 0").groupBy("name").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("prefix").alias("prefix"), F.first("least").alias("least"), F.first("buckets").alias("buckets")), "sets")
    clusters = connected_components(candidate_links(without_lone_sections(sets), percent)).select(
        F.col("node").alias("name"), F.col("component").alias("cluster"))
    clusters = materialize(clusters.join(sets.select("name", "first_doc", "n"), "name"), "candidates")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in text_slices(batch.column(0), SLICE_BYTES):
                texts = batch.column(0).slice(first, last - first)
                found = [(_name(s), s.tobytes()) for s in document_sets(texts, size) if len(s)]
                names, elements = zip(*found) if found else ((), ())
                yield pa.record_batch([pa.array(names, pa.int64()), pa.array(elements, pa.binary())], ["name", "elements"])

    no_id = F.lit(-1 << 63)
    wanted = clusters.select(F.coalesce("first_doc", no_id).alias("_doc")).distinct()
    texts = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), no_id)).join(wanted, "_doc", "semi")
    members = texts.select("text").mapInArrow(with_sets, "name long, elements binary").groupBy("name").agg(
        F.first("elements").alias("elements"))
    found = materialize(connected_components(verify_clusters(clusters, members, percent)), "components")
    named = sets.select("name", "copies", "first_doc").join(found, F.col("name") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "name"))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = materialize(named.join(smallest, "component").select("name", "copies", "component", "component_id"), "labels")
    return spread_lookup(rows.select("doc_id", "name", F.col("n").alias("n_shingles")), labels, "name", "copies",
                         rows.count()).withColumn("component_id", F.when(F.col("name").isNull(), F.col("doc_id"))
                                                  .otherwise(F.col("component_id")))


def join_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs``, as group_similar finds them."""
    return group_similar(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar texts: one with the group's smallest doc_id.

    Documents without words are similar to none, so all of them stay.
    """
    found = group_similar(docs.select("doc_id", "text"), size, percent)
    leads = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("name").isNotNull())
    leads = leads.groupBy("component").agg(F.min("name").alias("_lead"), F.first("doc_id").alias("_id"))
    named = add_columns(docs, "text", "_name long", lambda c: [pa.array(
        [_name(s) if len(s) else None for s in document_sets(c, size)], pa.int64())])
    # The join and the window go by one key, so that the texts are shuffled once.
    wordless = F.col("_name").isNull()
    rows = named.withColumn("_key", F.when(wordless, F.monotonically_increasing_id()).otherwise(F.xxhash64("_name", "doc_id")))
    leads = leads.select("_lead", "_id", F.xxhash64("_lead", F.col("_id").cast(docs.schema["doc_id"].dataType)).alias("_key"))
    copy = F.row_number().over(Window.partitionBy("_key", "_name", "doc_id").orderBy(F.lit(0)))
    leading = (F.col("_name") == F.col("_lead")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return rows.join(leads, "_key", "left").where(wordless | leading).withColumn("_copy", copy).where(
        wordless | (F.col("_copy") == 1)).select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of ``documents``: the size of its shingle set and the group of similar texts it belongs to."""
    return join_similar(read_table(spark, folder, "documents"))
