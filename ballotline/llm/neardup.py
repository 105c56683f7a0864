"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole sets.

A document is the set of its distinct word shingles.  The sketch deals the
hashes of a set into buckets and keeps each bucket's smallest hash in 16 bits:
the number of its leading zeros and the bits after them.  Runs of registers
(bands) that agree propose pairs; the share of equal registers, less what
equal 16 bits by chance, estimates their similarity; and every link is
confirmed on the full sets.

Documents with equal sets are handled as one.  A group of near copies may hold
any share of the documents, so pairs are never listed within one:

1. in small bands all pairs are proposed, in large ones each document with the
   band's smallest id; the strongest proposal of each document is checked first,
2. then the other proposals, if they would still join two components,
3. and in large bands all documents that are in different components by then
   are compared block by block: with the members of the component that holds
   most of the band, and with one another.

So every pair that shares a band is either compared or in one component already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import flag_possible, id_and_text, map_batches, stored, with_group_facts, with_group_parts

BAND = 5
BANDS = 40
REGISTERS = BAND * BANDS
MANTISSA_BITS = 10
# Two different minima share their octave about one time in three.
CHANCE_EQUAL = 2.0**-MANTISSA_BITS / 3
SMALL_BAND = 24
BLOCK = 64
COLUMNS_AT_ONCE = 1 << 16
# Sketches may miss the true similarity by so many standard deviations.
SLACK = 5
BYTES_AT_ONCE = 1 << 20

BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PROBES = np.random.default_rng(5).integers(0, REGISTERS, (64, REGISTERS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A to Z in lower case.
    A text with fewer words is one shingle; without any its set is empty.
    """
    sets: list[np.ndarray] = []
    batch, size = [], 0
    for i, text in enumerate(texts):
        batch.append(text.encode())
        size += len(batch[-1]) + 1
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            sets += sets_of(batch, words)
            batch, size = [], 0
    return sets


def sets_of(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    borders = np.flatnonzero(np.diff(SPACES[data].astype(np.int8)))
    starts, stops = borders[::2] + 1, borders[1::2] + 1
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    # A word's hash is a polynomial in its bytes, taken from running sums.
    sums = np.append(np.uint64(0), np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64))
    hashes = mix((sums[stops] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts])
    firsts = np.cumsum([1] + [len(t) + 1 for t in texts])
    at = np.searchsorted(starts, firsts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words if len(runs) else 0):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(runs)]
    runs = mix(runs)
    found = []
    for begin, end in zip(at[:-1], at[1:]):
        if end - begin >= words:
            found.append(np.unique(runs[begin : end - words + 1]))
        elif end > begin:
            whole = int(end - begin)
            for h in hashes[begin:end].tolist():
                whole = (whole * 0xD6E8FEB86659FD93 + h) % (1 << 64)
            found.append(mix(np.array([whole], np.uint64)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty.

    Buckets without a shingle borrow from others in a fixed order, so that
    small sets fill all registers too.
    """
    bucket, value = (shingles % np.uint64(REGISTERS)).astype(np.int64), shingles >> np.uint64(8)
    least = np.zeros(REGISTERS, np.uint64)
    least[bucket[::-1]] = value[::-1]  # shingles are sorted: the smallest is written last
    full = np.zeros(REGISTERS, bool)
    full[bucket] = True
    part, exponent = np.frexp(least.astype(np.float64))
    codes = (56 - exponent << MANTISSA_BITS | np.clip((part * 2 - 1) * (1 << MANTISSA_BITS), 0, None).astype(np.int64)).astype("<u2")
    empty, turn, source = np.flatnonzero(~full), 0, full.copy()
    while len(empty):
        lender = (PROBES[turn % len(PROBES), empty] + turn // len(PROBES)) % REGISTERS
        good = source[lender]
        codes[empty[good]] = codes[lender[good]]
        empty, turn = empty[~good], turn + 1
    return codes


def similarity(equal_registers: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the share of equal registers."""
    return (equal_registers - CHANCE_EQUAL) / (1 - CHANCE_EQUAL)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and its ``sketch`` (both null for an empty set)."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            digests = [int(mix(np.array([x.sum(dtype=np.uint64), len(x)], np.uint64)).view(np.int64)[0]) if len(x) else None for x in sets]
            second = [int(np.bitwise_xor.reduce(mix(x)).view(np.int64)) if len(x) else None for x in sets]
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests, pa.int64()),
                    pa.array(second, pa.int64()), pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "digest2", "sketch"],
            )

        return work

    return map_batches(docs, make, "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, sketch binary")


def keys_of(sketches: list[bytes]) -> np.ndarray:
    """The key of every band of each sketch, one row per sketch."""
    codes = np.frombuffer(b"".join(sketches), "<u2").reshape(-1, BANDS, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), codes.shape[:2]).copy()
    for k in range(BAND):
        keys = mix(keys * np.uint64(BASE) + codes[:, :, k])
    return keys.view(np.int64)


def band_keys(classes: DataFrame) -> DataFrame:
    """A row for every band that documents share: ``key``, ``id`` and the band's size ``n`` and smallest id ``first``."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keys = keys_of(batch.column("sketch").to_pylist())
            return pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids, BANDS))], ["key", "id"])

        return work

    bands = map_batches(classes.select("id", "sketch"), make, "key bigint, id bigint")
    return with_group_facts(bands, ["key"], F.col("id"), {"first": (F.min, F.col("id"))}, "n > 1")


def proposals(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` and how many bands propose them."""
    stars = shared.where((F.col("n") > SMALL_BAND) & (F.col("id") != F.col("first"))).select(
        F.col("first").alias("a"), F.col("id").alias("b")
    )
    members = shared.where(F.col("n") <= SMALL_BAND).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    later = lambda x, i: F.transform(F.slice("ids", i + 2, SMALL_BAND), lambda y: F.struct(x.alias("a"), y.alias("b")))
    pairs = members.select(F.explode(F.flatten(F.transform("ids", later))).alias("p")).select("p.a", "p.b")
    return stars.unionByName(pairs).groupBy("a", "b").agg(F.count("*").alias("shared"))


class Likeness:
    """Whether two documents are linked: first by their sketches, then by their sets."""

    def __init__(self, percent: int):
        self.percent = percent

    def promising(self, one: bytes, others: bytes, shingles: bytes) -> np.ndarray:
        """Which of several sketches may belong to sets linked to the one with these shingles.

        A small set fills many registers with the same few hashes, so it counts
        as having no more registers than shingles.
        """
        equal = np.frombuffer(others, "<u2").reshape(-1, REGISTERS) == np.frombuffer(one, "<u2")
        share, drawn = self.percent / 100, min(REGISTERS, len(shingles) // 8)
        return similarity(equal.mean(axis=1)) >= share - SLACK * (share * (1 - share) / drawn) ** 0.5

    def linked(self, one: bytes, other: bytes) -> bool:
        x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        return self.enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))

    def enough(self, both, n, m):
        """Whether sets of ``n`` and ``m`` shingles with ``both`` in common are linked."""
        return 100 * both >= self.percent * (n + m - both)


def confirm(pairs: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs that are linked; ``members`` has each document's sketch and set."""
    one, other = (members.select(*[F.col(c).alias(f"{c}_{end}") for c in members.columns]) for end in "ab")

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "set_a", "set_b")))
            good = [bool(likeness.promising(p, q, x)[0]) and likeness.linked(x, y) for p, q, x, y in values]
            return batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        return work

    joined = pairs.select("a", "b").join(one, F.col("a") == F.col("id_a")).join(other, F.col("b") == F.col("id_b"))
    return map_batches(joined.drop("id_a", "id_b"), make, "a bigint, b bigint")


def roots(parents: DataFrame) -> DataFrame:
    """The tree of every document: ``id`` and ``component``, the id of the tree's root.

    ``parents`` names one smaller id ``a`` for each ``b``.  Every round doubles
    the steps that all documents have climbed.
    """
    trees = stored(parents.select(F.col("b").alias("id"), F.col("a").alias("component")), "trees")
    while True:
        above = trees.select(F.col("id").alias("component"), F.col("component").alias("higher"))
        climbed = stored(trees.join(above, "component", "left").select("id", "component", "higher"), "trees")
        if climbed.where("higher is not null").isEmpty():
            tops = trees.select("component").distinct()
            return trees.unionByName(tops.select(F.col("component").alias("id"), "component"))
        trees = climbed.select("id", F.coalesce("higher", "component").alias("component"))


def components(links: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Connected components: ``id`` and ``component``, the smallest id reachable.

    ``groups`` are components found before, which the links add to.  Every
    round hangs each component below its smallest neighbour, if that is
    smaller, and keeps the links between the trees that arise.  Documents
    without links have no row.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    while True:
        if groups is not None:
            between = across(links, groups).select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b"))
            links = stored(between.distinct(), "links")
            if links.isEmpty():
                return groups
        found = roots(links.groupBy("b").agg(F.min("a").alias("a")))
        if groups is not None:
            moved = found.select(F.col("id").alias("component"), F.col("component").alias("lower"))
            found = groups.join(moved, "component", "left").select("id", F.coalesce("lower", "component").alias("component")).unionByName(
                found.join(groups, "id", "left_anti")
            )
        groups = stored(found, "components")


def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs between different components, with these as ``ca`` and ``cb``; a single document is its own."""
    for end in ("a", "b"):
        named = groups.select(F.col("id").alias(end), F.col("component").alias(f"c{end}"))
        pairs = pairs.join(named, end, "left").withColumn(f"c{end}", F.coalesce(f"c{end}", end))
    return pairs.where("ca != cb")


def in_blocks(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Documents of each component with their sketches and sets, about ``BLOCK`` to a row."""
    sized = with_group_facts(rows, ["component"], F.col("id"), {})
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).cast("int").alias("block")
    return (
        sized.select("component", "id", block).join(members, "id").groupBy("component", "block")
        .agg(F.collect_list(F.struct("id", "sketch", "set")).alias(name)).drop("block")
    )


def against_members(outside: DataFrame, groups: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """Links between documents and components they aren't in (``id``, ``component``).

    Blocks of such documents meet blocks of members.  One link of a document
    to a block is enough to join it to the component.
    """
    wanted = groups.join(outside.select("component").distinct(), "component", "left_semi")
    blocks = in_blocks(outside.distinct(), members, "outside").join(in_blocks(wanted, members, "inside"), "component")

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            a, b = [], []
            for outer, inner in zip(batch.column("outside"), batch.column("inside")):
                inner = inner.as_py()
                table = b"".join(x["sketch"] for x in inner)
                for one in outer.as_py():
                    near = np.flatnonzero(likeness.promising(one["sketch"], table, one["set"]))
                    found = next((inner[i]["id"] for i in near if likeness.linked(one["set"], inner[i]["set"])), None)
                    if found is not None:
                        a.append(min(one["id"], found))
                        b.append(max(one["id"], found))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        return work

    return map_batches(blocks.select("outside", "inside"), make, "a bigint, b bigint", batch_rows=8)


def in_common(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of some sets shares with each of others."""
    (row, value), (other_row, other_value) = (
        (np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)) for sets in (some, others)
    )
    shared = np.intersect1d(value, other_value)
    counts = np.zeros((len(some), len(others)), np.int64)

    def table(n: int, row: np.ndarray, value: np.ndarray, columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(columns, value), len(columns) - 1)
        held = columns[at] == value
        found = np.zeros((n, len(columns)), np.float32)
        found[row[held], at[held]] = 1
        return found

    for begin in range(0, len(shared), COLUMNS_AT_ONCE):
        columns = shared[begin : begin + COLUMNS_AT_ONCE]
        counts += (table(len(some), row, value, columns) @ table(len(others), other_row, other_value, columns).T).astype(np.int64)
    return counts


def within_bands(rows: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """Links between components whose documents share a band (``key``, ``id``, ``component``).

    Blocks of a band's documents meet each other.  Two documents may share many
    bands; they are compared in the first of them.
    """
    ends = {"low": (F.min, F.col("component")), "high": (F.max, F.col("component"))}
    sized = with_group_facts(rows, ["key"], F.col("id"), ends, "low != high")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).cast("int").alias("block")
    blocks = stored(
        sized.select("key", "id", "component", block).join(members, "id").groupBy("key", "block")
        .agg(F.collect_list(F.struct("id", "component", "sketch", "set")).alias("docs")),
        "blocks",
    )
    others = blocks.select("key", F.col("block").alias("other_block"), F.col("docs").alias("others"))

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            links = [np.zeros((0, 2), np.int64)]
            for key, *sides in zip(*(batch.column(c) for c in ("key", "docs", "others"))):
                docs, others = ({c: [x[c] for x in side.as_py()] for c in ("component", "sketch", "set")} for side in sides)
                component, other = np.array(docs["component"]), np.array(others["component"])
                keys, other_keys = keys_of(docs["sketch"]), keys_of(others["sketch"])
                band = int(np.flatnonzero(keys[0] == key.as_py())[0])
                earlier = (keys[:, None, :band] == other_keys[None, :, :band]).any(axis=2)
                table = b"".join(others["sketch"])
                open_pairs = (component[:, None] != other) & ~earlier
                for i in np.flatnonzero(open_pairs.any(axis=1)):
                    open_pairs[i] &= likeness.promising(docs["sketch"][i], table, docs["set"][i])
                some, rest = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
                if len(some):
                    sets, other_sets = ([np.frombuffer(x["set"][i], np.uint64) for i in at] for x, at in ((docs, some), (others, rest)))
                    sizes, other_sizes = (np.array(list(map(len, x))) for x in (sets, other_sets))
                    linked = likeness.enough(in_common(sets, other_sets), sizes[:, None], other_sizes)
                    i, j = np.nonzero(linked & open_pairs[np.ix_(some, rest)])
                    links.append(np.sort(np.stack([component[some[i]], other[rest[j]]], axis=1), axis=1))
            a, b = np.unique(np.concatenate(links), axis=0).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        return work

    met = blocks.join(others, "key").where("block <= other_block").select("key", "docs", "others")
    return map_batches(met, make, "a bigint, b bigint", batch_rows=8)


def within_large_bands(shared: DataFrame, groups: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """All links that large bands still hold between different components."""
    component = F.coalesce("component", "id").alias("component")
    part = F.pmod(F.xxhash64("id"), F.lit(BLOCK)).cast("int").alias("_part")
    large = shared.where(F.col("n") > SMALL_BAND).select("key", "id").join(groups, "id", "left").select("key", "id", component, part)
    held = large.groupBy("key", "component").agg(F.count("*").alias("held"))
    bands = held.groupBy("key").agg(F.max(F.struct("held", "component")).alias("most"), F.count("*").alias("components"))
    by_part = large.select("key", "_part").distinct().join(bands.where("components > 1"), "key")
    # A component with many documents of a band isn't compared with itself.
    big, apart = F.col("most.held") > BLOCK, F.col("component") != F.col("most.component")
    rows = stored(large.join(by_part, ["key", "_part"]).where(~big | apart).select("key", "id", "component", "most"), "mixed-bands")
    outside = rows.where(big & apart).select("id", F.col("most.component").alias("component"))
    among = rows.select("key", "id", "component")
    return against_members(outside, groups, members, likeness).unionByName(within_bands(among, members, likeness))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent``.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (it is that document).  One row per
    input row with an integer id; rows that repeat an id share its component.
    Null and empty texts, and those of white space only, are linked with
    nothing.  Rows with a null id are kept, with a null component.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    all_rows = stored(sketches(texts, words), "sketches")
    filled = all_rows.where("sketch is not null and doc_id is not null")
    # The digests name a class of equal sets; its smallest id stands for it.
    same = ["digest", "digest2", "n_shingles"]
    classes = stored(
        filled.groupBy(*same).agg(F.min(F.struct("doc_id", "sketch")).alias("m")).select(*same, F.col("m.doc_id").alias("id"), "m.sketch"),
        "classes",
    )
    shared = stored(band_keys(classes), "shared-bands")
    pairs = stored(proposals(shared), "proposals")
    ends = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()

    def sets():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = shingle_sets(batch.column("text").to_pylist(), words)
            some = pa.array([len(x) > 0 for x in found])
            columns = [pa.array([f(x) if len(x) else None for x in found], pa.binary()) for f in (lambda x: sketch(x).tobytes(), np.ndarray.tobytes)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["id", "sketch", "set"]).filter(some)

        return work

    # Only documents with a proposal need their sets, so only these are moved.
    needed = flag_possible(texts, F.col("doc_id"), ends, "_needed").where("_needed").select("doc_id", "text")
    members = stored(map_batches(needed, sets, "id bigint, sketch binary, set binary").join(ends, F.col("id") == F.col("a"), "left_semi").dropDuplicates(["id"]), "sets")
    likeness = Likeness(percent)

    best = F.max(F.struct("shared", F.col("a").alias("a"), F.col("b").alias("b")))
    strongest = pairs.groupBy("b").agg(best.alias("p")).select("p.a", "p.b")
    links = stored(confirm(strongest, members, likeness), "links-1")
    groups = components(links)

    apart = across(pairs.join(strongest, ["a", "b"], "left_anti"), groups)
    groups = components(stored(confirm(apart, members, likeness), "links-2"), groups)
    groups = components(stored(within_large_bands(shared, groups, members, likeness), "links-3"), groups)

    named = classes.drop("sketch").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("class_component"))
    ids = with_group_parts(all_rows.drop("sketch"), named, same)
    component = F.coalesce("class_component", "doc_id")
    return ids.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
