"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Every document becomes the set of its distinct five-word shingles (64-bit hashes).
   Documents with equal sets form one class and are compared once.
2. A sketch has one value per bin. Round after round, each shingle is hashed to a bin, and
   a bin keeps the smallest (round, hash). After as many rounds as there are bins, round
   `bins + i` sends every shingle to bin i, so that every bin fills. Two sketches agree in
   a bin with a probability equal to the Jaccard similarity, and the share of equal bins
   concentrates as with independent hash functions.
3. Classes that agree in all bins of a band are candidates. 51 bands of 5 bins miss a pair
   at similarity 0.75 about once in a million.
4. In each bucket, all members are first compared with the one with the smallest id. That
   joins nearly all copies of a text at the cost of one comparison each. What is left are
   buckets with several components, mostly of documents that share a long passage. There,
   tasks hold blocks of sketches against each other, and only documents with a partner in
   another component whose sketch comes close to the threshold go on. The margin is over
   five standard deviations of the estimate. The same blocks then meet again with the full
   sets of these documents, and return only links that join two components.
5. Comparisons use the full shingle sets, made again from the texts of candidates only.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.components import connected_components
from topicflow.llm.texts import NOT_SPACE, checkpointed, find_words, map_batches, mix, text_slices

BINS, BAND = 256, 5
_BLOCK, _BLOCK_SHINGLES = 1024, 1 << 22
_PLACES = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROUNDS = np.random.default_rng(11).integers(0, 2**63, 2 * BINS, dtype=np.uint64)


def shingle_sets(column: pa.Array, width: int = 5):
    """Yield (row, sorted distinct shingle hashes) for every text, in order.

    A text with fewer words than `width`, but not none, has all its words as one shingle.
    """
    for first, data, bounds in text_slices(column):
        words = find_words(data, bounds, NOT_SPACE)
        n = np.bincount(words.row, minlength=len(bounds) - 1)
        starts = np.cumsum(n) - n
        whole = max(0, len(words.hash) - width + 1)
        sums = np.zeros(whole, np.uint64)
        for i in range(width):
            sums += words.hash[i:i + whole] * _PLACES[i]
        sums = mix(sums)
        for row, (at, k) in enumerate(zip(starts.tolist(), n.tolist())):
            if k >= width:
                yield first + row, np.unique(sums[at:at + k - width + 1])
            else:
                short = np.append(words.hash[at:at + k] * _PLACES[:k], _PLACES[width + k])
                yield first + row, mix(short.sum(keepdims=True)) if k else short[:0]


def similarity_sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One 64-bit value per bin of a non-empty set of 64-bit hashes; `bins` is a power of two."""
    sketch = np.full(bins, 2**64 - 1, np.uint64)
    low, at, step = np.uint64(bins - 1), 0, max(1, 4 * bins // len(items))
    while at < bins:
        rounds = np.arange(at, min(at + step, bins), dtype=np.uint64)
        hashes = mix(items[None, :] ^ _ROUNDS[rounds.astype(int)][:, None])
        np.minimum.at(sketch, (hashes & low).ravel().astype(np.intp),
                      (hashes >> np.uint64(10) | rounds[:, None] << np.uint64(54)).ravel())
        if (sketch != 2**64 - 1).all():
            return sketch
        at += step
    for i in np.flatnonzero(sketch == 2**64 - 1):
        sketch[i] = (mix(items ^ _ROUNDS[bins + i]) >> np.uint64(10)).min() | np.uint64(bins + i) << np.uint64(54)
    return sketch


def band_keys(sketch: np.ndarray, band: int = BAND) -> np.ndarray:
    """One hash for each band of `band` bins; bins left over at the end are not used."""
    n = len(sketch) // band
    rows = mix(sketch[:n * band]).reshape(n, band)
    return mix((rows * _PLACES[:band]).sum(axis=1, dtype=np.uint64) + np.arange(n, dtype=np.uint64))


def _long(x) -> np.ndarray:
    return np.asarray(x, np.uint64).view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """For rows (id, text): id, size of the shingle set, two hashes that name the set, band keys,
    and the sketch with one byte per bin."""
    def work(batch):
        ids, sizes, names, keys, sketches = batch.column(0), [], [], [], []
        for _, items in shingle_sets(batch.column(1)):
            sizes.append(len(items))
            names.append((items.sum(dtype=np.uint64), mix(items ^ _ROUNDS[0]).sum(dtype=np.uint64)))
            sketch = similarity_sketch(items) if len(items) else np.zeros(0, np.uint64)
            keys.append(band_keys(sketch))
            sketches.append(mix(sketch).astype(np.uint8).tobytes())
        a, b = _long(names).reshape(-1, 2).T
        ends = np.cumsum([0, *map(len, keys)])
        yield {"id": ids, "size": np.array(sizes, np.int64), "set_a": a.copy(), "set_b": b.copy(),
               "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_long(np.concatenate(keys)))),
               "sketch": pa.array(sketches, pa.binary())}

    return map_batches(docs, work, "id bigint, size bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary")


def _items(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint64)


def _linked(p: np.ndarray, q: np.ndarray, percent: int) -> bool:
    """Whether two sets have 100 * common >= percent * all."""
    if 100 * min(len(p), len(q)) < percent * max(len(p), len(q)):
        return False
    both = np.concatenate((p, q))
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b), those whose full sets are linked."""
    def work(batch):
        keep = [_linked(_items(x), _items(y), percent) for x, y in zip(batch.column("x"), batch.column("y"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"))
    return map_batches(full.select("a", "b", "x", "y"), work, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Columns id, n_shingles, component: the smallest id that links of `percent` % reach.

    One row per row of `docs`; other columns play no part, whatever their names. Texts
    without words (null, empty, white space) have no shingles and link with nothing. Rows
    without id have no component. Rows that repeat an id are one document if their texts
    are equal; ids are expected to name one text. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = checkpointed(sketched(texts))
    classes = checkpointed(
        sketches.where("size > 0 and id is not null").groupBy("set_a", "set_b", "size")
        .agg(F.min(F.struct("id", "bands", "sketch")).alias("one")).select("set_a", "set_b", "size", "one.*"))

    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    members = checkpointed(members.join(shared.drop("n"), "band"))
    first = checkpointed(members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())

    wanted = members.select("id").distinct()
    sets = checkpointed(_sets(texts.join(wanted.hint("shuffle_hash"), "id")))
    links = checkpointed(_similar(first, sets, percent))
    found = connected_components(links)
    more = checkpointed(_links_between(members, found, classes, sets, percent))
    if not more.isEmpty():
        found = connected_components(links.union(more))

    named = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", "size", F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "size", "set_a", "set_b").join(named, ["set_a", "set_b", "size"], "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def _sets(texts: DataFrame) -> DataFrame:
    def work(batch):
        items = [x.tobytes() for _, x in shingle_sets(batch.column("text"))]
        yield {"id": batch.column("id"), "items": pa.array(items, pa.binary())}

    return map_batches(texts.select("id", "text"), work, "id bigint, items binary").dropDuplicates(["id"])


def _links_between(members: DataFrame, found: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components which share a bucket, as far as there are any."""
    placed = checkpointed(members.select("band", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
                          .select("band", "id", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("band")
    inside = checkpointed(placed.join(mixed, "band").join(classes.select("id", "size"), "id"))
    # A bucket is cut into blocks of bounded size, and every two blocks meet in one group.
    blocks = inside.groupBy("band").agg(F.ceil(F.greatest(
        F.count("*") / _BLOCK, F.sum("size") / _BLOCK_SHINGLES)).cast("int").alias("blocks"))
    rows = (inside.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .join(classes.select("id", "bands", "sketch"), "id")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("band", F.least("block", "other").alias("u"), F.greatest("block", "other").alias("v"),
                    "block", "id", "component", "bands", "sketch"))
    share = percent / 100
    least = int(BINS * (share - 5.5 * (share * (1 - share) / BINS) ** 0.5))

    def close(table: pa.Table, key: tuple[pa.Scalar, ...]) -> Iterator[tuple[int, np.ndarray]]:
        """Row numbers: one, and its partners in other components with a similar sketch."""
        band, u, v = (x.as_py() for x in key)
        ids, component, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        right = np.flatnonzero(block == v)
        for i in np.flatnonzero(block == u):
            j = right[(component[right] != component[i]) & ((ids[right] > ids[i]) | (u != v))]
            j = j[(sketches[j] == sketches[i]).sum(axis=1) >= least]
            # A pair counts in the first of its common buckets only.
            yield i, j[bands[i][(bands[j] == bands[i]).argmax(axis=1)] == band]

    def with_partner(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        keep = np.zeros(len(table), bool)
        for i, partners in close(table, key):
            keep[partners] = True
            keep[i] |= len(partners) > 0
        yield from table.filter(pa.array(keep)).to_batches()

    def join_components(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, items = table["id"].to_pylist(), [_items(x) for x in table["items"]]
        _, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        links = []
        for i, partners in close(table, key):
            for j in partners.tolist():
                if group[i] != group[j] and _linked(items[i], items[j], percent):
                    group[group == group[j]] = group[i]
                    links.append((ids[i], ids[j]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])

    near = rows.groupBy("band", "u", "v").applyInArrow(with_partner, rows.schema)
    return near.join(sets, "id").groupBy("band", "u", "v").applyInArrow(join_components, "a bigint, b bigint")
