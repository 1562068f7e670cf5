"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Each document is a weighted set of five-word shingles. Improved consistent
weighted sampling draws from it samples that two documents share with a
probability equal to their weighted Jaccard similarity. Documents that share a
band of samples are candidates; the similarity of their whole texts decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.operators.components import connected_components
from tasteflow.llm.text import read_corpus, split_words, whole_text
from tasteflow.session import materialize, new_work_dir

WORDS = 5
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS

#: Shingles are counted under this many hash buckets.
COUNT_BUCKETS = 1 << 17
#: Logarithms of weights are rounded to this step.
STEP = 0.05
#: The weight of a shingle that every document has; one that no other has weighs 1.
LEAST_IDF = 0.8

#: So many bits of each sample are compared before texts are. Of the 64 samples, as many may
#: differ there between candidates. Texts of similarity 0.8 differ in 12 on average and in more
#: than 26 less than once in 20,000 cases.
SAMPLE_BITS = 4
MAX_SAMPLES_APART = 26
#: Documents of each band that the others are compared with in the first rounds, and in every later one.
PIVOTS = (1, 8, 64, 512)

MAX_KNOWN = 500_000
RUN_BYTES = 1 << 20
_MIX = np.random.default_rng(5).integers(1 << 62, size=WORDS + SAMPLES + ROWS, dtype=np.uint64) | np.uint64(1)


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


class Shingler:
    """Distinct shingles of several texts at once, as 48-bit hashes with their counts."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the text, hash and count of every shingle, by text and hash.

        A text of fewer than five words is one shingle; one without words has none.
        """
        words = [split_words(text) for text in texts]
        distinct = set().union(*words)
        if len(self.known) + len(distinct) > MAX_KNOWN:
            self.known = {}
        self.known.update((word, xxhash.xxh3_64_intdigest(word)) for word in distinct.difference(self.known))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths + WORDS) - lengths - WORDS
        codes = np.zeros(int((lengths + WORDS).sum()), np.uint64)
        places = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        codes[places] = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.uint64, len(places))

        windows = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
        starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        hashes = np.zeros(len(starts), np.uint64)
        for place in range(WORDS):
            hashes += codes[starts + place] * _MIX[place]
        owners = np.repeat(np.arange(len(words), dtype=np.uint64), windows)
        keys = np.sort((owners << np.uint64(48)) | (scramble(hashes) >> np.uint64(16)))
        firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        counts = np.diff(np.append(firsts, len(keys)))
        keys = keys[firsts]
        return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def in_runs(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about a megabyte."""
    ends = np.cumsum([0] + [len(text) for text in texts]) // RUN_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends[:-1])) + 1), len(texts)]
    yield from (texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNT_BUCKETS)).astype(np.int64)


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition have a shingle of each bucket."""
    shingler, totals = Shingler(), np.zeros(COUNT_BUCKETS, np.int64)
    for batch in batches:
        for texts in in_runs(batch["text"].cast(pa.binary()).to_pylist()):
            totals += np.bincount(bucket_of(shingler(texts)[1]), minlength=COUNT_BUCKETS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})


def idf_levels(texts: DataFrame) -> np.ndarray:
    """For each bucket the rounded logarithm of its shingles' inverse document frequency.

    Counts cover all documents. What a bucket holds on average is taken off, as
    rare shingles make up that much. The weights span 0.8 to 1: copies of a text
    make its shingles frequent, and a wider span would let the few words in
    which they differ outweigh all that they share.
    """
    n_docs = max(texts.count(), 1)
    rows = texts.mapInArrow(count_shingles, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    share = np.log1p(np.clip(counts - counts.mean(), 0, n_docs)) / np.log1p(n_docs)
    return np.round(np.log(1 - (1 - LEAST_IDF) * share) / STEP).astype(np.int16)


class WeightedSampler:
    """Consistent weighted samples of shingle sets.

    A hash function picks for each shingle one of 65,536 drawn triples (r, c, beta) of the
    sampling scheme; the smallest value over a text's shingles and the hash of the shingle
    that gave it are its sample. Long texts use up the triples, so that values alone would agree.
    As weights come in steps, the values of all triples are tabulated by weight.
    """

    def __init__(self, idf: np.ndarray):
        draw = np.random.default_rng(7)
        self.r = draw.gamma(2, 1, 1 << 16)
        self.log_c = np.log(draw.gamma(2, 1, 1 << 16))
        self.beta = draw.random(1 << 16)
        self.idf = idf
        self.lowest = int(idf.min())
        self.table = np.zeros((0, 1 << 16), np.uint64)

    def levels(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logarithms of the weights in steps. Frequencies count as 1 + log, so that a phrase said
        a hundred times doesn't outweigh the rest of a text."""
        return np.round(np.log1p(np.log(counts)) / STEP).astype(np.int64) + self.idf[bucket_of(hashes)]

    def _values(self, rows: int) -> np.ndarray:
        """The logarithms of the values to minimise, by level above the lowest and triple.

        They are the upper halves of integers in the same order.
        """
        if rows > len(self.table):
            weight = (np.arange(rows)[:, None] + self.lowest) * STEP
            log_y = self.r * (np.floor(weight / self.r + self.beta) - self.beta)
            bits = (self.log_c - log_y - self.r).astype(np.float32).view(np.uint32)
            ordered = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
            self.table = ordered.astype(np.uint64) << np.uint64(32)
        return self.table.ravel()

    def __call__(self, owners: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of samples for each text that has shingles."""
        levels = self.levels(hashes, counts) - self.lowest
        values, rows = self._values(int(levels.max()) + 1), (levels << 16).astype(np.uint32)
        firsts = np.flatnonzero(np.diff(owners, prepend=-1))
        short = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        samples = np.empty((len(firsts), SAMPLES), np.uint64)
        for i in range(SAMPLES):
            drawn = short * np.uint32(_MIX[WORDS + i] >> np.uint64(32) | np.uint64(1))
            samples[:, i] = np.minimum.reduceat(values[rows + (drawn >> np.uint32(16))] | drawn, firsts)
        return samples


def _sketch_udf(idf: Broadcast) -> Callable:
    """UDF for a text's band keys and a few bits of each sample: a number for all first bits, and so on."""
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler, sampler = Shingler(), WeightedSampler(idf.value)
        for batch in batches:
            rows: list[dict | None] = []
            for texts in in_runs(batch.cast(pa.binary()).to_pylist()):
                owners, hashes, counts = shingler(texts)
                found: list[dict | None] = [None] * len(texts)
                if len(owners):
                    samples = scramble(sampler(owners, hashes, counts))
                    keys = (samples.reshape(-1, BANDS, ROWS) * _MIX[-ROWS:]).sum(axis=2, dtype=np.uint64)
                    keys = scramble(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    planes = [(samples >> np.uint64(40 + i)).astype(np.uint8) & 1 for i in range(SAMPLE_BITS)]
                    bits = np.packbits(np.hstack(planes), axis=1).view(np.int64)
                    for owner, own, bit in zip(np.unique(owners), keys.tolist(), bits.tolist()):
                        found[owner] = {"bands": own, "bits": bit}
                rows += found
            yield pa.array(rows, kind)

    return F.arrow_udf(sketch, "struct<bands:array<long>,bits:array<long>>")


def _similarity_udf(idf: Broadcast) -> Callable:
    def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingler, sampler = Shingler(), WeightedSampler(idf.value)
        for sides in batches:
            # A text is in many pairs of a batch, but cut into shingles once.
            texts = pa.concat_arrays([side.cast(pa.large_binary()) for side in sides]).dictionary_encode()
            sets: list[tuple[np.ndarray, np.ndarray]] = []
            for run in in_runs(texts.dictionary.to_pylist()):
                owners, hashes, counts = shingler(run)
                weights = np.exp(sampler.levels(hashes, counts) * STEP)
                ends = np.searchsorted(owners, np.arange(len(run) + 1))
                sets += [(hashes[a:b], weights[a:b]) for a, b in zip(ends, ends[1:])]
            totals = [weights.sum() for _, weights in sets]
            found: list[float] = []
            for a, b in texts.indices.to_numpy().reshape(2, -1).T.tolist():
                (left, left_weights), (right, right_weights) = sets[a], sets[b]
                _, in_left, in_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
                shared = np.minimum(left_weights[in_left], right_weights[in_right]).sum()
                weighted = shared / max(totals[a] + totals[b] - shared, 1e-9)
                plain = len(in_left) / max(len(left) + len(right) - len(in_left), 1)
                found.append(float(max(weighted, plain)))
            yield pa.array(found, pa.float64())

    return F.arrow_udf(similarity, "double")


def _links(pairs: DataFrame, texts: DataFrame, similarity: Callable, threshold: float) -> DataFrame:
    """The pairs whose whole texts are similar. The pivots' texts come first, while rows are narrow."""
    left = texts.select("node", F.col("text").alias("node_text"))
    right = texts.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text"))
    return materialize(pairs.join(right, "pivot").join(left, "node")
                       .where(similarity("node_text", "pivot_text") >= threshold).select("node", "pivot"))


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of bands that hold several groups, with their own group and the band's largest."""
    members = members.join(groups, "node", "left").select(
        "node", "bits", "band", "central", F.coalesce("component", "node").alias("group"))
    largest = (members.groupBy("band", "group").agg(F.count("*").alias("size"))
               .groupBy("band").agg(F.max_by("group", "size").alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    return materialize(members.join(largest, "band"))


def _groups(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What links between members of one band connect, as ``node`` and ``component``.

    In each round the most central members of every band become pivots, and
    ``compare`` finds their links to members of other groups. A pivot is done
    with its band then. Rounds end when the members left in each band are one
    group, so every pair of a band is either compared or connected by others.
    Pivots come from outside a band's largest group: that group's own pairs
    need no work, however large it is.
    """
    order = Window.partitionBy("band").orderBy(F.desc("central"), "node")
    members = members.withColumns({"group": F.col("node"), "largest": F.lit(None)})
    tried = links = groups = None
    for count in chain(PIVOTS, repeat(PIVOTS[-1])):
        pivots = materialize(
            members.where(~F.col("group").eqNullSafe(F.col("largest")))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
            .select("band", *(F.col(name).alias(f"pivot_{name}") for name in ("node", "bits", "group"))))
        planes = (F.get("bits", F.lit(i)).bitwiseXOR(F.get("pivot_bits", F.lit(i))) for i in range(SAMPLE_BITS))
        near = F.bit_count(reduce(Column.bitwiseOR, planes)) <= MAX_SAMPLES_APART
        pairs = (members.join(pivots, "band").where(near & (F.col("group") != F.col("pivot_group")))
                 .select(F.greatest("node", "pivot_node").alias("node"), F.least("node", "pivot_node").alias("pivot"))
                 .distinct())
        pairs = materialize(pairs.join(tried, ["node", "pivot"], "left_anti") if tried else pairs)
        tried = tried.unionByName(pairs) if tried else pairs
        found = compare(pairs)
        links = links.unionByName(found) if links else found
        groups = connected_components(links)
        served = pivots.select("band", F.col("pivot_node").alias("node"))
        members = _still_apart(members.join(served, ["band", "node"], "left_anti"), groups)
        if members.isEmpty():
            return groups


def _with_digests(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of ``docs`` and two digests that tell its texts apart."""
    text = whole_text(docs)
    return docs.select(*columns, F.xxhash64(text).alias("digest"), F.xxhash64(F.lit(1), text).alias("digest2"))


def _group_texts(docs: DataFrame, threshold: float) -> DataFrame:
    """The digests of each distinct text, the smallest id of its rows, and the number of its group.

    Texts are numbered here, as ids can be null or stand for several texts.
    """
    spark = docs.sparkSession
    text = whole_text(docs).alias("text")
    idf = spark.sparkContext.broadcast(idf_levels(docs.select(text)))
    distinct = materialize(
        _with_digests(docs, docs["doc_id"], _sketch_udf(idf)(text).alias("sketch")).groupBy("digest", "digest2")
        .agg(F.min("doc_id").alias("least_id"), F.any_value("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()))

    members = distinct.select("node", "sketch.bits", F.explode("sketch.bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowded = materialize(members.join(sizes, "band"))
    central = crowded.groupBy("node").agg(F.sum("size").alias("central"))
    crowded = materialize(crowded.join(central, "node").drop("size"))

    folder = new_work_dir(spark, "near-duplicates")
    wanted = distinct.join(crowded, "node", "left_semi").select("node", "digest", "digest2")
    (_with_digests(docs, text).join(wanted, ["digest", "digest2"]).select("node", "text")
     .dropDuplicates(["node"]).write.parquet(folder))
    texts, similarity = spark.read.schema("node long, text string").parquet(folder), _similarity_udf(idf)
    groups = _groups(crowded, lambda pairs: _links(pairs, texts, similarity, threshold))
    return materialize(distinct.join(groups, "node", "left").select(
        "digest", "digest2", "least_id", F.coalesce("component", "node").alias("group")))


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or nearly so.

    Two texts are linked if the weighted or the plain Jaccard similarity of
    their five-word shingles is at least ``threshold``; groups are what links
    connect. Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in
    lower case.

    Returns one row per input row: ``doc_id`` and ``class_id``, the smallest id
    of its group, which is null if no row of the group has an id. Equal texts
    are one text from the start, so copies cost nothing further. Any two texts
    that share a band are compared, unless their samples differ too much or
    other links connect them already. Null texts count as empty, and empty ones
    are copies of each other. Rows with one id and different texts are grouped
    by each text.
    """
    texts = _group_texts(docs, threshold)
    classes = materialize(texts.groupBy("group").agg(F.min("least_id").alias("class_id")))
    named = texts.join(classes, "group").select("digest", "digest2", "class_id")
    return _with_digests(docs, docs["doc_id"]).join(named, ["digest", "digest2"]).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one with the smallest id.

    Rows without an id stay only where no row of their group has one. Groups
    are told apart by text, so texts that share only their id all stay.
    """
    rank = F.struct(F.col("least_id").isNull(), "least_id", "digest", "digest2")
    first = _group_texts(docs, 0.8).groupBy("group").agg(F.min(rank).alias("first")).select("first.*")
    rows = _with_digests(docs, docs["doc_id"], F.struct(*(docs[name] for name in docs.columns)).alias("row"))
    same = [rows[name].eqNullSafe(first[other]) for name, other in
            (("doc_id", "least_id"), ("digest", "digest"), ("digest2", "digest2"))]
    return rows.join(first, same, "left_semi").dropDuplicates(["digest", "digest2"]).select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest id among its exact and near copies."""
    return find_near_duplicates(read_corpus(spark, data_dir))
