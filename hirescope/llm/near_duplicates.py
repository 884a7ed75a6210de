"""Near-duplicate documents: ProbMinHash sketches, banding and exact verification.

1. Equal texts are put together first; one of them stands for all.
2. ProbMinHash lets each of a text's shingles (five words) arrive at random
   registers as a Poisson process; a register keeps its first arrival.  All
   shingles have the same rate, however often they occur, so two texts share a
   register with the probability Jaccard similarity of their shingle sets, which
   is what step 3 verifies.  A shingle stops as soon as it is later than every register.
3. Bands of registers become keys.  Texts that share a key meet through a leader,
   not in pairs: the member that the largest groups share.  Their similarity is
   computed exactly on the shingle sets.
4. Verified links make classes.  A text may resemble another one but not its leader,
   so texts of different classes that share a key are compared too, if they differ from
   a common leader in the same shingles, as similar texts then must.  A passage that many
   texts have in common is no such difference, so it brings no pairs together.
5. All links together make the final classes, whose smallest id names them.

Defined results for odd input: texts without words have no shingles and are
only grouped if equal and not empty; texts of one to four words count as one
shingle; rows that repeat an id belong to one document; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from hirescope.operators.graph import min_label_components
from hirescope.session import checkpointed, run_dir

WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 8
REGISTERS = BANDS * ROWS
#: Words that are sketched at a time.
SLICE = 1_000_000


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text number, 32-bit shingle, occurrences) of texts given as word hashes, sorted."""
    lengths = np.diff(borders)
    count = np.where(lengths >= WORDS, lengths - WORDS + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(lengths)), count)
    first = np.repeat(borders[:-1] - np.cumsum(count) + count, count) + np.arange(len(text))
    last = np.repeat(borders[1:], count)
    mixed = np.zeros(len(text), np.uint64)
    for i in range(WORDS):
        inside = first + i < last
        word = np.where(inside, words[np.minimum(first + i, max(0, len(words) - 1))], 0) if len(words) else mixed
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    keys, times = np.unique((text.astype(np.uint64) << np.uint64(32)) | (scramble(mixed) >> np.uint64(32)), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), times


def sketch(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers, one row per text: the shingle that arrived first at each.

    ``text`` must be sorted.  Texts without shingles have zeros.
    """
    arrival = np.full((texts, REGISTERS), np.inf)
    holder = np.zeros((texts, REGISTERS), np.uint64)
    state, time = scramble(shingle + np.uint64(1)), np.zeros(len(text))
    while len(text):
        state = scramble(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        slot = text * REGISTERS + (scramble(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(arrival.reshape(-1), slot, time)
        won = arrival.reshape(-1)[slot] == time
        holder.reshape(-1)[slot[won]] = shingle[won]
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        latest = np.repeat(arrival[text[starts]].max(axis=1), np.diff(starts, append=len(text)))
        early = time < latest
        text, shingle, weight, state, time = (x[early] for x in (text, shingle, weight, state, time))
    return holder


def band_keys(holder: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(holder), axis=0)
    for i in range(ROWS):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + holder[:, i::ROWS])
    return keys.astype(np.int64)


@arrow_udf(StructType().add("bands", ArrayType(LongType())).add("shingles", ArrayType(IntegerType())))
def sketched(words: pa.Array) -> pa.Array:
    """Band keys and sorted shingle set of each text, given as an array of word hashes."""
    bands, sets, row = [], [], 0
    offsets = np.asarray(words.offsets).astype(np.int64)
    hashes = np.asarray(words.values).view(np.uint64)
    while row < len(words):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1)
        text, shingle, times = shingles(hashes[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        keys = band_keys(sketch(text, shingle, np.ones(len(times)), end - row))
        borders = np.searchsorted(text, np.arange(end - row + 1))
        some = np.diff(borders) > 0
        bands.append(pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()), pa.array(keys[some].reshape(-1))))
        sets.append(pa.ListArray.from_arrays(
            pa.array(borders, pa.int32()), pa.array(shingle.astype(np.uint32).view(np.int32))))
        row = end
    if not bands:
        return pa.array([], pa.struct([("bands", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32()))]))
    return pa.StructArray.from_arrays([pa.concat_arrays(bands), pa.concat_arrays(sets)], names=["bands", "shingles"])


def similar(both: Column, a: Column, b: Column) -> Column:
    """Whether sets of ``a`` and ``b`` shingles that have ``both`` in common are similar."""
    return both >= SIMILARITY * (a + b - both)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds whether the shingle sets of ``doc`` and ``leader`` are ``similar``."""
    joined = pairs.join(sets.withColumnRenamed("shingles", "a"), "doc")
    joined = joined.join(sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("b")), "leader")
    both = F.size(F.array_intersect("a", "b"))
    return joined.withColumn("similar", similar(both, F.size("a"), F.size("b"))).drop("a", "b")


def with_leaders(members: DataFrame) -> DataFrame:
    """Each membership with the leader of its band key, the most popular member.

    Only a leader is met whose number of shingles allows the similarity at all; other
    memberships have a null leader.
    """
    best = F.max_by(F.struct(F.col("doc").alias("leader"), F.col("n_shingles").alias("leader_shingles"),
                             F.col("home").alias("leader_home")), F.struct("popularity", "doc"))
    chosen = members.groupBy(F.col("band").alias("_band")).agg(best.alias("best")).select("_band", "best.*")
    sizes = (F.col("n_shingles"), F.col("leader_shingles"))
    comparable = F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)
    return members.join(chosen, (F.col("band") == F.col("_band")) & comparable, "left").drop("_band", "leader_shingles")


def pairs_by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (doc, leader) that link texts of different classes sharing a band key, if anything does.

    ``members`` has band, doc and the text's class so far, ``home``, named by a text.  All
    texts of a key are described by their differences from one leader: the shingles they add
    to it and those they lack.  Texts that resemble the leader are paired with it alone.  Any
    others can only be similar if they share enough differences, so they meet through the
    rarest of these.  What a whole group has in common is no difference and brings no pairs.
    """
    leaders = members.groupBy("band", "home").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max_by("home", F.struct("n", "home")).alias("leader"))
    met = members.join(leaders, "band").select("doc", "home", "leader").distinct()
    met = met.join(sets.withColumnRenamed("shingles", "a"), "doc").join(
        sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("b")), "leader")
    added, lacking = F.array_except("a", "b"), F.array_except("b", "a")

    # Texts a and b are similar if ratio * (shared differences) >= cost of a + cost of b - free.
    ratio = (1 + SIMILARITY) / SIMILARITY
    met = checkpointed(met.select(
        "leader", "doc", "home", similar(F.size("a") - F.size(added), F.size("a"), F.size("b")).alias("near"),
        (F.size(added) + (ratio - 1) * F.size(lacking)).alias("cost"), ((ratio - 2) * F.size("b")).alias("free"),
        F.concat(added, lacking).alias("differences")), 50_000)

    # A difference that only one class has is shared by no pair.  Texts of the largest class
    # with a difference only meet texts of other classes, never each other.
    each = met.withColumn("shingle", F.explode("differences")).drop("differences")
    shared = each.groupBy("leader", "shingle", "home").agg(F.count(F.lit(1)).alias("n")).groupBy("leader", "shingle").agg(
        F.sum("n").alias("texts"), F.max_by("home", F.struct("n", "home")).alias("largest"),
        F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes")
    text = ["leader", "doc", "home", "near", "cost", "free"]
    held = each.join(shared, ["leader", "shingle"]).groupBy(*text).agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle", "largest")), asc=False).alias("held"))
    # A pair's rarest shared difference is followed by all its others, so enough must be left there.
    keyed = held.select(*text, F.posexplode("held").alias("left", "one")).select(
        *text, "one.shingle", "one.largest", (F.col("left") + 1).alias("left"))
    enough = F.when(F.col("near"), ratio * F.col("left") >= F.col("cost") - 1e-6).otherwise(
        (ratio - 1) * F.col("left") >= F.col("cost") - F.col("free") - 1e-6)
    keyed = checkpointed(keyed.where(enough), 5_000_000)
    a, b = keyed.where("home <> largest").alias("a"), keyed.alias("b")
    once = (F.col("b.home") == F.col("b.largest")) | (F.col("a.doc") < F.col("b.doc"))
    pairs = a.join(b, (F.col("a.leader") == F.col("b.leader")) & (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.home") != F.col("b.home")) & once & ~(F.col("a.near") & F.col("b.near"))
                   & (ratio * F.least("a.left", "b.left") >= F.col("a.cost") + F.col("b.cost") - F.col("a.free") - 1e-6))
    return pairs.select(F.col("b.doc").alias("doc"), F.col("a.doc").alias("leader")).unionByName(
        met.where("near and home <> leader").select("doc", "leader")).distinct()


def leader_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified (doc, leader) links of texts with the leaders of their band keys.

    ``members`` has band, doc, n_shingles and popularity.
    """
    # First every text meets its most popular leader only, which joins most near copies.
    first = with_leaders(members.withColumn("home", F.col("doc"))).groupBy("doc").agg(
        F.max_by("leader", F.struct("popularity", "leader")).alias("leader")).where("doc <> leader")
    links = checkpointed(verified(first, sets).where("similar").select("doc", "leader"))
    members = checkpointed(members.join(links.select("doc", F.col("leader").alias("home")), "doc", "left").withColumn(
        "home", F.coalesce("home", "doc")))
    # Texts that lead, or follow the same leader already, need no comparison.
    met = with_leaders(members).where((F.col("doc") != F.col("leader")) & (F.col("home") != F.col("leader_home")))
    found = verified(met.select("doc", "leader").distinct(), sets).where("similar").select("doc", "leader")
    return links.unionByName(checkpointed(found))


def linked_classes(links: DataFrame) -> DataFrame:
    """(node, component) of all texts with links."""
    return min_label_components(links.select(F.explode(F.array("doc", "leader")).alias("node"), F.col("leader").alias("group")))


def links_between_classes(members: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified (doc, leader) links of texts that share a band key but are not in one class by ``links``."""
    known = linked_classes(links).select(F.col("node").alias("doc"), F.col("component").alias("home"))
    members = checkpointed(members.select("band", "doc", "n_shingles").join(known, "doc", "left").withColumn(
        "home", F.coalesce("home", "doc")))
    mixed = members.groupBy("band").agg(F.min("home").alias("least"), F.max("home").alias("most")).where("least < most")
    apart = members.join(mixed.select("band"), "band", "left_semi")
    return verified(pairs_by_rare_shingles(apart, sets), sets).where("similar").select("doc", "leader")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, class_id, class_size) for every document; a document without near copies is its own class."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    docs.select(F.col(key).alias("doc"), F.when(F.length(text) > 0, F.unhex(F.md5(text))).alias("content"),
                sketched(F.transform(words, lambda w: F.xxhash64(w))).alias("s")) \
        .select("doc", "content", "s.*", F.size("s.shingles").alias("n_shingles")).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    equal = sketches.where("content is not null").groupBy("content").agg(F.min("doc").alias("doc"))
    one_each = sketches.select("doc", "n_shingles", "bands").join(equal.select("doc"), "doc", "left_semi")
    bands = one_each.select("doc", "n_shingles", F.explode("bands").alias("band")).checkpoint(eager=True)
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = bands.join(shared, "band")
    popularity = members.groupBy("doc").agg(F.sum("n").alias("popularity"))
    members = checkpointed(members.drop("n").join(popularity, "doc"))
    sets = checkpointed(sketches.select("doc", "shingles").join(popularity.select("doc"), "doc", "left_semi").dropDuplicates(
        ["doc"]), 100_000)

    led = leader_links(members, sets)
    linked = linked_classes(led.unionByName(links_between_classes(members, led, sets)))
    named = equal.join(linked, equal.doc == linked.node, "left").select(
        "content", F.coalesce("component", "doc").alias("class_id"))
    classes = sketches.select("doc", "content").join(named, "content", "left").select(
        F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"))
    classes = classes.groupBy(key).agg(F.min("class_id").alias("class_id")).checkpoint(eager=True)
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select(key, "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class stays: the one with the smallest id.

    Rows are told apart by a stored number, so copies go even if they share an id
    or have none, and different texts stay even if they share one.
    """
    folder = run_dir(docs.sparkSession, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    classes = near_duplicate_classes(stored.select("row", "doc.text"), key="row").where("class_size > 1")
    members = classes.join(stored.select("row", "doc.doc_id"), "row")
    kept = members.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    others = members.select("row").join(kept.select("first.row"), "row", "left_anti")
    return stored.join(others, "row", "left_anti").select("doc.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole documents table."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
