"""Document fingerprints from spot signatures: chains of content words that follow common words.

Common words sit in running prose, seldom in menus or tables, so the chains that they anchor stand for what a
document says. A fingerprint is the set of a text's chains; two texts are as alike as their sets (Jaccard).

``near_groups`` finds the groups of texts that are at least so alike, without comparing every text with every other:

1. Sets are parted by their number of signatures so that alike sets lie in the same part or in neighbouring ones.
2. Signatures are ordered from rare to common. Alike sets share one among the first few of both, so only sets that
   meet there are compared. A set that is rich in signatures of its own meets none.
3. Sizes, the places of the shared signature and 128 parity bits rule out most of these pairs; the sets of the
   others are compared in full.
4. Where many sets meet, all are first compared with a few of them, which joins large families of copies in groups.
   Sets that are still apart are then compared with more of them, as only some members of a family may be alike.
   After that, only sets of different groups are compared, so the work doesn't grow with the square of a family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm.components import connected_components
from riskbeam.llm.corpus import read_documents, text_bytes, words
from riskbeam.operators.ordering import key_buckets
from riskbeam.session import output_dir

#: Articles, prepositions and auxiliaries of English, French, German and Spanish.
ANCHORS = ["the", "a", "an", "of", "to", "in", "is", "was", "are", "be", "and", "for", "that", "with",
           "le", "la", "les", "un", "une", "des", "du", "et", "est", "que", "pour", "dans",
           "der", "die", "das", "ein", "eine", "und", "ist", "von", "zu", "mit", "nicht",
           "el", "los", "las", "una", "de", "en", "y", "es", "por", "con"]
CHAIN_WORDS = 2
BLOCK_BYTES = 16_000_000
#: Likeness from which two texts count as near.
NEAR = 0.8
#: With how many sets of a block its other groups are compared, turn by turn, before all groups are with each other.
PIVOTS = (1, 8, 32)
#: Keeps rounding from ruling out a pair that is exactly at the limit.
SLACK = 1e-6


def signatures(word_array: str, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted set of 32-bit chain hashes of an array column of words.

    A chain is a common word and the ``chain_words`` content words right after it. A text without chains is
    its own single signature, so equal texts always have equal sets and no set is empty.
    """
    def starts_chain(i: Column) -> Column:
        found = F.get(F.col(word_array), i).isin(ANCHORS)
        for k in range(1, chain_words + 1):
            found = found & ~F.get(F.col(word_array), i + k).isin(ANCHORS)
        return found

    def chain(i: Column) -> Column:
        return F.hash(*[F.get(F.col(word_array), i + k) for k in range(chain_words + 1)])

    spots = F.when(F.size(word_array) > chain_words, F.sequence(F.lit(0), F.size(word_array) - chain_words - 1))
    chains = F.transform(F.filter(F.coalesce(spots, F.array().cast("array<int>")), starts_chain), chain)
    return F.when(F.size(chains) > 0, F.sort_array(F.array_distinct(chains))).otherwise(F.array(F.hash(word_array)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _size_part(size: Column, least: float) -> Column:
    """Number of the part for sets of this size; sizes whose ratio is ``least`` or more are at most one part apart.

    Parts grow by a ninth at least, which keeps them few when ``least`` is close to 1.
    """
    bounds = [1]
    while bounds[-1] < 2**30 * least:
        bounds.append(int(bounds[-1] / min(least, 0.9) * (1 + SLACK)) + 1)
    return F.size(F.filter(F.lit(bounds), lambda bound: bound <= size))


def _parity(signature_set: str, half: int) -> Column:
    """64 bits, each telling whether an odd number of signatures fall on it. Two sets differ in no fewer signatures."""
    def flip(bits: Column, s: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(F.lit(63))))

    own = F.filter(signature_set, lambda s: s.bitwiseAND(F.lit(64)) == 64 * half)
    return F.aggregate(own, F.lit(0).cast("long"), flip)


def _first_signatures(sets: DataFrame, least: float) -> DataFrame:
    """(set, size, signature, place): what a set must share with any alike one, by its place from rare to common.

    Signatures that no other set has are counted in the places but left out.
    """
    every = sets.select("set", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    common = every.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = every.join(common, "signature").groupBy("set", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("common"))
    own = F.col("size") - F.size("common")
    first = (F.floor(F.col("size") * (1 - least) + SLACK) + 1 - own).cast("int")
    return ordered.where(first > 0).select("set", "size", own.alias("own"), F.posexplode(
        F.slice("common", F.lit(1), first))).select("set", "size", "col.signature", (F.col("own") + F.col("pos")).alias("place"))


def _blocks(first: DataFrame, least: float) -> DataFrame:
    """``first`` with each set in the part of its size and, as a guest, in the next one; alike sets share a block.

    A block is a part and a signature.
    """
    home = _size_part(F.col("size"), least)
    return first.withColumn("home", home).withColumn("part", F.explode(F.array("home", F.col("home") + 1))).withColumn(
        "guest", F.col("part") != F.col("home")).drop("home")


def _may_be_near(least: float) -> Column:
    """Whether rows a and b of one block can be alike by ``least``, from sizes, places and parity bits."""
    sizes = F.col("a.size") + F.col("b.size")
    differing = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("low", "high"))
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return ((F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * least - SLACK)
            & (rest >= sizes * (least / (1 + least)) - SLACK)
            & (differing <= sizes * ((1 - least) / (1 + least)) + SLACK))


def near_groups(docs: DataFrame, least: float = NEAR) -> DataFrame:
    """(doc_id, set, group) of every row of ``docs`` (doc_id, signatures), each once.

    Two texts share a group if a chain of texts leads from one to the other in which neighbours are alike by ``least``
    (above 0) or more. ``set`` is the 64-bit hash of a row's signatures and ``group`` the smallest one in the group.
    """
    spark, folder = docs.sparkSession, output_dir(docs.sparkSession, "near_groups")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = written(docs.select("doc_id", F.xxhash64("signatures").alias("set"), "signatures"), "members")
    sets = written(members.select("set", "signatures").dropDuplicates(["set"]), "sets")
    first = written(_first_signatures(sets, least), "first")
    bits = sets.join(first.select("set").distinct(), "set", "left_semi").select(
        "set", _parity("signatures", 0).alias("low"), _parity("signatures", 1).alias("high"))
    blocks = written(_blocks(first.join(bits, "set"), least), "blocks")
    others = sets.select(F.col("set").alias("other"), F.col("signatures").alias("other_signatures"))

    def near(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs of groups that have alike sets among the candidates; whole sets are compared."""
        pairs = pairs.select(F.col("a.set").alias("set"), F.col("b.set").alias("other"),
                             F.col("a.group").alias("group"), F.col("b.group").alias("other_group")).distinct()
        alike = likeness(F.col("signatures"), F.col("other_signatures")) >= least
        found = pairs.join(sets, "set").join(others, "other").where(alike)
        return written(found.select(F.least("group", "other_group").alias("set"),
                                    F.greatest("group", "other_group").alias("group")).distinct(), name)

    key = ["part", "signature"]
    same_block = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key]
    groups, rows = None, blocks.withColumn("group", F.col("set"))

    def joined(links: DataFrame) -> DataFrame:
        """(set, group) with the groups so far joined by the links; each set brings one link, however many are like it."""
        links = links if groups is None else links.unionByName(groups)
        return connected_components(links).select(F.col("node").alias("set"), F.col("root").alias("group"))

    for turn, count in enumerate(PIVOTS):
        draw = F.xxhash64("set", F.lit(turn))
        pivots = rows.groupBy(*key, F.pmod(draw, F.lit(count)).alias("lot")).agg(F.min(F.struct(
            draw.alias("draw"), "set", "group", "size", "place", "low", "high")).alias("pivot"))
        pairs = rows.alias("a").join(pivots.select(*key, "pivot.*").alias("b"), [
            *same_block, F.col("a.group") != F.col("b.group"), _may_be_near(least)])
        groups = joined(near(pairs, f"links_{turn}"))
        rows = written(blocks.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")), f"grouped_{turn}")
    # Two rows of different groups are not both of the block's largest group, so that one meets only the others.
    sizes = rows.groupBy(*key, "group").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.max(F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rows = rows.join(sizes.select(*key, F.col("largest.group").alias("largest")), key)
    small = rows.where(F.col("group") != F.col("largest"))
    pairs = small.alias("a").join(rows.alias("b"), [
        *same_block, F.col("a.group") != F.col("b.group"), ~(F.col("a.guest") & F.col("b.guest")),
        (F.col("b.group") == F.col("b.largest")) | (F.col("a.set") < F.col("b.set")), _may_be_near(least)])
    groups = joined(near(pairs, "links"))
    return members.select("doc_id", "set").distinct().join(groups, "set", "left").select(
        "doc_id", "set", F.coalesce("group", "set").alias("group"))


def with_next(docs: DataFrame, columns: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``next_<column>`` from the document with the next doc_id; the last one's next is the first.

    ``docs`` needs doc_id and text. It is cut by id into blocks of bounded size, and each block also receives
    the first row of the block after it, so no task sorts more than a block.
    """
    total = docs.agg(F.sum(text_bytes(F.col("text")) + 1)).first()[0] or 0
    docs = docs.withColumn("_block", key_buckets(docs, ["doc_id"], int(total // block_bytes) + 1))
    firsts = docs.groupBy("_block").agg(F.min("doc_id").alias("_first"))  # one short row per block
    order = Window.orderBy("_block")
    last = F.max("_block").over(Window.partitionBy())
    firsts = firsts.select("_block", "_first", F.coalesce(F.lag("_block").over(order), last).alias("_before"))
    placed = docs.join(F.broadcast(firsts), "_block").withColumn("_place", F.explode(F.when(
        F.col("doc_id") == F.col("_first"),
        F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest")),
                F.struct(F.col("_before").alias("block"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))))))
    by_id = Window.partitionBy("_place.block").orderBy("_place.guest", "doc_id")
    following = placed.select("*", *[F.lead(c).over(by_id).alias(f"next_{c}") for c in columns])
    return following.where("not _place.guest").drop("_block", "_first", "_before", "_place")


def _written(signature_set: Column) -> Column:
    return F.array_join(F.transform(signature_set, lambda s: F.lower(F.hex(s.cast("long").bitwiseAND(F.lit(2**32 - 1))))), " ")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, how alike it is to the next one, and to itself after an edit.

    The edit puts the beginning of the next document in place of the last quarter. ``group_id`` is the smallest id among
    the documents of the whole corpus that near texts lead to, and ``group_size`` their number. Rows that share an id
    follow each other in no fixed order, and each is the one before's next.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", words(F.col("text"))).select("doc_id", "text", signatures("words").alias("signatures"))
    members = near_groups(docs.select("doc_id", "signatures")).checkpoint()
    groups = members.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    groups = members.select("set", "group").distinct().join(groups, "group").select("set", "group_id", "group_size")
    pairs = with_next(docs, ["text", "signatures"])
    n_chars = F.length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - cut), F.substr("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "signatures", edited.alias("edited"),
                         likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
    pairs = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "signatures", "near_next",
                         words(F.col("edited")).alias("edited_words"))
    pairs = pairs.withColumn("edited_signatures", signatures("edited_words"))
    pairs = pairs.withColumn("set", F.xxhash64("signatures")).join(groups, "set")
    return pairs.select("doc_id", "n_chars", "edited_sha256", _written(F.col("signatures")).alias("fingerprint"),
                        _written(F.col("edited_signatures")).alias("edited_fingerprint"),
                        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"), "near_next",
                        "group_id", "group_size")
