"""Find equal texts by naming blocks.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks by hash and content gives
each a name of whole numbers: its hash, and its place among the distinct blocks with that hash.
Pairs of neighbouring names are then named in the same way, again and again, until each document
has one name. Equal names mean equal texts, whatever the hash does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import write_once

SPACES = " \t\n\x0b\x0c\r"


def _named(df: DataFrame, keys: list[str], parts: Column, hash_bits: int) -> DataFrame:
    """Replace the column that `parts` is made from by names, an array with a name for each part.

    Only distinct parts are shuffled. A part whose hash belongs to no other has place 0; the others
    are put in order, which takes a join with those few.
    """
    name_hash = lambda part: F.shiftrightunsigned(F.xxhash64(part), 64 - hash_bits)
    single = df.select(F.explode(parts).alias("part")).select(name_hash("part").alias("hash"), "part")
    shared = write_once(
        single.groupBy("hash", "part")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash")
        .agg(F.sum("one").alias("n"))
        .where("n > 1")
        .select("hash"),
        "names-with-equal-hashes",
    )
    if shared.isEmpty():
        return df.withColumn("names", F.transform(parts, lambda p: F.struct(name_hash(p).alias("hash"), F.lit(0).alias("place"))))
    order = Window.partitionBy("hash").orderBy("part")
    placed = single.join(shared, "hash").distinct().withColumn("place", F.row_number().over(order) - 1)
    places = (
        df.select(*keys, F.posexplode(parts).alias("at", "part"))
        .join(placed.where("place > 0").drop("hash"), "part")
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_set(F.struct("at", "place"))).alias("places"))
    )
    place = lambda at: F.coalesce(F.try_element_at("places", at), F.lit(0))
    names = F.transform(parts, lambda p, at: F.struct(name_hash(p).alias("hash"), place(at).alias("place")))
    return df.join(places, keys, "left").withColumn("names", names).drop("places")


def name_texts(documents: DataFrame, block_chars: int = 16384, hash_bits: int = 64) -> DataFrame:
    """Give every document a name that it shares with exactly the documents of equal text.

    documents: doc_id, text. ASCII white space does not count, and a null text is empty. Returns
    doc_id, n_chars (of the original text), text_sha256 (of the text without white space), n_blocks
    and name; only (n_blocks, name) together identify a text. hash_bits below 64 make hashes clash,
    which serves tests.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.length(text).alias("n_chars"), F.translate(text, SPACES, "").alias("bare"))
    blocks = F.when(F.length("bare") <= block_chars, F.array("bare")).otherwise(
        F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    keys = ["doc_id", "text_sha256"]
    texts = texts.withColumn("text_sha256", F.sha2("bare", 256))
    named = write_once(
        _named(texts, keys, blocks, hash_bits).drop("bare").withColumn("n_blocks", F.size("names")), "block-names"
    )
    done, rest = [named.where("n_blocks = 1")], named.where("n_blocks > 1")
    while not rest.isEmpty():
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.slice("names", i * 2 + 1, F.lit(2)),
        )
        step = rest.withColumn("pairs", pairs)
        rest = write_once(_named(step, keys, F.col("pairs"), hash_bits).drop("pairs"), "pair-names")
        done.append(rest.where(F.size("names") == 1))
        rest = rest.where(F.size("names") > 1)
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every.withColumn("name", F.col("names")[0]).drop("names")


def find_equal_texts(documents: DataFrame, block_chars: int = 16384, hash_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts (see name_texts) the one with the most characters in its original form stays,
    then the one with the smallest doc_id; keep_id names it. Rows that repeat a doc_id with an equal
    text count as members of the group, and each of them is marked as kept if that doc_id stays.
    """
    named = write_once(name_texts(documents, block_chars, hash_bits), "text-names")
    identity = ["n_blocks", "name_hash", "name_place"]
    named = named.select(
        "doc_id", "n_chars", "text_sha256", "n_blocks",
        F.col("name.hash").alias("name_hash"), F.col("name.place").alias("name_place"),
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").alias("doc_id")))["doc_id"]
    groups = write_once(
        named.groupBy(*identity).agg(best.alias("best_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), "equal-texts"
    )
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return named.join(groups, identity, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(documents: DataFrame, block_chars: int = 16384) -> DataFrame:
    """The documents that find_equal_texts keeps, with all their columns.

    doc_id must be unique among the documents.
    """
    dropped = find_equal_texts(documents, block_chars).where(~F.col("kept")).select("doc_id")
    return documents.join(write_once(dropped, "equal-text-copies"), "doc_id", "left_anti").select(documents.columns)
