"""SimHash fingerprints of texts and the search for all fingerprints near given ones.

Everything here is DataFrame and SQL functions.  Terms are pairs of
neighbouring words.  A term's hash votes on each of 64 bits with the term's
length as weight, so rare long words count for more than frequent short ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, stored
from retailscope.llm.hamming import block_keys, masks_for

SEARCH_RADIUS = 3

TERMS = """
    zip_with(
        split(lower(text), '[\\\\s]+'), slice(split(lower(text), '[\\\\s]+'), 2, 2147483647),
        (a, b) -> named_struct('hash', xxhash64(a, b), 'weight', cast(length(a) + coalesce(length(b), 0) + 1 as bigint))
    )
"""


def _votes() -> list[Column]:
    """32 sums that together hold 64 counters: bits i and i + 32 of a hash share one number."""
    return [F.expr(f"sum((shiftright(hash, {i}) & 4294967297) * weight)").alias(f"v{i}") for i in range(32)]


def _bits() -> Column:
    """The fingerprint: every bit for which over half of the weight voted."""
    bits = []
    for i in range(32):
        for bit, votes in ((i, f"v{i} & 4294967295"), (i + 32, f"shiftrightunsigned(v{i}, 32)")):
            bits.append(F.expr(f"if(2 * ({votes}) > total, shiftleft(1L, {bit}), 0L)"))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint``, a signed 64-bit number, for every row of ``texts`` (keys, text).

    Keys must tell the rows apart.  Equal texts have equal fingerprints; a
    null text counts as an empty one.
    """
    terms = texts.withColumn("text", F.coalesce("text", F.lit(""))).select(*keys, F.expr(f"inline({TERMS})"))
    summed = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *_votes())
    return summed.select(*keys, _bits().alias("fingerprint"))


def with_next_document(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_id, next_text): every document and the next by ``doc_id``; after the last comes the first.

    Documents are dealt into ranges of ids and ordered within each.  The first
    document of a range also visits the range before it, where it is the last
    one's successor, so no task sees the whole table.  Null ids come first.
    """
    spark = docs.sparkSession
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    first, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * n_ranges)).first()
    cuts = sorted({c for c in cuts or [] if c > first})
    here = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    homes = F.array_compact(F.array(
        F.struct(F.col("here").alias("range"), F.lit(0).alias("visit")),
        F.when(F.col("doc_id").isin(cuts), F.struct((F.col("here") - 1).alias("range"), F.lit(1).alias("visit"))),
        F.when(F.col("doc_id") == F.lit(first), F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("visit"))),
    ))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), here.alias("here"))
    dealt = dealt.select("doc_id", "text", F.inline(homes))
    order = Window.partitionBy("range").orderBy("visit", "doc_id")
    following = dealt.select(
        "doc_id", "text", "visit", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text")
    )
    return following.where("visit = 0").drop("visit")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def documents_near(fingerprints: DataFrame, searched: DataFrame, radius: int = SEARCH_RADIUS) -> DataFrame:
    """(fingerprint, near_documents): how many documents lie within ``radius`` bits of each searched fingerprint.

    ``fingerprints`` has one row per document.  Both sides are looked up in
    tables keyed by different choices of whole blocks of bits, which misses
    no pair; the documents that share a fingerprint are counted, not listed.
    """
    known = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    masks = masks_for(radius, known.count())
    tables = known.select("fingerprint", "n", F.explode(block_keys(F.col("fingerprint"), masks)).alias("block"))
    asked = searched.select(F.col("fingerprint").alias("asked")).distinct()
    asked = asked.select("asked", F.explode(block_keys(F.col("asked"), masks)).alias("block"))
    close = tables.join(asked, "block").where(F.bit_count(F.col("asked").bitwiseXOR(F.col("fingerprint"))) <= radius)
    once = close.groupBy("asked", "fingerprint").agg(F.first("n").alias("n"))
    return once.groupBy(F.col("asked").alias("fingerprint")).agg(F.sum("n").alias("near_documents"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it and the next document, and compare them.

    The edit replaces the last quarter of the characters by the beginning of
    the next document.  ``near_documents`` is filled for ids divisible by 100:
    the documents within three bits, the document itself included.
    """
    pairs = with_next_document(docs)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 4)))"), F.substring("next_text", F.lit(1), quarter))
    pairs = pairs.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    both = pairs.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256)).select(
        *keys, F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    )
    printed = stored(fingerprint_texts(both, [*keys, "is_edited"]), "fingerprints")
    own = printed.where("not is_edited").drop("is_edited")
    changed = printed.where("is_edited").select("doc_id", F.col("fingerprint").alias("changed"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    near = documents_near(own, own.where("doc_id % 100 = 0"))
    rows = own.join(changed, own.doc_id.eqNullSafe(changed.doc_id)).drop(changed.doc_id).join(following, "next_id", "left")
    rows = rows.join(near, "fingerprint", "left")

    def text(c):
        return F.lower(F.lpad(F.hex(c), 16, "0"))

    return rows.select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"), text("changed").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("near_documents")).alias("near_documents"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the corpus and how they react to edits."""
    return compare_edited(read_documents(spark, data_dir))
