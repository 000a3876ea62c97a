"""Document fingerprints as Merkle trees over paragraphs and sections.

A text's sections end at blank lines, its paragraphs at line ends; a long paragraph is cut into
pieces. Pieces are hashed, a section's hash is made from its pieces' hashes and the root from the
sections'. Equal roots mean equal texts, and where roots differ, the branches that differ
show what was edited. Everything here is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize

SECTION_END = r"(?<=\n\n)"
PIECE = r"[^\n]{1,32}\n?|\n"
TAG_DIGITS = 6


def leaf_hashes(text: Column) -> Column:
    """An array per section with the 64-bit hash of each piece; null text counts as empty."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), lambda section: F.transform(
        F.regexp_extract_all(section, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)))


def root_hash(leaves: Column) -> Column:
    """The root over the sections' hashes, 32 hexadecimal digits."""
    return F.substring(F.sha2(F.concat_ws(" ", F.transform(
        leaves, lambda section: F.sha2(section.cast("string"), 256))), 256), 1, 32)


def leaf_tags(leaves: Column) -> Column:
    """The last 24 bits of every piece's hash, in the text's order."""
    return F.transform(F.flatten(leaves), lambda leaf: leaf.bitwiseAND(F.lit(0xFFFFFF)).cast("int"))


def fingerprint(leaves: Column) -> Column:
    """The tree as text: root, then each section's piece tags, sections set apart by slashes."""
    tags = F.transform(leaves, lambda section: F.concat_ws("", F.transform(
        section, lambda leaf: F.right(F.concat(F.lit("00000"), F.lower(F.hex(leaf))), F.lit(TAG_DIGITS)))))
    return F.concat(root_hash(leaves), F.lit(":"), F.concat_ws("/", tags))


def likeness(tags: Column, others: Column) -> Column:
    """Share of distinct piece tags that two trees have in common, from 0 to 1 (both empty: 1)."""
    one, two = F.array_distinct(tags), F.array_distinct(others)
    sizes = F.size(one) + F.size(two)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(one, two)) / sizes)


def edited_pieces(leaves: Column, others: Column) -> Column:
    """(section, piece) positions, from 0, of pieces in ``others`` that differ from ``leaves``.

    Sections with equal hashes are passed over as a whole.
    """
    def changed(section: Column, at: Column) -> Column:
        old = F.get(leaves, at)
        pieces = F.transform(section, lambda leaf, i: F.when(
            ~leaf.eqNullSafe(F.get(old, i)), F.struct(at.alias("section"), i.alias("piece"))))
        return F.when(old.eqNullSafe(section), F.array()).otherwise(F.filter(pieces, lambda x: x.isNotNull()))
    return F.flatten(F.transform(others, changed))


def following_rows(docs: DataFrame, id_column: str, size: Column) -> DataFrame:
    """(id, size, next_id): the next smaller id of every row; the smallest is followed by the largest.

    Ids are dealt into ranges, so rows find their neighbours within a range, and only the ranges'
    ends are compared with each other. Ids must be unique and not null.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = materialize(docs.select(F.col(id_column).alias("id"), size.alias("size"))
                      .repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()), "id-ranges")
    ends = ids.groupBy("range").agg(F.max("id").alias("top"))
    every = Window.orderBy("range")
    below = ends.select("range", F.coalesce(
        F.lag("top").over(every),
        F.max("top").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("below"))
    inside = F.lead("id").over(Window.partitionBy("range").orderBy(F.desc("id")))
    return ids.withColumn("inside", inside).join(F.broadcast(below), "range").select(
        "id", "size", F.coalesce("inside", "below").alias("next_id"))


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a version whose last third is overwritten from the next text.

    The next text is that of the next smaller id. Null texts count as empty. Rows: id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, the last two
    being the likeness to the edited and to the next text.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    order = materialize(following_rows(texts, "id", F.char_length("text").cast("long")), "next-ids")
    heads = (texts.join(order.select(F.col("id").alias("owner"), "size", F.col("next_id").alias("id")), "id")
             .select(F.col("owner").alias("id"), "size",
                     F.expr("substring(text, 1, cast(floor(size / 3) as int))").alias("head"),
                     leaf_tags(leaf_hashes(F.col("text"))).alias("next_tags")))
    edited = F.expr("concat(substring(text, 1, cast(size - floor(size / 3) as int)), head)")
    trees = (texts.join(heads, "id").withColumn("edited", edited)
             .select("id", "size", "next_tags", F.sha2("edited", 256).alias("edited_sha256"),
                     leaf_hashes(F.col("text")).alias("own"), leaf_hashes(F.col("edited")).alias("other"))
             .withColumns({"own_tags": leaf_tags(F.col("own")), "other_tags": leaf_tags(F.col("other"))}))
    return trees.select(
        F.col("id").alias(id_column), F.col("size").alias("n_chars"), "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own_tags"), F.col("other_tags")).alias("near_edited"),
        likeness(F.col("own_tags"), F.col("next_tags")).alias("near_next"))


def fingerprint_documents(spark, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, with their likeness to an edit and to the next document."""
    return compare_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
