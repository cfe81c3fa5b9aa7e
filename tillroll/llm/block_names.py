"""Exact duplicates by naming: equal blocks get equal integers, then equal pairs of integers do, up to whole texts.

Texts are cut into blocks of fixed size. Sorting the blocks gives each distinct one an integer name. Adjacent names
of a text are then paired, and the distinct pairs sorted and named in turn, until one name stands for the whole
text. Names compare contents and not hashes, so two texts share a name only if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bind, read, stored


def named(parts: DataFrame, keys: list[str], spread: int) -> DataFrame:
    """(row, pos, blocks, doc, name) of each part: parts with equal ``keys`` get the same ``name``.

    Parts that are equal are first gathered in up to ``spread`` lists, before they are shuffled where possible, so
    only one row of each list meets the others in the sort, however often a part occurs.
    """
    member = F.struct("row", "pos", "blocks", "doc")
    lists = parts.groupBy(*keys, F.pmod(F.xxhash64("row"), F.lit(spread)).alias("share")).agg(F.collect_list(member).alias("members"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(spread))
    place = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*keys)).cast("long")
    known = lists.withColumn("bucket", bucket).select("members", (place * spread + F.col("bucket")).alias("name"))
    return known.select("name", F.explode("members").alias("m")).select("m.*", "name")


def _pairs(names: DataFrame) -> DataFrame:
    """Each text's names two by two; a last one without a partner stays alone."""
    of = lambda side: F.max(F.when(F.col("pos") % 2 == side, F.col("name")))
    return (
        names.groupBy("row", F.shiftright("pos", 1).alias("pos"))
        .agg(F.shiftright(F.any_value("blocks") + 1, 1).alias("blocks"), F.any_value("doc").alias("doc"), of(0).alias("left"), of(1).alias("right"))
    )


def _cut(raw: Column, size: int) -> Column:
    """``raw`` bytes in blocks of ``size``; nothing is one empty block."""
    last = F.greatest(F.octet_length(raw) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / size).cast("int")), lambda i: F.substring(raw, i * size + 1, F.lit(size)))


def exact_groups(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs``; rows with equal texts form a group.

    Texts are equal when they are identical without ASCII white space. Of a group, the row with the most characters
    in its original text stays, then the one with the smallest ``doc_id``; NULL comes after every id. NULL texts
    count as empty, and texts without any other character form one group. Each repeated row counts; rows repeating
    the ``doc_id`` that stays are all marked as kept. Only ``doc_id`` and ``text`` are read. An empty table gives
    an empty result. Rows are numbered as they are read, so ``docs`` should come from stored files.
    """
    spread = max(int(docs.count() ** 0.5), 1)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.struct(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"),
        bind(
            F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary"),
            lambda raw: F.struct(F.sha2(raw, 256).alias("sha256"), _cut(raw, block_bytes).alias("parts")),
        ).alias("c"),
    )
    rows = docs.select(content.alias("d")).select(
        "d.row", F.size("d.c.parts").alias("blocks"), F.struct("d.doc_id", "d.n_chars", "d.c.sha256").alias("doc"), F.posexplode("d.c.parts").alias("pos", "part")
    )
    names = stored(named(rows, ["part"], spread), "block-names")
    level, whole = 0, names.filter("blocks = 1").withColumn("level", F.lit(0))
    while not (longer := names.filter("blocks > 1")).isEmpty():
        level += 1
        names = stored(named(_pairs(longer), ["left", "right"], spread), "pair-names")
        whole = whole.union(names.filter("blocks = 1").withColumn("level", F.lit(level)))

    # As above, a large group meets as a few lists of its rows.
    first = F.min(F.struct(-F.col("doc.n_chars"), F.col("doc.doc_id").isNull(), "doc.doc_id"))
    lists = whole.groupBy("level", "name", F.pmod(F.xxhash64("row"), F.lit(spread)).alias("share")).agg(
        first.alias("first"), F.count("*").alias("n"), F.collect_list("doc").alias("docs")
    )
    group = Window.partitionBy("level", "name")
    judged = lists.select("docs", F.min("first").over(group)["doc_id"].alias("keep_id"), F.sum("n").over(group).alias("group_size"))
    return judged.select("keep_id", "group_size", F.explode("docs").alias("doc")).select(
        "doc.doc_id", "keep_id", "group_size", F.col("doc.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("doc.sha256").alias("text_sha256")
    )


def exact_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus repeat another one exactly, and which of each group stays."""
    return exact_groups(read(spark, tables_dir, "documents"))
