"""Find equal texts by deterministic block naming.

A text's UTF-8 bytes are cut into blocks of fixed size. The distinct blocks of the corpus are
sorted and numbered; then adjacent numbers are paired, the distinct pairs sorted and numbered
again, and so on until one number is left for each document. Two documents end with the same
number at the same level exactly when their texts are equal.

Blocks are sorted and joined by a 128-bit digest, so that their bytes cross the network once:
that pass proves that no two distinct blocks share a digest, and picks other digests if they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored, text_or_empty

BLOCK_BYTES = 4096


def block_digest(block: Column, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), block).alias("h1"), F.xxhash64(block, F.lit(seed + 1)).alias("h2")
    )


def text_blocks(text: Column, block_bytes: int) -> Column:
    """Blocks of a text's bytes in order; the empty text has one empty block."""

    def cut(data: Column) -> Column:
        last = F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / block_bytes)
        return F.transform(
            F.sequence(F.lit(0).cast("long"), last),
            lambda i: F.substring(data, (i * block_bytes + 1).cast("int"), F.lit(block_bytes)),
        )

    return F.transform(F.array(F.encode(text, "UTF-8")), cut)[0]


def numbered(keys: DataFrame) -> DataFrame:
    """Give each row of a table of distinct keys a number, in sorted order."""
    return keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id())


def block_names(texts: DataFrame, block_bytes: int, seed: int) -> DataFrame | None:
    """Numbers of all distinct blocks by digest, or None if two blocks share a digest."""
    blocks = texts.select(F.explode(text_blocks(F.col("text"), block_bytes)).alias("block"))
    keyed = blocks.select(block_digest(F.col("block"), seed).alias("d"), "block").select("d.*", "block")
    checked = stored(keyed.groupBy("h1", "h2").agg(F.count_distinct("block").alias("blocks")), "blocks")
    if checked.where("blocks > 1").limit(1).count():
        return None
    return numbered(checked.select("h1", "h2"))


def name_documents(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Identify every row's text: ``row``, ``doc_id``, ``text_sha256``, ``level``, ``name``.

    ``row`` numbers the rows, so repeated rows stay apart. Null texts count as empty.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    seed, names = 0, None
    while names is None:
        names = block_names(texts, block_bytes, seed)
        seed += 2
    digests = F.transform(text_blocks(F.col("text"), block_bytes), lambda b: block_digest(b, seed - 2))
    rows = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.sha2("text", 256).alias("text_sha256"), digests.alias("digests"),
        ),
        "block-digests",
    )
    placed = rows.select("row", F.posexplode("digests").alias("place", "d")).select("row", "place", "d.*")
    named = stored(placed.join(names, ["h1", "h2"]).select("row", "place", "name"), "names")
    longest = rows.agg(F.max(F.size("digests"))).first()[0] or 1

    pair = F.floor(F.col("place") / 2).cast("int")
    side = F.col("place") % 2
    finished, level = [], 0
    size = rows.select("row", F.size("digests").alias("left_over"))
    named = named.join(size, "row") if longest > 1 else named.withColumn("left_over", F.lit(1))
    while True:
        done = named.where("left_over = 1").select("row", F.lit(level).alias("level"), "name")
        finished.append(done)
        if longest <= 1:
            break
        pairs = (
            named.where("left_over > 1")
            .groupBy("row", pair.alias("place"), F.ceil(F.col("left_over") / 2).cast("int").alias("left_over"))
            .agg(
                F.max(F.when(side == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("second"),
            )
        )
        numbers = numbered(pairs.select("first", "second").distinct())
        named = stored(
            pairs.join(numbers, ["first", "second"]).select("row", "place", "name", "left_over"), "names"
        )
        longest, level = -(-longest // 2), level + 1
    identity = finished[0]
    for more in finished[1:]:
        identity = identity.unionByName(more)
    return rows.drop("digests").join(identity, "row")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays (null is smallest; of rows that
    share that id, one). An empty table gives an empty result.
    """
    named = stored(name_documents(documents, block_bytes), "document-names")
    groups = stored(
        named.groupBy("level", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
        ),
        "equal-texts",
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
