"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The documents of a source form one stream of words, cut into blocks. The mix is a list of
block slots dealt over output shards. Each shard draws its sources at random in proportion to
their targets (a multinomial draw); the few draws by which a source misses its quota are then
handed to the sources that lack them, so every source takes exactly its target, to the word. A
source's slots walk through its blocks in pseudorandom order, pass after pass, and each slot is
joined to its block by index. Everything is a function of the data and the seed.

A word is a run of characters other than space and the control characters 9 to 13. Null texts
have no words. Documents without words take no part in the mix and are reported with 0 taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.common import running_start, stored, text_or_empty

WORD = r"[^ \t-\r]+"
BLOCK_WORDS = 512
SHARD_SLOTS = 4096
SWAP_ROUNDS = 24


@dataclass(frozen=True)
class Mix:
    """Parameters of a mix: source weights by rank, repetition cap, block size and seed."""

    weights: tuple[int, ...] = (1, 2, 3)
    max_repeat: int = 3
    block_words: int = BLOCK_WORDS
    shard_slots: int = SHARD_SLOTS
    seed: int = 1


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sized: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: ``sid`` (its rank by name, null last), ``source_size``, ``target``.

    The sources share all words by weight; a target stops at ``max_repeat`` times the source's
    words and the excess goes to the others by weight. That is the level ``l`` at which the
    targets ``min(cap, l * weight)`` add up to all words, and with sources in order of
    cap / weight it is the largest level that any prefix of capped sources leaves to the rest.
    The table has one row per source, so its windows are small.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in mix.weights])
    weighed = sizes.withColumn("sid", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("sid") % len(mix.weights) + 1).cast("int"))
    )
    capped = weighed.withColumn("cap", F.lit(float(mix.max_repeat)) * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "sid")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "sid", "source", "source_size",
            F.least("cap", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def source_passes(targets: DataFrame, block: int) -> DataFrame:
    """How each source's target is cut into slots.

    A pass over a source takes its full blocks, then the shorter last one. After ``passes``
    whole passes the rest of the target takes ``rest_full`` full blocks and ``rest_words`` words
    of one more block.
    """
    words = F.round("target").cast("long")
    size = F.greatest(F.col("source_size"), F.lit(1))
    return (
        targets.withColumn("passes", F.floor(words / size))
        .withColumn("rest", words - F.col("passes") * F.col("source_size"))
        .withColumn("full", F.floor(F.col("source_size") / block))
        .withColumn("tail", F.col("source_size") % block)
        .withColumn("per_pass", F.col("full") + (F.col("tail") > 0).cast("long"))
        .withColumn("rest_full", F.floor(F.col("rest") / block))
        .withColumn("rest_words", F.col("rest") % block)
        .withColumn(
            "quota",
            F.col("passes") * F.col("per_pass") + F.col("rest_full") + (F.col("rest_words") > 0).cast("long"),
        )
    )


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1 for each key, computed per index.

    Each round pairs every index with its mirror image about a random point and swaps the pair
    or not, by a hash of the round and the pair's larger member. Both members see the same
    decision, so each round, and so the whole, is one to one for any size.
    """

    def swap(i: Column, k: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, k), size) - i, size)
        return F.when(F.xxhash64(key, k, F.greatest(i, mirror)) % 2 == 0, i).otherwise(mirror)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)), index.cast("long"), swap)


def in_range(rows: DataFrame, position: str, ranges: DataFrame, total: int, count: int) -> DataFrame:
    """Join every row to the one range (``begin`` to ``end``, exclusive) that holds its position.

    The line of positions is cut into cells, about four for each of ``count`` ranges. A range is
    listed in every cell that it meets, so the join compares few ranges for each row.
    """
    width = max(1, total // (4 * count))
    cells = F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))
    listed = ranges.where("begin < end").withColumn("_cell", F.explode(cells))
    placed = rows.withColumn("_cell", F.floor(F.col(position) / width)).join(listed, "_cell")
    return placed.where((F.col(position) >= F.col("begin")) & (F.col(position) < F.col("end"))).drop("_cell")


def _sum_before(column: Column) -> Column:
    """Sum over the sources before this one; a table of sources has one row for each."""
    return F.coalesce(F.sum(column).over(Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def drawn_slots(passes: DataFrame, mix: Mix) -> DataFrame:
    """The slots of the mix: ``shard``, ``slot``, ``sid``, ``ordinal`` (the slot's number within
    its source)."""
    spark = passes.sparkSession
    total, sources = passes.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], "shard long, slot long, sid int, ordinal long")
    begin = _sum_before(F.col("quota"))
    quotas = passes.select("sid", begin.alias("begin"), (begin + F.col("quota")).alias("end"))
    number = F.col("id")
    draws = spark.range(total).select(
        F.floor(number / mix.shard_slots).alias("shard"), (number % mix.shard_slots).alias("slot"),
        F.pmod(F.xxhash64(F.lit(mix.seed), number), F.lit(total)).alias("position"),
    )
    draws = in_range(draws, "position", quotas, total, sources).select("shard", "slot", F.col("sid").alias("drawn"))
    per_shard = stored(draws.groupBy("shard", "drawn").count(), "shard-draws")
    before = Window.partitionBy("drawn").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_shard.withColumn("shift", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inside = Window.partitionBy("shard", "drawn").orderBy("slot")
    placed = draws.withColumn("rank", F.row_number().over(inside) - 1).join(shifts, ["shard", "drawn"])

    # Draws above a source's quota are numbered through and handed to the sources that lack some.
    drawn = per_shard.groupBy(F.col("drawn").alias("sid")).agg(F.sum("count").alias("got"))
    balance = passes.select("sid", "quota").join(drawn, "sid", "left").withColumn("got", F.coalesce("got", F.lit(0)))
    spare, lack = (F.greatest(F.lit(0), F.col(a) - F.col(b)) for a, b in (("got", "quota"), ("quota", "got")))
    balance = stored(
        balance.select("sid", "quota", "got", _sum_before(spare).alias("first_spare"),
                       _sum_before(lack).alias("begin"), (_sum_before(lack) + lack).alias("end")),
        "source-draws",
    )
    numbered = placed.select("shard", "slot", F.col("drawn").alias("sid"), (F.col("shift") + F.col("rank")).alias("ordinal"))
    numbered = numbered.join(balance.select("sid", "quota", "first_spare"), "sid")
    kept = numbered.where("ordinal < quota").select("shard", "slot", "sid", "ordinal")
    over = numbered.where("ordinal >= quota").select("shard", "slot", F.expr("first_spare + ordinal - quota").alias("spare"))
    handed = in_range(over, "spare", balance.select("sid", "got", "begin", "end"), total, sources)
    return kept.unionByName(handed.select("shard", "slot", "sid", F.expr("got + spare - begin").alias("ordinal")))


def slot_blocks(slots: DataFrame, passes: DataFrame, mix: Mix) -> DataFrame:
    """Map every slot to the block it takes: ``sid``, ``block``, ``take`` (words, from the front)."""
    placed = slots.join(passes.drop("source"), "sid")
    turn = F.floor(F.col("ordinal") / F.col("per_pass"))
    step = F.col("ordinal") - turn * F.col("per_pass")
    return (
        placed.withColumn("turn", turn)
        .withColumn("step", step)
        .withColumn(
            "block",
            F.when(
                F.col("step") < F.col("full"),
                permuted(F.col("step"), F.col("full"), F.struct(F.lit(mix.seed), F.col("sid"), F.col("turn"))),
            ).otherwise(F.col("full")),
        )
        .withColumn(
            "take",
            F.when((F.col("turn") == F.col("passes")) & (F.col("step") == F.col("rest_full")), F.col("rest_words"))
            .when(F.col("step") < F.col("full"), F.lit(mix.block_words))
            .otherwise(F.col("tail")),
        )
        .select("shard", "slot", "sid", "block", "take")
    )


def mix_plan(sized: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """The per-source plan (stored, one row per source) and the slots with their blocks."""
    passes = stored(source_passes(source_targets(sized, mix), mix.block_words), "mix-sources")
    return passes, slot_blocks(drawn_slots(passes, mix), passes, mix)


def document_pieces(rows: DataFrame, mix: Mix, words: Column | None = None) -> DataFrame:
    """Cut documents with words into pieces by block.

    Adds ``piece``: ``block``, ``offset`` (of the piece in its block), ``length`` in words and,
    given the document's array of ``words``, the piece's ``text``. Needs ``sid``, ``size`` and
    ``text_hash`` next to ``doc_id``.
    """
    # A source's stream is laid out in parts; their number and their size both grow with its root.
    parts = F.floor(F.sqrt("source_size") / 4) + 1
    placed = running_start(
        rows.where("size > 0"), "sid", ["doc_id", "text_hash"], "size", parts, "start"
    )
    size, start, end = mix.block_words, F.col("start"), F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(start / size), F.floor((end - 1) / size))

    def piece(block: Column, all_words: Column | None) -> Column:
        begin = F.greatest(start, block * size)
        length = F.least(end, (block + 1) * size) - begin
        fields = [block.alias("block"), (begin - block * size).alias("offset"), length.alias("length")]
        if all_words is not None:
            part = F.slice(all_words, (begin - start + 1).cast("int"), length.cast("int"))
            fields.append(F.array_join(part, "").alias("text"))
        return F.struct(*fields)

    if words is None:
        pieces = F.transform(blocks, lambda b: piece(b, None))
    else:  # the outer transform binds the words once for all pieces
        pieces = F.transform(F.array(words), lambda w: F.transform(blocks, lambda b: piece(b, w)))[0]
    return placed.withColumn("piece", F.explode(pieces))


def with_source_rank(rows: DataFrame, passes: DataFrame) -> DataFrame:
    names = passes.select(F.col("source").alias("_source"), "sid", "source_size", "target")
    return rows.join(names, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def taken_words(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Repeated rows are documents of their own. An empty table gives an empty result.
    """
    sized = stored(
        documents.select(
            "doc_id", F.col("source").cast("string").alias("source"),
            word_count(text_or_empty()).alias("size"), F.xxhash64(text_or_empty()).alias("text_hash"),
        ),
        "mix-sizes",
    )
    passes, slots = mix_plan(sized, mix)
    ranked = with_source_rank(sized, passes)
    used = slots.groupBy(F.col("sid").alias("_sid"), F.col("block").alias("_block")).agg(
        F.collect_list("take").alias("takes")
    )
    pieces = document_pieces(ranked, mix).select("*", "piece.block", "piece.offset", "piece.length")
    words = F.aggregate(
        F.coalesce("takes", F.array().cast("array<bigint>")),
        F.lit(0).cast("long"),
        lambda total, take: total + F.greatest(F.lit(0), F.least(F.col("length"), take - F.col("offset"))),
    )
    columns = ["doc_id", "size", "source_size", "target"]
    taken = (
        pieces.join(used, (F.col("sid") == F.col("_sid")) & (F.col("block") == F.col("_block")), "left")
        .withColumn("words", words)
        .groupBy("sid", "start", *columns)
        .agg(F.sum("words").alias("taken"))
        .select(*columns, "taken")
    )
    return taken.unionByName(ranked.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus as rows: the columns of ``documents`` plus ``shard`` and ``slot``.

    Each row is the part of one document that a slot takes, with its text cut at word
    boundaries (white space between its words is kept, before the first it is dropped).
    ``n_chars``, if present, is recomputed. Columns of the input named ``shard`` or ``slot``
    give way to those of the mix.
    """
    keep = [c for c in documents.columns if c not in ("shard", "slot")]
    body = documents.select(
        F.struct(*[F.col(c) for c in keep if c != "text"]).alias("row"),
        "doc_id", F.col("source").cast("string").alias("source"), text_or_empty().alias("text"),
    ).withColumn("size", word_count(F.col("text"))).withColumn("text_hash", F.xxhash64("text"))
    passes, slots = mix_plan(body.select("source", "size"), mix)
    words = F.regexp_extract_all("text", F.lit(WORD + r"[ \t-\r]*"), F.lit(0))
    pieces = document_pieces(with_source_rank(body, passes), mix, words).select("row", "sid", "piece.*")
    joined = pieces.join(slots, ["sid", "block"]).withColumn(
        "n", F.least(F.col("length"), F.col("take") - F.col("offset"))
    )
    front = F.array_join(F.slice(words, F.lit(1), F.col("n").cast("int")), "")
    out = joined.where("n > 0").withColumn(
        "text", F.when(F.col("n") == F.col("length"), F.col("text")).otherwise(front)
    )
    columns = []
    for c in keep:
        if c == "text":
            columns.append(F.col("text"))
        elif c == "n_chars":
            columns.append(F.length("text").cast(documents.schema[c].dataType).alias(c))
        else:
            columns.append(F.col("row")[c].alias(c))
    return out.select(*columns, "shard", "slot")
