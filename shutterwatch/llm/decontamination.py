"""Find benchmark items inside documents by the SimHash of item-sized windows, with built-in functions only.

Texts are lower-cased, and their words are the runs of letters and digits. A shingle's weight is its number of
occurrences times its rarity in the benchmark, so that wording which many items share counts less. The similarity
of two passages is their weighted Jaccard index: the sum of the smaller weights over the sum of the larger ones.

1. A text's windows of each size are taken in stretches of that many. A stretch is skipped if the benchmark shingles in
   it weigh too little for any item of its size. This loses nothing.
2. A window slides along each of the other stretches, and running sums of the shingles that enter and leave it give
   its 64-bit SimHash at every position.
3. Fingerprints are cut into blocks. If two differ in at most ``radius`` bits, one block differs in at most
   ``radius // blocks``, so an equi-join on the items' block variants finds every fingerprint within the radius.
4. The exact similarity decides. The weight that a window shares with an item is a running sum too.

An item with fewer words than a shingle is one shingle. Only an equal window resembles it, so it is looked up directly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shutterwatch.functions.expressions import array_of
from shutterwatch.llm.corpus import deduplicate_by_id, exclude_documents
from shutterwatch.llm.joins import broadcast_if_small, shuffle_partitions
from shutterwatch.runtime.checkpoints import materialize

_FINGERPRINT_BITS = 64
_BLOCK_BITS = 11
_NUM_BLOCKS = -(-_FINGERPRINT_BITS // _BLOCK_BITS)
_HALF_BITS = _FINGERPRINT_BITS // 2
# The windows of ``size`` shingles that start from ``first`` to ``last`` in one text.
_SPAN_KEYS = ["doc_id", "size", "first"]


def _words(text: Column | str) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _explode_positions(first: Column, count: Column) -> Column:
    """A row for each of ``count`` numbers from ``first`` on."""
    return explode(when(count > 0, sequence(first, first + count - 1)))


def _hash_shingle(position: Column, width: int) -> Column:
    """The hash of the ``width`` elements of ``words`` from ``position`` on."""
    return xxhash64(*(col("words")[position + step] for step in range(width)))


def _extract_shingles(table: DataFrame, key: str, width: int) -> DataFrame:
    """Every text's shingles with their ``position``, and how many it has as ``extent``."""
    texts = table.select(key, _words("text").alias("words")).withColumn(
        "extent", size("words") - width + 1
    )
    positions = texts.withColumn("position", _explode_positions(lit(0), col("extent")))
    return positions.select(
        key,
        "extent",
        "position",
        _hash_shingle(col("position"), width).alias("shingle"),
    )


def _simhash_aggregates(add_up: Callable[[Column], Column]) -> list[Column]:
    """The ``total`` of each ``shingle``'s ``weight``, and the votes for every bit.

    Bits i and i + 32 are counted together, in the two halves of one sum, as a passage weighs far less than 2^31.
    """
    votes = (
        expr(f"(shiftright(shingle, {bit}) & {(1 << _HALF_BITS) + 1}) * weight")
        for bit in range(_HALF_BITS)
    )
    sums = [add_up(vote).alias(f"votes{bit}") for bit, vote in enumerate(votes)]
    return [add_up(col("weight")).alias("total"), *sums]


def _simhash_fingerprint() -> Column:
    """From :func:`_tallies`: a bit is set if the shingles that have it hold most of the weight."""
    votes = (
        f"shiftright(votes{bit % _HALF_BITS}, {bit - bit % _HALF_BITS}) % {1 << _HALF_BITS}"
        for bit in range(_FINGERPRINT_BITS)
    )
    bits = (
        f"shiftleft(BIGINT(2 * ({vote}) > total), {bit})"
        for bit, vote in enumerate(votes)
    )
    return expr(" | ".join(bits)).alias("fingerprint")


def _extract_block(fingerprint: Column, block: Column | int) -> Column:
    shifted = call_function("shiftrightunsigned", fingerprint, lit(block * _BLOCK_BITS))
    return shifted.bitwiseAND((1 << _BLOCK_BITS) - 1)


def _explode_blocks(sketches: DataFrame) -> DataFrame:
    blocks = sketches.withColumn(
        "block", explode(sequence(lit(0), lit(_NUM_BLOCKS - 1)))
    )
    return blocks.withColumn("bits", _extract_block(col("fingerprint"), col("block")))


def within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Add ``item_id`` and ``distance`` to the windows, once for each item of their ``size`` within the radius."""
    tolerance = radius // _NUM_BLOCKS
    flips = array_of(
        (flip for flip in range(1 << _BLOCK_BITS) if flip.bit_count() <= tolerance),
        "int",
    )
    index = _explode_blocks(items).withColumn("flip", explode(flips))
    index = index.selectExpr(
        "size",
        "block",
        "bits ^ flip AS bits",
        "item_id",
        "fingerprint AS item_fingerprint",
    )
    difference = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    first_close_block = coalesce(
        *(
            when(bit_count(_extract_block(difference, block)) <= tolerance, block)
            for block in range(_NUM_BLOCKS)
        )
    )
    pairs = _explode_blocks(windows).join(
        broadcast_if_small(index), ["size", "block", "bits"]
    )
    pairs = pairs.where(
        (bit_count(difference) <= radius) & (col("block") == first_close_block)
    )
    return pairs.select(
        *windows.columns, "item_id", bit_count(difference).alias("distance")
    )


def _find_candidate_spans(shingles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per document, the ``stretches`` whose benchmark shingles weigh as much as some item of that size needs."""
    earliest = greatest(col("position") - col("size") + 1, lit(0))
    latest = least(col("position"), greatest(col("extent") - col("size"), lit(0)))
    hits = shingles.join(wanted, "shingle").withColumns(
        {"earliest": earliest, "latest": latest}
    )
    # The windows that hold a shingle lie in one stretch or in two.
    hits = hits.withColumn(
        "border", expr("explode(sequence(earliest - earliest % size, latest, size))")
    )
    stretches = hits.groupBy("doc_id", "size", "border").agg(
        greatest(F.min("earliest"), "border").alias("first"),
        least(F.max("latest"), col("border") + col("size") - 1).alias("last"),
        (F.sum("rarity") >= F.min("needed")).alias("is_promising"),
    )
    listed = collect_list(struct("size", "first", "last")).alias("stretches")
    return stretches.where("is_promising").groupBy("doc_id").agg(listed)


def _extract_span_shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row for each of a text's ``stretches``, with the ``shingles`` of all its windows in order."""

    def with_shingles(stretch: Column) -> Column:
        end = least(stretch["last"] + stretch["size"] - 1, size("words") - width)
        shingles = transform(
            sequence(stretch["first"], end),
            lambda position: _hash_shingle(position, width),
        )
        return stretch.withField("shingles", shingles)

    texts = texts.select("doc_id", _words("text").alias("words"), "stretches")
    return texts.select("doc_id", inline(transform("stretches", with_shingles)))


def _build_window_events(stretches: DataFrame) -> DataFrame:
    """The ``start`` at which each ``shingle`` enters a stretch's sliding window (``step`` 1) and leaves it (-1).

    One move per start ``completes`` that window. The stretches are spread over the tasks while they are still compact.
    """
    stretches = stretches.repartition(
        shuffle_partitions(stretches.sparkSession), *_SPAN_KEYS
    )
    kept = stretches.drop("shingles").columns
    stretches = stretches.withColumn("length", least("size", size("shingles")))
    shingles = stretches.select(
        *kept, "length", posexplode("shingles").alias("offset", "shingle")
    )
    both_ways = """stack(2,
        first + greatest(offset - size + 1, 0), 1, offset >= length - 1,
        first + offset + 1, -1, false
    ) AS (start, step, completes)"""
    return shingles.selectExpr(*kept, "shingle", both_ways).where("start <= last")


def _compute_window_sketches(
    stretches: DataFrame, rarities: DataFrame, highest_rarity: int
) -> DataFrame:
    """The ``total`` weight and the ``fingerprint`` of every window of the stretches."""
    moves = _build_window_events(stretches).join(rarities, "shingle", "left")
    moves = moves.withColumn(
        "weight", col("step") * coalesce("rarity", lit(highest_rarity))
    )
    so_far = Window.partitionBy(*_SPAN_KEYS).orderBy("start")
    tallies = moves.select(
        *_SPAN_KEYS,
        "start",
        "completes",
        *_simhash_aggregates(lambda amount: F.sum(amount).over(so_far)),
    )
    return materialize(
        tallies.where("completes").select(
            *_SPAN_KEYS, "start", "total", _simhash_fingerprint()
        )
    )


def _with_shared_weight(
    candidates: DataFrame, stretches: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Add to each pair of a window and an item the weight that they have in common, as ``shared``."""
    pair = [*_SPAN_KEYS, "item_id"]
    moves = _build_window_events(
        stretches.join(candidates.select(pair).distinct(), _SPAN_KEYS)
    )
    moves = moves.join(item_counts, ["item_id", "shingle"])
    in_turn = (
        Window.partitionBy(*pair, "shingle")
        .orderBy("start", "step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A shingle counts only as often as the item has it.
    gain = expr("rarity * (least(held, count) - least(held - step, count))").alias(
        "gain"
    )
    gains = (
        moves.withColumn("held", F.sum("step").over(in_turn))
        .select(*pair, "start", gain)
        .where("gain != 0")
    )
    shared = F.sum("gain").over(Window.partitionBy(*pair).orderBy("start"))
    together = candidates.unionByName(gains, allowMissingColumns=True)
    return (
        together.withColumn("shared", zeroifnull(shared))
        .where("gain IS NULL")
        .drop("gain")
    )


def _add_short_item_leaks(
    leaks: DataFrame, documents: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """Add to the leaks each document's first copy of every item that has words, but fewer than ``width``."""
    items = benchmark.select("item_id", _words("text").alias("passage")).where(
        size("passage").between(1, width - 1)
    )
    lengths = items.agg(collect_set(size("passage"))).first()[0]
    if not lengths:
        return leaks
    texts = documents.select("doc_id", _words("text").alias("words")).withColumn(
        "length", explode(lit(lengths))
    )
    windows = texts.withColumn(
        "start", _explode_positions(lit(0), size("words") - col("length") + 1)
    )
    windows = windows.select(
        "doc_id", "start", F.slice("words", col("start") + 1, "length").alias("passage")
    )
    copies = windows.join(broadcast_if_small(items), "passage").groupBy(
        "doc_id", "item_id"
    )
    firsts = copies.agg(F.min("start").alias("start"))
    return leaks.unionByName(
        firsts.withColumns({"similarity": lit(1.0), "distance": lit(0)})
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 17,
) -> DataFrame:
    """The best window of each document for each item (``item_id``, ``text``) that the document contains.

    Returns ``doc_id``, ``item_id``, the window's first word ``start`` (from 0), its ``similarity`` and its Hamming
    ``distance``. A window has as many words as the item, or is the whole of a shorter text. It matches if its
    fingerprint is within ``radius`` and its similarity reaches ``threshold``; of equally good ones the first counts.
    At a similarity of 0.8 about 10 bits differ, and fewer than one window in a hundred exceeds the default radius.
    An edited word changes up to ``shingle_words`` shingles, so by default one edit can hide an item under 49 words.

    An item of fewer than ``shingle_words`` words is one shingle, and matches wherever its words stand in a row. Null
    texts and those without words match nothing. Ids of both tables are made keys by :func:`one_row_per_id`, other
    columns are ignored, and an empty table gives an empty result. Very long texts and items are searched whole. A
    text is split into words by one task and its stretches are spread over all; a window costs the same at any size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    benchmark = deduplicate_by_id(benchmark.select("item_id", "text"), "item_id")

    highest_rarity = max(benchmark.count(), 1).bit_length()
    item_shingles = _extract_shingles(
        benchmark, "item_id", shingle_words
    ).withColumnRenamed("extent", "size")
    rarity = highest_rarity + 1 - length(F.bin(count_distinct("item_id")))
    rarities = broadcast_if_small(
        item_shingles.groupBy("shingle").agg(rarity.alias("rarity"))
    )
    item_counts = (
        item_shingles.groupBy("item_id", "size", "shingle")
        .count()
        .join(rarities, "shingle")
    )
    item_counts = materialize(
        item_counts.withColumn("weight", col("count") * col("rarity"))
    )
    items = item_counts.groupBy("item_id", "size").agg(*_simhash_aggregates(F.sum))
    items = materialize(
        items.select(
            "item_id", "size", col("total").alias("item_total"), _simhash_fingerprint()
        )
    )
    item_totals = broadcast_if_small(items.select("item_id", "item_total"))
    wanted = item_counts.join(item_totals, "item_id").groupBy(
        "shingle", "size", "rarity"
    )
    wanted = broadcast_if_small(
        wanted.agg(floor(F.min("item_total") * threshold).alias("needed"))
    )

    promising = _find_candidate_spans(
        _extract_shingles(documents, "doc_id", shingle_words), wanted
    )
    stretches = materialize(
        _extract_span_shingles(
            documents.join(broadcast_if_small(promising), "doc_id"), shingle_words
        )
    )
    candidates = materialize(
        within_radius(
            _compute_window_sketches(stretches, rarities, highest_rarity), items, radius
        )
    )

    pairs = _with_shared_weight(
        candidates, stretches, broadcast_if_small(item_counts.drop("size", "weight"))
    )
    pairs = pairs.join(item_totals, "item_id")
    pairs = pairs.withColumn(
        "similarity", expr("shared / (total + item_total - shared)")
    )
    best = max_by(
        struct("start", "similarity", "distance"), struct("similarity", -col("start"))
    )
    leaks = (
        pairs.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    return _add_short_item_leaks(
        leaks.where(col("similarity") >= threshold), documents, benchmark, shingle_words
    )


def mark_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Per id: whether it is ``contaminated`` by the ``leaks``, their ``item_ids`` and best ``similarity`` (else 0)."""
    found = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    ids = documents.select("doc_id").dropna().distinct()
    return ids.join(found, "doc_id", "left").select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The documents, with all their columns, in which :func:`find_leaks` with these settings finds no item."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        find_leaks(documents, benchmark, **settings).select("doc_id").distinct(),
    )
