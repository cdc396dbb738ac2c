"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. The hashes of all
windows form a set that every task holds, as a bitmap; documents are scanned
window by window against it, and each hit is verified by its words, which also
gives the items it comes from. All of this is one projection over the documents:
no document is shuffled, however often a passage occurs.

Tasks can hold the words of a limited number of windows. Of a larger benchmark, a
first scan against a bitmap of all its windows finds those that occur at all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.lookup import lookup
from tidings.llm.spans import bound
from tidings.llm.tables import written

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows whose words tasks hold at once. If more occur in the documents, they are
# taken in blocks of this size, each with a pass over the documents.
WINDOWS_HELD = 150_000
# Bits of the bitmap for windows held, and of that for a whole large benchmark (8 MB).
_BITS, _MOST_BITS = 1 << 22, 1 << 26
_BETWEEN = "\x1f"  # stands between item ids; it can't be part of a word


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII. Null gives none."""
    # Splitting takes linear time; listing matches copies the rest of the text for each.
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1), "")


def _window_hash(hashes: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[hashes[at + k] for k in range(length)])


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id", length: int = 10) -> DataFrame:
    """(window, length, hash, items) for each distinct window; items are sorted ids.

    An item with fewer words than ``length`` is one window; one without words
    has none. An item without an id has windows, but isn't among their items.
    """
    items = benchmark.select(
        F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")
    )
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(length)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    windows = items.select(
        "item", "length", F.explode(F.transform(starts, lambda k: F.slice("words", k, F.col("length")))).alias("words")
    )
    # The same function of the same hashes as in the scan; unused places stay out.
    hashed = F.lit(None).cast("long")
    for n in range(1, length + 1):
        of_n = F.xxhash64(*[F.xxhash64(F.col("words")[k]) for k in range(n)])
        hashed = F.when(F.col("length") == n, of_n).otherwise(hashed)
    return (
        windows.select(F.array_join("words", " ").alias("window"), "length", hashed.alias("hash"), "item")
        .groupBy("window", "length", "hash")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _no_hits() -> Column:
    return F.from_json(F.lit("[]"), "array<struct<start:int,end:int,items:string>>")


def _bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bits as 64-bit numbers, with one set for each hash."""
    places = np.unique(hashes.astype(np.int64) & (bits - 1))
    words = np.zeros(bits // 64, np.uint64)
    np.bitwise_or.at(words, places // 64, np.uint64(1) << (places % 64).astype(np.uint64))
    return words.view(np.int64)


def _literal(bitmap: np.ndarray) -> Column:
    return F.from_json(F.lit(f"[{','.join(map(str, bitmap.tolist()))}]"), "array<bigint>")


def _marked(hashed: Column, bitmap: Column, bits: int) -> Column:
    place = hashed.bitwiseAND(F.lit(bits - 1))
    return F.getbit(F.get(bitmap, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1


def _starts(words: Column, length: int) -> Column:
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))


def _occurring(documents: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """The windows that may occur in the documents: all that do, and a few whose hash shares a bit with theirs."""
    place = F.col("hash").bitwiseAND(F.lit(_MOST_BITS - 1)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros((_MOST_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():  # one part for 32,768 bits
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bitmap = _literal(bits.reshape(-1).view(np.int64))
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())

    def of_length(hashes: Column, n: int) -> Column:
        starts = F.coalesce(_starts(hashes, n), F.array().cast("array<int>"))
        return F.filter(F.transform(starts, lambda k: _window_hash(hashes, k, n)), lambda h: _marked(h, bitmap, _MOST_BITS))

    def marked(hashes: Column) -> Column:
        return F.array_distinct(F.concat(*[of_length(hashes, n) for n in lengths]))

    hashes = bound(F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)), marked)
    return windows.join(documents.select(F.explode(hashes).alias("hash")).distinct(), "hash", "left_semi")


def _scan(words: Column, windows: list) -> Column:
    """Struct of the number of words and an array of (start, end, items) where windows stand."""
    # Every id follows a separator, so that no id differs from an empty one.
    items_of = {w["window"]: "".join(_BETWEEN + i for i in w["items"]) for w in windows}
    lengths = sorted({w["length"] for w in windows})
    bitmap = _literal(_bitmap(np.array([w["hash"] for w in windows], np.int64), _BITS))

    def of_length(words: Column, hashes: Column, length: int) -> Column:
        starts = _starts(words, length)
        known = bound(
            F.transform(starts, lambda k: _window_hash(hashes, k, length)),
            lambda windows: F.filter(starts, lambda k: _marked(windows[k], bitmap, _BITS)),
        )
        place = lambda k: F.struct(
            k.alias("start"),
            (k + length).alias("end"),
            lookup(F.array_join(F.slice(words, k + 1, length), " "), items_of, F.lit(None).cast("string")).alias("items"),
        )
        return F.coalesce(F.filter(F.transform(known, place), lambda h: h["items"].isNotNull()), _no_hits())

    def scanned(words: Column) -> Column:
        return bound(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda hashes: F.struct(
                F.size(words).cast("long").alias("n"),
                F.concat(_no_hits(), *[of_length(words, hashes, length) for length in lengths]).alias("hits"),
            ),
        )

    return bound(words, scanned)


def _covered(hits: Column) -> Column:
    """Number of words inside any hit."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(hits),
        start,
        lambda done, h: F.struct(
            (done["words"] + F.greatest(h["end"] - F.greatest(h["start"], done["reach"]), F.lit(0))).alias("words"),
            F.greatest(h["end"], done["reach"]).alias("reach"),
        ),
        lambda done: done["words"],
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item: str = "item_id",
    length: int = 10,
) -> DataFrame:
    """``documents`` with n_words, n_hit, item_ids (sorted) and benchmark_hits (start, end, items; in words).

    A word is hit if it stands inside any place where a window's words occur.
    Null and empty texts have no words. An empty benchmark hits nothing. Input
    columns with the names of the new ones are replaced.
    """
    windows = benchmark_windows(benchmark, item_text, item, length)
    number = windows.count()
    if number > WINDOWS_HELD:
        windows = written(_occurring(documents, text, written(windows, "benchmark-windows")), "occurring-windows")
        number = windows.count()
    blocks = max(1, -(-number // WINDOWS_HELD))
    if blocks > 1:
        windows = windows.withColumn("block", F.pmod("hash", F.lit(blocks)))
    scan = "benchmark_scan"
    while scan in documents.columns:
        scan += "_"
    found = documents.withColumn("benchmark_hits", _no_hits())
    for block in range(blocks):
        held = (windows if blocks == 1 else windows.where(F.col("block") == block)).collect()
        found = (
            found.withColumn(scan, _scan(words_of(F.col(text)), held))
            .withColumn("n_words", F.col(f"{scan}.n"))
            .withColumn("benchmark_hits", F.concat("benchmark_hits", f"{scan}.hits"))
            .drop(scan)
        )
        if block < blocks - 1:
            found = written(found, "benchmark-hits")
    ids = lambda h: F.slice(F.split(h["items"], _BETWEEN, -1), 2, F.length(h["items"]))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("benchmark_hits", ids))))
    return found.withColumn("n_hit", _covered(F.col("benchmark_hits"))).withColumn("item_ids", items)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, all columns unchanged."""
    found = find_benchmark_passages(documents.select(F.struct("*").alias("row"), F.col(text).alias("text")), benchmark, **options)
    return found.where("n_hit = 0").select("row.*")


def cut_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with the hit words and what stands between them cut from the text."""
    found = find_benchmark_passages(documents.select(F.struct("*").alias("row"), F.col(text).alias("text")), benchmark, **options)

    def rest(hits: Column) -> Column:
        # Pieces of the text alternate between words and what stands between them.
        pieces = F.split("text", rf"(?<={BETWEEN_WORDS[:-1]})(?!{BETWEEN_WORDS[:-1]})|(?<!{BETWEEN_WORDS[:-1]})(?={BETWEEN_WORDS[:-1]})", -1)
        first = F.when(F.col("text").rlike(f"^{BETWEEN_WORDS}"), 1).otherwise(0)
        # A word has half the piece's number; a gap is cut when a hit holds the words on both sides.
        inside = lambda low, high: F.exists(hits, lambda h: (h["start"] <= low) & (high < h["end"]))
        return F.array_join(
            F.filter(pieces, lambda _, k: ~inside(F.floor((k - first) / 2), F.ceil((k - first) / 2))), ""
        )

    cleaned = F.when(F.col("n_hit") > 0, bound(F.col("benchmark_hits"), rest)).otherwise(F.col("text"))
    return found.select(F.col("row").withField(text, cleaned).alias("row")).select("row.*")
