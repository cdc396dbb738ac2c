"""Group words that are spellings of one another, one edit apart.

The vocabulary is scanned as a sorted list. Words next to each other share a
prefix, so the rows of the edit matrix for that prefix are computed once for the
whole range of words that have it. Of each row only the three cells that one
edit can reach are kept, and a range is skipped as soon as its prefix is more
than one edit away.

Tasks scan blocks of the list. The one edit between two words falls either
behind the first half of the shorter word or within it, so the words share that
half, or all that follows it. A block holds the words with one such half. Blocks
that grow too large are halved again in the part where the edit can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import written

# Words in a block that a task scans at once. Where all but one letter is shared,
# a block can't grow beyond what the alphabet gives.
BLOCK_WORDS = 20_000
_CELLS = 2_000_000  # letters that a scan holds
_BLOCK = ["size", "before", "after", "shared"]
_CODE = 21  # bits of a code point


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text, A-Z in lower case. Null gives none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[^a-z\x{C0}-\x{FF}]+", -1), "")


def near_pairs(codes: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of rows of one block that are exactly one edit apart, in both orders.

    ``codes`` has a word's letters in each row, then zeros, two at least; rows are
    sorted within blocks and differ, and ``first`` marks the first row of each.
    """
    shared = np.r_[-1, (codes[1:] != codes[:-1]).argmax(axis=1)]
    shared[first] = -1
    word = np.arange(len(codes))
    starts = np.flatnonzero(first)  # of ranges with a common prefix
    at = np.cumsum(first) - 1  # each word begins at the range of its whole block
    # Edits between the prefix and the word's own first letters: one fewer, as many, one more.
    fewer, equal, more = np.full(len(codes), 2), np.zeros(len(codes), int), np.ones(len(codes), int)
    found = []
    for depth in range(codes.shape[1] - 1):
        if not len(word):
            break
        longer = np.flatnonzero(shared <= depth)  # ranges whose prefix is one letter longer
        parent = np.searchsorted(starts, longer, "right") - 1
        key = (parent << _CODE) | codes[longer, depth]

        gap = lengths[word] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [fewer, equal, more], 2)
        ends = np.flatnonzero(edits <= 1)
        place = np.minimum(np.searchsorted(key, at[ends] << _CODE), len(key) - 1)
        hit = key[place] == at[ends] << _CODE  # a word ends here
        found.append((word[ends[hit]], longer[place[hit]]))

        # Without an edit so far any next letter will do; after one, it must be the word's own.
        free = np.flatnonzero(equal == 0)
        low = np.searchsorted(key, (at[free] << _CODE) + 1)
        count = np.searchsorted(key, (at[free] + 1) << _CODE) - low
        source, target = [np.repeat(free, count)], [np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        letters = [codes[word, depth - 1], codes[word, depth], codes[word, depth + 1]]
        for k, cell in enumerate((fewer, equal, more)):
            use = (equal > 0) & (cell == 1) & (letters[k] > 0)
            for j, earlier in enumerate((fewer, equal, more)[:k]):
                use &= ~((earlier == 1) & (letters[j] == letters[k]))
            use = np.flatnonzero(use)
            wanted = (at[use] << _CODE) | letters[k][use]
            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            hit = key[place] == wanted
            source.append(use[hit])
            target.append(place[hit])
        source, target = np.concatenate(source), np.concatenate(target)
        letter = codes[longer[target], depth]
        differs = [letter != own[source] for own in letters]
        before = fewer[source], equal[source], more[source]
        fewer = np.minimum(before[1] + 1, before[0] + differs[0])
        equal = np.minimum(np.minimum(before[2], fewer) + 1, before[1] + differs[1])
        more = np.minimum(equal + 1, before[2] + differs[2])
        alive = np.minimum(np.minimum(fewer, equal), more) <= 1
        word, at, fewer, equal, more = word[source][alive], target[alive], fewer[alive], equal[alive], more[alive]
        starts = longer
    a, b = (np.concatenate(side) for side in zip(*found)) if found else (word, word)
    return a[a != b], b[a != b]


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, form_n, form) for each word of some whole blocks with a near word there."""
    parts = rows["part"].to_numpy(dtype=str)
    width = parts.dtype.itemsize // 4
    codes = np.zeros((len(rows), width + 2), np.int64)
    codes[:, :width] = parts.view(np.uint32).reshape(len(rows), width)
    lengths = (codes > 0).sum(axis=1)
    block = rows[_BLOCK]
    a, b = near_pairs(codes, lengths, np.r_[True, (block.to_numpy()[1:] != block.to_numpy()[:-1]).any(axis=1)])
    # Two words can meet in several blocks. They count where the shorter one has the
    # block's size, and where the first place at which they differ lies in the open part.
    short = (rows["size"] - rows["before"] - rows["after"]).to_numpy()
    counts = np.minimum(lengths[a], lengths[b]) == short[a]
    grown = np.flatnonzero(counts & (lengths[a] != lengths[b]) & (rows["after"].to_numpy()[a] > 0))
    inner = np.arange(codes.shape[1]) < short[a[grown]][:, None]
    counts[grown[((codes[a[grown]] == codes[b[grown]]) | ~inner).all(axis=1)]] = False
    a, b = a[counts], b[counts]
    words, n = rows["word"].to_numpy(dtype=str), rows["n"].to_numpy()
    place = np.empty(len(words), int)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    own, best, near = np.unique(a, return_index=True, return_counts=True)
    word, form = words[own].astype(object), words[b[best]].astype(object)
    return pd.DataFrame({"word": pd.Series(word, dtype=object), "near": near, "form_n": n[b[best]], "form": pd.Series(form, dtype=object)})


def _scan_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan sorted rows, as many whole blocks at a time as fit."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) < BLOCK_WORDS and len(held) * held["part"].str.len().max() < _CELLS:
            continue
        last = held[_BLOCK].iloc[-1]
        whole = int((held[_BLOCK] != last).any(axis=1).sum())  # rows before the last block
        if whole:
            yield _scan(held.iloc[:whole].reset_index(drop=True))
            held = held.iloc[whole:].reset_index(drop=True)
    if held is not None and len(held):
        yield _scan(held)


def _halves(words: DataFrame, shortest: int) -> DataFrame:
    """Every word in the blocks of its halves, once for its own length and once for the one below."""
    sizes = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda s: s >= shortest)).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    zero = F.lit(0)
    sides = F.array(
        F.struct(half.alias("before"), zero.alias("after")), F.struct(zero.alias("before"), (F.col("size") - half).alias("after"))
    )
    return words.select("word", "n", sizes).select("*", F.inline(sides))


def _halve(rows: DataFrame) -> DataFrame:
    """The same words in two blocks for each, which share half of the open part too."""
    open_part = F.col("size") - F.col("before") - F.col("after")
    half = F.floor(open_part / 2).cast("int")
    sides = F.array(
        F.struct((F.col("before") + half).alias("b"), F.col("after").alias("a")),
        F.struct(F.col("before").alias("b"), (F.col("after") + open_part - half).alias("a")),
    )
    return rows.select("word", "n", "size", F.explode(sides).alias("side")).select(
        "word", "n", "size", F.col("side.b").alias("before"), F.col("side.a").alias("after")
    )


def _with_shared(rows: DataFrame) -> DataFrame:
    ends = F.concat(F.left("word", F.col("before")), F.lit(" "), F.right("word", F.col("after")))
    return rows.withColumn("shared", ends)


def _blocks(words: DataFrame, shortest: int, most: int) -> DataFrame:
    blocks = _with_shared(_halves(words, shortest))
    while True:
        large = blocks.groupBy(*_BLOCK).count().where((F.col("count") > most) & (F.col("size") - F.col("before") - F.col("after") > 1))
        large = written(large.select(*_BLOCK), "large-blocks")
        if large.isEmpty():
            return blocks
        split = _with_shared(_halve(blocks.join(large, _BLOCK, "left_semi")))
        blocks = written(blocks.join(large, _BLOCK, "left_anti").unionByName(split), "word-blocks")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word of (word, form) lead in the end."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.drop("further")


def spelling_variants(
    occurrences: DataFrame, word: str = "word", shortest: int = 7, least: int = 2, factor: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``occurrences``.

    Words of fewer than ``shortest`` letters or ``least`` occurrences ``n`` are left
    out, as are nulls. Two words are near if one inserted, deleted or replaced
    letter makes them equal; ``n_near`` counts a word's near ones. ``form`` is the
    most frequent of them (ties: the smallest) if it is ``factor`` times as
    frequent as the word, else null, and ``root`` is where forms lead in the end.
    """
    long = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= shortest)
    words = written(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    blocks = _blocks(words, shortest, block_words)
    part = F.substring("word", F.col("before") + 1, F.length("word") - F.col("before") - F.col("after"))
    near = (
        blocks.withColumn("part", part)
        .repartition(*_BLOCK)
        .sortWithinPartitions(*_BLOCK, "part")
        .mapInPandas(_scan_blocks, "word string, near long, form_n long, form string")
    )
    best = near.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    )
    usual = -F.col("best.order") >= factor * F.col("n")
    found = written(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
