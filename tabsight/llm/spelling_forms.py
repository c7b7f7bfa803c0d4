"""Grouping the spelling variants of a corpus's words, by pivotal grams.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Such an edit leaves one of any two disjoint bigrams of a word as it was, at the
same distance from the word's start or from its end.  So a word looks for others
by two disjoint bigrams, its pivots, and only where they are among the rarest
bigrams of another word, at a place and length that one edit allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, shared, stored, text_buffer
from tabsight.llm.words import BASE, LOWER, hash_words, mix, word_bounds

#: Letters are a-z and U+00C0 to U+00FF, so there are at most ALPHABET ** 2 bigrams.
ALPHABET = 26 + 64
PREFIX = 3
CONTEXT_BITS = 2
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start byte, end byte and letters of each longest run of letters, and per text the index of its first run (len + 1 values)."""
    inside = LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    starts, ends, firsts = word_bounds(np.where(inside, np.uint8(97), np.uint8(32)), offsets)
    letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return starts, ends, letters[ends] - letters[starts], firsts


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of UTF-8 text as a column of strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[places])).cast(pa.string())


def word_counts(docs: DataFrame, least_letters: int) -> DataFrame:
    """How often each word of ``least_letters`` or more stands in the texts: ``word`` and ``n``; A-Z count as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            data, offsets = text_buffer(part.column("text"))
            starts, ends, letters, _ = letter_runs(data, offsets)
            starts, ends, data = starts[letters >= least_letters], ends[letters >= least_letters], LOWER[data]
            _, first, n = np.unique(hash_words(data, starts, ends), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([gathered(data, starts[first], ends[first]), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of all words as numbers below ``ALPHABET``, and the word of each."""
    data, offsets = text_buffer(words)
    leads = np.flatnonzero(data & 0xC0 != 0x80)
    letters = np.where(data[leads] == 0xC3, data[np.minimum(leads + 1, len(data) - 1)].astype(np.int64) - 0x80 + 26, data[leads].astype(np.int64) - 97)
    return letters, np.searchsorted(offsets, leads, side="right") - 1


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many times each bigram stands in the vocabulary; a table of ``ALPHABET`` squared numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET ** 2, np.int64)
        for batch in batches:
            letters, of = letters_of(batch.column("word"))
            total += np.bincount((letters[:-1] * ALPHABET + letters[1:])[of[1:] == of[:-1]], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["gram", "n"])

    out = np.zeros(ALPHABET ** 2, np.int64)
    for gram, n in words.select("word").mapInArrow(count, "gram int, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        out[gram] = n
    return out


def pivots_of(before: np.ndarray, after: np.ndarray, owners: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word the two disjoint allowed bigrams of the least total cost, by dynamic programming over places.

    ``before`` has each bigram's cost as the first of the two, ``after`` as the second.
    """
    barred = int(max(before.max(), after.max())) + 1
    # Later words get smaller numbers, so a running minimum starts anew with each word.
    keyed = np.where(allowed, before, barred) + (owners[-1] - owners) * (barred + 1)
    least = np.minimum.accumulate(keyed)
    where = np.maximum.accumulate(np.where(least == keyed, np.arange(len(keyed)), 0))
    firsts = where[np.maximum(np.arange(len(keyed)) - 2, 0)]
    fits = (np.arange(len(keyed)) >= 2) & (owners[firsts] == owners) & allowed & allowed[firsts]
    order = np.lexsort((np.where(fits, after + before[firsts], 2 * barred), owners))
    second = order[np.searchsorted(owners, np.unique(owners))]
    return firsts[second], second


def side_hashes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per letter a hash of its word up to there, and one of its word from there on."""
    places = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    values = mix(letters.astype(np.uint64) + np.uint64(1))

    def summed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * weights)])
        return total[1:] - np.repeat(total[starts], sizes), np.repeat(total[starts + sizes], sizes) - total[:-1]

    return mix(summed(powers[places])[0]), mix(summed(powers[np.repeat(sizes, sizes) - 1 - places])[1] ^ BASE)


def lookup_keys(words: DataFrame) -> DataFrame:
    """``words`` with keys: ``held``, under which each word is found, and ``sought``, under which it looks for others.

    ``odd`` has a bit for each letter that a word has an odd number of times.

    An edit after the first pivot leaves the word as it was up to there; any
    other one leaves it as it was from the second pivot on.  So a key joins a
    bigram, its distance from that end, the letters in between, and the word's
    length.  Bigrams are ordered from rare to frequent.  A word is found by its
    ``PREFIX`` rarest, with all that equal the last of them.  Of two near words,
    the one whose last such bigram is the rarer, or either if they are equal,
    finds the other.
    """
    table = shared(words.sparkSession, gram_counts(words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = table()
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, of = letters_of(batch.column("word"))
            sizes = np.bincount(of)
            starts = np.cumsum(sizes) - sizes
            upto, since = side_hashes(letters, starts, sizes)
            at = np.flatnonzero(of[1:] == of[:-1])
            grams, owners = letters[at] * ALPHABET + letters[at + 1], of[at]
            upto, since, lengths, places = upto[at + 1], since[at], sizes[owners].astype(np.uint64), at - starts[owners]
            firsts = np.concatenate([[0], np.cumsum(sizes - 1)])
            by_rank = ranks[grams][np.lexsort((ranks[grams], owners))]
            held = np.flatnonzero(ranks[grams] <= by_rank[firsts[:-1] + PREFIX - 1][owners])
            # Each letter between a pivot and its end makes other words with the same key rarer.
            costs = [counts[grams] >> np.minimum(CONTEXT_BITS * n, 62) for n in (places, sizes[owners] - 2 - places)]
            first, second = pivots_of(*costs, owners, np.isin(np.arange(len(grams)), held))
            found = np.column_stack([upto[held] + lengths[held], since[held] + lengths[held]]).ravel()
            sought = np.column_stack([side + lengths[first] + np.uint64(more % 2**64) for side in (upto[first], since[second]) for more in (-1, 0, 1)]).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("word"), batch.column("n"), pa.array(np.bitwise_xor.reduceat(np.left_shift(1, letters % 64), starts)),
                pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(held, firsts), pa.int32()), pa.array(found.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * 6, pa.int32()), pa.array(sought.view(np.int64)))], ["word", "n", "odd", "held", "sought"])

    return words.select("word", "n").mapInArrow(sign, "word string, n bigint, odd bigint, held array<bigint>, sought array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions and once each: ``word``, ``n``, ``near`` and ``near_n``."""
    keyed = stored(lookup_keys(words), "word_keys")
    seeking = keyed.select("word", "n", "odd", F.explode("sought").alias("key"))
    held = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("odd").alias("near_odd"), F.explode("held").alias("key"))
    # One edit changes whether a letter comes an odd number of times for two letters at most.
    found = seeking.join(held, "key").where("bit_count(odd ^ near_odd) <= 2 and word != near and levenshtein(word, near, 1) = 1").select("word", "n", "near", "near_n")
    turned = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.union(turned).distinct()


def roots_of(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it; ``forms`` leads from ``word`` to a more frequent ``form``.

    Each pass doubles the steps taken, so a few passes do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return roots
        roots = step.select("word", "root")


def spelling_forms(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of a corpus and the likely spelling of each.

    Reads ``text``.  Words are the longest runs of letters (A-Z, a-z, U+00C0 to
    U+00FF) with A-Z lower-cased; those with fewer letters or occurrences are
    left out.  Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit
    away), ``form`` and ``form_n`` (the most frequent of those, the first by code
    point among equals, if it comes at least ``ratio`` times as often; else null)
    and ``root`` (where following the forms ends; the word itself without one).
    Null and empty texts have no words; repeated rows count each time.  Other
    columns are ignored.  Near words of four letters or more are all found.
    """
    if least_letters <= PREFIX:
        raise ValueError("words need four letters or more")
    if ratio <= 1:
        raise ValueError("a form has to be more frequent than the word")
    words = stored(word_counts(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    with_best = words.join(best, "word", "left").withColumn("leads", -F.col("best.less") >= ratio * F.col("n"))
    forms = stored(with_best.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("leads"), F.col("best.near")).alias("form"),
                                    F.when(F.col("leads"), -F.col("best.less")).alias("form_n")), "forms")
    roots = roots_of(forms.where("form is not null"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


ship_by_value(__name__)
