"""A probabilistic suffix tree over words, and log probabilities of texts under it.

The root knows how often each word stands in the training texts.  Every other
state is a context of one or more words.  It is kept if it comes a few times,
and if the words after it differ from those after its longest kept suffix by
more than they could by chance.  A state lists the successors that come more
than once, smoothed by the distribution of that suffix, and leaves the rest of
its weight to it.

The limits are fixed counts, so the tree grows with the corpus and stays on the
cluster, as a table of word sequences.  The log probability of a word is a sum
over the sequences that end with it and those that end just before it.  So each
sequence has one fixed share in the score of any text it stands in, and a text
is scored by a join.  Only the most frequent sequences, whose number is bounded,
and a filter of the others' hashes are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table, shared, stored, text_buffer
from tabsight.llm.words import BASE, mix, words_of

END = np.int64(-1)
UNSEEN = 0.1
SMOOTHING = 20.0
DEPTH = 3
CONTEXT_COUNT = 5
WORD_COUNT = 2
HOT_SHARE = 5e-6
MERGED_KEYS = 1_000_000
FILTER_BITS = 20, 30
SEGMENT_BITS = 15
PIECES = "doc_id bigint, key bigint, n bigint, n_tokens bigint, n_known bigint, base double, score double"


def tokens_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of all texts, each text closed by ``END``, and the index of each text's first token."""
    words, firsts = words_of(*text_buffer(part.column("text")), lower=True)
    words = words.view(np.int64)
    return np.insert(np.where(words == END, END - 1, words), firsts[1:], END), firsts + np.arange(len(firsts))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a sequence, from the keys of the sequence without its last and without its first word."""
    return mix(context.view(np.uint64) * BASE + suffix.view(np.uint64)).view(np.int64)


def sequences(tokens: np.ndarray, firsts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the key of the sequence that ends at each token, and whether it lies within one text."""
    place = np.arange(len(tokens)) - np.repeat(firsts[:-1], np.diff(firsts))
    keys = tokens
    for length in range(1, longest + 1):
        yield keys, place >= length - 1
        keys = np.concatenate([keys[:1], joined(keys[:-1], keys[1:])])


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap with the bit of each ``key`` set.

    It has 8 to 16 bits a key, up to a fixed size; beyond that more foreign keys pass, but none of its own is ever missed.
    """
    low, high = FILTER_BITS
    bits = min(max((8 * keys.count()).bit_length(), low), high)
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    placed = keys.select(F.shiftright(place, SEGMENT_BITS).alias("segment"), place.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).alias("bit"))
    out = np.zeros((1 << bits - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in placed.repartition("segment").groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.int64(8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _summed(keys: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each key comes, added up within the task as far as memory allows."""
    held, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums)], ["key", "n"])

    for some in keys:
        new, counts = np.unique(some, return_counts=True)
        held, at = np.unique(np.concatenate([held, new]), return_inverse=True)
        sums = np.bincount(at, np.concatenate([sums, counts])).astype(np.int64)
        if len(held) > MERGED_KEYS:
            yield rows()
            held, sums = held[:0], sums[:0]
    yield rows()


def _words(batches):
    return _summed(tokens_of(part)[0] for part in chunks(batches, "text"))


def _successors(contexts, length: int):
    """How often each word sequence comes that is one word longer than its context of ``length`` words."""
    def successors(batches):
        known = contexts()
        for part in chunks(batches, "text"):
            *_, (keys, _), (_, whole) = sequences(*tokens_of(part), length + 1)
            at = np.flatnonzero(whole[1:] & passes(known, keys[:-1]))
            context, suffix = keys[at], keys[at + 1]
            order = np.lexsort((suffix, context))
            context, suffix = context[order], suffix[order]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(context) != 0) | (np.diff(suffix) != 0)]))[:len(order)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (context[begins], suffix[begins], np.diff(begins, append=len(order)))], ["context", "suffix", "n"])
    return successors


def _keyed(batches):
    for part in batches:
        keys = joined(*(part.column(c).to_numpy() for c in ("context", "suffix")))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *(part.column(c) for c in ("context", "n", "above"))], ["key", "context", "n", "above"])


def _score(hot, others, longest: int):
    def score(batches):
        (known, base, value), rest = hot(), others()
        for part in chunks(batches, "text"):
            tokens, firsts = tokens_of(part)
            n = len(firsts) - 1
            text = np.repeat(np.arange(n), np.diff(firsts))
            sums, rare = np.zeros((3, n)), []
            for length, (keys, whole) in enumerate(sequences(tokens, firsts, longest), 1):
                at = np.where(whole, find(known, keys), -1)
                own = np.flatnonzero(at >= 0)
                sums[2] += np.bincount(text[own], value[at[own]], minlength=n)
                if length == 1:
                    sums[0] += np.bincount(text[own], minlength=n)
                    sums[1] += np.bincount(text[own], base[at[own]], minlength=n)
                left = np.flatnonzero(whole & (at < 0))
                left = left[passes(rest, keys[left])]
                rare.append((text[left], keys[left]))
            texts, keys = map(np.concatenate, zip(*rare))
            order = np.lexsort((keys, texts))
            texts, keys = texts[order], keys[order]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(texts) != 0)]))[:len(order)]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            none = np.zeros(len(begins))
            # A text's own row has n = 0 and any key; its rarer sequences follow, one row each.
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for t, *c in (
                (pa.int64(), ids, ids[texts[begins]]),
                (pa.int64(), mix(ids.view(np.uint64)).view(np.int64), keys[begins]),
                (pa.int64(), np.zeros(n, np.int64), np.diff(begins, append=len(order))),
                (pa.int64(), np.diff(firsts), none.astype(np.int64)),
                (pa.int64(), sums[0].astype(np.int64), none.astype(np.int64)),
                (pa.float64(), sums[1], none), (pa.float64(), sums[2], none))], ["doc_id", "key", "n", "n_tokens", "n_known", "base", "score"])
    return score


def learn_tree(training: DataFrame, counts: DataFrame, distinct: int, total: int, depth: int = DEPTH) -> DataFrame:
    """The tree of the texts in ``training``, whose ``distinct`` words have the ``counts`` (``key``, ``n``), ``total`` in all.

    One row per word sequence that matters: ``key``, ``n`` (times seen),
    ``base`` (log10 share of a single word, null for longer ones), ``own`` (what
    the log10 probability of its last word gains if the words before are known)
    and ``passed_on`` (the same for any next word, unless listed).
    """
    root = F.log10((F.col("n") + UNSEEN) / (total + UNSEEN * (distinct + 1)))
    table = counts.select("key", "n", root.alias("log"), root.alias("base"), F.lit(0.0).alias("own"))
    levels = []
    for length in range(1, depth + 1):
        contexts = table.where((F.col("n") >= CONTEXT_COUNT) & (F.col("key") != int(END))).select("key", "n")
        if contexts.isEmpty():
            break
        known = shared(training.sparkSession, key_filter(contexts))
        pairs = training.mapInArrow(_successors(known, length), "context bigint, suffix bigint, n bigint")
        pairs = pairs.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= WORD_COUNT)
        above = table.select(F.col("key").alias("suffix"), F.col("log").alias("above"))
        listed = stored(pairs.join(above, "suffix").mapInArrow(_keyed, "key bigint, context bigint, n bigint, above double"), "successors")
        states = stored(_states(listed, contexts, total), "states")
        levels.append(table.join(states.select(F.col("context").alias("key"), "passed_on"), "key", "left"))
        smoothed = F.log10((F.col("n") + SMOOTHING * F.pow(F.lit(10.0), "above")) / (F.col("times") + SMOOTHING))
        table = stored(listed.join(states, "context", "left").select(
            "key", "n", F.coalesce(smoothed, "above").alias("log"), F.lit(None).cast("double").alias("base"),
            F.coalesce(smoothed - F.col("above") - F.col("passed_on"), F.lit(0.0)).alias("own")), "sequences")
    levels.append(table.withColumn("passed_on", F.lit(None).cast("double")))
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    tree = tree.select("key", "n", "base", "own", F.coalesce("passed_on", F.lit(0.0)).alias("passed_on"))
    return stored(tree.where("base is not null or own != 0 or passed_on != 0"), "tree")


def _states(listed: DataFrame, contexts: DataFrame, total: int) -> DataFrame:
    """Contexts whose successors differ from those of their suffix, with ``times`` seen and the weight ``passed_on`` to the suffix, as log10."""
    above = F.pow(F.lit(10.0), "above")
    sums = listed.groupBy("context").agg(
        F.count("*").alias("words"), F.sum("n").alias("seen"), F.sum(above).alias("share_above"), F.sum(F.col("n") * F.log(F.col("n") / above)).alias("logs"))
    sums = sums.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("times")), "context")
    least = F.lit(1e-12)
    rest, rest_above = F.greatest(1 - F.col("seen") / F.col("times"), least), F.greatest(1 - F.col("share_above"), least)
    gain = F.col("logs") - F.col("seen") * F.log("times") + F.col("times") * rest * F.log(rest / rest_above)
    smoothed = (F.col("seen") + SMOOTHING * F.col("share_above")) / (F.col("times") + SMOOTHING)
    return sums.where(gain > (F.col("words") + 1) * float(np.log(max(total, 2))) / 2).select(
        "context", "times", F.log10(F.greatest(1 - smoothed, least) / rest_above).alias("passed_on"))


def scored_texts(docs: DataFrame, train: Column, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text, under a suffix tree learnt from the rows for which ``train`` holds.

    A token is a word, with A to Z in lower case, or the end of a text.  Reads
    ``doc_id`` and ``text``; returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (word
    frequencies alone, ``UNSEEN`` added to every count and to one unseen word)
    and ``score`` (the tree).  A null text is empty: its only token is its end.
    Ids are integers and unique; a row without one is learnt from, but has no
    score.  Other columns are ignored.
    """
    training = docs.where(train).select("text")
    counts = stored(training.mapInArrow(_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "words")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tree = learn_tree(training, counts, distinct, total, depth).select("key", "n", "base", (F.coalesce("base", F.lit(0.0)) + F.col("own") + F.col("passed_on")).alias("value"))
    is_hot = F.col("n") >= HOT_SHARE * total
    hot = tree.where(is_hot).orderBy("key").toArrow()
    hot = shared(docs.sparkSession, tuple(hot[c].to_numpy() for c in ("key", "base", "value")))
    others = tree.where(~is_hot).select("key", F.col("base").alias("word_base"), "value")
    pieces = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_score(hot, shared(docs.sparkSession, key_filter(others)), depth + 1), PIECES)
    sums = pieces.join(others, "key", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(F.col("word_base").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("n") * F.coalesce("word_base", F.lit(0.0))).alias("base"), F.sum(F.col("score") + F.col("n") * F.coalesce("value", F.lit(0.0))).alias("value"))
    unseen = (F.col("n_tokens") - F.col("n_known")) * float(np.log10(UNSEEN / (total + UNSEEN * (distinct + 1))))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + unseen).alias("base_score"), (F.col("value") + unseen).alias("score"))


def text_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of the ids, by checksum, is held out of the training texts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = scored_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_by_value(__name__)
