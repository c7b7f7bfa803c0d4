"""Counting the tokens of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi pass
over the ends of the matches carries the best score and its number of pieces.
Ties go the way of the ``tokenizers`` library: of equally good last pieces the
longest wins.  A word's count doesn't depend on its neighbours, so each distinct
word is worked out once per task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 500_000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model file, with log probabilities after Zipf's law by their order of rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return [(piece, -math.log(rank + 1) - total) for rank, piece in enumerate(pieces)]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of a word; neighbouring characters outside the vocabulary are one unknown piece together."""
        score, count, unknown = [0.0], [0], [False]
        best, pieces, end = -math.inf, 0, 1

        def settle():
            """Close the node at ``end``; an unknown character ends there only if that beats every piece."""
            strange = score[-1] + self.unknown > best
            score.append(score[-1] + self.unknown if strange else best)
            count.append(count[-1] + (not unknown[-1]) if strange else pieces)
            unknown.append(strange)

        # Matches come by their end, and the longest first.
        for last, (size, own) in self.automaton.iter(word):
            while end <= last:
                settle()
                best, end = -math.inf, end + 1
            start = last + 1 - size
            if score[start] + own > best:
                best, pieces = score[start] + own, count[start] + 1
        while end <= len(word):
            settle()
            best, end = -math.inf, end + 1
        return count[-1]

    def text(self, text: str) -> int:
        """Pieces of a text; a mark stands for each space and before the text, and starts a word."""
        marked = text.replace(" ", SPACE)
        words = marked.split(SPACE)[1 if marked[:1] == SPACE else 0:] if text else []
        total, known = 0, self.known
        for word in words:
            found = known.get(word)
            if found is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                found = known[word] = self.word(SPACE + word)
            total += found
        return total


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Tokens of each document: ``doc_id``, ``n_chars`` and ``n_tokens``.

    ``vocabulary`` has pieces and their log probabilities, with "▁" for a space.
    Reads ``doc_id`` and ``text``; null and empty texts have no tokens.  Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for part in chunks(batches, "text"):
            texts = part.column("text").fill_null("").to_pylist()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(map(counter.text, texts), pa.int64())],
                                             ["doc_id", "n_chars", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_chars bigint, n_tokens bigint")


def token_counts_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, base_dir, "documents"), ranked_vocabulary(os.path.join(folder, "piece_bpe_32k.model")))


ship_by_value(__name__)
