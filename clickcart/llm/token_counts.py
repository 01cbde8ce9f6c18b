"""Token counts of whole texts under a unigram model, without tokenising every word anew.

The best split of a word into vocabulary pieces follows from the best splits of its prefixes.
A worker walks the distinct words of a batch in sorted order, which is a depth-first walk of
their trie: scores of a prefix are computed once and serve every word below it. A word's end
keeps the number of its tokens, and texts only add these numbers up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from clickcart.llm.shared import doc_texts, slabs

#: Words whose counts a worker keeps; this bounds its memory.
MAX_WORDS = 1_000_000


def unigram_scores(pieces: list[str]) -> dict[str, float]:
    """Log probabilities of vocabulary pieces that are ordered from frequent to rare: the
    probability falls with the rank (Zipf's law)."""
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class TokenCounter:
    """Counts the tokens of words. A character outside the vocabulary counts as its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        score_of, longest = self.scores.get, self.longest
        best, tokens, last = [0.0], [0], ""  # for each prefix of the last word
        for word in sorted(words):
            shared = len(commonprefix((last, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + size * self.unknown, tokens[end - 1] + size
                for begin in range(max(0, end - longest), end):
                    piece = score_of(word[begin:end])
                    if piece is not None and best[begin] + piece > top:
                        top, count = best[begin] + piece, tokens[begin] + 1
                best.append(top)
                tokens.append(count)
            self.known[word] = tokens[-1]
            last = word

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        if len(self.known) > MAX_WORDS:  # frequent words came early: keep the older half
            self.known = dict(islice(self.known.items(), MAX_WORDS // 2))
        split = [text.split() for text in texts]
        self.learn({"▁" + w for w in set().union(*split)} - self.known.keys())
        own = {w: self.known["▁" + w] for w in set().union(*split)}
        return [(len(words), sum(map(own.__getitem__, words))) for words in split]


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row of ``docs`` (``doc_id``, ``text``).

    ``pieces`` is the vocabulary from frequent to rare, with U+2581 before a word's first piece.
    Null and empty texts have no words and no tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(vocabulary.value))
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(unigram_scores(vocabulary.value))
        counter = _COUNTERS[key]
        for batch in batches:
            for part in slabs(batch):
                words, tokens = zip(*counter.count(part.column("text").to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    return doc_texts(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
