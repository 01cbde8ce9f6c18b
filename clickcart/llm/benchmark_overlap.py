"""Find test items that leaked into documents, also with some characters changed.

An item may differ from its copy in a share of its characters, its error budget of ``k`` edits.
Cut into ``k + 1`` pieces, an item within budget has at least one piece without an edit. One
automaton finds the exact places of all pieces in a text, and around each place the edit
distance of the whole item is computed, all rows of a column at once in the bits of a number.
Short items must stand in the text exactly and as whole words.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import doc_texts

#: Letters and vowel signs of scripts without spaces between words: Thai, Lao, Burmese, Khmer,
#: Japanese and Chinese.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecd\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff"
    "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_BETWEEN = re.compile(r"[\W_]+")
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_BETWEEN_UNSPACED = re.compile(f"(?:[^\\w{_UNSPACED}]|_)+")
_NEEDLESS_SPACE = re.compile(f" (?:(?=[{_UNSPACED}])|(?<=[{_UNSPACED}] ))")
#: Two characters of the same word.
_INSIDE_WORD = re.compile(f"[^ {_UNSPACED}]{{2}}")
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 1 << 22


def plain(text: str) -> str:
    """Letters and digits in lower case, with one space for all that lies between them, or none
    next to scripts that don't part words by spaces."""
    text = text.lower()
    if _HAS_UNSPACED.search(text):
        return _NEEDLESS_SPACE.sub("", _BETWEEN_UNSPACED.sub(" ", text).strip())
    return _BETWEEN.sub(" ", text).strip()


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether the part of a plain ``text`` neither begins nor ends inside a word."""
    return not (begin and _INSIDE_WORD.match(text, begin - 1, begin + 1) or _INSIDE_WORD.match(text, end - 1, end + 1))


def edit_distance_within(item: str, text: str) -> int:
    """The least number of edits that turn ``item`` into some part of ``text``."""
    size = len(item)
    rows = defaultdict(int)
    for n, letter in enumerate(item):
        rows[letter] |= 1 << n
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size  # where the column grows and shrinks from row to row
    best = score
    for letter in text:
        match = rows.get(letter, 0)
        level = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(level | up) & full, up & level
        score += bool(right & top) - bool(left & top)
        best = min(best, score)
        right, left = (right << 1) & full, (left << 1) & full
        same = match | down
        up, down = left | ~(same | right) & full, right & same
    return best


class ItemSearch:
    """Searches texts for a set of items, each with its own error budget.

    Items of fewer than ``min_chars`` characters have none and are found as whole words only.
    """

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(item_id, text, int(len(text) * error_share) if len(text) >= min_chars else 0) for item_id, text in items]
        places = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * c // (budget + 1) for c in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                places[text[begin:end]].append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int, int]]:
        """The id of each item in ``text`` within its budget, with the least number of edits."""
        if not self.items:
            return []
        text, found, seen = plain(text), {}, set()
        for last, where in self.pieces.iter(text):
            for n, end in where:
                _, item, budget = self.items[n]
                begin = last + 1 - end
                if len(item) < self.min_chars:
                    if n not in found and whole_words(text, begin, last + 1):
                        found[n] = 0
                    continue
                # Hits that put the item at nearly the same place share one comparison.
                spot = begin // (budget + 1)
                if found.get(n) == 0 or (n, spot) in seen:
                    continue
                seen.add((n, spot))
                first = max(0, spot * (budget + 1) - budget)
                edits = edit_distance_within(item, text[first : (spot + 1) * (budget + 1) + len(item) + budget])
                if edits <= budget:
                    found[n] = min(edits, found.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in found.items()]


_ready: dict[str, ItemSearch] = {}


def _kept_search(name: str, block: Broadcast, error_share: float, min_chars: int) -> ItemSearch:
    """The search for a block of items, which a worker keeps for its next tasks on that block."""
    if name not in _ready:
        _ready.clear()
        _ready[name] = ItemSearch(block.value, error_share, min_chars)
    return _ready[name]


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = 0.05, min_chars: int = 20) -> DataFrame:
    """One row for each document of ``docs`` (``doc_id``, ``text``) and test item of ``items``
    (``item_id``, ``text``) that it holds: ``doc_id``, ``item_id`` and ``edits``.

    Case, punctuation and white space don't count. Items of fewer than ``min_chars`` letters,
    digits and spaces are found only without edits and as whole words, so a single word counts
    wherever it stands. Items without letters and digits are in no document. Null and empty
    documents hold nothing; repeated documents and repeated items give a row each.
    """
    spark = docs.sparkSession
    texts = doc_texts(docs)
    searched: list[DataFrame] = []

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared, name = spark.sparkContext.broadcast(block), uuid.uuid4().hex

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = _kept_search(name, shared, error_share, min_chars)
            for batch in batches:
                rows = [
                    (doc_id, item_id, edits)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for item_id, edits in items.leaks(text.as_py())
                ]
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                kinds = [pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(scan, "doc_id long, item_id long, edits int")

    # The driver holds one block of items at a time, and each block is one pass.
    block, size = [], 0
    for item in items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        text = plain(item["text"])
        if not text:
            continue
        block.append((item["item_id"], text))
        size += len(text)
        if size >= BLOCK_CHARS:
            searched.append(search(block))
            block, size = [], 0
    if block or not searched:
        searched.append(search(block))
    return reduce(DataFrame.union, searched)
