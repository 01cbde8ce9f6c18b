"""Whole texts to token ids with a public tokenizer, encoding each distinct word once.

Byte-pair encoders first cut a text before every run of white space and then encode the cuts
on their own. Corpora repeat their words, so a worker keeps the ids of words it has seen and
gives only new words to the tokenizer. Texts are cut and put together again many at a time, and
each word is looked up once for all of them. Texts with runs of white space, control characters
or special tokens, where a cut could depend on its surroundings, go to the tokenizer whole.
"""

from __future__ import annotations

from itertools import islice
from string import ascii_letters, digits, punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Before a text's first word, which has no white space of its own.
_FIRST = "\x00"
#: An apostrophe may open an ending such as 's.
_MARKS = punctuation.replace("'", "")
#: For each byte of a text in UTF-8, whether it opens a word, is a letter or digit, or is a mark.
_OPENS_WORD, _IS_ALNUM, _IS_MARK = (
    np.isin(np.arange(256), [*map(ord, chars)]) for chars in (_FIRST + " \n", ascii_letters + digits, _MARKS)
)
#: Texts of these letters alone can be lower-cased before they are encoded, if the encoder does so
#: too: each capital has one small letter, however the letters around it are.
_CAPITALS = [c for c in map(chr, range(256)) if c.isupper()]

#: Words kept by a worker; at about 200 bytes each this bounds its memory.
MAX_WORDS = 1_500_000


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _ends_as_letter(word: str) -> bool:
    """Whether a word ends with a letter or digit, also once the encoder has changed its form: a
    small İ ends with a dot of its own, which would join the marks behind it."""
    return normalize("NFC", word[-1:]).lower().isalnum()


class PieceEncoder:
    """Encodes texts to little-endian unsigned ids, two bytes each if the vocabulary allows."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        tokens = [self.tokenizer.id_to_token(n) or "" for n in range(self.tokenizer.get_vocab_size())]
        #: For byte-level vocabularies, whether an id begins with a space or a line break.
        self._opens = None
        #: For vocabularies that mark the ends of words and drop white space, whether an id ends one.
        self._closes = None
        if isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            self._opens = np.array([token[:1] in ("Ġ", "Ċ") for token in tokens])
        elif "a</w>" in tokens:
            self._closes = np.array([token.endswith("</w>") for token in tokens])
        #: Whether capitals have the ids of their small letters.
        self._folds = all(np.array_equal(self._ids(c), self._ids(c.lower())) for c in _CAPITALS)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn_apart(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast([w.lstrip(_FIRST) for w in words], add_special_tokens=False)
        self._known.update({w: np.array(e.ids, self.dtype).tobytes() for w, e in zip(words, found, strict=True)})

    def _keep(self, words: list[str], ids: np.ndarray, begin: np.ndarray) -> bool:
        """Note the ids of words that were encoded together, if each begins at one place."""
        if len(begin) != len(words):
            return False
        at, raw = (begin * self.dtype.itemsize).tolist(), ids.tobytes()
        self._known.update({w: raw[a:b] for w, a, b in zip(words, at, [*at, len(raw)][1:], strict=True)})
        return True

    def _learn_stems(self, words: list[str]) -> None:
        """Encode words that are new here, together where their ids can be told apart."""
        if self._opens is not None:  # white space only at their heads
            joined = [w for w in words if w[0] in " \n"]
            ids = self._ids("".join(joined))
            done = self._keep(joined, ids, np.flatnonzero(self._opens[ids]))
        elif self._closes is not None:  # letters alone are one word to the encoder as well
            joined = [w for w in words if w[0] == " " and w[1:].isalpha()]
            ids = self._ids("".join(joined))
            ends = np.flatnonzero(self._closes[ids]) + 1
            done = self._keep(joined, ids, np.append(0, ends[:-1])[: len(ends)])
        else:
            done = False
        self._learn_apart([w for w in words if w not in self._known] if done else words)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Marks behind letters or digits are always encoded on their own, so
        the same stem with other marks needs no encoding."""
        stems, marked, whole = set(), [], []
        for w in words:
            stem = w.rstrip(_MARKS)
            if len(stem) < len(w) and _ends_as_letter(stem):
                marked.append((w, stem, w[len(stem) :]))
                stems.add(stem)
            else:
                whole.append(w)
        stems.update(whole)
        self._learn_stems([w for w in stems if w not in self._known])
        for marks in {m for _, _, m in marked} - self._marks.keys():
            self._marks[marks] = self._ids(marks).tobytes()
        self._known.update({w: self._known[stem] + self._marks[m] for w, stem, m in marked})

    def _headed(self, text: str) -> str:
        """A text with a mark or white space before its first word, as before all others. Where the
        encoder drops white space, all of it is alike."""
        if self._closes is None:
            return _FIRST + text
        return " " + (text.lower() if self._folds and _is_latin(text) else text).replace("\n", " ").strip()

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that can be cut before each white space and behind letters and digits."""
        raw = [self._headed(text).encode() for text in texts]
        data = b"".join(raw)
        chars = np.frombuffer(data, np.uint8)
        opens = _OPENS_WORD[chars]
        opens[1:] |= _IS_MARK[chars[1:]] & _IS_ALNUM[chars[:-1]]
        begin = np.append(np.flatnonzero(opens), len(data))
        cuts = pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(begin), pa.py_buffer(data)).dictionary_encode()
        words = cuts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, words))
        new = [at for at, ids in enumerate(found) if ids is None]
        for n in range(0, len(new), 1_000):
            self._learn([words[at] for at in new[n : n + 1_000]])
        for at in new:
            found[at] = self._known[words[at]]
        ids = pa.array(found, pa.large_binary()).take(cuts.indices)
        _, ends, joined = ids.buffers()
        first = np.searchsorted(begin, np.cumsum([0, *map(len, raw)]))
        own = np.frombuffer(ends, np.int64)[first]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(own), joined]).to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``self.dtype``."""
        if len(self._known) > MAX_WORDS:  # frequent words came early: keep the older half
            self._known = dict(islice(self._known.items(), MAX_WORDS // 2))
            self._marks = {}
        plain, out = [], []
        for text in texts:
            flat = text.replace("\n", " ")
            plain.append(flat.isprintable() and "  " not in flat and "<|" not in flat)
        known = iter(self._encode_words([text for text, cut in zip(texts, plain, strict=True) if cut]) if any(plain) else [])
        for text, cut in zip(texts, plain, strict=True):
            out.append(next(known) if cut else self._ids(text).tobytes())
        return out


_ENCODERS: dict[str, PieceEncoder] = {}


def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, kept between tasks with the words it knows."""
    if tokenizer_json not in _ENCODERS:
        _ENCODERS[tokenizer_json] = PieceEncoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]
