"""Token ids of whole texts by a ``tokenizers`` file, remembering pieces seen before."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

_LATIN = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]"

# The tokenizers always start a new piece at a blank before a letter, after a run of letters
# and after a single line end. A word of Latin letters, with the blank before it, is one piece;
# whatever lies between two words is another.
_PIECES = re.compile(f"(?s: ?{_LATIN}++(?![^\\x00-\\x7f])|.+?(?= {_LATIN}|(?<=\\S\\n){_LATIN}|\\Z))")
_WORD = re.compile(f" ?{_LATIN}+\\Z")


class _Spelling(dict):
    """Characters as byte-level merge tables spell them, for ``str.translate``."""

    _bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self._bytes.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Tokenizers that split texts into words before merging encode each word alone,
    so natural text, which repeats its words, needs each distinct one merged once.
    At most ``remembered`` pieces of up to 64 characters are kept. Texts holding
    one of the tokenizer's added tokens are encoded in one go, and so are all texts
    if the merge table spells words in a way unknown here.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 400_000):
        # A Spark task has one core; threads of the tokenizer would wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)), re.I) if added else None
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._word = self._word_form()

    def _word_form(self):
        """How the merge table spells a word of Latin letters and the blank before it, or None if it can't be told.

        Such a word needs no splitting and can go straight to the merge table.
        """
        spelling = _Spelling()
        words = ["the", "Straight", "MERGE", "zxqvhandle", "a", "Is", "unbelievably", "\u00e9t\u00e9", "\u00dcber", "ni\u00f1o"]
        probes = words + [" " + w for w in words]
        wanted = self._direct(probes)
        blank = " ".translate(spelling)
        bytewise = lambda w: w.replace(" ", blank) if w.isascii() else w.translate(spelling)
        for form in (bytewise, lambda w: bytewise(w.lstrip(" ")), lambda w: bytewise(w.lstrip(" ").lower())):
            if [self._merged(form(p)) for p in probes] == wanted:
                return form
        return None

    def _merged(self, spelled: str) -> bytes:
        ids = [t.id for t in self._model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _direct(self, texts: list[str]) -> list[bytes]:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) + len(pieces) > self._remembered:
            self._known.clear()
        other, known, word, merged = [], self._known, self._word, self._merged
        for piece in pieces.difference(known):
            if _WORD.match(piece):
                known[piece] = merged(word(piece))
            else:
                other.append(piece)
        known.update(zip(other, self._direct(other)))

    def encode(self, text: str) -> bytes:
        if not self._word or (self._added and self._added.search(text)):
            return self._direct([text])[0]
        pieces = _PIECES.findall(text)
        known = self._known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            self._learn(set(pieces))
            ids = b"".join(map(known.__getitem__, pieces))
            for piece in pieces:
                if len(piece) > 64:
                    known.pop(piece, None)
            return ids


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker process's encoder for a file; it keeps what it remembers from task to task."""
    return PieceEncoder(tokenizer_file)
