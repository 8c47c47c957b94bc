"""Token ids of whole texts, word by word.

The vocabulary's rules never look across white space and ignore case, so a
text's ids are those of its lower-cased words in a row. Words repeat a lot:
each is encoded once and kept, in the Python worker rather than the task, so
later tasks know it too.
"""

from __future__ import annotations

import os
import re
from functools import cache
from struct import pack

# Words kept by a worker before it starts over (roughly 200 bytes each).
KEPT_WORDS = 1_000_000

# Lower-case Latin letters, which the vocabulary's normalisation leaves alone.
PLAIN = re.compile("[a-zß-öø-ÿ]+")

# ASCII punctuation after a word is a token of its own; apostrophes may join on.
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

# Byte-level vocabularies write visible Latin-1 bytes as themselves and the
# others, in order, as the characters from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordIds(dict):
    """UTF-8 words to their ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        letters = word.rstrip(MARKS)
        if PLAIN.fullmatch(letters.decode()):
            if len(letters) < len(word):
                return self.setdefault(word, self[letters] + self[word[len(letters) :]])
            spelt = word.decode("latin-1")
            ids = [t.id for t in self._model.tokenize(spelt if word.isascii() else spelt.translate(BYTE_CHARACTERS))]
        else:
            ids = self._whole.encode(word.decode(), add_special_tokens=False).ids
        return self.setdefault(word, pack(f"<{len(ids)}I", *ids))

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if b"<|" not in text:  # a special token's name counts only in its own case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """This process's words for a ``tokenizers`` JSON file of lower-case, white-space dropping BPE."""
    return WordIds(path)
