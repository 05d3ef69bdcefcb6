"""Fast encoding of whole texts with a vocabulary file of the ``tokenizers`` library.

Both supported kinds of vocabulary cut a text into words before any merging, so the
ids of a text are the ids of its words in order.  Words repeat, so each worker keeps
the ids of the words it has met and asks the library only for new ones.  Of at most
``WORDS_KEPT`` words, those that come again are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

from tablegraph.llm.recent_words import RecentWords

#: Words whose ids a worker keeps, about 200 bytes each.
WORDS_KEPT = 700_000

#: White space by the Unicode standard, as the library's patterns see it.
WHITE_SPACE = [chr(c) for c in (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Two of them in a row, the second a plain space: the next word may then lose its space.
SPACE_RUNS = [c + " " for c in WHITE_SPACE]
ASCII_SPACE_RUNS = [x for x in SPACE_RUNS if x.isascii()]

#: Python's ``str.split`` cuts at these as well; the library does not.
SEPARATORS = [chr(c) for c in range(0x1C, 0x20)]

#: A line break between two words, which is a word of its own where white space counts.
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")

#: Signs that form a word of their own after letters.
SIGNS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

#: With such a mark a small letter may become another letter than the capital does.
COMBINING_MARK = re.compile("[\u0300-\u036f]")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    The strings of special tokens in a text are ordinary text.  A null text has no ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = self.tokenizer.normalizer is None
        vocabulary = self.vocabulary()
        #: True for the line break where white space counts, otherwise for the ids that end a word.
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for token, i in vocabulary.items() if (token == "\u010a" if self.keeps_space else token.endswith("</w>"))]] = True
        self.known = RecentWords(WORDS_KEPT)

    def vocabulary(self) -> dict[str, int]:
        return self.tokenizer.get_vocab()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text."""
        texts, out = list(texts), []
        for k in range(0, len(texts), 200):  # new words are encoded together
            self.known.make_room()
            words = [self._words(t) for t in texts[k : k + 200]]
            ids = [w if isinstance(w, bytes) else self.known.find(w) for w in words]
            gaps = [[] if isinstance(found, bytes) or None not in found else [n for n, i in enumerate(found) if i is None] for found in ids]
            self._learn(set(self.known.unknown({ws[n] for ws, gap in zip(words, gaps) for n in gap})))
            for ws, found, gap in zip(words, ids, gaps):
                for n, i in zip(gap, self.known.find([ws[n] for n in gap])):
                    found[n] = i
                out.append(found if isinstance(found, bytes) else b"".join(found))
        return out

    def _words(self, text: str | None) -> list[str] | bytes:
        """The words of a text, or the ids at once where white space stands in unusual runs."""
        if not text:
            return []
        runs = ASCII_SPACE_RUNS if text.isascii() else SPACE_RUNS
        if any(x in text for x in ([*runs, "\0"] if self.keeps_space else SEPARATORS)):
            return self._plain([text])[0]
        if not self.keeps_space:
            return self._small(text).split()
        words = LINE_BREAK.sub("\0\n\0", text).replace(" ", "\0 ").split("\0")
        return words if words[0] else words[1:]

    def _small(self, text: str) -> str:
        """The text with A-Z as small letters, which the vocabulary's own lower-casing leaves as they are."""
        if text.isascii():
            return text.lower()
        return text if COMBINING_MARK.search(text) else text.encode().lower().decode()

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Encode new words; signs after letters are a word of their own."""
        stems = {w: w.rstrip(SIGNS) for w in words if w[-1] in SIGNS}
        marked = {w: (stem, w[len(stem) :]) for w, stem in stems.items() if stem.removeprefix(" ").isalpha()}
        wanted = self.known.unknown((words - marked.keys()).union(*marked.values()))
        self._learn_letters([w for w in wanted if w.removeprefix(" ").isalpha()])
        others = self.known.unknown(wanted)
        self.known.learn(dict(zip(others, self._plain(others))))
        parts = self.known.find([x for pair in marked.values() for x in pair])
        self.known.learn({w: a + b for w, a, b in zip(marked, parts[::2], parts[1::2])})

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only as one text, which costs less than one by one."""
        if not words:
            return
        data = self._plain([("\n" if self.keeps_space else " ").join(words) + "\n"])[0]
        edges = np.flatnonzero(self.edge[np.frombuffer(data, "<u4")])
        if len(edges) != len(words):  # a letter that becomes several signs when lower-cased
            return
        starts = [0, *((edges + 1) * 4).tolist()]
        ends = ((edges + (not self.keeps_space)) * 4).tolist()
        self.known.learn({w: data[a:b] for w, a, b in zip(words, starts, ends)})


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, one for each worker process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
