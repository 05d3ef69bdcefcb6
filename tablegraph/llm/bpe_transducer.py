"""Byte-level BPE as a finite-state transducer: bytes in, token ids out.

*The machine.*  A token sequence is what BPE makes of its bytes exactly if BPE would leave
every two neighbours of it apart.  So a nondeterministic transducer suffices: it guesses
where tokens end, spells each token along a tree of the vocabulary, and accepts a token only
beside a neighbour that BPE leaves apart from it.  The merges decide that, by undoing them
around the border of the two.

*Determinising.*  A state of the deterministic machine is the set of guesses still open, each
with the tokens that it would add.  What all of them share is emitted at once, and a guess
dies when no token goes on as the text does, so output follows input by one token length at
most.  States and moves are made when a text first needs them, and forgotten together when
there are too many.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegraph.llm.recent_words import RecentWords
from tablegraph.llm.tokenization import SPACE_RUNS

#: Moves that a worker keeps, about 600 bytes each with their states.
MOVES_KEPT = 400_000

#: Pairs of neighbours whose verdict a worker keeps.
PAIRS_KEPT = 200_000

#: Words whose ids a worker keeps, so that it runs the machine on new ones only.
WORDS_KEPT = 200_000

#: Marks that often follow a word, each a piece of its own.
MARKS = tuple(".,;:!?")

#: Splits a text into the pieces that are encoded one by one; {L} and {N} are letters and numbers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@cache
def piece_pattern() -> str:
    """The split pattern with letters and numbers as the ``tiktoken`` library knows them.

    Unicode gains letters with each version.  The library's own tables are read by letting it
    match every character once.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    one_by_one = {bytes([k]): k for k in range(256)}

    def members(kind: str) -> str:
        found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=one_by_one, special_tokens={}).encode_ordinary(every)
        codes = np.array(list(map(ord, bytes(found).decode())))
        cuts = np.flatnonzero(np.diff(codes) > 1)
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[[0, *(cuts + 1)]].tolist(), codes[[*cuts, -1]].tolist()))

    return PIECES.replace("{L}", members(r"\p{L}")).replace("{N}", members(r"\p{N}"))


class Transducer:
    """The machine of one vocabulary, whose token ids are the ranks of its merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.products: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                pair = self._merged(token, ranks, rank)
                self.parts[rank] = pair
                self.products[pair] = rank
        # The tree of the vocabulary: node -> {byte: node}, and the token spelled at a node.
        self.tree: list[dict[int, int]] = [{}]
        self.spelled: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.tree[node]:
                    self.tree[node][byte] = len(self.tree)
                    self.tree.append({})
                    self.spelled.append(None)
                node = self.tree[node][byte]
            self.spelled[node] = rank
        self._forget()

    @staticmethod
    def _merged(token: bytes, ranks: dict[bytes, int], limit: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``: what the earlier merges leave of it."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            rank, k = min((ranks.get(a + b, limit), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                raise ValueError(f"no merge of two tokens makes {token!r}")
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return ranks[parts[0]], ranks[parts[1]]

    def _apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two neighbouring tokens apart.

        The last merges on both sides are undone in turn, latest first.  If the two tokens at
        the border had a merge that came before the one just undone, BPE would have taken it.
        """
        limit = len(self.tokens) + 1
        while True:
            if self.products.get((left, right), limit) < limit:
                return False
            inner_left, inner_right = self.parts.get(left), self.parts.get(right)
            if inner_left is None and inner_right is None:
                return True
            # On equal ranks the left token was merged first, so the right one is undone first.
            if inner_right is None or (inner_left is not None and left > right):
                limit, left = left, inner_left[1]
            else:
                limit, right = right + 1, inner_right[0]

    def _forget(self) -> None:
        self.apart = lru_cache(PAIRS_KEPT)(self._apart)
        # A state maps bytes to its moves, and None to its guesses: the last token, the tokens
        # to emit and the node in the tree.
        start = ((-1, (), 0),)
        self.start = {None: start}
        self.states = {start: self.start}
        self.moves = 0

    def _move(self, state: dict, byte: int) -> tuple[dict, bytes]:
        """Make the move of a state on a byte: the next state and the ids emitted."""
        guesses, ended = [], None
        for last, waiting, node in state[None]:
            node = self.tree[node].get(byte)
            if node is None:
                continue
            token = self.spelled[node]
            if ended is None and token is not None and (last < 0 or self.apart(last, token)):
                ended = (token, (*waiting, token), 0)
            if self.tree[node]:
                guesses.append((last, waiting, node))
        guesses.append(ended)  # some token ends after every byte
        sure: tuple[int, ...] = ()
        while (first := guesses[0][1][:1]) and all(waiting[:1] == first for _, waiting, _ in guesses):
            sure += first
            guesses = [(last, waiting[1:], node) for last, waiting, node in guesses]
        after = tuple(guesses)
        if after not in self.states:
            self.states[after] = {None: after}
        move = state[byte] = (self.states[after], self.ids(sure))
        self.moves += 1
        return move

    @staticmethod
    def ids(tokens: tuple[int, ...]) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece, unsigned 32-bit and little-endian."""
        if self.moves > MOVES_KEPT:
            self._forget()
            gc.collect()  # states lead to one another
        state, out = self.start, []
        for byte in piece:
            state, ids = state.get(byte) or self._move(state, byte)
            if ids:
                out.append(ids)
        out.append(self.ids(state[None][-1][1]))  # the last guess is that a token ends here
        return b"".join(out)


class Encoder:
    """Encodes whole texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str, pattern: str):
        self.machine = Transducer(read_ranks(path))
        self.split = re.compile(pattern).findall
        self.known = RecentWords(WORDS_KEPT)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if any(run in text for run in SPACE_RUNS):
            return b"".join(map(self._piece, self.split(text)))
        # A space belongs to what follows it, so no piece goes across one.
        self.known.make_room()
        first, *rest = text.split(" ")
        words = [first, *[" " + w for w in rest]]
        found = self.known.find(words)
        if None in found:
            self.known.learn({w: self._word(w) for w in self.known.unknown(words)})
            found = self.known.find(words)
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        """The ids of what stands between two spaces; letters before one mark need no pattern."""
        letters = word.lstrip(" ")
        if letters.isalpha():
            return self._piece(word)
        if letters[-1:] in MARKS and letters[:-1].isalpha():
            return self._piece(word[:-1]) + self._piece(word[-1])
        return b"".join(map(self._piece, self.split(word)))

    def _piece(self, piece: str) -> bytes:
        ids = self.known.newer.get(piece)
        if ids is None:
            ids = self.known.newer[piece] = self.known.older.get(piece) or self.machine.encode(piece.encode())
        return ids


class Decoder:
    """Turns ids back into text as they arrive.

    A token may end inside a character.  The UTF-8 state machine keeps such an end until the
    rest comes; bytes that can't become a character are replaced by U+FFFD.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The characters that are complete with these ids; after ``last``, a new text begins."""
        text = self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)
        if last:
            self.characters.reset()
        return text

    def text(self, ids: bytes, step: int = 4096) -> str:
        """The text of unsigned 32-bit little-endian ids, of which ``step`` are decoded at a time."""
        found = np.frombuffer(ids, "<u4")
        return "".join([*(self.feed(found[k : k + step].tolist()) for k in range(0, len(found), step)), self.feed([], last=True)])


@cache
def encoder(path: str, pattern: str) -> Encoder:
    """The encoder of a vocabulary file, one for each worker process."""
    return Encoder(path, pattern)


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id."""
    ranks = read_ranks(path)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text: id, token_ids (unsigned 32-bit, little-endian).

    ``vocabulary`` is a file of tokens and merge ranks.  A null or empty text has no ids.
    Repeated and null ids are encoded like any others, one row for each row of ``docs``.
    With ``decoded`` the rows also have the text that ``decode`` would give, without the
    cost of a second Python process beside the first.
    """
    pattern = piece_pattern()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, decoder = encoder(vocabulary, pattern), Decoder(token_bytes(vocabulary))
        gc.disable()  # it would search the many states for garbage again and again
        try:
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    ids = [enc.encode(text.as_py()) for text in part.column(1)]
                    out = {"id": part.column(0), "token_ids": pa.array(ids, pa.binary())}
                    yield pa.RecordBatch.from_pydict(out | ({"text": pa.array(map(decoder.text, ids), pa.string())} if decoded else {}))
        finally:
            gc.enable()

    return docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(run, "id long, token_ids binary" + ", text string" * decoded)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``text`` to rows of id and token_ids as ``encode`` returns them; null ids are no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(token_bytes(vocabulary))
        for batch in batches:
            texts = [decoder.text(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    return encoded.select("id", "token_ids").mapInArrow(run, "id long, token_ids binary, text string")
