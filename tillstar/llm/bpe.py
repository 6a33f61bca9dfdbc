"""Byte-pair encoding of words from a tokenizer file, and its inverse.

A word is a doubly linked list of symbols.  A priority queue holds the merge
rank of every neighbouring pair; the lowest rank is merged first, and entries
whose symbols have changed since are skipped.  The file (the JSON format of the
``tokenizers`` library) gives vocabulary, merges and special tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import map_rows, share

#: Split by str.split(), but not white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary:
    printable Latin-1 stands for itself, other bytes follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Recent(dict):
    """Results of ``find`` for recent keys."""

    MOST = 400_000

    def __init__(self, find: Callable[[str], tuple]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> tuple:
        if len(self) >= self.MOST:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordBpe:
    """Encoder for vocabularies whose words end in a suffix such as ``</w>``:
    text is composed (NFC), lower-cased letter by letter, and split into words;
    white space is dropped.  Keeps what it found for recent words."""

    def __init__(self, settings: str):
        file = json.loads(settings)
        model = file["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.names = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.letters = byte_letters()
        self.known = Recent(self.word_ids)
        self.pieces = Recent(self.piece)

    def merge(self, word: str) -> list[str]:
        """Symbols of one word, merged in order of rank."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of, pop, push = self.ranks.get, heapq.heappop, heapq.heappush
        current = [rank_of(pair, -1) for pair in zip(symbols, symbols[1:])] + [-1]  # rank of each symbol and the next
        queue = [rank * n + i for i, rank in enumerate(current) if rank >= 0]  # by rank, then by place
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(pop(queue), n)
            if current[i] != rank:
                continue  # stale: one of its symbols has been merged meanwhile
            j = after[i]
            symbols[i] = merged = symbols[i] + symbols[j]
            symbols[j], current[j], current[i] = "", -1, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := rank_of((merged, symbols[k]), -1)) >= 0:
                    current[i] = new
                    push(queue, new * n + i)
            if (k := before[i]) >= 0:
                current[k] = new = rank_of((symbols[k], merged), -1)
                if new >= 0:
                    push(queue, new * n + k)
        return [s for s in symbols if s]

    def word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of one word.  A symbol that the vocabulary lacks is dropped, as
        there is no token for unknown text."""
        return tuple([self.vocab[s] for s in self.merge(word) if s in self.vocab])

    def piece(self, raw: str) -> tuple[int, str, str]:
        """Token count, ids and decoded text of a piece without white space."""
        lower = raw.lower() if raw.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", raw)))
        ids = [i for word in self.words.findall(lower) for i in self.known[word]]
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def encode(self, text: str) -> tuple[int, str, str]:
        """Token count, ids joined by blanks, and the decoded text."""
        parts = []
        at = 0
        for found in self.specials.finditer(text):
            parts += self.plain(text[at:found.start()])
            parts.append((1, str(self.special[found[0]]), found[0]))
            at = found.end()
        parts = [p for p in [*parts, *self.plain(text[at:] if at else text)] if p[0]]
        counts, ids, words = zip(*parts) if parts else ((), (), ())
        return sum(counts), " ".join(ids), " ".join(words)

    def plain(self, text: str) -> list[tuple[int, str, str]]:
        pieces = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return [self.pieces[p] for p in pieces if p]

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of the ids, joined as a file without a decoder asks: by blanks."""
        return " ".join([self.names[i] for i in ids])


def encode_texts(docs: DataFrame, settings: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text with the tokenizer file ``settings``.

    Returns the id, n_tokens, ids_sha256 (of the ids joined by blanks) and
    decoded_sha256, a row for each input row.  A null text is an empty one and
    has no tokens.
    """
    shared = share(docs, WordBpe(settings))  # a file of fixed size

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        coder = shared()
        for b in batches:
            out = [coder.encode(t or "") for t in b["text"]]
            yield {"_id": b["_id"], "n_tokens": [n for n, _, _ in out],
                   "ids_sha256": [hashlib.sha256(i.encode()).hexdigest() for _, i, _ in out],
                   "decoded_sha256": [hashlib.sha256(d.encode()).hexdigest() for _, _, d in out]}

    out = map_rows(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), work,
                   "_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("_id", id_col)
