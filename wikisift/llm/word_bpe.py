"""Turn texts into the token ids of a public word-level BPE vocabulary and back.

A vocabulary is a JSON file of the `tokenizers` library, which normalises the words
and cuts them. The merging is done here, for all new words of a batch at once: their
symbols lie in one flat array, and each round merges the lowest-ranked pair of every
word. As corpora repeat their words, each task keeps the ids of those it has seen."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer

_NEVER = np.iinfo(np.int64).max  # the rank of a pair that no rule merges


class WordBpe:
    """Encoder of one vocabulary file, given as text."""

    def __init__(self, file: str, cache_bytes: int = 1 << 25):
        rules = json.loads(file)
        model, added = rules["model"], rules["added_tokens"]
        self.end, vocab = model["end_of_word_suffix"], model["vocab"]
        unsupported = [model[k] for k in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges", "byte_fallback")]
        if model["type"] != "BPE" or not self.end or any(unsupported) or rules["decoder"] or any(
                t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("only plain BPE vocabularies with word ends are supported")
        library = Tokenizer.from_str(file)
        self.normalized, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if self.cut(self.normalized("Az")) != [("az", (0, 2))]:
            raise ValueError("words of letters must stay whole, in lower case")
        self.special = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

        letters = {ord(token): i for token, i in vocab.items() if len(token) == 1}
        self.inner, self.last = np.zeros((2, max(letters) + 1), np.int64)
        for letter, i in letters.items():
            self.inner[letter], self.last[letter] = i, vocab[chr(letter) + self.end]

        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        self.merged, self.size = pairs[:, 2], len(vocab)
        made = np.full(self.size, -1)
        made[self.merged] = np.arange(len(pairs))
        if (made[pairs[:, :2]] >= np.arange(len(pairs))[:, None]).any():
            raise ValueError("a merge rule comes before the rule that makes its parts")
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.known: dict[str, bytes] = {}
        self.room = self.cache_bytes = cache_bytes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def merge(self, words: list[str]) -> list[bytes]:
        """The token ids (32 bits each) of each word, which is one or more byte letters.

        Merging all places of a word's lowest-ranked pair in one round is the same as
        merging one after another, as the pairs that arise always rank higher."""
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        symbols = self.inner[letters]
        symbols[ends - 1] = self.last[letters[ends - 1]]
        done = [b""] * len(words)
        word, starts = np.arange(len(words)), ends - lengths
        rank = np.full(len(symbols), _NEVER)  # of the pair that starts at a symbol
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[ends - 1] = _NEVER
        while len(word):
            lowest = np.minimum.reduceat(rank, starts)
            ready = lowest == _NEVER
            if ready.any():
                open_ = np.repeat(~ready, lengths)
                ids, stops = symbols[~open_].astype(np.int32).tobytes(), 4 * np.cumsum(lengths[ready])
                for w, a, b in zip(word[ready].tolist(), [0, *stops.tolist()], stops.tolist()):
                    done[w] = ids[a:b]
                symbols, rank = symbols[open_], rank[open_]
                word, lengths, lowest = word[~ready], lengths[~ready], lowest[~ready]
                starts = np.cumsum(lengths) - lengths
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # Of overlapping places, as in x x x, every other one counts from the left.
            first = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(first, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            owner = np.searchsorted(starts, hit, "right") - 1
            last = hit + 2 == starts[owner] + lengths[owner]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, rank = symbols[keep], rank[keep]
            lengths = lengths - np.bincount(owner, minlength=len(word))
            starts = np.cumsum(lengths) - lengths
            hit -= np.arange(len(hit))
            rank[hit[last]] = _NEVER
            changed = np.concatenate([hit[~last], np.setdiff1d(hit, starts, assume_unique=True) - 1])
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return done

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word of a text that are merged each for itself, and special tokens."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        return [piece for part in self.specials.split(word) if part for piece in (
            [part] if part in self.special else map(itemgetter(0), self.cut(self.normalized(part))))]

    def _learn(self, words: Iterable[str]) -> None:
        """Add the ids of words, as they stand between spaces in texts, to those known."""
        cuts = {word: self._pieces(word) for word in words}
        pieces = list(set().union(*cuts.values()) - self.special.keys())
        ids = {token: np.int32(i).tobytes() for token, i in self.special.items()}
        ids.update(zip(pieces, self.merge(pieces)) if pieces else ())
        for word, cut in cuts.items():
            self.known[word] = own = ids[cut[0]] if len(cut) == 1 else b"".join(map(ids.__getitem__, cut))
            self.room -= 280 + len(word) + len(own)  # with what Python itself needs for an entry

    def encode(self, texts: Iterable[str | None], piece: int = 1 << 20) -> Iterator[bytes]:
        """The token ids of each text, 32 bits each, in runs of about `piece` characters."""
        run: list[list[list[str]]] = []
        size = 0
        for text in texts:
            run.append([])
            for part in _whole_words(text or "", piece):
                run[-1].append(part.split(" "))
                size += len(part)
                if size >= piece:
                    *done, begun = self._encoded(run)
                    yield from done
                    run, size = [[begun]], 0
        yield from self._encoded(run)

    def _encoded(self, texts: list[list[list[str] | bytes]]) -> list[bytes]:
        """The ids of texts given as lists of words, or of ids where those are known."""
        self._learn({word for text in texts for part in text if isinstance(part, list) for word in part} - self.known.keys())
        ids = [b"".join(part if isinstance(part, bytes) else b"".join(map(self.known.__getitem__, part)) for part in text)
               for text in texts]
        if self.room < 0:
            self.known, self.room = {}, self.cache_bytes
        return ids


def _whole_words(text: str, piece: int) -> Iterator[str]:
    """A text in pieces of at least `piece` characters that end before a space."""
    text, at = text.replace("\t", " ").replace("\n", " ").replace("\r", " "), 0
    while at < len(text):
        to = text.find(" ", at + piece)
        to = len(text) if to < 0 else to
        yield text[at:to]
        at = to


@lru_cache(maxsize=2)
def _loaded(file: str) -> WordBpe:
    return WordBpe(file)


@lru_cache(maxsize=2)
def _token_names(file: str) -> dict[int, str]:
    rules = json.loads(file)
    return {i: token for token, i in [*rules["model"]["vocab"].items(), *((t["content"], t["id"]) for t in rules["added_tokens"])]}


def token_ids(text: Column, vocabulary: str) -> Column:
    """The ids (array<int>) of a column of texts under the vocabulary file of that path.
    Names of special tokens in a text become those tokens. A null text has no tokens."""
    file = Path(vocabulary).read_text("utf-8")

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(_loaded(file).encode(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32))

    return encode.asNondeterministic()(text)  # so that Spark runs it once where several columns use the ids


def token_text(ids: Column, vocabulary: str) -> Column:
    """The text that a column of token ids decodes to: the tokens, with the marks of word
    ends, joined by spaces. Null ids give null."""
    file = Path(vocabulary).read_text("utf-8")

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        names = _token_names(file)
        return pa.array((" ".join(map(names.__getitem__, own.values.to_numpy().tolist())) if own.is_valid else None for own in tokens), pa.string())

    return decode(ids)
