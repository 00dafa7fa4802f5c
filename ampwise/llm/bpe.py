"""Byte-level byte-pair encoding of many texts at once with numpy arrays.

A tokenizer file (the JSON format of the ``tokenizers`` library) gives the
vocabulary and the ranked merges. A batch of texts is joined into one array of
code points and cut into pre-tokens by character class. Equal pre-tokens are
encoded once: all distinct ones lie behind each other in one ragged array, and
every round replaces, in each sequence at the same time, the pair of lowest
rank by its merged symbol, until no sequence has a known pair left.

Two split patterns are known, recognised from the file: the one that keeps a
leading space with its word, and the lower-casing one that drops white space
and marks word ends. Special tokens written inside a text become that token,
as the library does by default.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata

import numpy as np
from tokenizers import Tokenizer

LETTER, NUMBER, SPACE, OTHER, SPECIAL, BREAK = 1, 2, 3, 0, 4, 5
#: Code points that stand for a special token and for the gap between texts while a batch is cut.
SPECIAL_POINT, BREAK_POINT = 0x10FFFF, 0x10FFFE
#: Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_RANK = np.int32(2**31 - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Characters of text handled together; some 40 bytes of arrays each.
BATCH_CHARS = 1 << 20
#: Distinct pre-tokens whose encoding is kept from batch to batch.
KEPT_WORDS = 1 << 18


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = np.fromiter((("LN".find(unicodedata.category(chr(c))[0]) + 1) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    kinds[WHITE_SPACE] = SPACE
    kinds[SPECIAL_POINT], kinds[BREAK_POINT] = SPECIAL, BREAK
    return kinds


def scramble(x: np.ndarray) -> np.ndarray:
    """Mixes 64-bit values so that every bit of the result depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = scramble(np.arange(257, 513, dtype=np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated slices [start, start + length)."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


class PairTable:
    """Open-addressed hash table from a pair of symbols to its rank and merged symbol."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(left) + 1))) + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots, todo, self.probes = self.slot(keys), np.arange(len(keys)), 0
        while len(todo):
            self.probes += 1
            free = todo[self.keys[slots[todo]] == -1]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.ranks[slots[put]], self.merged[slots[put]] = keys[put], put, merged[put]
            todo = np.setdiff1d(todo, put, assume_unique=True)
            slots[todo] = (slots[todo] + 1) & ((1 << self.bits) - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and table slot of each pair; NO_RANK for pairs that never merge."""
        keys = (left.astype(np.int64) << 32) | right
        at = self.slot(keys)
        got = self.keys[at]
        rank = np.where(got == keys, self.ranks[at], NO_RANK)
        open_ = np.flatnonzero((got != keys) & (got != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            got = self.keys[at[open_]]
            hit = got == keys[open_]
            rank[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (got != -1)]
        return rank, at


class BatchEncoder:
    """Encodes lists of texts with the tokenizer described by ``spec``, the JSON text of its file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = PairTable(*(np.array([vocab[f(m)] for m in merges], np.int32)
                                 for f in (lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1])))
        alphabet = byte_alphabet()
        self.symbol = np.array([vocab[c] for c in alphabet], np.int32)
        self.last_symbol = np.array([vocab[c + suffix] for c in alphabet], np.int32)
        self.normalised = parts.get("normalizer") is not None
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.classes = character_classes()
        self.spec, self.library = spec, None
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_at, self.known_n, self.known_ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    # -- texts -> pre-tokens

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        # Python lowers a final capital sigma by its context; the tokenizer does not.
        return "σ".join(x.lower() for x in text.split("Σ")) if "Σ" in text else text.lower()

    def _cut(self, points: np.ndarray) -> np.ndarray:
        """First position of each pre-token, in code points."""
        kind = self.classes[points]
        new = np.empty(len(kind), bool)
        new[0] = True
        np.not_equal(kind[1:], kind[:-1], out=new[1:])
        new |= kind >= SPECIAL
        if self.normalised:
            new |= kind == NUMBER
        else:
            # The last of several white-space characters before a word stands
            # apart; a plain space there belongs to the word.
            last = np.flatnonzero((kind[:-1] == SPACE) & new[1:] & (kind[1:] < SPECIAL))
            new[last] = True
            new[last[points[last] == 0x20] + 1] = False
        # 's 't 're 've 'm 'll 'd at the start of a pre-token are pre-tokens themselves.
        at = np.flatnonzero((points[:-1] == 0x27) & new[:-1] & new[1:] & (kind[1:] == LETTER))
        if len(at):
            one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            new[at[short | long] + 1] = False
            for hit, n in ((short, 2), (long, 3)):
                after = at[hit] + n
                new[after[after < len(new)]] = True
        return np.flatnonzero(new)

    # -- pre-tokens -> symbols

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each byte sequence, concatenated, and how many."""
        ends = np.cumsum(lengths)
        symbols = self.symbol[data]
        symbols[ends - 1] = self.last_symbol[data[ends - 1]]
        owner, n = np.arange(len(lengths)), lengths
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            ends = np.cumsum(n)
            rank, slot = self.pairs.find(symbols[:-1], symbols[1:])
            rank, slot = np.append(rank, NO_RANK), np.append(slot, 0)
            rank[ends - 1] = NO_RANK
            least = np.minimum.reduceat(rank, ends - n)
            hit = np.flatnonzero((rank == np.repeat(least, n)) & (rank != NO_RANK))
            if len(hit):
                # In a run of one repeated symbol every second match overlaps the one before.
                fresh = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(fresh, np.diff(fresh, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.pairs.merged[slot[hit]]
            over = least == NO_RANK
            stays = np.repeat(~over, n)
            if over.any():
                done.append((owner[over], n[over], symbols[~stays]))
            stays[hit + 1] = False
            # Each merge shortens its sequence by one symbol.
            n = (n - np.bincount(np.searchsorted(ends, hit, "right"), minlength=len(n)))[~over]
            symbols, owner = symbols[stays], owner[~over]
        counts = np.zeros(len(lengths), np.int64)
        for who, many, _ in done:
            counts[who] = many
        at, out = np.cumsum(counts) - counts, np.zeros(int(counts.sum()), np.int32)
        for who, many, ids in done:
            out[ragged(at[who], many)] = ids
        return out, counts

    def _words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pre-token where its symbols lie in an array, how many they are, and that array."""
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        factors = scramble(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * MIX) | np.uint64(1)
        key = np.add.reduceat(BYTE_KEYS[data] * factors[place], starts)
        key = scramble(key + lengths.astype(np.uint64))
        order = np.argsort(key)
        ranked = key[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        distinct, first, which = ranked[new], order[new], np.empty(len(key), np.int64)
        which[order] = np.cumsum(new) - 1
        if len(self.known) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        old = np.zeros(len(distinct), bool)
        if len(self.known):
            old = self.known[np.minimum(at, len(self.known) - 1)] == distinct
        fresh = first[~old]
        if len(fresh):
            ids, counts = self._merge(data[ragged(starts[fresh], lengths[fresh])], lengths[fresh])
            where = len(self.known_ids) + np.cumsum(counts) - counts
            self.known_ids = np.append(self.known_ids, ids)
            self.known_at, self.known_n = np.insert(self.known_at, at[~old], where), np.insert(self.known_n, at[~old], counts)
            self.known = np.insert(self.known, at[~old], distinct[~old])
            at = np.searchsorted(self.known, distinct)
        return self.known_at[at][which], self.known_n[at][which], self.known_ids

    def _encode(self, texts: list[str], want_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        specials: list[int] = []

        def stand_in(m: re.Match) -> str:
            specials.append(self.special[m[0]])
            return chr(SPECIAL_POINT)

        parts = [self.special_text.sub(stand_in, t) for t in texts]
        if self.normalised:
            parts = [self._normal(t) for t in parts]
        joined = chr(BREAK_POINT).join(parts) + chr(BREAK_POINT)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = self._cut(points)
        kind = self.classes[points[starts]]
        data = np.frombuffer(joined.encode(), np.uint8)
        # From positions in code points to positions in bytes.
        starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        at, n, ids = self._words(data, starts, np.diff(starts, append=len(data)))
        breaks = kind == BREAK
        n = np.where(breaks, 0, np.where(kind == SPECIAL, 1, n))
        if self.normalised:
            n[kind == SPACE] = 0
        text = np.cumsum(breaks) - breaks
        counts = np.bincount(text, n, len(texts)).astype(np.int64)
        if not want_ids:
            return counts, None
        if specials:
            at = at.copy()
            at[kind == SPECIAL] = len(ids) + np.arange(len(specials))
            ids = np.append(ids, np.array(specials, np.int32))
        return counts, ids[ragged(at, n)]

    def batches(self, texts: list[str], want_ids: bool = True):
        """Yields (tokens per text, all their ids or None) for consecutive groups of texts."""
        group, size = [], 0
        for text in texts:
            if chr(SPECIAL_POINT) in text or chr(BREAK_POINT) in text:
                # The text holds one of the two stand-ins itself: the library takes it.
                if group:
                    yield self._encode(group, want_ids)
                    group, size = [], 0
                self.library = self.library or Tokenizer.from_str(self.spec)
                ids = np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
                yield np.array([len(ids)]), ids
                continue
            if group and size + len(text) > BATCH_CHARS:
                yield self._encode(group, want_ids)
                group, size = [], 0
            group.append(text)
            size += len(text) + 1
        if group:
            yield self._encode(group, want_ids)
