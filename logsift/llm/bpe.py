"""Byte-level BPE encoding that guesses first and merges only where the guess is wrong.

Each new word is cut greedily into its longest vocabulary entries. A cut is the true BPE result
exactly if merging would leave every adjacent pair of its tokens apart, which is checked for all
pairs at once. Words that fail are merged step by step.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from logsift.llm import texts

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Runs between white space, each with the space before it. Words never cross them, so their tokens can be remembered whole.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
NEVER = 1 << 30
SIDE_BY_SIDE = 48  # words of up to so many bytes are merged together
CACHED_BYTES = 80 << 20  # what a Python worker may hold in each of its two memories


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _parts(whole: bytes | memoryview, ends: np.ndarray) -> list:
    """The consecutive parts of `whole` that stop at `ends`."""
    stops = ends.tolist()
    return [whole[a:b] for a, b in zip([0, *stops], stops, strict=False)]


class Memory(dict):
    """Tokens of the words seen so far. `trim` empties it once it takes more than CACHED_BYTES."""

    taken = 0

    def add(self, words: list[str], tokens: list[bytes]) -> None:
        self.update(zip(words, tokens, strict=True))
        self.taken += sum(map(sys.getsizeof, words)) + sum(map(sys.getsizeof, tokens)) + 100 * len(words)

    def trim(self) -> None:
        if self.taken > CACHED_BYTES:
            self.clear()
            self.taken = 0


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in spec["added_tokens"]) or spec["normalizer"]:
            raise ValueError(f"{path}: only plain added tokens and no normalizer are supported")
        self.special = special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        size = 1 + max(*self.ids.values(), *special.values())
        self.pieces = [b""] * size
        for token, i in [*self.ids.items(), *((k.encode(), v) for k, v in special.items())]:
            self.pieces[i] = token
        self._grow_tree()
        # A merge has a rank; the parts and rank of a token are those of the merge that makes it.
        self._left, self._right = np.arange(size), np.arange(size)
        self._rank = np.full(size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (self.ids[raw(x)] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            made = self.ids[self.pieces[a] + self.pieces[b]]
            self.merges[a, b] = rank, made
            if self._rank[made] < 0:
                self._left[made], self._right[made], self._rank[made] = a, b, rank
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_ranks, self._key_made = np.array(list(self.merges.values()))[order].T.copy()
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        self._size = size
        # Tokens that merging their own bytes does not give back can never be right.
        self.sound = (self._rank < 0) | self.apart(self._left, self._right, self._rank)
        for _ in range(max(map(len, self.pieces)).bit_length() * 8):
            self.sound &= self.sound[self._left] & self.sound[self._right]
        self._bytes_of = pa.array(self.pieces, pa.large_binary())
        self._known = Memory()
        self._chunks = Memory()

    def _grow_tree(self) -> None:
        """The prefix tree of the vocabulary: sorted (node, byte) edges; edge e leads to node e + 1."""
        edges: dict[bytes, bytes] = {}
        for token in self.ids:
            for k in range(len(token), 0, -1):
                if token[:k] in edges:
                    break
                edges[token[:k]] = token[: k - 1]
        prefixes, level = [], [b""]
        children: dict[bytes, list[bytes]] = {}
        for prefix, parent in edges.items():
            children.setdefault(parent, []).append(prefix)
        while level:  # by depth, then by parent and byte: nodes are numbered in the order of their edges
            level = [c for parent in level for c in sorted(children.get(parent, []))]
            prefixes += level
        number = {b"": 0} | {x: i + 1 for i, x in enumerate(prefixes)}
        self._edges = np.array([number[x[:-1]] * 256 + x[-1] for x in prefixes], np.int64)
        self._tokens = np.array([self.ids.get(x, -1) for x in prefixes], np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves each pair of adjacent tokens as it is, up to merges of rank `limit`.

        The later-made token at the border is taken apart again and again. The pair fails if tokens
        that met at the border had a merge due before the one just undone.
        """
        x, y = np.array(left), np.array(right)
        limit = np.broadcast_to(limit, x.shape).copy()
        good, todo = np.ones(len(x), bool), np.arange(len(x))
        while len(todo):
            a, b = x[todo], y[todo]
            fails = self._due(a, b)[0] < limit[todo]
            good[todo[fails]] = False
            ra, rb = self._rank[a], self._rank[b]
            first = ra > rb
            x[todo] = np.where(first, self._right[a], a)
            y[todo] = np.where(first, b, self._left[b])
            limit[todo] = np.where(first, ra, rb + 1)  # of equal merges the left one comes first
            todo = todo[~fails & (np.maximum(ra, rb) >= 0)]
        return good

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest matches from the left for many words at once: the tokens of all, and the word of each.

        All words walk the prefix tree of the vocabulary side by side, a byte per round.
        """
        data = np.append(data, 0)
        words, at, begun = np.arange(len(starts)), starts.copy(), starts.copy()
        node, found, end = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), starts.copy()
        out = []
        while len(words):
            keys = node * 256 + data[at]
            edge = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            on = (self._edges[edge] == keys) & (at < ends[words])
            node = np.where(on, edge + 1, 0)
            token = np.where(on, self._tokens[edge], -1)
            at = at + on
            hit = token >= 0
            found, end = np.where(hit, token, found), np.where(hit, at, end)
            stop = np.flatnonzero(~on)
            out.append((begun[stop], found[stop], words[stop]))
            at[stop] = begun[stop] = end[stop]
            left = end < ends[words]
            left |= on
            words, at, begun, node, found, end = (x[left] for x in (words, at, begun, node, found, end))
        place, tokens, owner = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.argsort(place)
        return tokens[order], owner[order]

    def _due(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; rank NEVER if the pair has no merge."""
        keys = a.astype(np.int64) * self._size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._key_ranks[at], NEVER), self._key_made[at]

    def merge(self, word: bytes) -> list[int]:
        """Tokens of one long word by merging, lowest rank first and leftmost among equals."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(*self.merges[p], i, *p) for i, p in enumerate(zip(tokens, tokens[1:], strict=False)) if p in self.merges]
        heap = [(rank, i, a, b, made) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (pair := (tokens[k], tokens[after[k]])) in self.merges:
                    rank, made = self.merges[pair]
                    heapq.heappush(heap, (rank, k, *pair, made))
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Tokens of many short words by merging them side by side, one merge per word and round."""
        width = max(map(len, words)) + 1
        padded = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ends = np.array([len(w) for w in words])
        tokens = self._bytes[padded]
        column = np.arange(width)
        after = np.tile(column + 1, (len(words), 1))
        before = after - 2
        ranks = np.full(tokens.shape, NEVER)
        made = np.zeros_like(tokens)
        ranks[:, :-1], made[:, :-1] = self._due(tokens[:, :-1], tokens[:, 1:])
        ranks[column + 1 >= ends[:, None]] = NEVER
        rows = np.arange(len(words))
        while True:
            i = ranks[rows].argmin(axis=1)
            more = ranks[rows, i] < NEVER
            rows, i = rows[more], i[more]
            if not len(rows):
                break
            j = after[rows, i]
            k = after[rows, j]
            tokens[rows, i] = made[rows, i]
            tokens[rows, j] = -1
            ranks[rows, j] = NEVER
            after[rows, i] = k
            inner = k < ends[rows]
            before[rows[inner], k[inner]] = i[inner]
            ranks[rows, i] = NEVER
            ranks[rows[inner], i[inner]], made[rows[inner], i[inner]] = self._due(tokens[rows[inner], i[inner]], tokens[rows[inner], k[inner]])
            h = before[rows, i]
            inner = h >= 0
            r, h, i = rows[inner], h[inner], i[inner]
            ranks[r, h], made[r, h] = self._due(tokens[r, h], tokens[r, i])
        tokens[column >= ends[:, None]] = -1
        left = tokens >= 0
        return _parts(tokens[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(axis=1)))

    def learn(self, words: list[str]) -> None:
        """Add the tokens of new words to the memory."""
        raw = [w.encode() for w in words]
        edges = np.cumsum([0, *map(len, raw)])
        flat, owner = self.propose(np.frombuffer(b"".join(raw), np.uint8), edges[:-1], edges[1:])
        counts = np.bincount(owner, minlength=len(words))
        ends = np.cumsum(counts)
        bad = ~self.sound[flat]
        pairs, which = np.unique(flat[:-1] * self._size + flat[1:], return_inverse=True)
        bad[:-1] |= ~self.apart(pairs // self._size, pairs % self._size)[which] & (owner[:-1] == owner[1:])
        wrong = np.bincount(owner, bad, len(words)) > 0
        self._known.add(words, _parts(flat.astype("<u4").tobytes(), 4 * ends))
        failed = sorted(np.flatnonzero(wrong).tolist(), key=lambda i: len(raw[i]))
        short = [i for i in failed if len(raw[i]) <= SIDE_BY_SIDE]
        for k in range(0, len(short), 20_000):
            some = short[k : k + 20_000]
            for i, tokens in zip(some, self.merge_all([raw[i] for i in some]), strict=True):
                self._known[words[i]] = tokens
        for i in failed[len(short) :]:
            self._known[words[i]] = np.array(self.merge(raw[i]), "<u4").tobytes()

    def encode_all(self, batch: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        split: list[list[str]] = []
        for text in batch:
            text = text or ""
            if self._cut and self._cut.search(text):
                split.append([w for p in self._cut.split(text) for w in ((p,) if p in self.special else CHUNKS.findall(p))])
            else:
                split.append(CHUNKS.findall(text))
        self._chunks.trim()
        self._known.trim()
        for content, i in self.special.items():
            self._chunks[content] = np.array([i], "<u4").tobytes()
        if new := list(set().union(*split) - self._chunks.keys()):
            inner = [WORDS.findall(c) for c in new]
            if words := list(set().union(*inner) - self._known.keys()):
                self.learn(words)
            self._chunks.add(new, [b"".join(map(self._known.__getitem__, w)) for w in inner])
        return [b"".join(map(self._chunks.__getitem__, chunks)) for chunks in split]

    def decode_all(self, encoded: list[bytes]) -> list[str]:
        """The text of each list of ids as `encode_all` gives them; broken UTF-8 becomes replacement characters."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        _, offsets, data = self._bytes_of.take(pa.array(ids)).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)] if encoded else np.zeros(0, np.int64)
        return [str(x, "utf-8", "replace") for x in _parts(memoryview(data or b""), ends)]


load = functools.lru_cache(maxsize=2)(Tokenizer)


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names on each executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digests(folder: str | None):
    tokenizer = load(vocabulary(folder))

    def compute(array: pa.Array) -> dict:
        out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        encoded = tokenizer.encode_all(array.to_pylist())
        for ids, text in zip(encoded, tokenizer.decode_all(encoded), strict=True):
            out["n_tokens"].append(len(ids) // 4)
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(text.encode()).hexdigest())
        return out

    return compute


def _ids(folder: str | None):
    tokenizer = load(vocabulary(folder))

    def compute(array: pa.Array) -> dict:
        whole = array.to_pylist()
        encoded = tokenizer.encode_all(whole)
        exact = [text == (t or "") for text, t in zip(tokenizer.decode_all(encoded), whole, strict=True)]
        return {"tokens": [np.frombuffer(x, "<i4") for x in encoded], "exact": exact}

    return compute


def encode(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), folder: str | None = None) -> DataFrame:
    """The token ids of every document, and whether decoding them gives its text back.

    NULL and empty texts have no tokens; repeated rows stay.
    """
    return texts.map_texts(documents, list(keep), "tokens array<int>, exact boolean", lambda: _ids(folder))


def round_trip(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return texts.map_texts(documents, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: _digests(folder))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every stored document."""
    return round_trip(texts.documents(spark, root))
