"""Secret scanning through a trigram index.

Each rule's regex is turned into a Boolean query over trigrams that any match must contain. Every
slice of documents gets an inverted index from those trigrams to its documents; the postings are
intersected, and only candidate documents meet the regex. Rules without a mandatory trigram scan
every document.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import texts

MAX_STRINGS = 64  # alternatives kept apart while reading a regex; more end the current literal


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
RULES = BASE_RULES + (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)


def _strings(item) -> set[str] | None:
    """All strings that one parsed regex item can match, in lower case, or None if too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _grams(string: str) -> frozenset[bytes]:
    raw = string.encode()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Clauses that a text must all satisfy to hold a match; a clause is met by all trigrams of any one
    of its sets. No clauses: any text may match. Trigrams are of text with A-Z in lower case."""
    clauses: list[set[frozenset[bytes]]] = []

    def close(strings: set[str]) -> None:
        sets = {_grams(x) for x in strings}
        if frozenset() not in sets:
            clauses.append(sets)

    def read(items) -> None:
        current = {""}
        for item in items:
            more = _strings(item)
            if more is not None and len(current) * len(more) <= MAX_STRINGS:
                current = {a + b for a in current for b in more}
                continue
            close(current)
            current = more if more is not None and len(more) <= MAX_STRINGS else {""}
            if more is None and item[0] is op.SUBPATTERN:
                read(item[1][3])
            elif more is None and item[0] in (op.MAX_REPEAT, op.MIN_REPEAT) and item[1][0] > 0:
                read(item[1][2])
        close(current)

    read(parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Postings of chosen trigrams over some documents, given as bytes and offsets."""

    def __init__(self, wanted: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        """`wanted` is a table over all 2**24 trigrams that marks those to index."""
        self.size = len(offsets) - 1
        self._postings: dict[int, np.ndarray] = {}
        if len(data) < 3:
            return
        low = (data + ((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.int32)
        codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        at = np.flatnonzero(wanted[codes])
        owner = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[owner + 1]
        keys = np.unique(codes[at[inside]].astype(np.int64) * self.size + owner[inside])
        grams, first = np.unique(keys // self.size, return_index=True)
        self._postings = dict(zip(grams.tolist(), np.split(keys % self.size, first[1:]), strict=False))

    def candidates(self, query: list[set[frozenset[bytes]]]) -> np.ndarray:
        """Numbers of the documents that may hold a match."""
        keep = np.ones(self.size, bool)
        for clause in query:
            met = np.zeros(self.size, bool)
            for grams in clause:
                every = np.full(self.size, len(grams))
                for gram in grams:
                    every[self._postings.get(int.from_bytes(gram, "big"), [])] -= 1
                met |= every == 0
            keep &= met
        return np.flatnonzero(keep)


def _scanner(rules: tuple[Rule, ...]):
    """A function from an array of texts to the (start, rule number, end) spans of each."""
    queries = [trigram_query(r.pattern) for r in rules]
    compiled = [re.compile(r.pattern, r.flags) for r in rules]
    wanted = np.zeros(1 << 24, bool)
    wanted[[int.from_bytes(g, "big") for q in queries for clause in q for grams in clause for g in grams]] = True

    def scan(array: pa.Array) -> list[list[tuple[int, int, int]]]:
        index = TrigramIndex(wanted, *texts.utf8(array))
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(array))]
        whole = array.to_pylist()
        for k, rule in enumerate(rules):
            for i in index.candidates(queries[k]).tolist():
                for m in compiled[k].finditer(whole[i] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), k, m.end()))
        return [sorted(x) for x in found]

    return scan


def _report(rules: tuple[Rule, ...]):
    scan = _scanner(rules)
    base = {k: r.kind for k, r in enumerate(rules) if r in BASE_RULES}

    def compute(array: pa.Array) -> dict:
        found = scan(array)
        line = lambda spans: ",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in spans)
        own = [line(s for s in spans if s[1] in base) for spans in found]
        counts = {f"n_{kind}": [sum(s[1] == k for s in spans) for spans in found] for k, kind in base.items()}
        return counts | {"base_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in own], "spans": [line(s) for s in found]}

    return compute


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every document, as `kind:start:end` in code points, with counts per base kind.

    `rules` starts with BASE_RULES. NULL and empty texts have no spans. Repeated rows are reported
    once each. Columns other than `doc_id` and `text` are not read.
    """
    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return texts.map_texts(documents, ["doc_id"], fields, lambda: _report(rules))


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """The text with each stretch covered by spans replaced by `mark`."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redactor(rules: tuple[Rule, ...] = RULES):
    """A function from an array of texts to the same texts without their secrets; NULL stays NULL."""
    scan = _scanner(rules)
    return lambda array: [x and redact(x, s) for x, s in zip(array.to_pylist(), scan(array), strict=True)]


def redact_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with their secrets replaced by a mark; `n_chars`, if there, follows the new text."""
    others = [c for c in documents.columns if c not in ("text", "n_chars")]

    def prepare():
        clean = redactor(rules)
        return lambda array: {"text": clean(array)}

    cleaned = texts.map_texts(documents, others, "text string", prepare)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(*documents.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document."""
    return find_secrets(texts.documents(spark, root))
