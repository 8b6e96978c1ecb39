"""Quality rules that clean a document line by line before judging the whole.

Every line is tested for missing punctuation in long running text, for navigation (menus, link
bars, symbol runs) and for boilerplate phrases. Failing lines go. A document is rejected if too much of
its text went with them, or if it is very short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logsift.llm import texts

BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "enable javascript", "sign up for our newsletter", "subscribe to our newsletter",
    "click here", "skip to content", "back to top", "powered by", "lorem ipsum",
    "licensed under the", "spdx-license-identifier",
)
SYMBOLS = "#*$%&|<>"
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)), re.IGNORECASE)
_STOPS = re.compile(r"[.!?…:;。！？]")
_SHOUTS = re.compile(r"[!?]{2,}")


def line_fails(line: str, words: int) -> bool:
    """True if a line looks like navigation, boilerplate or unpunctuated filler.

    Navigation: a symbol for every fourth word or more, or `!!` after every fourth. Boilerplate: a known
    phrase in a line of at most 40 words. Filler: over 60 words with no stop at all.
    """
    if 4 * sum(map(line.count, SYMBOLS)) >= words or 4 * len(_SHOUTS.findall(line)) >= words:
        return True
    if words <= 40 and _BOILERPLATE.search(line):
        return True
    return words > 60 and not _STOPS.search(line)


def clean(text: str, max_lost: float = 0.5) -> tuple[str, bool]:
    """The text without its failing lines, and whether at least 1 - `max_lost` of its words stay."""
    kept, total, lost = [], 0, 0
    for line in text.split("\n"):
        words = len(line.encode().split())
        total += words
        if words and line_fails(line, words):
            lost += words
        else:
            kept.append(line)
    return "\n".join(kept), lost <= max_lost * total


def repeated_words(data: np.ndarray, offsets: np.ndarray, width: int = 8) -> np.ndarray:
    """Words of each text that lie in a `width`-word window found twice or more in that text."""
    starts, ends, owner = texts.word_spans(data, offsets)
    hashes = texts.sequence_hashes(texts.Rolling(data).spans(starts, ends), width)
    if not len(hashes):
        return np.zeros(len(offsets) - 1, np.int64)
    whole = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :])
    keys = texts.mix(hashes[whole] + owner[whole].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(whole), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    steps = np.zeros(len(starts) + 1, np.int64)
    steps[whole[twice]] += 1
    steps[whole[twice] + width] -= 1
    covered = np.cumsum(steps[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(offsets) - 1)


def _measure(max_lost: float):
    def compute(array: pa.Array) -> dict:
        data, offsets = texts.utf8(array)
        rows = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "kept", "clean_text")}
        for text in array.to_pylist():
            text = text or ""
            words = text.encode().split()
            lines = [x for x in text.split("\n") if x.encode().strip()]
            cleaned, enough = clean(text, max_lost)
            rows["n_words"].append(len(words))
            rows["word_chars"].append(len(text) - sum(map(text.count, " \t\n\v\f\r")))
            rows["n_symbols"].append(sum(map(text.count, SYMBOLS)))
            rows["n_dup_lines"].append(len(lines) - len(set(lines)))
            rows["kept"].append(enough)
            rows["clean_text"].append(cleaned)
        n_words, repeats = np.array(rows["n_words"], np.int64), repeated_words(data, offsets)
        failed = (n_words < 20) | (100 * repeats > 30 * n_words)
        return rows | {"n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & np.array(rows["kept"], bool)}

    return compute


def judge(documents: DataFrame, max_lost: float = 0.5, with_text: bool = True) -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    NULL and empty texts have zero counts and fail for their length. Repeated rows are judged
    alike. Columns other than `doc_id` and `text` are not read.
    """
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    fields += ", clean_text string" if with_text else ""
    return texts.map_texts(documents, ["doc_id"], fields, lambda: _measure(max_lost))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every stored document and whether it stays in the corpus."""
    return judge(texts.documents(spark, root), with_text=False)
