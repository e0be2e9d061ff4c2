"""License notices in documents, found by ordered signature rules.

A text is reduced to its lower-cased words.  A rule's regular expression runs
only where its keyword occurs.  Among overlapping detections one that lies
inside a detection of higher priority is suppressed; the base phrases are
counted and reported whatever suppresses them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.license_rules import signature_rules

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_RULES = [(label, keyword, re.compile(rf"(?<= ){body}(?= )")) for label, keyword, body in signature_rules()]
_KEYWORDS = ahocorasick.Automaton()
for _, _keyword, _ in _RULES:
    _KEYWORDS.add_word(_keyword, _keyword)
_KEYWORDS.make_automaton()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long,"
    " base_labels string, labels string, score double"
)


def detect(text: str | None) -> tuple:
    """Word count, base places and labels of one text, and a score."""
    words = _WORD.findall((text or "").translate(_LOWER))
    line = f" {' '.join(words)} "
    base = [(m.start(), label) for phrase, label in BASE.items() for m in re.finditer(rf"(?= {phrase} )", line)]
    found: list[tuple[int, int, str]] = []
    present = {keyword for _, keyword in _KEYWORDS.iter(line)}
    for label, keyword, rule in _RULES if present else ():
        if keyword in present:
            spans = [(m.start(), m.end(), label) for m in rule.finditer(line)]
            found += [s for s in spans if not any(a <= s[0] and s[1] <= b for a, b, _ in found)]
    places = [line.count(" ", 0, at) for at in (min(base)[0], max(base)[0])] if base else [None, None]
    base_labels = {label for _, label in base}
    labels = base_labels | {label for *_, label in found}
    score = 1.0 if found else 0.5 if base else 0.0
    return len(words), len(base), *places, ",".join(sorted(base_labels)), ",".join(sorted(labels)), score


def _detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        rows = [(i, *detect(t)) for i, t in zip(batch["doc_id"].astype("Int64"), batch["text"])]
        out = pd.DataFrame(rows, columns=names)
        yield out.astype({n: "Int64" for n in names[:5]})


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document; ``score`` is 1 with a rule's detection, 0.5 with base phrases only.

    Null texts count as empty; repeated rows stay; extra columns are ignored.
    """
    return docs.select("doc_id", "text").mapInPandas(_detect, SCHEMA)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all stored documents."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
