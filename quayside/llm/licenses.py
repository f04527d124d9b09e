"""License detection using ordered signature rules.

A single pass over the text finds all keywords, and only the rules they trigger are evaluated. When
detections conflict, the higher-priority or longer one is kept and the other is marked suppressed,
so that "Lesser General Public License" is not also reported as "General Public License".
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from importlib.resources import files

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.llm.tasks import with_text_fields

# Confidence score for each kind of evidence. Order matters: later kinds have higher priority.
CONFIDENCE = {
    "mention": 0.5,
    "name": 0.7,
    "notice": 0.9,
    "text": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}
_PRIORITY = {kind: rank for rank, kind in enumerate(CONFIDENCE)}
_DETECTIONS_SCHEMA = (
    "array<struct<label: string, kind: string, confidence: double, first_word: bigint,"
    " n_words: bigint, phrase: string, suppressed: boolean>>"
)
_KEYWORD = re.compile("<(.+?)>")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_SPACED_LOWER_CASE = bytes(b if b in _WORD_BYTES else 0x20 for b in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    """One line of a rule file. See the header of ``license_rules.txt`` for field definitions."""

    family: str
    label: str
    kind: str
    pattern: str

    def __post_init__(self):
        if self.kind not in CONFIDENCE or not self.keywords:
            raise ValueError(f"a rule needs a known kind and a keyword: {self}")

    @property
    def keywords(self) -> list[str]:
        return _KEYWORD.findall(self.pattern)

    @property
    def expression(self) -> str:
        return _KEYWORD.sub(r"\1", self.pattern)


def parse_rules(text: str) -> tuple[Rule, ...]:
    rules, family = [], ""
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            family = line.strip("[]")
        elif line and not line.startswith("#"):
            rules.append(Rule(family, *line.split(maxsplit=2)))
    return tuple(rules)


@cache
def standard_rules() -> tuple[Rule, ...]:
    return parse_rules(
        (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    )


def with_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``detections`` for each full text, replacing columns of the same name.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each
    detection has its rule's ``label``, ``kind`` and ``confidence``, its zero-based ``first_word``,
    ``n_words`` and ``phrase``, and a ``suppressed`` flag. Conflicts are resolved by priority, then
    length, then rule order. A detection is suppressed if an accepted one contains it, or overlaps
    it and belongs to the same family. Detections are sorted by position in the text.

    Null or empty texts have no words and no detections. All rows are preserved, including
    duplicates and rows without an id, and empty input is allowed. Other columns pass through.
    """
    rules = standard_rules() if rules is None else tuple(rules)
    if not rules:
        raise ValueError("at least one rule is needed")
    list_type = to_arrow_type(DataType.fromDDL(_DETECTIONS_SCHEMA))

    def scan(texts: pa.StringArray) -> list:
        results = map(_get_scanner(rules).scan, texts.cast(pa.binary()).to_pylist())
        n_words, detections = zip(*results, strict=True)
        return [pa.array(n_words, pa.int64()), pa.array(detections, list_type)]

    return with_text_fields(
        docs, text_col, scan, f"n_words long, detections {_DETECTIONS_SCHEMA}"
    )


def active_detections(detections: Column | str) -> Column:
    """Keep the detections that assert a license, dropping suppressed ones and denials."""
    return F.filter(detections, lambda x: ~x["suppressed"] & (x["kind"] != "denial"))


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.expression})(?= )".encode()) for rule in rules
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword.encode().decode("latin-1")].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_SPACED_LOWER_CASE).split()
        normalized = b" %b " % b" ".join(words)
        hits = self._keywords.iter(normalized.decode("latin-1"))
        candidate_ids = {rule_id for _, rule_ids in hits for rule_id in rule_ids}
        matches = [
            (i, match)
            for i in candidate_ids
            for match in self._patterns[i].finditer(normalized)
        ]
        return len(words), self._settle(matches, normalized) if matches else []

    def _settle(
        self, matches: list[tuple[int, re.Match]], normalized: bytes
    ) -> list[tuple]:
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20)
        spans = np.searchsorted(
            space_offsets, [match.span() for _, match in matches]
        ).tolist()
        ranked = sorted(
            (
                -_PRIORITY[self._rules[rule_id].kind],
                start - stop,
                rule_id,
                start,
                stop,
                match[0],
            )
            for (rule_id, match), (start, stop) in zip(matches, spans, strict=True)
        )
        accepted_by_word = defaultdict(list)
        detections = []
        for _, _, rule_id, start, stop, phrase in ranked:
            rule = self._rules[rule_id]
            suppressed = any(
                family == rule.family
                or (accepted_start <= start and stop <= accepted_stop)
                for word_idx in range(start, stop)
                for accepted_start, accepted_stop, family in accepted_by_word[word_idx]
            )
            if not suppressed:
                for word_idx in range(start, stop):
                    accepted_by_word[word_idx].append((start, stop, rule.family))
            rule_fields = rule.label, rule.kind, CONFIDENCE[rule.kind]
            detections.append(
                (*rule_fields, start, stop - start, phrase[1:].decode(), suppressed)
            )
        return sorted(detections, key=lambda detection: detection[3])


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)
