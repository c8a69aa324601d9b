"""Find secrets in texts with trigram indexes.

Every slice of documents gets an inverted index of the trigrams that the rules
need. From each rule's pattern a Boolean trigram query is derived; postings are
combined to the few documents that can match, and only those meet the pattern.
A rule without mandatory trigrams is run over every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.textbytes import flat, record, slices

#: A trigram query: some member must have all its trigrams in the text. None: any text can match.
Query = list[frozenset[bytes]] | None
MOST_ALTERNATIVES = 64
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and non-overlapping, whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    any_case: bool = False


#: Assigned credentials, cloud access keys and long hexadecimal strings. The last two patterns hold their
#: smallest length themselves: a run that is too short holds no longer one.
GENERAL_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Formats that give themselves away by a fixed beginning: private keys, signed web tokens, keys and tokens of
#: code hosts, chat services, clouds and payment services, and passwords inside addresses.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"(?:ghp_|gho_|ghu_|ghs_|ghr_)[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"(?:sk_live_|rk_live_|sk_test_)[A-Za-z0-9]{16,}"),
    Rule("address", r"://[^\s:/?#@]{1,100}:([^\s:/?#@]{1,100})@", 1, 3),
)
RULES = GENERAL_RULES + PROVIDER_RULES


def trigram_query(pattern: str) -> Query:
    """Which lower-cased trigrams every match of ``pattern`` contains.

    Literal runs are followed through groups, alternatives and optional parts;
    anything else ends a run.
    """
    found = _runs(_parser.parse(pattern), [("",)])
    parts = [frozenset(run[i : i + 3].encode() for run in runs for i in range(len(run) - 2)) for runs in found]
    return None if not all(parts) else sorted(set(parts), key=sorted)


def _runs(nodes, heads: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Literal runs of each way through ``nodes``, continuing the last run of each of ``heads``."""
    for kind, value in nodes:
        if kind is op.LITERAL and value < 128:
            heads = [(*h[:-1], h[-1] + chr(value).lower()) for h in heads]
            continue
        if kind is op.SUBPATTERN:
            longer = _runs(value[-1], heads)
        elif kind is op.BRANCH:
            longer = [h for way in value[1] for h in _runs(way, heads)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            longer = heads + _runs(value[2], heads)
        elif kind is op.MAX_REPEAT and value[0] > 0:
            longer = [(*h, "") for h in _runs(value[2], heads)]
        else:
            longer = [(*h, "") for h in heads]
        heads = longer if len(longer) <= MOST_ALTERNATIVES else [(*h, "") for h in heads]
    return heads


class Postings:
    """Which texts of a slice hold which of the wanted trigrams."""

    def __init__(self, trigrams: list[bytes]):
        self.number = {t: i for i, t in enumerate(trigrams)}
        self.wanted = np.zeros(1 << 24, np.uint8 if len(trigrams) < 255 else np.uint32)
        for t, i in self.number.items():
            self.wanted[int.from_bytes(t, "big")] = i + 1

    def read(self, texts: pa.Array) -> None:
        data, rows = flat(texts)
        low = LOWER[data].astype(np.uint32)
        which = self.wanted[low[:-2] << 16 | low[1:-1] << 8 | low[2:]] if len(low) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(which)
        self.held = np.zeros((len(self.number), len(texts)), bool)
        self.held[which[at].astype(np.int64) - 1, np.searchsorted(rows, at, side="right") - 1] = True

    def candidates(self, query: Query) -> np.ndarray:
        if query is None:
            return np.ones(self.held.shape[1], bool)
        return np.any([np.all(self.held[[self.number[t] for t in part]], axis=0) for part in query], axis=0)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All matches in whole texts: doc_id and spans, an array of (kind, start, end).

    Positions count code points and ends are exclusive. Spans are sorted by start,
    then in the order of the rules. Null and empty texts have none; every row of
    ``docs`` gives one row, repeated ones too.
    """
    rules = tuple(rules)
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for part in q or [] for t in part})

    def run(batches):
        postings = Postings(trigrams)
        patterns = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
        for batch in batches:
            for part in slices(batch):
                yield scan(part, postings, patterns)

    def scan(batch: pa.RecordBatch, postings: Postings, patterns: list[re.Pattern]) -> pa.RecordBatch:
        texts = batch.column("text")
        postings.read(texts)
        spans: list[list] = [[] for _ in range(len(texts))]
        read: dict[int, str] = {}
        for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
            for i in np.flatnonzero(postings.candidates(query)).tolist():
                if i not in read:
                    read[i] = texts[i].as_py() or ""
                spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(read[i]) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
        found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in spans]
        return record(doc_id=batch.column("doc_id"), spans=pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")
