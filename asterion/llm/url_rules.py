"""Judge urls by host and path rules, trying only rules whose rarest word the url holds.

Every rule is filed under its rarest literal word, counted over the words of all rules.
The words of a url fetch the rules filed under them, and only those run their regular
expression; the longest rule that fits decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_WORD = re.compile(r"[^./?#&=:_-]+")


@dataclass(frozen=True)
class Rule:
    """Covers ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """One for the whole host of a url, one for the start of its path."""
        return re.compile(rf"(?:.*\.)?{re.escape(self.host)}", re.DOTALL), re.compile(re.escape(self.path))


DEFAULT_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


class RuleIndex:
    """Rules by their rarest word."""

    def __init__(self, rules: tuple[Rule, ...]):
        # The last word of a path may go on in the url, so it can't be looked up whole.
        words = {r: _WORD.findall(r.host) + _WORD.findall(r.path)[: None if r.path.endswith("/") else -1] for r in rules}
        counts = Counter(w for found in words.values() for w in set(found))
        self.filed: dict[str, list[tuple[re.Pattern, re.Pattern, Rule]]] = defaultdict(list)
        for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
            rarest = min(words[rule], key=lambda w: (counts[w], -len(w), w))
            self.filed[rarest].append((*rule.patterns, rule))

    def best(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones the first in text order."""
        words = {*_WORD.findall(host), *_WORD.findall(path)} & self.filed.keys()
        fits = (next((r for h, p, r in self.filed[w] if h.fullmatch(host) and p.match(path)), None) for w in words)
        return min((r for r in fits if r), key=lambda r: (-len(r.text), r.text), default=None)


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = DEFAULT_RULES, default: str = ALLOW
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A url that no rule fits gets the ``default`` verdict and a null ``rule``. A null url, or
    one without ``://``, has an empty host and path, and so fits no rule. Repeated rows are
    judged each for itself; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    parts = urls.select("page_id", rest.alias("rest"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    path = F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = parts.select("page_id", F.translate(host, upper, lower).alias("host"), path.alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules)
        for batch in batches:
            best = [index.best(h, p) for h, p in zip(batch[1].to_pylist(), batch[2].to_pylist(), strict=True)]
            rule = pa.array([r and r.text for r in best], pa.string())
            verdict = pa.array([r.verdict if r else default for r in best], pa.string())
            yield pa.record_batch([*batch.columns, rule, verdict], names=["page_id", "host", "path", "rule", "verdict"])

    return found.mapInArrow(judge, f"page_id {found.schema[0].dataType.simpleString()}, host string, path string, rule string, verdict string")
