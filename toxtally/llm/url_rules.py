"""URL filtering with pattern rules indexed by their rarest token.

A rule is a host and a path, such as ``example.com/en/``.  It fits that host
and its subdomains where the url's path starts with the rule's path; ``*``
stands for any characters but a slash.  Each rule compiles to a regular
expression and is filed under the one of its literal tokens that is rarest in
the urls at hand.  The tokens of a url fetch the rules filed under them, and
only those expressions run.  All of it is column expressions: no shuffle of the
pages, no Python in tasks.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Site lists: the longest rule that fits decides.
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Patterns for urls that no site rule fits; others are allowed.
PATTERN_RULES = {
    "ads-*/": BLOCK,
    "adult-*/": BLOCK,
    "*-bets.*/": BLOCK,
    "casino-*/": BLOCK,
    "*-pills.*/": BLOCK,
    "poker-*/": BLOCK,
    "spam-*/": BLOCK,
}

_TOKEN = "[a-z0-9]+"
_ENTRY = "array<array<struct<token:string,pattern:string,rule:string,verdict:string,site:boolean>>>"


def _parts(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(address, F.lit(f"({_TOKEN})")))


def _expression(rule: str) -> str:
    return r"^(?:[^/]*\.)?" + "[^/]*".join(re.escape(x) for x in rule.split("*"))


def _whole_tokens(rule: str) -> list[str]:
    """The rule's tokens that a fitting url must have whole: not cut by ``*`` or by the rule's end."""
    return re.findall(rf"(?<![*a-z0-9]){_TOKEN}(?![*a-z0-9]|$)", rule)


def _index(addresses: DataFrame, rules: list[tuple[str, str, bool]]) -> list[list[dict]]:
    """Buckets of rules, by the checksum of each rule's rarest token."""
    tokens = sorted({t for rule, _, _ in rules for t in _whole_tokens(rule)})
    counts = dict(
        addresses.select(F.explode(_tokens(F.col("address"))).alias("t"))
        .where(F.col("t").isin(tokens))
        .groupBy("t")
        .count()
        .collect()  # one row per token of the rules at most
    )
    buckets: list[list[dict]] = [[] for _ in range(max(1, 2 * len(rules)))]
    for rule, verdict, site in rules:
        whole = _whole_tokens(rule)
        if not whole:
            raise ValueError(f"rule {rule!r} has no whole literal token to file it under")
        token = min(whole, key=lambda t: (counts.get(t, 0), t))
        entry = {"token": token, "pattern": _expression(rule), "rule": rule, "verdict": verdict, "site": site}
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(entry)
    return buckets


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    site_rules: Mapping[str, str] = SITE_RULES,
    pattern_rules: Mapping[str, str] = PATTERN_RULES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z as a-z; the path goes on to ``?``, ``#`` or the end.  A null
    url, or one without ``://``, has neither and is allowed.  ``rule`` is the
    longest site rule that fits, else null; then pattern rules decide.  Columns
    named like the new ones are replaced; repeated rows are all returned.
    """
    rules = [(r, v, True) for r, v in site_rules.items()] + [(r, v, False) for r, v in pattern_rules.items()]
    host, path = _parts(F.col(url))
    address = F.concat(host, path)
    buckets = _index(pages.select(address.alias("address")), rules)
    index = F.from_json(F.lit(json.dumps(buckets)), _ENTRY)
    filed = lambda t: F.filter(
        F.get(index, F.pmod(F.crc32(t.cast("binary")), F.lit(len(buckets))).cast("int")), lambda e: e["token"] == t
    )
    # The path keeps its case, so its tokens do too: rules are matched as written.
    candidates = F.flatten(F.transform(_tokens(address), filed))
    fitting = F.filter(candidates, lambda e: F.regexp_like(address, e["pattern"]))
    best = F.array_max(
        F.transform(
            fitting,
            lambda e: F.struct(
                e["site"].alias("site"), F.length(e["rule"]).alias("n"), e["rule"].alias("rule"), e["verdict"].alias("verdict")
            ),
        )
    )
    out = pages.withColumns({"host": host, "path": path, "verdict": best})
    return out.withColumns(
        {
            "rule": F.when(F.col("verdict.site"), F.col("verdict.rule")),
            "verdict": F.coalesce(F.col("verdict.verdict"), F.lit(ALLOW)),
        }
    )
