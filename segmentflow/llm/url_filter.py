"""Filter web pages by their address: host rules first, then a weighted vocabulary.

The vocabulary has strict terms, one of which is enough to reject a page, and
soft terms, which reject it only when several different ones occur. An
Aho-Corasick automaton finds all terms in one pass over the address, however
many terms there are; a hit counts only where no letter touches it, so that
"sex" does not match "Essex".
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.llm.batches import map_rows

#: Terms that reject a page on their own.
STRICT_TERMS = ("casino", "escort", "hentai", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that reject a page only together with others.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "bonus", "cheap", "click", "dating", "deal", "discount", "free",
    "jackpot", "loan", "loans", "pill", "pills", "poker", "prize", "promo", "slots", "track", "win",
)
#: (host, path, verdict): a rule holds for the host and its subdomains, for paths that start with its own.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=8)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """Automaton over all terms; its values are (term, is strict)."""
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def split_address(url: str | None) -> tuple[str, str]:
    """(host, path) of an address; both empty without a ``://``."""
    parts = ADDRESS.search(url or "")
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


def matching_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits, looked up by each parent domain of ``host``."""
    best = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = (host + start, verdict)
        host = host.partition(".")[2]
    return best


def term_hits(text: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """(strict hits, different soft terms) in ``text`` that no letter touches."""
    strict, soft = 0, set()
    for last, (term, is_strict) in terms.iter(text):
        first = last - len(term) + 1
        if first and text[first - 1].isalpha() or text[last + 1 : last + 2].isalpha():
            continue
        if is_strict:
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)


def filter_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
    rules: tuple[tuple[str, str, str], ...] = HOST_RULES,
) -> DataFrame:
    """Judge every page: id, host, path, rule, verdict, strict_hits, soft_hits.

    The longest matching rule decides; without one, the vocabulary does: block
    on one strict hit or ``soft_limit`` different soft terms anywhere in the
    address, query and fragment included. An address without ``://`` has an empty
    host and path, so only the vocabulary judges it; a null one is allowed. Repeated rows are judged alike, each by itself; other columns of
    ``pages`` are ignored.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, start, verdict in rules:
        by_host.setdefault(host, []).append((start, verdict))

    def judge(page, url):
        host, path = split_address(url)
        hits = term_hits((url or "").translate(LOWER), automaton(strict, soft))
        rule, verdict = matching_rule(host, path, by_host) or (
            None, "block" if hits[0] or hits[1] >= soft_limit else "allow"
        )
        return page, host, path, rule, verdict, *hits

    kind = pages.schema[id_column].dataType.simpleString()
    return map_rows(
        pages,
        {"id": F.col(id_column), "url": F.col(url_column).cast("string")},
        judge,
        f"{id_column} {kind}, host string, path string, rule string, verdict string, strict_hits int, soft_hits int",
    )
