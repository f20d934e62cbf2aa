"""Judge URLs by host and path rules, then by a weighted vocabulary."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of these in a URL is enough to reject it.
STRICT_TERMS = {
    "any": ("casino", "hentai", "malware", "phishing", "porn", "porno", "viagra", "warez", "xxx"),
    "en": ("camgirls", "crackz", "escort", "escorts", "keygen", "pornography", "sportsbook"),
    "es": ("apuestas", "pornografia", "prostitutas", "tragamonedas", "tragaperras"),
    "fr": ("pornographie", "prostituees"),
    "de": ("pornografie", "spielautomaten", "spielothek", "sportwetten"),
}
# Harmless alone; several different ones together reject a URL.
SOFT_TERMS = {
    "any": ("ads", "bingo", "bonus", "poker", "promo", "sex", "spam", "webcam"),
    "en": ("adult", "bet", "betting", "cheap", "click", "crack", "dating", "farm", "free", "gambling", "loan", "loans", "nude", "pills", "prize", "torrent", "track", "win"),
    "es": ("adultos", "citas", "desnudas", "gana", "gratis", "oferta", "pastillas", "premio", "prestamos", "sexo", "solteras"),
    "fr": ("adultes", "cadeau", "cul", "gagner", "gratuit", "nue", "pilules", "rencontres", "sexe"),
    "de": ("erotik", "gewinn", "gewinnen", "gutschein", "kostenlos", "kredit", "nackt", "pillen", "wetten"),
}
WORD_CHARS = frozenset(string.ascii_lowercase + string.digits)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written ``host/path``, that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        here = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rest))
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def rejected_by_terms(url: Column, strict: Sequence[str], soft: Sequence[str], soft_hits: int) -> Column:
    """Whether a URL has one strict term, or ``soft_hits`` different soft terms.

    All terms are found in one pass by an Aho-Corasick automaton.  A term counts
    only where no letter or digit touches it.
    """

    @F.arrow_udf("boolean")
    def rejected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        finder = ahocorasick.Automaton()
        for term in {*soft, *strict}:
            finder.add_word(term.lower(), (term.lower(), term in strict))
        finder.make_automaton()

        def verdict(url: str | None) -> bool:
            text, found = (url or "").lower(), set()
            for last, (term, is_strict) in finder.iter(text) if len(finder) else ():
                begin = last - len(term)
                if (begin < 0 or text[begin] not in WORD_CHARS) and (last + 1 == len(text) or text[last + 1] not in WORD_CHARS):
                    if is_strict:
                        return True
                    found.add(term)
            return len(found) >= soft_hits

        for urls in batches:
            yield pa.array([verdict(x.as_py()) for x in urls], pa.bool_())

    return rejected(url)


def terms_of(vocabulary: Mapping[str, Sequence[str]]) -> list[str]:
    """The terms of all languages, each once."""
    return sorted({term for terms in vocabulary.values() for term in terms})


def judge_urls(pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (), strict: Mapping[str, Sequence[str]] = STRICT_TERMS,
               soft: Mapping[str, Sequence[str]] = SOFT_TERMS, soft_hits: int = 2) -> DataFrame:
    """Per page: ``host``, ``path``, the ``rule`` that decides (else null) and the ``verdict``, allow or block.

    Where no rule fits, the vocabulary decides: terms by language, all of which are
    looked for in every URL.  Reads ``page_id`` and ``url`` and
    ignores other columns; each input row gives one row.  A null URL, or one
    without ``://``, has an empty host and path and fits no rule.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
    by_terms = F.when(rejected_by_terms(F.col("url"), terms_of(strict), terms_of(soft), soft_hits), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"))
