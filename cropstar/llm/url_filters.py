"""Allowing and blocking web pages by their address.

A short hand-written list of rules decides first.  A rule names a host and the
start of a path; it fits that host and all its subdomains, and the longest rule
that fits wins.  Most pages are on hosts that nobody has listed, so the list is
generalised: the addresses that it decides are labelled examples, and FP-growth
finds combinations of address tokens that go along with one verdict.  Rules
below a least support or confidence are dropped, and so are those that a
shorter rule of at least the same confidence covers.  What remains is an inverted index from token to rules; a
rule matches an address when all its tokens have been met, and the most
confident match decides.  Pages without any match are allowed.

Learning uses about ``TRAINING_ADDRESSES`` distinct decided addresses, drawn by
hash, and up to ``TRAINING_TOKENS`` tokens of each; every page is judged with
all its tokens.  Null addresses and those without ``://`` have an empty host
and path and match nothing.  Repeated rows get equal verdicts, further columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import ascii_lower, read_table, stored

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and start of the path.
HOST_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

TRAINING_ADDRESSES = 1_000_000
TRAINING_TOKENS = 12
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
#: The most confident mined rules that are kept.
MAX_RULES = 1000
_DRAWS = 1 << 30


@dataclass(frozen=True)
class TokenRule:
    """Addresses that hold all ``tokens`` get ``verdict``."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def split_address(pages: DataFrame) -> DataFrame:
    """``pages`` as ``page_id, host, path``."""
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.select("page_id", ascii_lower(F.regexp_extract(address, pattern, 1)).alias("host"),
                        F.regexp_extract(address, pattern, 2).alias("path"))


def fitting_rule(rules: list[str]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, or null."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)],
                      F.lit(None).cast("string"))


def address_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``, marked by where they stand."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(F.reverse(labels), words), lambda t: ~t.endswith(":")))


def _draw_examples(decided: DataFrame, count: int) -> DataFrame:
    """About ``count`` distinct decided addresses, or all if there are fewer."""
    found = decided.agg(F.approx_count_distinct(F.struct("host", "path"))).first()[0]
    share = min(1.0, count / max(found, 1))
    drawn = decided.where(F.pmod(F.xxhash64("host", "path"), F.lit(_DRAWS)) < int(share * _DRAWS))
    return drawn.select("host", "path", "verdict").distinct()


def mine_rules(decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               training_addresses: int = TRAINING_ADDRESSES) -> list[TokenRule]:
    """Token rules learned from addresses with a verdict, strongest first.

    ``decided`` has the columns ``host``, ``path`` and ``verdict``.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = stored(_draw_examples(decided, training_addresses).select(F.concat(
        F.slice(address_tokens(), 1, TRAINING_TOKENS), F.array(verdict)).alias("items")), "url_filters/baskets")
    if baskets.isEmpty():
        return []
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.element_at("consequent", 1).startswith("verdict:"))
             .orderBy(F.desc("confidence"), F.size("antecedent"), F.desc("support"), F.sort_array("antecedent"))
             .limit(MAX_RULES).collect())
    rules: list[TokenRule] = []
    for r in found:
        tokens = frozenset(r.antecedent)
        if not any(stronger.tokens <= tokens for stronger in rules):
            rules.append(TokenRule(tokens, r.consequent[0].removeprefix("verdict:"), r.confidence, r.support))
    return rules


def matching_rule(rules: list[TokenRule]) -> Column:
    """The number of the first of ``rules`` whose tokens the address holds, or null."""
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        for token in sorted(rule.tokens):
            index.setdefault(token, []).append(number)
    if not index:
        return F.lit(None).cast("int")
    entries = [F.lit(x) for item in index.items() for x in item]
    sizes = F.lit([len(rule.tokens) for rule in rules])
    met = F.flatten(F.filter(F.transform(address_tokens(), lambda t: F.create_map(*entries)[t]),
                             lambda numbers: numbers.isNotNull()))
    return F.array_min(F.filter(F.array_distinct(met), lambda rule: F.size(
        F.filter(met, lambda other: other == rule)) == sizes[rule]))


def judge_pages(pages: DataFrame, host_rules: dict[str, str] | None = None) -> DataFrame:
    """A verdict for each page: ``page_id, host, path, rule, verdict, learned_rule``.

    ``rule`` is the hand-written rule that decided, ``learned_rule`` the tokens
    of the mined one; both are null where nothing matched.
    """
    host_rules = HOST_RULES if host_rules is None else host_rules
    listed = split_address(pages).withColumn("rule", fitting_rule(list(host_rules)))
    listed = listed.withColumn("verdict", F.coalesce(
        *[F.when(F.col("rule") == rule, verdict) for rule, verdict in host_rules.items()],
        F.lit(None).cast("string")))
    rules = mine_rules(listed.where("verdict is not null"))
    judged = listed.withColumn("_match", F.when(F.col("rule").isNull(), matching_rule(rules)))

    def of_match(values: list[str]) -> Column:
        return F.get(F.lit(values), "_match") if values else F.lit(None).cast("string")

    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", of_match([r.verdict for r in rules]), F.lit(ALLOW)).alias("verdict"),
        of_match([" ".join(sorted(r.tokens)) for r in rules]).alias("learned_rule"))


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
