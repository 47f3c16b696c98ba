"""Finding and redacting personal data with candidates and boosted trees.

Certain formats are taken as they are: e-mail addresses, IPv4 addresses,
payment cards that pass the Luhn check, and phone numbers with a country
code.  Beside them a generator proposes every group of digits that could be
a phone number written without its country code.  Gradient-boosted trees
judge these candidates by format and context.  They learn from the corpus
itself: a candidate inside a certain phone number is an example of one.
Counterexamples are candidates that can't be one: dates, years, too few
digits, or parts of another kind's certain span.  All others are what is to
be judged, so they are no examples of either.  The features do not show the
country code.  The threshold is the lowest one at which the wanted share of
what is selected is right on examples kept out of training.

Everything runs as column expressions within a document's row; the trained
trees become nested conditions.  Positions are code points, end exclusive.
Null text counts as empty and has no spans; rows that repeat are searched
each; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, stored, text_of

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: A match starts where a run of its first characters starts or the last
#: match ended, which finds the same as trying every character, in linear
#: time.  Possessive quantifiers keep long runs off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Two to five groups of digits, as a phone number without its country code.
CANDIDATE = (r"(?<![0-9A-Za-z.+-])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]{1,2}[0-9]{2,4}){1,4}(?![0-9A-Za-z]|[.-][0-9])")
_YEAR = "(?:1[5-9]|20)[0-9]{2}"
#: Candidates that are dates or years, or have fewer digits than a phone number.
NO_PHONE = (rf"^(?:{_YEAR}[.-][0-9]{{2}}[.-][0-9]{{2}}\b|[0-9]{{2}}[.-][0-9]{{2}}[.-]{_YEAR}\b"
            rf"|{_YEAR}(?:[\x20.-]+{_YEAR})*$|(?:[^0-9]*[0-9]){{1,6}}$)")
#: A country code at the end of what stands before a candidate.
COUNTRY_CODE = r"\+[0-9]{1,3}[\x20.-]*$"
CONTEXT_CHARS = 24
#: Matches gathered before a new block starts.
BLOCK = 128
#: Share of selected candidates that must be right on unseen ones.
PRECISION = 0.98
FEATURES = ["length", "digits", "groups", "first", "last", "brackets", "dots", "dashes", "spaces",
            "letter_before", "letter_after", "named"]


def _located(text: Column, pattern: str, with_context: bool = False,
             is_valid: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """``start, end, match`` of the leftmost matches that do not overlap and are valid.

    Appending copies an array, so matches are gathered in blocks, which keeps
    the work nearly linear in texts with very many of them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        fields = [start.alias("start"), end.alias("end"), pair["match"].alias("match")]
        if with_context:
            fields += [F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"), pair["after"].alias("after")]
        item, full = F.struct(*fields), F.size(state["found"]) >= BLOCK
        valid = is_valid(pair["match"])
        return F.struct(
            end.alias("at"),
            F.when(valid & full, F.array(item)).when(valid, F.array_append(state["found"], item))
            .otherwise(state["found"]).alias("found"),
            F.when(valid & full, F.array_append(state["blocks"], state["found"]))
            .otherwise(state["blocks"]).alias("blocks"))

    columns = {"match": matches, "gap": between}
    if with_context:
        columns["after"] = F.transform(F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0))),
                                       lambda g: F.left(g, F.lit(1)))
    pairs = F.filter(F.arrays_zip(*[c.alias(n) for n, c in columns.items()]), lambda p: p["match"].isNotNull())
    item = f"struct<start:int,end:int,match:string{',before:string,after:string' if with_context else ''}>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("found"),
                     F.array().cast(f"array<array<{item}>>").alias("blocks"))
    return F.aggregate(pairs, start, add, lambda s: F.flatten(F.array_append(s["blocks"], s["found"])))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check (every second one from the right doubles)."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    n = F.char_length(_digits(match))
    return n.between(16, 19) & _luhn(_digits(match)) if kind == "card" else n.between(8, 15)


def _certain(kind: str, text: Column) -> Column:
    """``kind, start, end`` of the certain spans of one kind."""
    found = _located(text, PATTERNS[kind], is_valid=lambda match: _is_valid(kind, match))
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))
    has_any = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" \
        else text.rlike(r"[0-9]\.[0-9]" if kind == "ip" else r"[0-9][\x20-]?[0-9]")
    return F.when(has_any, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def _described(candidate: Column) -> Column:
    """Position and features of a candidate."""
    match, before = candidate["match"], F.regexp_replace(candidate["before"], COUNTRY_CODE, "")

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern)).cast("double")

    features = {
        "length": F.char_length(match).cast("double"), "digits": count("[0-9]"), "groups": count("[0-9]+"),
        "first": F.char_length(F.regexp_extract(match, "[0-9]+", 0)).cast("double"),
        "last": F.char_length(F.regexp_extract(match, "[0-9]+$", 0)).cast("double"),
        "brackets": count(r"\("), "dots": count(r"\."), "dashes": count("-"), "spaces": count(r"\x20"),
        "letter_before": before.rlike(r"[A-Za-z]\W?$").cast("double"),
        "letter_after": candidate["after"].rlike("[A-Za-z]").cast("double"),
        "named": before.rlike(r"(?i)\b(?:tel|phone|call|mobile|fax)").cast("double"),
    }
    return F.struct(candidate["start"], candidate["end"], match.rlike(NO_PHONE).alias("no_phone"), *[features[f].alias(f) for f in FEATURES])


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row, spans, candidates``: certain spans, and digit groups with their features.

    ``row`` is the input row with all its columns.
    """
    text = F.col("text")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    found = docs.select("doc_id", text_of().alias("text"), row).select(
        "doc_id", "text", "row", F.concat(*[_certain(k, text) for k in KINDS]).alias("spans"),
        F.when(text.rlike(r"[0-9]{2}\)?[\x20.-]{1,2}[0-9]{2}"), _located(text, CANDIDATE, True)).alias("candidates"))
    return found.withColumn("candidates", F.transform("candidates", _described))


def _tree(node, fields: Column) -> Column:
    """A trained tree as nested conditions over the candidate's features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(fields[FEATURES[split.featureIndex()]] <= split.threshold(),
                  _tree(node.leftChild(), fields)).otherwise(_tree(node.rightChild(), fields))


class CandidateModel:
    """Boosted trees over candidates and the score from which one is selected."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self._trees, self._weights, self.threshold = trees, weights, threshold

    def score(self, fields: Column) -> Column:
        return reduce(Column.__add__, [F.lit(w) * _tree(t, fields) for t, w in zip(self._trees, self._weights)],
                      F.lit(0.0))


def labelled_examples(found: DataFrame) -> DataFrame:
    """``label, unseen``, the features and ``n``: how many candidates of the corpus are such an example.

    Every candidate with a label counts.  A quarter is kept out of training (``unseen``).
    """
    def labelled(c: Column) -> Column:
        inside = F.exists("spans", lambda s: (s["kind"] == "phone") & (s["start"] <= c["start"]) & (s["end"] >= c["end"]))
        other = F.exists("spans", lambda s: (s["kind"] != "phone") & (s["start"] < c["end"]) & (s["end"] > c["start"]))
        return F.struct(F.when(inside, 1.0).when(c["no_phone"] | other, 0.0).alias("label"),
                        c["start"].alias("start"), *[c[f].alias(f) for f in FEATURES])

    # Labelled inside the row: taken apart, each candidate would carry all spans of its text.
    return (found.filter("size(candidates) > 0")
            .select("doc_id", F.explode(F.transform("candidates", labelled)).alias("c"))
            .select("c.*", (F.xxhash64("doc_id", "c.start") % 4 == 0).alias("unseen"))
            .filter("label is not null")
            .groupBy("label", "unseen", *FEATURES).agg(F.count(F.lit(1)).alias("n")))


def train(found: DataFrame) -> CandidateModel | None:
    """Train on all examples, equal ones weighted by their number; None if there is nothing to learn."""
    examples = stored(labelled_examples(found), "personal_data/examples")
    kinds = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(kinds.get(0.0, 0), kinds.get(1.0, 0)) < 10:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    fitted = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=3, weightCol="n").fit(rows.filter("not unseen"))
    model = CandidateModel([t._java_obj.rootNode() for t in fitted.trees], list(fitted.treeWeights), float("inf"))
    fields = F.struct(*FEATURES)
    # Scores take few values, one for each combination of leaves.
    unseen = examples.filter("unseen").groupBy(F.round(model.score(fields), 6).alias("score")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    right = n = 0
    for r in unseen:
        right, n = right + r["right"], n + r["n"]
        if right >= PRECISION * n:
            model.threshold = r["score"] - 1e-6
    return model


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row, certain, spans``: the last two are arrays of ``kind, start, end``.

    ``certain`` holds the spans of certain formats, by kind and start;
    ``spans`` also holds the selected candidates that lie outside of them.
    """
    found = find_candidates(docs)
    model = train(found)
    added = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if model is not None:
        chosen = F.filter(F.coalesce("candidates", F.array()), lambda c: ~c["no_phone"] & (model.score(c) >= model.threshold) & ~F.exists(
            "spans", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
        added = F.transform(chosen, lambda c: F.struct(F.lit("phone").alias("kind"), c["start"], c["end"]))
    ordered = F.array_sort(F.concat("spans", added), lambda a, b: F.when(
        _rank(a) < _rank(b), -1).when(_rank(a) > _rank(b), 1).otherwise(a["start"] - b["start"]))
    return found.select("doc_id", "text", "row", F.col("spans").alias("certain"), ordered.alias("spans"))


def _rank(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge."""
    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                            .otherwise(b["end"] - a["end"]))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]
        mark = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["parts"]).otherwise(F.array_append(state["parts"], mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_start, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` by its kind, such as ``[EMAIL]``.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    """
    found = find_personal_data(docs)
    clean = F.when(F.col("row.text").isNotNull(), redacted(F.col("text"), F.col("spans")))
    found = found.select("row", clean.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _equals(kind: str):
    return lambda value: value == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, _equals(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
