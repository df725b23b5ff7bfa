"""Finding and masking personal data with generated candidates and boosted trees.

Generators propose spans that look like an e-mail address, an IP address, a payment card
or a phone number.  Those that meet the full rules of their kind (``base`` spans) are
always personal data.  Looser forms are too, if boosted trees say so: they learn by format and
context from base spans rewritten into the looser forms, against what the texts hold in
such forms anyway.  All work on texts is built-in column expressions, and its time grows with
their length.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents, stored

KINDS = ("email", "ip", "card", "phone")

# The rule patterns, written so that a failed attempt is not repeated from within the same run of characters.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser forms that only the trees can accept: spelled-out addresses and numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])",
}

# What else may hold such a form inside; a looser match does not begin within one of these.
TAKEN = {"email": RULES["email"], "phone": "|".join([RULES["phone"], RULES["ip"], r"[0-9](?:[\x20-]?[0-9]){12,}+"])}

FEATURES = ("kind", "length", "digits", "letters", "dots", "marks", "groups", "before", "after", "near_digits")
# ``twin``: the features that a base span would have in the looser form of its kind.
SPAN = "struct<kind:int,start:int,end:int,base:boolean,features:array<double>,twin:array<double>>"

# Matches that are gathered at once; gathering copies what is there, so that many at once would take long.
AT_ONCE = 500


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, start: Column, step, kind: str) -> Column:
    """Goes through an array with a position at hand and gathers what ``step`` finds.

    ``step`` takes the position (an int, at first ``start``) and an item and returns the next position
    and an array of ``kind``.
    """
    nothing = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        at, found = step(state["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(state["found"], found).alias("found"))

    def block(items: Column, done: Column, number: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), nothing.alias("found"))
        return F.concat(done, F.array(F.aggregate(F.slice(items, number * AT_ONCE + 1, AT_ONCE), begin, one)))

    def blocks(items: Column) -> Column:
        first = F.array(F.struct(start.cast("int").alias("at"), nothing.alias("found")))
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / AT_ONCE).cast("int"))
        return F.flatten(F.aggregate(numbers, first, lambda done, number: block(items, done, number))["found"])

    return _named(items, blocks)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _meets_rule(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")).between(1, 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _features(kind: str, value: Column, before: Column, after: Column) -> Column:
    """What a span looks like, with the text before it and after it up to the next matches."""

    def count(pattern: str, of: Column = value) -> Column:
        return F.regexp_count(of, F.lit(pattern))

    before, after = F.right(before, F.lit(20)), F.left(after, F.lit(20))
    return F.array(
        *[
            x.cast("double")
            for x in (
                F.lit(KINDS.index(kind)),
                F.length(value),
                count("[0-9]"),
                count("[A-Za-z]"),
                count(r"\."),
                count(r"[^A-Za-z0-9.]"),
                count("[0-9]+"),
                count(r"[A-Za-z0-9=\"]$", before),
                count(r"^[A-Za-z0-9\"]", after),
                count("[0-9]", before) + count("[0-9]", after),
            )
        ]
    )


def _loosened(kind: str, value: Column) -> Column:
    """A base span in the looser form of its kind, null if there is none; addresses are spelled in several ways."""
    if kind == "phone":
        local = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]?(?=[(0-9])", "")
        return F.when(local.rlike(f"^(?:{LOOSE['phone']})$"), local)
    if kind == "email":
        way = F.pmod(F.crc32(value.cast("binary")), F.lit(4))
        at = F.when(way == 0, " (at) ").when(way == 1, "(at)").when(way == 2, " [at] ").otherwise("[at]")
        dot = F.when(way == 0, " (dot) ").when(way == 1, ".").when(way == 2, " [dot] ").otherwise(".")
        return F.concat(F.split_part(value, F.lit("@"), F.lit(1)), at, F.replace(F.split_part(value, F.lit("@"), F.lit(2)), F.lit("."), dot))
    return F.lit(None).cast("string")


def _found(text: Column, kind: str, ruled: bool) -> Column:
    """The spans of a kind, by their rule or else in looser form, with their code-point positions."""
    pattern = RULES[kind] if ruled else f"(?:{TAKEN[kind]})|(?:{LOOSE[kind]})"

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        value, start = piece["value"], at + F.length(piece["gap"])
        end = start + F.coalesce(F.length(value), F.lit(0))
        loosened = _loosened(kind, value) if ruled else F.lit(None).cast("string")
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.lit(ruled).alias("base"),
            _features(kind, value, piece["gap"], piece["next"]).alias("features"),
            F.when(loosened.isNotNull(), _features(kind, loosened, piece["gap"], piece["next"])).alias("twin"),
        ).cast(SPAN)
        fits = _meets_rule(kind, value) if ruled else value.rlike(f"^(?:{LOOSE[kind]})$")
        return end, F.when(value.isNotNull() & fits, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    def walked(values: Column) -> Column:
        # What lies between the matches gives their positions.
        def pieces(gaps: Column) -> Column:
            following = F.slice(gaps, 2, F.size(gaps))
            return F.arrays_zip(gaps.alias("gap"), values.alias("value"), following.alias("next"))

        found = _walk(_named(F.split(text, pattern, -1), pieces), F.lit(0), step, SPAN)
        return F.when(F.size(values) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))

    return _named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), walked)


def candidates(text: Column | str) -> Column:
    """All proposed spans of a text: base spans by kind and start, then looser forms; none for a null or empty text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*[_found(text, kind, True) for kind in KINDS], *[_found(text, kind, False) for kind in LOOSE])


def _tree_score(model: GBTClassificationModel, features: Column) -> Column:
    """The boosted trees as one column expression."""
    lines = [x.strip() for x in model.toDebugString.splitlines()]
    total, weight, at = F.lit(0.0), 0.0, 0

    def branch() -> Column:
        nonlocal at
        line = lines[at]
        at += 1
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        yes = branch()
        at += 1  # the matching Else
        return F.when(features[int(feature)] <= float(limit), yes).otherwise(branch())

    while at < len(lines):
        tree = re.match(r"Tree \d+ \(weight (\S+)\)", lines[at])
        at += 1
        if tree:
            weight = float(tree.group(1))
            total = total + weight * branch()
    return total


class SpanSelector:
    """Chooses spans: those that meet the rules, and others whose tree score reaches their kind's threshold."""

    def __init__(self, model: GBTClassificationModel | None, thresholds: dict[int, float]):
        self.model, self.thresholds = model, thresholds

    def select(self, spans: Column) -> Column:
        """The chosen spans of a text; looser ones that meet a base span are left out."""
        if not self.thresholds:
            return F.filter(spans, lambda s: s["base"])

        def accepted(s: Column) -> Column:
            limit = F.lit(None).cast("double")
            for kind, value in self.thresholds.items():
                limit = F.when(s["kind"] == kind, value).otherwise(limit)
            return s["base"] | F.coalesce(_tree_score(self.model, s["features"]) >= limit, F.lit(False))

        def base_ends(at: Column, s: Column) -> tuple[Column, Column]:
            """Each span with the end of the base spans before it."""
            seen = F.array(F.struct(s["span"].alias("span"), at.alias("taken")))
            return F.when(s["span"]["base"], F.greatest(at, s["span"]["end"])).otherwise(at), seen

        def apart(ends: Column) -> Column:
            def free(x: Column, i: Column) -> Column:
                later = F.get(ends, i + 1)["span"]
                clear = (x["taken"] <= x["span"]["start"]) & F.coalesce(~later["base"] | (later["start"] >= x["span"]["end"]), F.lit(True))
                return x["span"]["base"] | clear

            return F.transform(F.filter(ends, free), lambda x: x["span"])

        by_start = F.array_sort(F.transform(F.filter(spans, accepted), lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
        return _named(_walk(by_start, F.lit(0), base_ends, f"struct<span:{SPAN},taken:int>"), apart)


def fit_selector(
    spans: DataFrame, max_spans: int = 20_000, precision: float = 0.75, trees: int = 8, depth: int = 3
) -> SpanSelector:
    """Fits the trees to at most ``max_spans`` spans (column ``spans``), chosen by a hash.

    Base spans rewritten into the looser form of their kind are the positive examples, spans
    that the texts hold in such forms the others.  All spans together then set each kind's
    threshold: the lowest score from which rewritten spans are ``precision`` of all.  So a form that the
    texts are full of, as tables of numbers are of what looks like phone numbers, is not accepted.
    Without examples of both sorts the rules decide alone.
    """
    each = spans.select(F.explode("spans").alias("s")).where("s.twin IS NOT NULL OR NOT s.base").select(
        F.col("s.base").cast("double").alias("label"), "s.kind", F.coalesce("s.twin", "s.features").alias("features"), "s.start"
    )
    names = [f"f{i}" for i in range(len(FEATURES))]
    each = stored(each.withColumn("pick", F.xxhash64("features", "start")), "personal-data-examples")
    fit = stored(each.orderBy("pick", "kind", "label").limit(max_spans), "personal-data-sample").select(
        "label", *[F.col("features")[i].alias(n) for i, n in enumerate(names)]
    )
    if fit.select("label").distinct().count() < 2:
        return SpanSelector(None, {})
    vectors = VectorAssembler(inputCols=names, outputCol="vector")
    model = GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=depth, seed=7).fit(vectors.transform(fit).coalesce(1))
    scored = each.select("kind", "label", _tree_score(model, F.col("features")).alias("score"))
    thresholds = {}
    # The trees give few different scores, however many spans there are.
    by_score = scored.groupBy("kind", "score").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    rows = sorted(by_score.collect(), key=lambda r: (r["kind"], -r["score"]))
    for kind in range(len(KINDS)):
        good = n = 0
        for r in (r for r in rows if r["kind"] == kind):
            good, n = good + r["good"], n + r["n"]
            if good >= precision * n:
                thresholds[kind] = r["score"]
    return SpanSelector(model, thresholds)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind and start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Documents with every selected span replaced by its kind in angle brackets; null texts stay null.

    Overlapping spans are masked once, from the first one's start, under its kind.
    """
    proposed = stored(docs.select(candidates(text_col).alias("spans")).where(F.size("spans") > 0), "personal-data-spans")
    selector = fit_selector(proposed, **options)
    text = F.col(text_col)
    places = F.transform(selector.select(candidates(text_col)), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    # One more, of no kind and no length, stands at the end of the text.
    places = F.array_append(F.array_sort(places), F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(-1).alias("kind")))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def piece(at: Column, s: Column) -> tuple[Column, Column]:
        """The text before a span, and the span's mask unless an earlier one covers its start."""
        shown = (s["start"] >= at) & (s["kind"] >= 0)
        mask = F.when(shown, F.get(names, F.greatest(s["kind"], F.lit(0)))).otherwise("")
        return F.greatest(at, s["end"]), F.array(F.struct(at.alias("start"), F.greatest(at, s["start"]).alias("end"), mask.alias("mask")))

    def written(pieces: Column) -> Column:
        # Finding a place takes as long as the text before it, so pieces are cut from parts of the text.
        def part(number: Column) -> Column:
            return _named(F.slice(pieces, number * AT_ONCE + 1, AT_ONCE), cut)

        def cut(some: Column) -> Column:
            first = some[0]["start"]
            here = F.substring(text, first + 1, F.element_at(some, -1)["end"] - first)
            whole = lambda here: F.transform(
                some, lambda x: F.concat(F.substring(here, x["start"] - first + 1, x["end"] - x["start"]), x["mask"])
            )
            return F.array_join(_named(here, whole), "")

        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / AT_ONCE).cast("int"))
        return F.array_join(F.transform(numbers, part), "")

    pieces = _walk(places, F.lit(0), piece, "struct<start:int,end:int,mask:string>")
    return docs.withColumn(text_col, F.when(text.isNotNull(), _named(pieces, written)))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rule-based personal data in every document, a digest of their places and all selected spans."""
    found = stored(documents(spark, root).select("doc_id", candidates("text").alias("spans")), "personal-data-spans")
    selector = fit_selector(found)
    base = F.filter("spans", lambda s: s["base"])

    def number(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(selector.select(F.col("spans"))).alias("spans"),
    )
