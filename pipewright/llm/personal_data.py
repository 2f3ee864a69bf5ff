"""Personal data in texts: exact patterns, and a learned classifier for other identifiers.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Access tokens and other long identifiers have no sure pattern, so
several weak labelers vote on every candidate: its form (regex), the words
before it (gazetteer) and the signs around it (context). Expectation-maximisation
over the counts of all vote combinations estimates how reliable each labeler
is. Its soft labels train the final classifier on the candidate's features.
Short identifiers are candidates where a word such as "passport" announces them.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pattern may only start where a run of its first characters starts, or where the last match ended (\G). That is
# where a leftmost match starts in any case, and keeps long runs from being searched again from each character. For the
# same reason, quantifiers are possessive where nothing after them could need a character back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
#: What a text must hold for a kind to be searched for.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT_CHARS = 32
RUN_MATCHES = 256

# Words that announce an identifier, and words that announce a harmless one.
PRIVATE_WORDS = "token|secret|password|passwd|pwd|key|apikey|auth|bearer|credential|account|iban|passport|ssn"
HARMLESS_WORDS = "version|commit|revision|isbn|doi|sha|checksum|page|id|url|http|https"

# Short values are candidates only just after a private word: groups such as those of an IBAN, or a run with a digit in
# it, among the first 256 signs, so that a long run isn't searched to its end from each sign. A password needs no digit
# where a colon or an equals sign announces it. The long lookbehinds come last, as they cost most.
_RUN = "[A-Za-z0-9+/_-]"
_SHORT = "[A-Za-z0-9+/_@!#$%^&*~-]"
_AFTER_WORD = rf"(?<=(?<![A-Za-z])(?i:{PRIVATE_WORDS})[\x20:=\x22\x27#]{{1,4}})"
_AFTER_PASSWORD = r"(?<=(?i:password|passwd|pwd)[\x20\x22\x27]{0,2}[:=][\x20\x22\x27]{0,2})"
_GROUP = rf"(?:(?=[A-Z]*+[0-9])[A-Z0-9]{{1,8}}|[A-Z]{{4}})(?!{_RUN})"
#: A long run of identifier characters with a digit in it, or a shorter or grouped value that a private word announces.
CANDIDATE = (rf"(?<!{_RUN})(?:(?=[A-Z]*+[0-9])(?=[A-Z0-9]++\x20[A-Z0-9]){_AFTER_WORD}{_GROUP}(?:\x20{_GROUP})++"
             rf"|(?=[A-Za-z+/_-]*+[0-9]){_RUN}{{16,}}+"
             rf"|(?<=[\x20:=\x22\x27#])(?=[A-Za-z+/_@!#$%^&*~-]{{0,255}}+[0-9]){_AFTER_WORD}{_SHORT}{{4,}}+"
             rf"|(?<=[:=][\x20\x22\x27]{{0,2}}){_AFTER_PASSWORD}{_SHORT}{{4,}}+)")

#: Votes are 1 (private), -1 (harmless) or 0 (none); each labeler is an SQL expression over ``value`` and ``context``.
LABELERS = {
    "form": r"CASE WHEN value RLIKE '^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+/_-]{20,})$' THEN 1 "
            r"WHEN value RLIKE '^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}|[A-Z]{2}[0-9]{2}(?:[\x20]?[A-Z0-9]{4}){2,7}(?:[\x20]?[A-Z0-9]{1,3})?)$' THEN 1 "
            r"WHEN value RLIKE '^[A-Za-z]+[-_/].*[A-Za-z]$' OR value RLIKE '[/].*[/]' THEN -1 ELSE 0 END",
    "gazetteer": rf"CASE WHEN lower(context) RLIKE '(?:^|[^a-z])(?:{PRIVATE_WORDS})[^a-z]*$' THEN 1 "
                 rf"WHEN lower(context) RLIKE '(?:^|[^a-z])(?:{HARMLESS_WORDS})[^a-z]*$' THEN -1 ELSE 0 END",
    "context": r"CASE WHEN context RLIKE '[=:][\\x20]*[\\x22\\x27]?$' THEN 1 WHEN context RLIKE '[A-Za-z,.][\\x20]$' THEN -1 ELSE 0 END",
    "digits": r"CASE WHEN length(regexp_replace(value, '[^0-9]', '')) * 4 >= length(value) AND value RLIKE '[A-Za-z]' THEN 1 "
              r"WHEN length(regexp_replace(value, '[^0-9]', '')) * 10 < length(value) THEN -1 ELSE 0 END",
}
#: Features of the final classifier, each with few values.
FEATURES = {**LABELERS, "size": "least(floor(length(value) / 8), 8)", "cases": "CAST(value RLIKE '[a-z]' AS int) + 2 * CAST(value RLIKE '[A-Z]' AS int)"}


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: ``value``, ``start`` and ``end`` in characters, and the ``context`` before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(values.alias("value"), gaps.alias("gap"))  # the last gap has no value
    none = F.array().cast("array<struct<value:string,start:int,end:int,context:string>>")

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        one = F.struct(pair["value"].alias("value"), first.alias("start"), last.alias("end"),
                       F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("context"))
        after = F.struct(last.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))
        return F.when(pair["value"].isNull(), state).otherwise(after)

    def collect(every: Column) -> Column:
        """Adding to an array copies it, so matches are gathered in short runs first."""
        def run(state: Column, number: Column) -> Column:
            own = F.slice(every, number * RUN_MATCHES + 1, F.lit(RUN_MATCHES))
            return F.aggregate(own, F.struct(state["at"].alias("at"), none.alias("found")), step,
                               lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], s["found"]).alias("found")))

        runs = F.sequence(F.lit(0), ((F.size(every) - 1) / RUN_MATCHES).cast("int"))
        return F.aggregate(runs, F.struct(F.lit(0).alias("at"), none.alias("found")), run, lambda state: state["found"])

    return F.transform(F.array(pairs), collect)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _base_spans(text: Column, kind: str) -> Column:
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _VALID[kind](m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    there = text.rlike(r"[0-9][0-9\x20-]{11}") if kind == "card" else F.contains(text, F.lit(_HINTS[kind]))
    return F.when(there, spans).otherwise(none)


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9]|(?i:password|passwd|pwd)"), _matches(text, CANDIDATE))


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes over the features of a candidate: a log-odds for each value, and one to start from."""

    bias: float
    weights: dict[str, dict[int, float]]
    reliability: dict[str, float]

    def log_odds(self) -> str:
        """The classifier as an SQL expression over ``value`` and ``context``."""
        parts = [f"{self.bias:.6f}D"]
        for name, by_value in self.weights.items():
            cases = " ".join(f"WHEN {v} THEN {w:.6f}D" for v, w in sorted(by_value.items()))
            parts.append(f"CASE {FEATURES[name]} {cases} ELSE 0D END" if cases else "0D")
        return " + ".join(parts)


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[dict[tuple[int, ...], float], list[float]]:
    """Expectation-maximisation over vote combinations and their counts.

    Returns the probability of being private for each combination, and each
    labeler's estimated accuracy where it votes. Labelers start as mostly right.
    """
    n = len(next(iter(counts), ()))
    # Chance of each vote given the true class.
    chance = [{c: {v: 0.6 if v == c else 0.3 if v == 0 else 0.1 for v in (-1, 0, 1)} for c in (-1, 1)} for _ in range(n)]
    prior, posterior = 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = math.log(prior), math.log(1 - prior)
            for k, v in enumerate(votes):
                yes += math.log(chance[k][1][v])
                no += math.log(chance[k][-1][v])
            posterior[votes] = 1 / (1 + math.exp(min(700, no - yes)))
        total = sum(counts.values())
        mass = {1: sum(posterior[v] * c for v, c in counts.items())}
        mass[-1] = total - mass[1]
        prior = min(0.99, max(0.01, (mass[1] + 1) / (total + 2)))
        for k in range(n):
            for c in (-1, 1):
                for v in (-1, 0, 1):
                    seen = sum((posterior[x] if c == 1 else 1 - posterior[x]) * m for x, m in counts.items() if x[k] == v)
                    # Pseudo-counts keep a labeler on the side of its vote when there is little to learn from.
                    chance[k][c][v] = (seen + (6 if v == c else 3 if v == 0 else 1)) / (mass[c] + 10)
    right = [0.5 * (q[1][1] / (q[1][1] + q[1][-1]) + q[-1][-1] / (q[-1][-1] + q[-1][1])) for q in chance]
    return posterior, right


def train(documents: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Fit on all candidates of all texts; only counts of feature combinations, at most a few thousand, reach the driver."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = documents.select(F.explode(_candidates(text)).alias("m")).select("m.value", "m.context")
    names = list(FEATURES)
    rows = found.select(*(F.expr(FEATURES[k]).cast("int").alias(k) for k in names)).groupBy(*names).agg(F.count("*").alias("n")).collect()
    votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = tuple(r[k] for k in LABELERS)
        votes[key] = votes.get(key, 0) + r["n"]
    posterior, right = fit_votes(votes)
    mass = [1.0, 1.0]
    by_value: dict[str, dict[int, list[float]]] = {k: {} for k in names}
    for r in rows:
        p = posterior[tuple(r[k] for k in LABELERS)]
        mass[1] += p * r["n"]
        mass[0] += (1 - p) * r["n"]
        for k in names:
            seen = by_value[k].setdefault(r[k], [0.5, 0.5])
            seen[1] += p * r["n"]
            seen[0] += (1 - p) * r["n"]
    weights = {k: {v: math.log(a[1] / mass[1]) - math.log(a[0] / mass[0]) for v, a in seen.items()} for k, seen in by_value.items()}
    return SpanClassifier(math.log(mass[1] / mass[0]), weights, dict(zip(LABELERS, right)))


def find_personal_data(documents: DataFrame, model: SpanClassifier, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: an array of ``kind``, ``start``, ``end`` in characters, ordered by kind and start.

    Base kinds are matched leftmost and without overlap, each on its own; the
    classifier adds spans of kind ``secret`` that touch no base span. A null or
    empty text has none. All columns and repeated rows stay; an existing
    ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = F.concat(*(_base_spans(text, kind) for kind in PATTERNS))
    odds = model.log_odds()
    # The classifier is SQL over two names, so it is put where the lambda's fields have those names.
    scored = F.expr(f"filter(`candidates?`, m -> {_on_fields(odds, 'm')} > 0)")
    private = F.transform(scored, lambda m: F.struct(F.lit("secret").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    alone = F.filter(private, lambda s: ~F.exists(F.col("base?"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return documents.withColumns({"base?": base, "candidates?": _candidates(text)}).withColumn(
        spans_col, F.concat("base?", F.coalesce(alone, F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    ).drop("base?", "candidates?")


def _on_fields(expression: str, row: str) -> str:
    """The expression with ``value`` and ``context`` taken from a struct."""
    return expression.replace("(value", f"({row}.value").replace(" value", f" {row}.value").replace("(context", f"({row}.context").replace(" context", f" {row}.context")


def redact(found: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace each span by its kind in brackets and drop ``spans_col``; where spans overlap, the first one counts."""
    order = F.array_sort(F.transform(F.col(spans_col), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        parts = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), parts.alias("parts"))).otherwise(state)

    done = F.aggregate(order, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.lit(2**31 - 1))))
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, done).otherwise(text)).drop(spans_col)
