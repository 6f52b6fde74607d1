"""Secrets in text, found by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over the trigrams that any match must
hold. The index lists, for each such trigram, the documents that hold it; intersecting these
lists leaves the candidates whose text is searched. A rule without mandatory trigrams searches
every text. Everything runs in Spark's own expressions.
"""

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

with warnings.catch_warnings():
    warnings.simplefilter("ignore", DeprecationWarning)
    import sre_parse


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
)
ACCESS = Rule("access", "AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", "[0-9a-f]+", 0, 24)
# The key goes on to its end marker. Without one before the next marker it is what follows in
# base64: long runs, and shorter ones that are padded or end a line, with white space, escapes or
# quoting between. Possessive repeats keep the search linear and off the stack.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:[\s\"'>,#*+]|\\[nrt])*+(?:Proc-Type|DEK-Info):\x20*+[^\s\\\"']++)*+"
    r"(?:(?:[\s\"'>,#*+]|\\[nrt])++(?:[A-Za-z0-9+/]{32,}+=*+"
    r"|[A-Za-z0-9+/]++(?:=++(?!\w)|(?=[\x20\t]*+(?:[\r\n\\\"']|\Z)))))*+)?+",
)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

GAP = "\0"
MOST_SPELLINGS = 64
BLOCK = 1024


def spellings(pattern: str) -> set[str]:
    """The lower-case texts a match can consist of, with a gap for each part not spelled out."""

    def join(parts: list[set[str]]) -> set[str]:
        out = {""}
        for part in parts:
            out = {a + b for a in out for b in part}
            if len(out) > MOST_SPELLINGS:
                out = {GAP}
        return out

    def read(node) -> set[str]:
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return join([read(x) for x in value[-1]])
        if kind == "BRANCH":
            return set().union(*(join([read(x) for x in branch]) for branch in value[1]))
        if kind == "MAX_REPEAT":
            least, most, inner = value
            once = join([read(x) for x in inner])
            if (least, most) == (0, 1):
                return {""} | once
            return {x + GAP for x in once} if least else {GAP}
        return {GAP}

    return join([read(x) for x in sre_parse.parse(pattern)])


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of trigram sets: a match holds all trigrams of one of them, in lower case.
    Empty if some match needs none."""
    choices = {
        frozenset(run[i : i + 3] for run in text.split(GAP) for i in range(len(run) - 2)) for text in spellings(pattern)
    }
    return [set(c) for c in choices] if all(choices) else []


def posting_lists(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: trigram and the key of each document whose text holds it."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    return docs.select("doc_key", F.lower("text").alias("low")).select("doc_key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per document key, which indexed rules may match: one Boolean column per rule."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for choice in q for t in choice})
    if not trigrams:
        return docs.select("doc_key").limit(0)
    has = {t: F.bool_or(F.col("trigram") == t) for t in trigrams}
    flags = [
        reduce(Column.__or__, [reduce(Column.__and__, [has[t] for t in sorted(c)]) for c in q]).alias(f"may_{kind}")
        for kind, q in queries.items()
    ]
    found = posting_lists(docs, trigrams).groupBy("doc_key").agg(*flags)
    return found.where(reduce(Column.__or__, [F.col(f"may_{kind}") for kind in queries]))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it. Every step doubles how far back the
    values reach, so long arrays take few steps."""

    def totals(whole: Column) -> Column:
        reaches = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda reach: reach < F.size(whole))
        return F.aggregate(
            reaches, whole,
            lambda now, reach: F.transform(now, lambda x, i: F.when(i >= reach, combine(F.get(now, i - reach), x)).otherwise(x)),
        )

    return named(values, totals)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, rank, end, kind), in code points."""
    # The texts between the matches give the positions: Spark returns matches without them.
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    sizes = F.arrays_zip(
        between.alias("gap"), F.transform(matches, F.length).alias("size"), F.transform(secrets, F.length).alias("secret")
    )
    rank = [r.kind for r in RULES].index(rule.kind) if rule in RULES else len(RULES)

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda x: x["gap"] + F.coalesce(x["size"], F.lit(0))), Column.__add__)
        found = F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda x: x["part"]["secret"] >= rule.least)
        return F.transform(found, lambda x: F.struct(
            (x["end"] - x["part"]["size"]).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(rule.kind).alias("kind"),
        ))

    return named(sizes, placed)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `spans` to documents (doc_id, text, ...): every secret as (start, rank, end, kind), in
    order of start, then of the rules. Offsets count code points from 0, the end is exclusive.

    A null text has no secrets. Columns of any other name are kept; `spans` is replaced. Only
    repeated rows share an index entry, so rows without a doc_id don't meet under one key.
    """
    kept = docs.drop("spans").withColumn("doc_key", F.xxhash64("doc_id", "text"))
    may = candidates(kept, rules)
    marked = kept.join(may, "doc_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for rule in rules:
        # Most texts hold no match: a plain search is cheaper than taking positions.
        search = F.col("text").rlike(f"[0-9a-f]{{{rule.least}}}" if rule == HEX else rule.pattern)
        if f"may_{rule.kind}" in may.columns:
            search = F.coalesce(F.col(f"may_{rule.kind}"), F.lit(False)) & search
        found.append(F.when(search, rule_spans(F.col("text"), rule)).otherwise(none))
    spans = F.array_sort(F.flatten(F.array(*found)))
    return marked.withColumn("spans", spans).drop("doc_key", *[c for c in may.columns if c.startswith("may_")])


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by `mask`."""

    def between(blocks: Column, start: Column, end: Column) -> Column:
        """The text from `start` to `end`, found without walking through the text before it."""
        first, last = (start / BLOCK).cast("int"), (end / BLOCK).cast("int")
        skipped, rest = start - first * BLOCK, end - last * BLOCK
        head, tail = F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, last), F.lit(""))
        return F.when(first == last, F.substring(head, skipped + 1, end - start)).otherwise(F.concat(
            F.substring(head, skipped + 1, F.lit(BLOCK)), F.array_join(F.slice(blocks, first + 2, last - first - 1), ""), F.substring(tail, F.lit(1), rest),
        ))

    def kept(x: Column) -> Column:
        # What is kept lies before each secret that starts after all earlier ones, and at the end.
        starts = F.concat(F.transform(x["spans"], lambda s: s["start"]), F.array(F.length(text)))
        ends = F.concat(F.array(F.lit(0)), running(F.transform(x["spans"], lambda s: s["end"]), F.greatest))
        gaps = F.filter(F.arrays_zip(ends.alias("start"), starts.alias("end")), lambda g: g["start"] <= g["end"])
        return F.array_join(F.transform(gaps, lambda g: between(x["blocks"], g["start"], g["end"])), mask)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    return F.when(F.size(spans) > 0, named(F.struct(blocks.alias("blocks"), spans.alias("spans")), kept)).otherwise(text)
