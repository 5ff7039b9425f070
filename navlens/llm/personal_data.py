"""Personal data and credentials in whole texts.

Four kinds have a fixed form: e-mail and IP addresses, card and phone numbers.
Further identifiers are found by the company they keep. Entities of known form
are seeds; the words before them and the make-up of their characters are patterns.
Spark scores the graph of patterns and instances round by round: a pattern is as
trusted as the instances that it finds, an instance as the patterns that find it.
Lexical patterns that end up trusted then mark identifiers of unknown form.

Some patterns are everyday words. They lose their trust when every token after them is
counted, those that are short or hold no digit included; what then remains, such as the
name of a field, marks identifiers whatever characters they are made of.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlens.llm.words import computed_once
from navlens.session import stage_table

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NEXT_CARD = re.compile(r"[\x20-]?([0-9](?:[\x20-]?[0-9])++)")
# Credentials of known form, the seeds of their kind: access key ids and 40-digit hexadecimal tokens.
_SECRETS = (re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"),
            re.compile(r"[0-9a-fA-F]{40}(?![0-9A-Za-z])(?<![0-9A-Za-z].{40})"))
_EDGE = re.compile(r"[\s\"'`=:;,()<>|]")
_LEFT = re.compile(r"[^\s\"'`=:;,()<>|]*[\s\"'`=:;,()<>|]*\Z")
_INNER = r"[^\s\"'`=:;,()<>|]"
_TOKEN = re.compile(f"{_INNER}*")
_CLOSING = ".!?*#%&$"
_LEAST_CHARS = 6

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """Entities of the four fixed forms, leftmost and without overlap within a kind, in order."""
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            spans.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    if _DIGIT.search(text):
        spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", m.start(), m.end()))
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def further_forms(text: str, known: list[Span]) -> list[Span]:
    """Credentials of known form anywhere in the text, and card numbers that directly follow an IP address.

    The digits of such a card run on from those of the address, so the card is not seen by itself.
    """
    found = [("secret", m.start(), m.end()) for pattern in _SECRETS for m in pattern.finditer(text)]
    for kind, _, end in known:
        card = _NEXT_CARD.match(text, end) if kind == "ip" else None
        if card and 14 <= len(digits := _digits(card[1])) <= 19 and passes_luhn(digits):
            found.append(("card", card.start(1), card.end()))
    return sorted(set(found) - set(known), key=lambda s: s[1])


def _make_up(value: str) -> str:
    """Which characters a value is made of."""
    if re.fullmatch(r"[0-9]+", value):
        return "digits"
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return "hexadecimal"
    kinds = (("A", r"[A-Z]"), ("a", r"[a-z]"), ("9", r"[0-9]"), ("é", r"[^\x00-\x7f]"), (".", r"[^\w]"))
    return "".join(name for name, pattern in kinds if re.search(pattern, value))


def candidates(text: str, known: list[Span]) -> list[dict]:
    """Instances for the graph: the known entities, in order of their start, and every other token that holds a digit."""
    found = [(kind, a, b) for kind, a, b in known]
    taken = deque((a, b) for _, a, b in known)
    at, free = _DIGIT.search(text), 0
    while at:
        while taken and taken[0][1] <= at.start():
            free = max(free, taken.popleft()[1])
        if taken and taken[0][0] <= at.start():
            free = taken[0][1]
            at = _DIGIT.search(text, free)
            continue
        start = at.start()
        while start > free and not _EDGE.match(text, start - 1):
            start -= 1
        edge = _EDGE.search(text, at.end())
        end = min(edge.start() if edge else len(text), taken[0][0] if taken else len(text))
        while end > at.end() and text[end - 1] in _CLOSING:
            end -= 1
        if end - start >= _LEAST_CHARS:
            found.append((None, start, end))
        free = max(end, at.end())
        at = _DIGIT.search(text, free)
    out = []
    for kind, start, end in found:
        out.append({"kind": kind, "start": start, "end": end, "value": text[start:end][:200],
                    "before": _context(_LEFT.search(text[max(0, start - 40):start])[0]), "make_up": _make_up(text[start:end])})
    return out


@lru_cache(1 << 16)
def _context(before: str) -> str:
    return re.sub(r"\s+", " ", re.sub(r"[0-9]", "0", before.lower()))


def _lowered(text: str) -> str:
    """The text in lower case, character by character, so that places stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@lru_cache(8)
def _any_of(contexts: frozenset[str]) -> re.Pattern:
    """Finds the contexts, each from the start of its word up to the next token, in lowered text."""
    forms = ("".join({"0": "[0-9]", " ": r"\s+"}.get(c) or re.escape(c) for c in before) for before in sorted(contexts))
    return re.compile(rf"(?<!{_INNER})(?:{'|'.join(forms)})(?={_INNER})")


def plain_tokens(text: str, contexts: frozenset[str]) -> Iterator[tuple[str, int, int]]:
    """(context, start, end) of the tokens after the given contexts that are short or hold no digit."""
    if not contexts:
        return
    for m in _any_of(contexts).finditer(_lowered(text)):
        start = m.end()
        token = _TOKEN.match(text, start)[0].rstrip(_CLOSING)
        if token and (len(token) < _LEAST_CHARS or not _DIGIT.search(token)):
            yield _context(m[0]), start, start + len(token)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def all_spans(text: str, base: list[Span], contexts: dict[str, str], fields: dict[str, str]) -> list[Span]:
    """The entities of fixed form and all that further forms and trusted contexts find, in order."""
    known = sorted([*base, *further_forms(text, base)], key=lambda s: s[1])
    found = known + [(contexts[c["before"]], c["start"], c["end"]) for c in candidates(text, known)
                     if c["kind"] is None and c["before"] in contexts]
    starts, ends = [a for _, a, _ in known], list(accumulate((b for _, _, b in known), max))
    for before, start, end in plain_tokens(text, frozenset(fields)):
        earlier = bisect_left(starts, end)
        if not earlier or ends[earlier - 1] <= start:
            found.append((fields[before], start, end))
    return _ordered(found)


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def trusted_patterns(instances: DataFrame, rounds: int = 4, least: float = 0.6, support: int = 3) -> DataFrame:
    """Lexical patterns that find one kind of entity: columns ``before`` and ``found_kind``.

    ``instances`` has ``kind`` (null if unknown), ``value``, ``before`` and ``make_up``. Each
    value counts once per pattern, however often copies of a text repeat it. A
    pattern needs ``support`` values and a score of ``least``.
    """
    patterns = F.array(F.struct(F.lit("before").alias("type"), F.col("before").alias("p")),
                       F.struct(F.lit("make_up").alias("type"), F.col("make_up").alias("p")))
    edges = stage_table(instances.select("value", F.explode(patterns).alias("e")).select("value", "e.*").distinct(), "pattern-edges")
    seeds = stage_table(instances.where("kind is not null").select("value", "kind").distinct(), "seeds")
    sizes = edges.groupBy("type", "p").agg(F.count(F.lit(1)).alias("n"))
    scores, trusted = seeds.withColumn("score", F.lit(1.0)), None
    for _ in range(rounds):
        weight = edges.join(scores, "value").groupBy("type", "p", "kind").agg(F.sum("score").alias("s"))
        trusted = stage_table(weight.join(sizes, ["type", "p"]).select(
            "type", "p", "kind", "n", (F.col("s") / (F.col("n") + 1)).alias("trust")), "patterns")
        doubt = F.exp(F.sum(F.log1p(-0.9 * F.col("trust"))))
        guessed = edges.join(trusted.where("trust > 0.05"), ["type", "p"]).groupBy("value", "kind").agg((1 - doubt).alias("score"))
        scores = guessed.join(seeds.select("value"), "value", "left_anti").unionByName(seeds.withColumn("score", F.lit(1.0)))
    good = trusted.where((F.col("type") == "before") & (F.col("n") >= support) & (F.col("trust") >= least))
    return good.groupBy(F.col("p").alias("before")).agg(F.max_by("kind", F.struct("trust", "kind")).alias("found_kind"))


def trusted_contexts(texts: DataFrame, least_known: float = 0.25) -> tuple[dict[str, str], dict[str, str]]:
    """Kinds by trusted pattern: all of them, and those after which tokens of any form are identifiers.

    ``texts`` has one string column. Everyday words also precede identifiers now and then,
    so every token after a pattern counts: among the distinct values, at least
    ``least_known`` must be no plain tokens, or the pattern is prose and is dropped. The
    second group holds the patterns of e-mail addresses and credentials, as the other
    kinds always have digits.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0):
                whole = value.as_py() or ""
                base = fixed_forms(whole)
                found += candidates(whole, sorted([*base, *further_forms(whole, base)], key=lambda s: s[1]))
            yield pa.RecordBatch.from_arrays([pa.array([f[name] for f in found], pa.string()) for name in names], names=names)

    names = ["kind", "value", "before", "make_up"]
    instances = stage_table(texts.mapInArrow(scanned, "kind string, value string, before string, make_up string"), "entities")
    contexts = {r.before: r.found_kind for r in trusted_patterns(instances).collect()}
    # Without a word before it, a token has no context that tells it from others.
    asked = frozenset(b for b in contexts if _TOKEN.match(b)[0].strip("0"))
    if not asked:
        return {}, {}

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(before, whole[a:b][:200]) for value in batch.column(0) if (whole := value.as_py())
                     for before, a, b in plain_tokens(whole, asked)}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["before", "value"])

    def sizes(values: DataFrame) -> dict[str, int]:
        return {r.before: r.n for r in values.select("before", "value").distinct().groupBy("before").agg(F.count(F.lit(1)).alias("n")).collect()}

    plain = sizes(texts.mapInArrow(followed, "before string, value string"))
    known = sizes(instances.where(F.col("before").isin(sorted(asked))))
    kept = {b: contexts[b] for b in asked if known[b] >= least_known * (known[b] + plain.get(b, 0))}
    return kept, {b: k for b, k in kept.items() if k in ("email", "secret")}


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, ``base`` (entities of fixed form) and ``spans`` (those and all others found).

    Spans have ``kind``, ``start`` and ``end`` in characters, end exclusive, ordered by
    start and kind. Credentials have the kind ``secret``. Spans of known form can overlap;
    what context finds never overlaps them. Null and empty texts have no spans. Each row
    gives one row, whatever its key, which can be of any type.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trusted_contexts(docs.select(F.col(text).cast("string"))))

    def marked(texts: pa.Array) -> pa.Array:
        base, spans = [], []
        for value in texts:
            whole = value.as_py() or ""
            fixed = fixed_forms(whole)
            for out, found in ((base, fixed), (spans, all_spans(whole, fixed, *shared.value))):
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pa.StructArray.from_arrays([pa.array(base, _SPANS_ARROW), pa.array(spans, _SPANS_ARROW)], names=["base", "spans"])

    found = computed_once(marked, f"base {_SPANS}, spans {_SPANS}")(F.col(text).cast("string"))
    return docs.select(F.col(key), found.alias("_found")).select(key, "_found.*")


def redacted_text(text: str, spans: str) -> Column:
    """Column ``text`` with each span of its own row replaced by its kind in square brackets.

    Overlapping spans are replaced as one, of the first's kind.
    """
    whole = F.col(text)

    def replaced(state: Column, span: Column) -> Column:
        gap = F.substring(whole, state["done"] + 1, span["start"] - state["done"])
        out = F.when(span["start"] >= state["done"], F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(state["out"])
        return F.struct(F.greatest(state["done"], span["end"]).alias("done"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))
    clean = F.aggregate(spans, begin, replaced, lambda state: F.concat(state["out"], F.substring(whole, state["done"] + 1, F.length(whole))))
    return F.when(F.size(spans) > 0, clean).otherwise(whole)


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each found span replaced by its kind in square brackets; overlapping spans are replaced as one."""
    marked = stage_table(found.where(F.size("spans") > 0).select(key, F.col("spans").alias("_spans")).dropDuplicates([key]), "spans")
    joined = docs.join(marked, key, "left")
    clean = joined.where("_spans is null").drop("_spans")
    dirty = joined.where("_spans is not null")
    return clean.unionByName(dirty.withColumn(text, redacted_text(text, "_spans")).drop("_spans"))
