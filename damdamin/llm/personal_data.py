"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict rules find the usual forms.  A semi-Markov conditional random field (``segment_crf``)
then reads what the rules leave and adds other ways to write the same things, such as
``name (at) host.com`` or phone numbers without a country code.  It is trained on a bounded
sample of the texts themselves: on what the rules find there, as it stands, rewritten in
other forms, and damaged so that it is personal data no longer.

Spans are counted in code points, the end excluded.  Spans of the rules always stay, also
where those of different kinds overlap; added ones overlap with none.  Null and empty texts
have no spans.  Every row stays, repeated ones too.  Long texts are read whole: the work
grows in line with their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from damdamin.llm.segment_crf import Candidate, Example, SegmentCRF, feature_ids

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers have."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield "email", start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by start and then in the order of ``KINDS``."""
    found = list(_emails(text))
    for run in _DOTTED.finditer(text):
        if run.group().count(".") >= 3:
            found += [("ip", *m.span()) for m in _IP.finditer(text, *run.span())
                      if all(map(_is_byte, m.group().split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 10 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# -- spans that may be entities, and what is known of them ----------------------------------

MAX_GROUPS = 8
MAX_HOST_PARTS = 5
_NUMBERS = re.compile(r"[0-9]++(?:[ .,()/\[\]-]{1,3}[0-9]++)*+")
_AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?", re.IGNORECASE)
_HOST = re.compile(r"[A-Za-z0-9-]+")
_DOT = re.compile(r" ?(?:\.|\(dot\)|\[dot\]) ?", re.IGNORECASE)
_WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*$")


def _neighbour(char: str) -> str:
    return "letter" if char.isalpha() else "digit" if char.isdigit() else "space" if char.isspace() else char


def _features(text: str, start: int, end: int, more: list[str]) -> Candidate:
    word = _WORD_BEFORE.search(text, max(0, start - 20), start)
    before = "before" + _neighbour(text[start - 1:start])
    after = "after" + _neighbour(text[end:end + 1])
    return Candidate(start, end, feature_ids(
        ["any", before, after, "word" + (word.group(1).lower() if word else ""), *more]))


def _number_candidates(text: str, run: re.Match) -> Iterator[Candidate]:
    groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
    for i, (start, _) in enumerate(groups):
        while start and text[start - 1] in "+(" and groups[i][0] - start < 2:
            start -= 1
        digits = ""
        for j in range(i, min(i + MAX_GROUPS, len(groups))):
            digits += text[slice(*groups[j])]
            n, end = j - i + 1, groups[j][1]
            if len(digits) > 19:
                break
            if len(digits) < 7 and n != 4:
                continue
            parts = [b - a for a, b in groups[i:j + 1]]
            marks = "".join(sorted({c for c in text[start:end] if not c.isdigit()}))
            valid = f"luhn{len(digits) > 13 and passes_luhn(digits)}"
            octets = f"bytes{n == 4 and all(_is_byte(text[a:b]) for a, b in groups[i:j + 1])}"
            yield _features(text, start, end, [
                f"digits{len(digits)}", f"groups{parts}", f"marks{marks}", f"{n}{marks}", valid, octets,
                f"{valid}{len(digits)}", f"{octets}{marks}", f"last{parts[-1]}", f"digits{len(digits)}{marks[:1]}"])


def _address_candidates(text: str, at: re.Match) -> Iterator[Candidate]:
    start = at.start()
    while start and text[start - 1] in _LOCAL and at.start() - start < 64:
        start -= 1
    part, n = _HOST.match(text, at.end()), 0
    while part and n < MAX_HOST_PARTS and start < at.start():
        n += 1
        top = part.group()
        yield _features(text, start, part.end(), [
            "at" + at.group().strip().lower(), f"hosts{min(n, 3)}", f"top{top.isalpha() and 2 <= len(top) <= 12}{n > 1}",
            f"more{bool(_DOT.match(text, part.end()) and _HOST.match(text, _DOT.match(text, part.end()).end()))}"])
        dot = _DOT.match(text, part.end())
        part = dot and _HOST.match(text, dot.end())


def candidates(text: str, taken: list[Span] = ()) -> list[Candidate]:
    """Spans of bounded length that may be personal data and do not overlap with ``taken``."""
    found = [c for run in _NUMBERS.finditer(text) if run.end() - run.start() >= 7
             for c in _number_candidates(text, run)]
    if "@" in text or "(at)" in text or "[at]" in text or "AT" in text:
        found += [c for at in _AT.finditer(text) for c in _address_candidates(text, at)]
    if not taken or not found:
        return found
    kept, ahead = [], sorted((s, e) for _, s, e in taken)
    latest = 0
    for c in sorted(found, key=lambda c: c.start):
        while latest < len(ahead) and ahead[latest][1] <= c.start:
            latest += 1
        if not any(s < c.end and e > c.start for s, e in ahead[latest:latest + 2 * len(KINDS)]):
            kept.append(c)
    return kept


# -- learning -------------------------------------------------------------------------------

def variants(kind: str, span: str) -> tuple[list[str], list[str]]:
    """Other ways to write what a rule found, and similar things that are not personal data."""
    digits = _DIGITS.findall(span)
    number = "".join(digits)
    if kind == "email":
        name, host = span.split("@")
        return ([f"{name} (at) {host}", f"{name}[at]{host}", f"{name} @ {host}",
                 f"{name} (at) {host.replace('.', ' (dot) ')}"], [f"{name}@{host.split('.')[0]}"])
    if kind == "ip":
        return ([" . ".join(digits), "[.]".join(digits)],
                [".".join([*digits[:3], "999"]), ".".join(digits[:3]), ",".join(digits)])
    if kind == "card":
        fours = [number[i:i + 4] for i in range(0, len(number), 4)]
        wrong = number[:-1] + str((int(number[-1]) + 5) % 10)
        return [".".join(fours), "/".join(fours)], [wrong, "x" + number, number + "e7", ".".join(fours[:2])]
    local = number[-10:]
    area, middle, last = local[:3], local[3:6], local[6:]
    return ([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}"],
            [local, f"{area}{middle}.{last[:2]}", f"20{last[:2]}-{area[:2]}-{middle[:2]}", f"{area},{middle},{last[:3]}",
             f"a{local}", f"{area}-{middle}-{last}-{area}-{middle}"])


def examples(before: str, span: str, after: str, kind: str) -> Iterator[Example]:
    right, wrong = variants(kind, span)
    for text, entity in [(span, True), *((v, True) for v in right), *((v, False) for v in wrong)]:
        start = len(before)
        yield Example(candidates(before + text + after),
                      {(start, start + len(text)): KINDS.index(kind)} if entity else {})


def train(docs: DataFrame, max_rows: int = 20_000, max_spans: int = 120) -> SegmentCRF:
    """Learn from at most about ``max_rows`` rows of ``docs`` and ``max_spans`` spans of each kind
    in them.  Kinds that do not occur there are never added."""
    rows = docs.count()
    sample = docs.select("text") if rows <= max_rows else docs.select("text").sample(max_rows / rows, seed=1)

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = dict.fromkeys(KINDS, max_spans)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                for kind, start, end in rule_spans(text or ""):
                    if left[kind] and end - start < 80:
                        left[kind] -= 1
                        found.append({"kind": kind, "before": text[max(0, start - 20):start],
                                      "span": text[start:end], "after": text[end:end + 20]})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    names = ("kind", "before", "span", "after")
    schema = pa.schema([(c, pa.string()) for c in names])
    found = sample.mapInArrow(snippets, ", ".join(f"{c} string" for c in names)).distinct()
    order = [F.xxhash64(*names), *names]
    place = F.row_number().over(Window.partitionBy("kind").orderBy(*order))
    chosen = found.withColumn("place", place).where(F.col("place") <= max_spans).orderBy(*order).collect()
    return SegmentCRF(KINDS).fit([e for r in chosen for e in examples(
        r["before"], r["span"], r["after"], r["kind"])])


def with_personal_data(docs: DataFrame, model: SegmentCRF) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` (with the added ones), each by start and then in the order
    of ``KINDS``, for column ``text``; columns of those names are replaced."""
    columns = [c for c in docs.columns if c not in ("rule_spans", "spans")]
    schema = docs.select(*columns).schema.add("rule_spans", SPANS).add("spans", SPANS)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ruled, all_spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                rules = rule_spans(text)
                added = model.best_segments(candidates(text, rules))
                both = sorted(rules + added, key=lambda s: (s[1], KINDS.index(s[0]))) if added else rules
                ruled.append([dict(zip(("kind", "start", "end"), s)) for s in rules])
                all_spans.append([dict(zip(("kind", "start", "end"), s)) for s in both])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ruled, span), pa.array(all_spans, span)],
                                             names=[*columns, "rule_spans", "spans"])

    return docs.select(*columns).mapInArrow(find, schema)


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
