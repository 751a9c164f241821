"""Personal data in texts: fixed patterns, and weak supervision for what they miss.

The base patterns (email, ip, card, phone) decide on their own.  Beside them, looser patterns propose spans, such as
phone numbers without a plus sign or written-out addresses.  Labelers vote on every proposed and every base span: the
strict pattern, the layout of the digits, a gazetteer of cue words before it, and the context around it.  No labeler is
trusted beforehand: expectation-maximisation over the counts of all vote patterns of the corpus estimates how reliable
each is, and a logistic classifier of the votes and of the span's form is trained on the result.  Proposed spans that
it accepts are added to the base spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import documents, releasing, stored

KINDS = ("email", "ip", "card", "phone")
#: Words that announce a value of each kind.
CUES = {
    "email": {"email", "e-mail", "mail", "mailto", "contact", "correo", "courriel"},
    "ip": {"ip", "host", "address", "server", "client", "addr"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "payment", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "telefono", "téléphone"},
}
#: Words that tell that a number is something else.
OTHER = {"isbn", "issn", "order", "invoice", "version", "id", "no", "nr", "page", "year", "section", "ref", "eur", "usd"}
ACCEPT = 0.9
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = (
    (0, re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]{1,63}){1,8}")),
    (3, re.compile(r"(?<![0-9A-Za-z.+(-])(?:\([0-9]{2,4}\)|00[0-9]{1,3}|0[0-9]{1,4}|[0-9]{3})[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9A-Za-z-])")),
)
#: Only a text that matches this can hold any of them.
_LIKELY = r"[0-9@]|[\[(] ?at ?[\])]"
_SPAN = "struct<kind int, start int, end int, votes int>"
_FOUND = f"doc_id long, n_email long, n_ip long, n_card long, n_phone long, base array<{_SPAN}>, proposed array<{_SPAN}>, base_sha256 string"
#: Each labeler answers no, nothing or yes.
LABELERS = ("pattern", "layout", "cue", "context")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so a long text costs one pass."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the values that the fixed patterns find, by kind and position."""
    spans = [(0, start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def loose_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the looser patterns propose beside the ``base`` spans."""
    taken = [(start, end) for _, start, end in base]
    more = []
    for kind, pattern in _LOOSE:
        for m in pattern.finditer(text):
            if not any(start < m.end() and m.start() < end for start, end in taken):
                taken.append(m.span())
                more.append((kind, *m.span()))
    return more


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    """The labelers' answers about one span as a number in base 3: 0 for no, 1 for nothing, 2 for yes."""
    value = text[start:end]
    before = re.findall(r"[^\W\d_][\w-]*", text[max(0, start - 40) : start].lower())[-3:]
    digits = sum(map(str.isdigit, value))
    layout = 2 if kind == 0 or (kind == 3 and 9 <= digits <= 15 and len(set(value)) > 4) or (kind in (1, 2) and strict) else 0
    cue = 2 if CUES[KINDS[kind]] & set(before) else 0 if OTHER & set(before) else 1
    around = text[max(0, start - 2) : start].strip() + text[end : end + 2].strip()
    context = 0 if re.search(r"[$€£%#=/\d]", around) else 1 if around else 2
    code = 0
    for answer in (2 if strict else 1, layout, cue, context):
        code = 3 * code + answer
    return code


def named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256(b"").hexdigest()
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        likely = pc.match_substring_regex(texts, _LIKELY).to_pylist()
        rows = []
        for key, text, look in zip(batch.column(0).to_pylist(), texts, likely, strict=True):
            if not look:
                rows.append((key, 0, 0, 0, 0, [], [], nothing))
                continue
            text = text.as_py()
            base = base_spans(text)
            more = loose_spans(text, base)
            counts = [sum(kind == k for kind, _, _ in base) for k in range(4)]
            told = [[(*span, votes(text, *span, strict)) for span in spans] for spans, strict in ((base, True), (more, False))]
            rows.append((key, *counts, *told, hashlib.sha256(named(base).encode()).hexdigest()))
        span = pa.list_(pa.struct([(name, pa.int32()) for name in ("kind", "start", "end", "votes")]))
        types = [pa.int64()] * 5 + [span, span, pa.string()]
        names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "proposed", "base_sha256"]
        columns = list(zip(*rows, strict=True)) or [[]] * 8
        for k in (5, 6):
            columns[k] = [[dict(zip(("kind", "start", "end", "votes"), s, strict=True)) for s in spans] for spans in columns[k]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _answers(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 3**k % 3 for k in reversed(range(len(LABELERS)))], axis=1)


def label_model(codes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that the spans with each vote pattern are personal data, and how each labeler answers (labeler, truth,
    answer), by expectation-maximisation from a majority vote."""
    answers = _answers(codes)
    truth = 1 / (1 + np.exp(-2.0 * (answers - 1).sum(axis=1)))
    reliability = np.full((len(LABELERS), 2, 3), 1 / 3)
    for _ in range(steps):
        share = np.array([(counts * (1 - truth)).sum(), (counts * truth).sum()]) + 1
        for labeler in range(len(LABELERS)):
            for answer in range(3):
                own = counts * (answers[:, labeler] == answer)
                reliability[labeler, :, answer] = np.array([(own * (1 - truth)).sum(), (own * truth).sum()]) + 1
            reliability[labeler] /= reliability[labeler].sum(axis=1, keepdims=True)
        chance = np.log(share)[:, None] + sum(np.log(reliability[k][:, answers[:, k]]) for k in range(len(LABELERS)))
        truth = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
    return truth, reliability


def span_classifier(kinds: np.ndarray, codes: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Scores of a logistic model of kind and answers, trained on the label model's chances, for the same patterns."""
    answers = _answers(codes)
    features = np.hstack([np.eye(4)[kinds], *(np.eye(3)[answers[:, k]] for k in range(len(LABELERS)))])
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(steps):
        score = 1 / (1 + np.exp(-features @ weights))
        weights += 4 * (features.T @ (share * (truth - score)) - 1e-4 * weights)
    return 1 / (1 + np.exp(-features @ weights))


def accepted_patterns(found: DataFrame) -> list[int]:
    """The kinds and answers (as 100 * kind + votes) of spans in ``found`` that the classifier trained on them accepts."""
    every = found.select(F.explode(F.concat("base", "proposed")).alias("s"))
    patterns = every.groupBy("s.kind", "s.votes").agg(F.count("*").alias("n")).collect()  # at most 4 * 3**4 rows
    if not patterns:
        return []
    kinds, codes, counts = (np.array([row[k] for row in patterns]) for k in range(3))
    score = span_classifier(kinds, codes, label_model(codes, counts)[0], counts)
    return [int(100 * k + v) for k, v, s in zip(kinds, codes, score, strict=True) if s >= ACCEPT]


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns doc_id, the number of base spans of each kind, base_sha256 (digest of the base spans), spans (base and
    accepted spans as ``kind:start:end``, ordered by kind and start, in code points with the end exclusive) and
    found, the same as structs.  Null and empty texts hold nothing; repeated rows give repeated results.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(rows.mapInArrow(_find, _FOUND), "personal-spans")
    accepted = accepted_patterns(found)
    added = F.filter("proposed", lambda s: (100 * s.kind + s.votes).isin(accepted))
    spans = F.array_sort(F.transform(F.concat("base", added), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))
    label = F.array(*map(F.lit, KINDS))
    text = F.array_join(F.transform("found", lambda s: F.concat_ws(":", F.element_at(label, s.kind + 1), s.start, s.end)), ",")
    return found.select(*[c for c in found.columns if c not in ("base", "proposed")], spans.alias("found")).withColumn("spans", text)


def masked(text: str, accepted: set[int]) -> str:
    """``text`` with its base spans, and those proposed ones whose pattern is accepted, replaced by their kinds."""
    base = base_spans(text)
    more = [span for span in loose_spans(text, base) if 100 * span[0] + votes(text, *span, False) in accepted]
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in base + more):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _mask(accepted: set[int]):
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            likely = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _LIKELY), False).to_numpy(zero_copy_only=False))
            new = {int(k): masked(texts[int(k)].as_py(), accepted) for k in likely}
            changed = [k for k, text in new.items() if text != texts[k].as_py()]
            where = np.isin(np.arange(len(texts)), changed)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pc.replace_with_mask(texts, where, pa.array([new[k] for k in changed], texts.type))
            if "n_chars" in columns:
                counts = pa.array([len(new[k]) for k in changed], pa.int64()).cast(columns["n_chars"].type)
                columns["n_chars"] = pc.replace_with_mask(columns["n_chars"], where, counts)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return releasing(mask)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets, and n_chars (where there is
    such a column) counted anew.  A first pass over the texts only counts the labelers' answers; a second one finds and
    replaces, so each row is masked by its own spans, whatever its doc_id.  Documents without such data, null texts
    among them, are left as they are."""
    accepted = accepted_patterns(docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(releasing(_find), _FOUND))
    return docs.mapInArrow(_mask(set(accepted)), docs.schema)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return personal_data(documents(spark, folder))
