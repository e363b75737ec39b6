"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Emails, IP addresses, card and phone numbers of the usual form are found by
patterns. Looser patterns find candidates in other forms, such as a phone number
without its country code. No one has labelled these, so simple labelers vote:
one on form, one on known words nearby (a gazetteer), one on the context, one
on plausibility. Expectation-maximisation estimates from all candidates how
reliable each labeler is, and a logistic classifier learns from the estimates
which spans to add.

All votes and features are yes or no, so the table of their combinations with
counts, at most a few thousand rows, holds all that training needs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each run of digits is entered at its start only and never given back, so long runs take linear time.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms of the same kinds, and words that often stand before them.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT|@)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[ ./][0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
KNOWN = {
    "email": frozenset("mail email e-mail gmail outlook yahoo write contact".split()),
    "ip": frozenset("ip ipv6 address host server from".split()),
    "card": frozenset("card visa mastercard amex credit debit payment number".split()),
    "phone": frozenset("tel phone telephone call mobile cell fax whatsapp contact".split()),
}
# A text without these holds no candidate of the kind, and is not searched for it.
NEEDED = {"email": re.compile(r"[\[(](?:at|AT|@)[\])]"), "ip": re.compile(r":[0-9A-Fa-f]{1,4}:"), "card": re.compile(r"[0-9]{4}[ ./][0-9]{4}"), "phone": re.compile(r"[0-9]{3}[ .-][0-9]{4}")}
FEATURES = 6  # the four votes, then: a repeated digit run, stands at a line's start


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
            last = m.end()
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all spans of the usual form, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def candidates(text: str, base: list[tuple[int, str, int]]) -> Iterator[tuple[int, str, int, int]]:
    """(start, kind, end, bits) of looser spans that no base span touches; bits: votes and features."""
    taken = np.zeros(0, np.int64) if not base else np.array([[a, b] for a, _, b in base])
    for kind, pattern in LOOSE.items():
        if not NEEDED[kind].search(text):
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if len(taken) and ((taken[:, 0] < b) & (taken[:, 1] > a)).any():
                continue
            before = text[max(0, a - 40):a]
            words = re.findall(r"[a-z0-9-]+", before.lower())
            digits = _digits(m[0])
            plausible = {"email": text[b - 4:b].replace(".", "").isalpha(), "ip": len(set(m[0])) > 3, "card": luhn(digits),
                         "phone": bool(digits) and digits[0] > 1}[kind]
            bits = (
                len(set(c for c in m[0] if not c.isalnum())) <= 3,  # form: few kinds of separators
                any(w in KNOWN[kind] for w in words),               # gazetteer
                before.rstrip(" ").endswith((":", "(", "=", "<")),   # context
                plausible,
                len(digits) > 3 and len(set(digits)) <= 2,
                a == 0 or text[a - 1] == "\n",
            )
            yield a, kind, b, sum(int(x) << i for i, x in enumerate(bits))


def estimate(table: pd.DataFrame, votes: int = 4, rounds: int = 50) -> np.ndarray:
    """Chance that each row's spans are real, from how the labelers agree.

    A row is one combination of votes with its count. The estimate starts at
    the share of yes votes and alternates between the labelers' reliabilities
    and the chances, with one agreeing and one dissenting case added to each.
    """
    bits = table["bits"].to_numpy(np.int64)
    vote = (bits[:, None] >> np.arange(votes)) & 1
    n = table["n"].to_numpy(float)
    p = vote.mean(1) * 0.9 + 0.05
    for _ in range(rounds):
        yes, no = n * p, n * (1 - p)
        prior = (yes.sum() + 1) / (n.sum() + 2)
        hit = (yes @ vote + 1.4) / (yes.sum() + 2)
        false = (no @ vote + 0.6) / (no.sum() + 2)
        odds = np.log(prior / (1 - prior)) + vote @ np.log(hit / false) + (1 - vote) @ np.log((1 - hit) / (1 - false))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train_spans(table: pd.DataFrame) -> dict[str, np.ndarray]:
    """Weights per kind of a logistic span classifier, from (kind, bits, n)."""
    weights = {}
    for kind, rows in table.groupby("kind"):
        target, n = estimate(rows), rows["n"].to_numpy(float)
        x = np.concatenate([(rows["bits"].to_numpy(np.int64)[:, None] >> np.arange(FEATURES)) & 1, np.ones((len(rows), 1), np.int64)], 1).astype(float)
        w = np.zeros(FEATURES + 1)
        for _ in range(30):  # Newton steps with a weak prior
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(FEATURES + 1)
            w += np.clip(np.linalg.solve(bend, x.T @ (n * (target - p)) - w), -2, 2)
        weights[kind] = w
    return weights


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count: dict[tuple[str, int], int] = {}
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text:
                for _, kind, _, bits in candidates(text, base_spans(text)):
                    count[kind, bits] = count.get((kind, bits), 0) + 1
    yield pa.record_batch([pa.array([k for k, _ in count], pa.string()), pa.array([b for _, b in count], pa.int64()),
                           pa.array(list(count.values()), pa.int64())], ["kind", "bits", "n"])


def _found(weights: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def joined(spans: list[tuple[int, str, int]]) -> str:
        return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digest, spans, added = {k: [] for k in KINDS}, [], [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                more = []
                for a, kind, b, bits in candidates(text or "", base):
                    w = weights.get(kind)
                    if w is not None and w[FEATURES] + sum(w[i] for i in range(FEATURES) if bits >> i & 1) > 0:
                        more.append((a, kind, b))
                for kind in KINDS:
                    counts[kind].append(sum(k == kind for _, k, _ in base))
                digest.append(hashlib.sha256(joined(base).encode()).hexdigest())
                spans.append(joined(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))))
                added.append(len(more))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(digest, pa.string()),
                                   pa.array(spans, pa.string()), pa.array(added, pa.int64())],
                                  ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])
    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, one row per document.

    ``spans`` lists kind:start:end by start, in code points with an exclusive
    end. The counts ``n_email`` to ``n_phone`` and ``base_sha256`` cover the
    spans of the usual form, and ``n_added`` those that the classifier added.
    Null and empty texts have no spans. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    table = texts.select("text").mapInArrow(_counted, "kind string, bits long, n long").groupBy("kind", "bits").agg(F.sum("n").alias("n"))
    weights = train_spans(table.orderBy("kind", "bits").toPandas())
    schema = texts.select("doc_id", *(F.lit(0).cast("long").alias(f"n_{k}") for k in KINDS), F.lit("").alias("base_sha256"),
                          F.lit("").alias("spans"), F.lit(0).cast("long").alias("n_added")).schema
    return texts.mapInArrow(_found(weights), schema)
