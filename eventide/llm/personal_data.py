"""Personal data in texts: e-mail addresses, network addresses, cards, phones, links and accounts.

An Aho-Corasick automaton finds the anchors of all kinds in one pass: at-signs, plus
signs, digits, link schemes and the words that announce an account number. At each
anchor a small parser finds where the item begins and ends and checks it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.spans import SPANS, span_digest
from eventide.sources.tables import read_table

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "link", "account")  # spans that start together are listed in this order
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LINK = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)\]]")
ACCOUNT = re.compile(r"[ ]?(?:no\.?|number|id)?[ ]?[:#=]?[ ]?([A-Z]{0,2}[0-9][A-Z0-9 -]{4,32}[0-9])", re.IGNORECASE)
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "iban", "passport", "customer")


@lru_cache(maxsize=1)
def anchors():
    """The automaton of all anchors; each gives its kind and its length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as ``(kind, start, end)`` in code points, by start and kind.

    Within a kind spans do not overlap, and the leftmost wins. An item that fails its
    check (a part above 255, a wrong check sum, too few digits) is passed over whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the last item of each kind ended, valid or not

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["ip"] and not (at and text[at - 1] in "0123456789") and (m := IP.match(text, at)):
                add("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif anchor == "plus":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                add("phone", at, m.end(), 10 <= sum(map(m[0].count, "0123456789")) <= 15)
        elif anchor == "scheme":
            if at >= done["link"] and (m := LINK.match(text, last + 1)):
                add("link", at, m.end())
        elif at >= done["account"] and (m := ACCOUNT.match(text, last + 1)):
            add("account", m.start(1), m.end(1))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Reads ``doc_id, text``; returns one row per input row with ``doc_id, spans``, an array
    of ``kind, start, end`` (code points, end exclusive), empty for a null or empty text.
    """
    def scan(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, spans {SPANS}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table: counts by kind, a digest of the base kinds, and all spans."""
    return span_digest(personal_data(read_table(spark, tables_dir, "documents")), BASE)
