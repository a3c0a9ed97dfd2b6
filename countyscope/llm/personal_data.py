"""Personal data in texts, found from short anchors.

One automaton looks for the few characters that personal data cannot do without:
at-signs, plus signs, digits, address schemes and words such as "password". A small
parser per kind works out from an anchor where the find begins and ends, and checks
it. Texts without anchors, which are most, cost one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.words import slices_by_bytes
from countyscope.sources.tables import read_table

#: Kinds of finds, in the order in which finds with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]

# Words before an identifier or a secret; each also counts in capitals.
ACCOUNT_CUES = ("account", "iban", "passport", "ssn", "customer id", "user id")
SECRET_CUES = ("password", "passwd", "token", "api_key", "apikey", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]{1,256}(?::[^\s/@]{0,256})?@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?))?\s?[:=#]\s?((?=[A-Z0-9 -]{0,40}[0-9]{3})[A-Z0-9](?:[ -]?[A-Z0-9]){5,33})\b", re.IGNORECASE)
_SECRET = re.compile(r"""\s?[:=]\s?["']?([^\s"']{6,512})""")

Span = tuple[int, int, int]


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        automaton.add_word(anchor, ("digit" if anchor.isdigit() else anchor, len(anchor)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """(start, place of the kind in KINDS, end) of all finds, by start. Finds of one kind never overlap."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                numbers = _NUMBERS.match(text, at)
                parts, start = numbers.group().split("."), at
                for first in range(0, len(parts) - 3, 4):
                    four = parts[first : first + 4]
                    end = start + sum(map(len, four)) + 3
                    add("ip", start, end, all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four))
                    start = end + 1
                done["ip"] = numbers.end()
            if at >= done["card"]:
                if found := _CARD.match(text, at):
                    digits = found.group().replace(" ", "").replace("-", "")
                    add("card", at, found.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits))
                else:
                    done["card"] = at + 1
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                add("email", start, found.end())
        elif anchor == "+":
            if at >= done["phone"] and (found := _PHONE.match(text, at)):
                add("phone", at, found.end(), 10 <= sum(map(str.isdigit, found.group())) <= 15)
        elif anchor == "://":
            start = at
            while start > done["login"] and text[start - 1].isalnum():
                start -= 1
            if start < at and (found := _LOGIN.match(text, at)):
                add("login", start, found.end())
        elif at >= done[anchor] and not text[max(at - 1, 0) : at].isalnum():
            found = (_ACCOUNT if anchor == "account" else _SECRET).match(text, last + 1)
            if found:
                add(anchor, found.start(1), found.end(1))
    return sorted(spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` (kind, start, end) of every document; places count characters from 0, the end excluded.

    Base kinds: email addresses, IPv4 addresses with parts up to 255, payment cards of
    14 to 19 digits that pass the Luhn check, and phone numbers that start with "+" and
    have 10 to 15 digits. Further kinds: addresses with a login in them, account numbers
    and secrets that a word announces. Null and empty texts have no spans. Rows with the
    same id are searched one by one; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                found = [
                    [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text, anchors)] if text else []
                    for text in part.column("text").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], names=["id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(search, f"id {id_type}, spans array<struct<kind: string, start: long, end: long>>")
    return found.select(F.col("id").alias(id_col), "spans")


def mask_text(text: str, spans: list[Span]) -> str:
    """Write the kind in angle brackets for each find; where finds overlap, the first kind covers them all."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data in the text masked."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            for part in slices_by_bytes(batch, text_col):
                at = part.schema.get_field_index(text_col)
                texts = [t and mask_text(t, find_spans(t, anchors)) for t in part.column(at).to_pylist()]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum of the base finds, and all finds of every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
