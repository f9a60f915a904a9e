"""Find personal data: addresses, numbers and phones, as written and as disguised.

Strict patterns find what is written by the book.  A character-level tagger
(bidirectional LSTM with CRF transitions) adds what is not: "jo (at) mail (dot)
org", phones without a country code, cards with dots.  It learns from labelled
spans: matches of the patterns in sampled documents, and made-up entities in
both kinds of writing, put between words of these documents.

Every text is cut into overlapping windows, which are decoded together.  A
character takes its tag from the window in which it is farther from the edge, so
a span that crosses windows is whole.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, map_texts, whole_text
from retroforge.llm.tagger import OTHER, VOID, Tagger
from retroforge.llm.textarrays import text_bytes

KINDS = ("email", "ip", "card", "phone")

#: Documents sampled to learn from, by hash of their id, and characters of each at most.
TRAINING_ROWS, TRAINING_CHARS = 400, 4000
TRAINING_WINDOWS, TRAINING_LENGTH = 3000, 72

WINDOW, OVERLAP = 320, 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def emails(text: str) -> list[Span]:
    """Addresses from the @ outwards, so that long runs of letters are passed once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    return found


def strict_spans(text: str, digits: bool = True) -> list[Span]:
    """(start, kind, end) of all pattern matches, by start, then kind; ``digits`` tells whether there are any."""
    found = emails(text)
    if digits:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if is_card(m[0])]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def invent(r: random.Random) -> tuple[str, int]:
    """A made-up entity and its tag (kind + 1), or a harmless number (0)."""
    def number(n: int) -> str:
        return "".join(r.choices("0123456789", k=n))

    def name(low: int = 2, high: int = 8) -> str:
        return "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(low, high)))

    kind = r.choice((0, 0, 1, 1, 2, 3, 4, 4))
    if kind == 1:
        at, dot = r.choice((("@", "."), ("@", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"),
                            (" [at] ", " [dot] "), (" @ ", ".")))
        user = name() + r.choice(("", "." + name(), number(2), "." + number(2)))
        return user + at + name() + r.choice(("", number(1))) + r.choice(("", dot + name())) + dot + r.choice(
            ("com", "org", "net", "de", "fr", "es", "edu")), kind
    if kind == 2:
        return ".".join(str(r.randint(0, 255)) for _ in range(4)), kind
    if kind == 3:
        return r.choice(("", "", " ", "-", ".")).join(number(4) for _ in range(4)), kind
    if kind == 4:
        area, a, b, gap = number(3), number(3), number(4), r.choice("- .")
        return r.choice((f"+{r.randint(1, 99)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}{gap}{a}{gap}{b}",
                         f"+{r.randint(1, 99)}{gap}{area}{gap}{a}{gap}{b}", f"00{r.randint(30, 49)} {area} {a}{b}")), kind
    return r.choice((number(r.randint(1, 7)), f"{r.randint(1900, 2100)}-{r.randint(10, 12)}-{r.randint(10, 28)}",
                     f"{r.randint(1, 9)}.{r.randint(0, 20)}.{r.randint(0, 9)}", f"{number(2)}.{number(2)}",
                     f"{r.randint(1, 99)},{number(3)}.{number(2)}", f'"{r.getrandbits(160):040x}"', number(24),
                     name() + " at " + name(), "(" + name() + ")", f"{number(2)}:{number(2)}")), 0


def as_classes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), OTHER).astype(np.uint8)


def labelled_windows(texts: list[str], count: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with a tag for each character: half as the patterns label
    them, half with one or two made-up entities between words."""
    r = random.Random(17)
    windows = np.full((count, TRAINING_LENGTH), VOID, np.uint8)
    tags = np.zeros((count, TRAINING_LENGTH), np.int64)
    marked = [(t, strict_spans(t)) for t in texts or [""]]
    with_spans = [m for m in marked if m[1]] or marked
    for row in range(count):
        text, spans = r.choice(with_spans if row % 4 == 0 else marked)
        labels = np.zeros(len(text), np.int64)
        for start, kind, end in spans:
            labels[start:end] = kind + 1
        start = max(0, (r.choice(spans)[0] if spans and row % 4 == 0 else r.randint(0, len(text))) - r.randint(0, 60))
        part, labels = text[start:start + TRAINING_LENGTH], labels[start:start + TRAINING_LENGTH]
        for _ in range(row % 2 * r.randint(1, 2)):
            entity, tag = invent(r)
            gaps = [i for i, c in enumerate(part[:50]) if c == " " and not labels[i]] or [0]
            at = r.choice(gaps)
            part = f"{part[:at]} {entity}{part[at:]}"
            labels = np.concatenate([labels[:at], [0], np.full(len(entity), tag), labels[at:]])
        part, labels = part[:TRAINING_LENGTH], labels[:TRAINING_LENGTH]
        windows[row, :len(part)], tags[row, :len(part)] = as_classes(part), labels
    return windows, tags


def train_tagger(docs: DataFrame, rows: int = TRAINING_ROWS) -> Tagger:
    """A tagger fitted to about ``rows`` documents, the same ones each time."""
    count = docs.count()
    share = min(1.0, rows / max(count, 1))
    texts = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
             .select(F.substring(whole_text(), 1, TRAINING_CHARS).alias("text")).distinct().orderBy("text").collect())
    tagger = Tagger.new(len(KINDS) + 1, 8)
    tagger.fit(*labelled_windows([t.text for t in texts]))
    return tagger


def tag_texts(tagger: Tagger, classes: np.ndarray, offsets: np.ndarray, together: int = 1024) -> np.ndarray:
    """A tag for each character of texts that lie one after another."""
    step = WINDOW - OVERLAP
    lengths = np.diff(offsets)
    per_text = np.maximum(1, -(-(lengths - OVERLAP) // step))
    text = np.repeat(np.arange(len(lengths)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts, ends = offsets[text] + number * step, offsets[text + 1]
    # A window owns its characters up to the middle of each overlap.
    own_from = np.where(number == 0, 0, OVERLAP // 2)
    own_to = np.where(number == per_text[text] - 1, ends - starts, step + OVERLAP // 2)
    tags = np.zeros(len(classes), np.int8)
    place = np.arange(WINDOW)
    order = np.argsort(ends - starts, kind="stable")  # short texts together need fewer steps
    for low in range(0, len(order), together):
        chosen = order[low:low + together]
        width = int(min(WINDOW, max(1, (ends - starts)[chosen].max())))
        at = starts[chosen, None] + place[:width]
        inside = at < ends[chosen, None]
        windows = np.where(inside, classes[np.minimum(at, len(classes) - 1)], VOID) if len(classes) else np.full(at.shape, VOID)
        found = tagger.decode(windows)
        row, column = np.nonzero(found)
        own = inside[row, column] & (column >= own_from[chosen][row]) & (column < own_to[chosen][row])
        row, column = row[own], column[own]
        tags[at[row, column]] = found[row, column]
    return tags


def plausible(kind: int, text: str) -> bool:
    """What any writing of a kind has, so that stray tags are dropped."""
    digits = len(NOT_DIGIT.sub("", text))
    return (len(text) >= 8 and any(c.isalpha() for c in text) and ("@" in text or re.search(r"\bat\b", text) is not None),
            text.count(".") == 3 and digits >= 4 and all(p.isdigit() and int(p[-9:]) <= 255 for p in text.split(".")),
            14 <= digits <= 19 and luhn(NOT_DIGIT.sub("", text)), 9 <= digits <= 15)[kind]


def all_spans(text: str, strict: list[Span], tags: np.ndarray) -> list[Span]:
    """Strict spans and those tagged besides, which do not touch them."""
    marked = np.flatnonzero(tags)
    added = []
    if len(marked):
        cuts = np.flatnonzero((np.diff(marked) > 1) | (np.diff(tags[marked]) != 0)) + 1
        for run in np.split(marked, cuts):
            start, end, kind = int(run[0]), int(run[-1]) + 1, int(tags[run[0]]) - 1
            while start < end and text[start] in " \n\t.,;:":
                start += 1
            while end > start and text[end - 1] in " \n\t.,;:":
                end -= 1
            if plausible(kind, text[start:end]) and not any(s < end and start < e for s, _, e in strict):
                added.append((start, kind, end))
    return sorted(strict + added)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data in each text, one row for each input row.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the pattern matches;
    base_sha256, a digest of their spans; and spans, those of the tagger
    included, as ``kind:start:end``, comma-joined.  Null texts are empty and
    have none; repeated rows give equal rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        leads = (data & 0xC0) != 0x80
        points = np.concatenate([[0], np.cumsum(leads)])[offsets]
        classes = np.minimum(data[leads], OTHER)
        tags = tag_texts(shared.value, classes, points)
        digits = np.concatenate([[0], np.cumsum((classes >= 48) & (classes < 58))])[points]
        strict, spans = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            strict.append(strict_spans(text, digits[i] < digits[i + 1]))
            spans.append(joined(all_spans(text, strict[-1], tags[points[i]:points[i + 1]])))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            **{f"n_{kind}": pa.array([sum(s[1] == k for s in found) for found in strict], pa.int64())
               for k, kind in enumerate(KINDS)},
            "base_sha256": [hashlib.sha256(joined(found).encode()).hexdigest() for found in strict], "spans": spans})

    return map_texts(docs.select("doc_id", whole_text().alias("text")), run,
                     "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, train_tagger(docs))
