"""Secrets in text: fixed patterns, and a small character network that judges all other candidates.

A candidate is a run of six or more key characters, the least length of an assigned secret, outside what
the fixed patterns found. The network reads every candidate at every place, words included: its characters and those around
it, by one convolution, the strongest response of each filter, and a weighted sum. A long candidate is read
in overlapping pieces, and the likeliest one counts. It learns from labelled findings: what the fixed patterns confirm is a secret, and so
are random keys of the usual alphabets, as a corpus may confirm only one form. Addresses, dates,
versions and words are none. Any other candidate may be a key that no pattern knows, so it has no
label. A corpus with hardly any words is helped out with common ones, so the network judges small ones
too. Findings set aside turn its output into a
probability and set the threshold: the highest that still finds the wanted share of secrets.
"""

from __future__ import annotations

import heapq
import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.linear import calibrate
from vigilo.llm.spans import Placed, Span, replaced, report
from vigilo.llm.tables import materialize, text_or_empty
from vigilo.llm.words import text_column

KINDS = ("assign", "access", "hex")
LEARNED = "key"
#: At most so many findings of each kind are used for fitting.
LABELLED = 4000
LEAST_RECALL = 0.98

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@%~-]{6,}")
#: What words don't have: digits, and capitals after small letters or before them in a row.
UNUSUAL = re.compile("[0-9]|[a-z][A-Z]|[A-Z][A-Z][a-z]")
#: Words and numbers, joined as in mail addresses, hosts, dates, versions and paths. More than 15 letters in a row may be a key.
HARMLESS = re.compile(r"[/_=.@%~+-]*+(?:(?:(?:[A-Z]?[a-z]{1,15}+|[A-Z]{1,15}+)[0-9]{0,4}+|v?[0-9]{1,8}+(?:T[0-9]{1,6}+)?Z?)(?:[/_=.@%~+-]++|$))++")
WORD = re.compile("[A-Za-z]{2,15}")
#: Harmless words for corpora that have fewer than ``FEW_WORDS`` of their own.
COMMON = (
    "about account address always another answer appear before behind between building business change children city company country "
    "course customer daily different document during early evening every example family father field friend general government group "
    "history house however important information interest language later letter little market meeting member minute moment monday "
    "morning mother mountain music nothing number office order other paper people person picture place please point present problem "
    "program question reason report result river school second service several should simple something station story street student "
    "summer system table teacher through together town travel under university village water weather welcome winter without woman "
    "word work world writing yesterday young aber arbeit deutsch haben jahre leben nicht schule strasse werden zwischen avec beaucoup "
    "bonjour depuis homme jour maison pour toujours travail ahora antes ciudad donde gente mundo siempre tiempo trabajo"
).split()
FEW_WORDS = 100

BEFORE, INSIDE, AFTER = 16, 40, 4
#: Pieces of a long candidate start so many characters apart.
STEP = 20
WIDTH, FILTERS = 5, 24
#: Texts are read together up to so many characters, so many windows are made at a time, and so many of like length scored.
READ, WINDOWS, SCORED = 1 << 20, 1 << 15, 1 << 11
CODES = 2 * 97
INNER = bytes(97 + b - 31 if 32 <= b < 127 else 97 for b in range(256))

UPPER, LOWER, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
#: Alphabets of keys, and the least length from which their keys differ from words.
ALPHABETS = (
    (DIGITS + "abcdef", 16),
    (LOWER + DIGITS, 12),
    (UPPER + DIGITS, 12),
    (UPPER + LOWER + DIGITS, 8),
    (UPPER + LOWER + DIGITS + "+/", 8),
    (UPPER + LOWER + DIGITS + "_-", 8),
    (UPPER + LOWER, 12),
    (LOWER, 16),
)


def fixed_findings(text: str) -> list[Span]:
    """Findings of the fixed patterns by start, then kind."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def alone(run: str) -> list[bytes]:
    """Windows of a run of key characters without its surroundings."""
    codes = run.encode().translate(INNER)
    return [(bytes(BEFORE) + codes[a:b]).ljust(BEFORE + INSIDE + AFTER, b"\0") for a, b in pieces(0, len(run))]


def distinct_runs(texts: list[str]) -> tuple[set[str], list[str]]:
    """The runs of key characters: unusual ones, and those that look like words by length."""
    runs = set()
    for text in texts:
        runs.update(CANDIDATE.findall(text))
    unusual = {r for r in runs if UNUSUAL.search(r)}
    return unusual, sorted(runs - unusual, key=len)


def candidates(text: str, runs: set[str]) -> Iterator[tuple[int, int]]:
    """Where the text has one of these runs."""
    for m in CANDIDATE.finditer(text):
        if m[0] in runs:
            yield m.span()


def pieces(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Overlapping pieces of at most ``INSIDE`` characters that cover a candidate."""
    for at in range(start, max(start + 1, end - INSIDE + STEP), STEP):
        yield at, min(end, at + INSIDE)


def window(text: str, start: int, end: int) -> bytes:
    """Codes of the characters before, inside and after a piece of a candidate; those inside have codes of their own."""
    code = lambda part: [c - 31 if 32 <= (c := ord(x)) < 127 else 0 for x in part]
    before = code(text[max(0, start - BEFORE) : start])
    inside = [97 + c for c in code(text[start:end])]
    after = code(text[end : end + AFTER])
    return bytes([0] * (BEFORE - len(before)) + before + inside + after + [0] * (INSIDE + AFTER - len(inside) - len(after)))


def random_keys(words: list[str], count: int) -> list[bytes]:
    """Windows of random keys without surroundings, of every alphabet in turn, half of them behind a word."""
    draw = random.Random(11)
    kinds = [ALPHABETS[i % len(ALPHABETS)] for i in range(count)]
    fronts = [draw.choice(words) + draw.choice("/_-.=") if draw.random() < 0.5 else "" for _ in kinds]
    return [w for front, (letters, least) in zip(fronts, kinds, strict=True) for w in alone(front + "".join(draw.choices(letters, k=draw.randint(least, INSIDE - len(front)))))]


def random_names(words: list[str], count: int) -> list[bytes]:
    """Windows of capitals, numbers, dates, versions, addresses and paths made from a corpus's words, as it may show few of them."""
    draw = random.Random(12)
    word, number = lambda: draw.choice(words), lambda most=99: str(draw.randint(0, most))
    forms = (
        lambda: word().upper(),
        lambda: word().capitalize(),
        lambda: "".join(draw.choices(DIGITS, k=draw.randint(6, 12))),
        lambda: f"{draw.randint(1900, 2099)}-{draw.randint(1, 12):02}-{draw.randint(1, 31):02}T{draw.randint(0, 23):02}",
        lambda: f"{word()}-{number()}.{number()}.{number()}",
        lambda: f"{word()}.{number()}@{word()}{number()}.{word()[:3]}",
        lambda: f"{word()}/{word()}_{word()}{number(9999)}",
    )
    return [w for i in range(count) for w in alone(forms[i % len(forms)]())][:count]


def in_other_places(windows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The candidates of ``windows`` between the characters that surround those of ``places``."""
    out = np.where(windows < 97, 0, windows)
    out[:, :BEFORE] = places[:, :BEFORE]
    ends, theirs = (BEFORE + (w[:, BEFORE:] >= 97).sum(axis=1) for w in (windows, places))
    rows = np.arange(len(out))
    for k in range(AFTER):
        out[rows, ends + k] = places[rows, theirs + k]
    return out


def codes_of(text: str) -> np.ndarray:
    """The code of each character outside a candidate, as in :func:`window`."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, 0).astype(np.uint8)


def windows_at(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The windows of many pieces at once. Before and behind each text, ``codes`` has room for a window's surroundings."""
    place = np.arange(BEFORE + INSIDE + AFTER)
    seen = codes[(starts - BEFORE)[:, None] + place]
    behind = (BEFORE + ends - starts)[:, None]
    seen += np.uint8(97) * ((place >= BEFORE) & (place < behind))
    seen[place >= behind + AFTER] = 0
    return seen


def trimmed(windows: np.ndarray) -> np.ndarray:
    """The windows without most columns that are empty in all; what stays gives the same strongest responses."""
    used = np.flatnonzero(windows.any(axis=0))
    return windows[:, max(0, used[0] - WIDTH) : used[-1] + 1 + WIDTH] if len(used) else windows


@dataclass
class SecretModel:
    """The network's weights, its calibration and its threshold."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and its place."""
        places = windows.shape[1] - WIDTH + 1
        total = self.bias + sum(self.filters[k][windows[:, k : k + places]] for k in range(WIDTH))
        at = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, at[:, None], axis=1)[:, 0], 0), at

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """The weighted sum of the strongest responses; windows of like length are read together."""
        out = np.zeros(len(windows))
        # What two neighbouring codes add to each filter, so that five codes take three steps.
        first, second = ((self.filters[k][:, None] + self.filters[k + 1]).reshape(-1, FILTERS).astype(np.float32) for k in (0, 2))
        order = np.argsort((windows != 0).sum(axis=1), kind="stable")
        last = (self.filters[4] + self.bias).astype(np.float32)
        for rows in np.split(order, range(SCORED, len(order), SCORED)):
            seen = np.ascontiguousarray(trimmed(windows[rows]).T, dtype=np.intp)
            double = seen[:-1] * CODES + seen[1:]
            held = np.zeros((len(rows), FILTERS), np.float32)
            for at in range(len(seen) - WIDTH + 1):
                total = first.take(double[at], axis=0)
                total += second.take(double[at + 2], axis=0)
                total += last.take(seen[at + 4], axis=0)
                np.maximum(held, total, out=held)
            out[rows] = held @ self.out[:-1] + self.out[-1]
        return out

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.scores(windows) + self.shift, -30, 30)))


def fit_network(windows: np.ndarray, secret: np.ndarray, steps: int = 1200, batch: int = 256) -> SecretModel:
    """Adam on logistic loss. In half of the draws the surroundings are those of a harmless candidate, so they can't decide alone."""
    draw = np.random.default_rng(7)
    model = SecretModel(draw.normal(0, 0.1, (WIDTH, CODES, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS + 1))
    parts = [model.filters, model.bias, model.out]
    speed, power = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    sides = [np.flatnonzero(secret), np.flatnonzero(~secret)]
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(s, batch // 2) for s in sides])
        seen, want = windows[chosen].copy(), secret[chosen]
        moved = draw.random(len(chosen)) < 0.5
        seen[moved] = in_other_places(seen[moved], windows[draw.choice(sides[1], moved.sum())])
        held, at = model.responses(seen)
        off = (1 / (1 + np.exp(-np.clip(held @ model.out[:-1] + model.out[-1], -30, 30))) - want) / len(chosen)
        back = off[:, None] * model.out[:-1] * (held > 0)
        filters = np.zeros_like(model.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (np.take_along_axis(seen, at + k, axis=1), np.arange(FILTERS)[None, :]), back)
        for part, slope, v, p in zip(parts, (filters, back.sum(axis=0), np.append(held.T @ off, off.sum())), speed, power, strict=True):
            v += 0.1 * (slope - v)
            p += 0.01 * (slope**2 - p)
            part -= 0.02 * (v / (1 - 0.9**step)) / (np.sqrt(p / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window, secret`` of every piece of the candidates in the whole texts that a fixed pattern confirms or that are of a harmless kind.

    A piece of a confirmed candidate that lies mostly outside the confirmed part has no label. Words come without
    surroundings, and of each batch only those that :func:`train` may pick.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, secret = [], []
            texts = text_column(batch, "text").to_pylist()
            unusual, words = distinct_runs(texts)
            plain = {w for run in words if HARMLESS.fullmatch(run) for w in alone(run)}
            windows += heapq.nsmallest(LABELLED, plain, key=lambda w: (zlib.crc32(w), w))
            secret += [False] * len(windows)
            for text in texts:
                fixed = Placed(fixed_findings(text))
                for start, end in candidates(text, unusual):
                    confirmed = any(fixed.within(start, end))
                    # A harmless form after "token:" may be a word or a weak password.
                    if confirmed != bool(HARMLESS.fullmatch(text, start, end)):
                        for a, b in pieces(start, end):
                            if not confirmed or any(2 * (min(b, s.end) - max(a, s.start)) >= b - a for s in fixed.within(a, b)):
                                windows.append(window(text, a, b))
                                secret.append(confirmed)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(secret, pa.bool_())], ["window", "secret"])

    return docs.select(text_or_empty().alias("text")).mapInArrow(labelled, "window binary, secret boolean")


def train(findings: DataFrame, most: int = LABELLED, recall: float = LEAST_RECALL) -> SecretModel:
    """Fit on at most ``most`` secrets, words and other harmless candidates each among labelled findings ``window, secret``, and on random keys.

    Equal findings count once. Where the findings show few words, common ones stand in for them.
    """
    distinct = materialize(findings.groupBy("window").agg(F.max("secret").alias("secret")))
    # Words are far more than addresses, dates and versions, so each have a share of their own.
    word = ~F.col("secret") & (F.substring("window", 1, BEFORE) == F.lit(bytes(BEFORE)))
    few = [distinct.where(kind).orderBy(F.crc32("window"), "window").limit(most) for kind in (F.col("secret"), word, ~F.col("secret") & ~word)]
    rows = [(bytes(r.window), r.secret) for frame in few for r in frame.collect()]
    words = sorted({w for window, s in rows if not s for w in WORD.findall(bytes(max(0, c - 66) for c in window).decode())})
    if len(words) < FEW_WORDS:
        words = sorted({*words, *COMMON})
        rows += [(w, False) for word in COMMON for w in alone(word)]
    rows += [(w, False) for w in random_names(words, most)] + [(w, True) for w in random_keys(words, most)]
    secret = np.array([s for _, s in rows], bool)
    windows = np.frombuffer(b"".join(w for w, _ in rows), np.uint8).reshape(len(rows), -1).astype(np.int64)
    aside = np.zeros(len(rows), bool)
    for side in (secret, ~secret):
        aside[np.flatnonzero(side)[::4]] = True
    model = fit_network(windows[~aside], secret[~aside])
    # The network judges keys that no pattern knows, so those set aside stand where harmless candidates stood.
    harmless = windows[aside & ~secret]
    keys = windows[aside & secret]
    keys = in_other_places(keys, harmless[np.arange(len(keys)) % len(harmless)])
    model.slope, model.shift = calibrate(model.scores(np.concatenate((keys, harmless))), np.arange(len(keys) + len(harmless)) < len(keys))
    # Random keys may outnumber the corpus's own by far, so the share must hold for either.
    found, invented = model.probability(keys), np.flatnonzero(aside & secret) >= len(rows) - most
    model.threshold = min(float(np.quantile(p, 1 - recall, method="lower")) for p in (found[invented], found[~invented]) if len(p))
    return model


def open_candidates(text: str, fixed: list[Span]) -> list[tuple[int, int]]:
    """Where the text has candidates outside its fixed findings; what these leave of a longer run is one too."""
    parts, done = [], 0
    for span in fixed:
        if span.end > done:
            first = max(span.start, done)
            parts += [text[done:first], "\0" * (span.end - first)]
            done = span.end
    return [m.span() for m in CANDIDATE.finditer("".join([*parts, text[done:]]))]


def add_learned(texts: list[str], found: list[list[Span]], model: SecretModel) -> None:
    """Add to the fixed findings of each text the candidates that the network takes for secrets, by their likeliest piece."""
    spans = [(i, *span) for i, text in enumerate(texts) for span in open_candidates(text, found[i])]
    if not spans:
        return
    gap = np.zeros(BEFORE + INSIDE + AFTER, np.uint8)
    codes = np.concatenate([gap, *(part for text in texts for part in (codes_of(text), gap))])
    places = np.cumsum([len(gap), *(len(text) + len(gap) for text in texts)])
    owner, start, end = np.array(spans).T
    # The same pieces as in :func:`pieces`.
    count = np.maximum(1, -((INSIDE - STEP - end + start) // STEP))
    firsts = np.cumsum(count) - count
    begin = np.repeat(places[owner] + start - STEP * firsts, count) + STEP * np.arange(count.sum())
    stop = np.minimum(begin + INSIDE, np.repeat(places[owner] + end, count))
    likely = np.concatenate([model.probability(windows_at(codes, begin[k : k + WINDOWS], stop[k : k + WINDOWS])) for k in range(0, len(begin), WINDOWS)])
    highest = np.maximum.reduceat(likely, firsts)
    for k in np.flatnonzero(highest >= model.threshold):
        i, first, last = spans[k]
        found[i].append(Span(LEARNED, first, last, float(highest[k]), False))


def find_secrets(texts: list[str], model: SecretModel | None) -> list[list[Span]]:
    """Findings of each text by start, then kind. What the network adds never overlaps a fixed finding."""
    found = [fixed_findings(t) for t in texts]
    if model is None:
        return found
    ends = list(accumulate(map(len, texts)))
    for _, group in groupby(range(len(texts)), lambda i: ends[i] // READ):
        some = list(group)
        add_learned([texts[i] for i in some], [found[i] for i in some], model)
    order = (*KINDS, LEARNED)
    return [sorted(spans, key=lambda s: (s.start, order.index(s.kind))) for spans in found]


def secrets(docs: DataFrame) -> DataFrame:
    """Findings of every whole text, see :func:`vigilo.llm.spans.report`. Empty and null texts have none."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_findings(docs)))
    return report(docs, lambda texts: find_secrets(texts, model.value), KINDS)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows and columns stay."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_findings(docs)))

    place, plain = docs.columns.index("text"), docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = find_secrets([t or "" for t in texts], model.value)
            clean = [t if t is None else replaced(t, spans) for t, spans in zip(texts, found, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return plain.mapInArrow(cleaned, plain.schema).toDF(*docs.columns)
