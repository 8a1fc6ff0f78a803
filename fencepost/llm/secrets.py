"""Secrets in texts: known key formats, and values that would be hard to guess.

Three formats are always reported: assignments to a credential name, cloud
access keys and long hexadecimal runs.  Beyond those, the value that follows a
credential name is judged by how many guesses an attacker would need.  Dynamic
programming finds the cheapest way to cut the value into common words, dates,
repeats, keyboard walks and characters tried by brute force; a costly value is
a secret, a cheap one ("password: changeme") a placeholder.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import read_documents, whole_texts

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")

#: A credential name and its value, wider than ASSIGNED: more names, any printable value.
#: A name starts a word, or with a capital after a small letter, as in dbPassword.
CREDENTIAL = re.compile(
    r"""(?:(?<![A-Za-z])|(?<=(?-i:[a-z]))(?=(?-i:[A-Z])))(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|(?:api|access|private)[_-]?key)"""
    r"""["']?[\x20\t]*(?:[:=]|=>)[\x20\t]*["']?([^\s"'<>]{6,})""", re.I | re.A)
#: No credential can occur in a text that has none of these.
HINTS = ("pass", "pwd", "secret", "token", "credential", "bearer", "key")

#: Words that attackers try first, the likeliest first.
COMMON_WORDS = """
    password admin welcome letmein qwerty monkey dragon master login user test guest root secret
    changeme default example sample dummy token pass hello love sunshine princess football baseball
    shadow superman batman trustno iloveyou access flower summer winter spring autumn monday friday
    freedom whatever computer internet server database service system public private backup temp
    your here value string none null true false placeholder redacted hidden masked config enter
    the and for key api my new old app web dev prod stage local home work house company
""".split()
WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
#: Digits and signs that people write for letters.
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEIGHBOURS = {frozenset(pair) for row in KEY_ROWS for pair in zip(row, row[1:])} | {
    frozenset(pair) for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:]) for pair in zip(upper[1:], lower)}
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
LONGEST_DATE = 10
DATE_COST = math.log10(365 * 130)
YEAR_COST = math.log10(130)
#: Guesses for one character, as a power of ten: by brute force, and for the choice of a part.
BRUTE_COST = 1.0
PART_COST = 0.3


def guess_cost(value: str) -> float:
    """The guesses that ``value`` withstands, as a power of ten.

    The cheapest cut into parts is found from left to right: ``best[i]`` is the
    cost of the first ``i`` characters.  Runs (repeats and keyboard walks) are
    followed by their start, so the time grows with the length of the value.
    """
    best = [0.0]
    lowered = value.lower()
    plain = lowered.translate(LOOKALIKES)
    repeat_from = walk_from = 0
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and lowered[last] != lowered[last - 1]:
            repeat_from = last
        if last and frozenset(lowered[last - 1:end]) not in NEIGHBOURS:
            walk_from = last
        cost = best[last] + BRUTE_COST
        if end - repeat_from >= 3:
            cost = min(cost, best[repeat_from] + PART_COST + math.log10(36 * (end - repeat_from)))
        if end - walk_from >= 4:
            cost = min(cost, best[walk_from] + PART_COST + math.log10(94 * 4 * (end - walk_from)))
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            word = WORD_COST.get(lowered[start:end])
            if word is None and (word := WORD_COST.get(plain[start:end])) is not None:
                word += 0.5
            if word is not None:
                case = 0 if value[start:end] in (lowered[start:end], lowered[start:end].capitalize()) else 0.5
                cost = min(cost, best[start] + PART_COST + word + case)
        if lowered[last].isdigit():
            for start in range(max(0, end - LONGEST_DATE), end - 3):
                if DATE.fullmatch(value, start, end):
                    cost = min(cost, best[start] + PART_COST + (YEAR_COST if end - start == 4 else DATE_COST))
        best.append(cost)
    return best[-1]


def secret_spans(text: str, least_cost: float) -> tuple[list, list]:
    """The spans of known formats, and those of values that cost at least ``least_cost``."""
    formats, guessed = [], []
    lowered = text.lower()
    hinted = any(hint in lowered for hint in HINTS)
    if hinted:
        formats += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        formats += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    formats += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if hinted:
        # Of the spans that start no later than a value, the one that reaches furthest tells whether it is covered.
        known = sorted((start, end) for _, start, end in formats)
        at = reached = 0
        for m in CREDENTIAL.finditer(text):
            while at < len(known) and known[at][0] <= m.start(1):
                reached = max(reached, known[at][1])
                at += 1
            # Closing signs after a known span belong to the text around it.
            if reached < m.start(1) + len(m[1].rstrip(",;)]}")) and guess_cost(m[1]) >= least_cost:
                guessed.append(("guess", *m.span(1)))
    return formats, guessed


def find_secrets(docs: DataFrame, least_cost: float = 9.0) -> DataFrame:
    """``doc_id`` and the secrets in each row's text, in text order.

    ``formats`` holds the known formats (``assign``, ``access``, ``hex``),
    ``guessed`` further values after a credential name that withstand at least
    ``10 ** least_cost`` guesses.  A span is ``kind, start, end`` in code
    points, end exclusive.  A missing or empty text has no spans; repeated rows
    each get their row; other columns of ``docs`` are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    found = pa.struct([("formats", pa.list_(span)), ("guessed", pa.list_(span))])
    order = {"assign": 0, "access": 1, "hex": 2, "guess": 3}

    def named(spans: list) -> list[dict]:
        spans.sort(key=lambda s: (s[1], order[s[0]]))
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

    @F.arrow_udf("struct<formats:array<struct<kind:string,start:bigint,end:bigint>>,"
                 "guessed:array<struct<kind:string,start:bigint,end:bigint>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (secret_spans(text.as_py(), least_cost) for text in batch)
            yield pa.array([{"formats": named(a), "guessed": named(b)} for a, b in rows], found)

    return whole_texts(docs).select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of their places, and all spans."""
    found = find_secrets(read_documents(spark, data_dir))
    kinds = {"assign": 0, "access": 1, "hex": 2, "guess": 3}
    rank = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    together = F.transform(
        F.array_sort(F.transform(F.concat("formats", "guessed"), lambda s: F.struct(
            s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("formats").cast("binary"), 256).alias("base_sha256"),
                        listed(together).alias("spans"))
