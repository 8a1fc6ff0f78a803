"""Line-first cleaning of documents, in DataFrame expressions alone.

Every line is judged by itself: lines made of marks rather than prose, link
bars, and stock phrases of web pages fail and are removed.  A document that
loses too much of its text that way is rejected, and so is one that is too
short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.expressions import bind, columns, word_windows
from fencepost.llm.texts import BLANK, read_documents

SYMBOLS = "#*$%&|<>"
#: Marks that prose has few of: the symbols, shouting and code.
MARKS = SYMBOLS + "!?=~^_{}[]\\/@+"
#: Signs between the links of a navigation bar.
BARS = "|»›•·>"
#: Single words between such signs, or a line of nothing but short groups of words between them.
#: Groups around ">" start with a capital, which comparisons seldom do.  Possessive
#: repeats keep long lines from costing more than their length.
GROUP = r"[^\s|»›•·]++(?:\s++[^\s|»›•·]++){0,3}+"
STEP = r"\p{Lu}[^\s>]*+(?:\s++[^\s>]++){0,3}+"
START = r"^[^\p{L}\p{N}_]*+"
LINK_BARS = (r"(?<!\S)(?:[^\s]++\s++[|»›•·>]\s++){2}+"
             rf"|{START}(?:{GROUP}(?:\s*+\|\s*+|\s++[»›•·]\s++)){{2,}}+(?:{GROUP})?+\s*+$|{START}(?:{STEP}\s++>\s++){{2,}}+(?:{STEP})?+\s*+$")
#: Rows of tables start with a bar, navigation doesn't.
TABLE_ROW = r"^\s*+\|"
WEB_ADDRESS = r"(?<![\p{L}\p{N}])(?:https?://|www\.)\S++"
#: Phrases that mark a short line wherever they stand, and those that prose may mention: they must start a line or a part of it.
BOILERPLATE = (
    r"(?i)licen[sc]ed under|all rights reserved|copyright (?:\(c\)|©|\d{4})|© ?\d{4}|we use cookies|this (?:site|website) uses cookies"
    r"|please enable javascript|javascript is (?:disabled|required)|sign up for our newsletter"
    r"|(?:^|[.|»›•·–—-]\s)\W*(?:©|(?:read|accept) our (?:cookie|privacy)|terms of (?:use|service)\b|privacy policy\b|cookie policy\b"
    r"|subscribe to our|click here to)")
#: Longer lines are prose that mentions such a phrase, not boilerplate.
LONGEST_BOILERPLATE = 200


def repeated_words(windows: Column, size: int) -> Column:
    """How many words lie in a window that occurs twice or more."""
    def covered(ordered: Column) -> Column:
        def twin(entry, i):
            return (F.coalesce(F.get(ordered, i - 1)["hash"] == entry["hash"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["hash"] == entry["hash"], F.lit(False)))
        starts = F.sort_array(F.transform(F.filter(ordered, twin), lambda e: e["start"]))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(size)), F.lit(size))),
            F.lit(0), lambda total, x: total + x))

    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(ordered, covered))


def line_passes(line: Column) -> Column:
    """Whether a line is worth keeping: the punctuation, navigation and boilerplate rules."""
    length = F.length(line)

    def count(signs: str, text: Column = line) -> Column:
        return F.length(text) - F.length(F.translate(text, signs, ""))

    # Headings, links, emphasis and code have marks as well, but other characters outnumber them.
    plain = F.when(F.contains(line, F.lit("://")) | F.contains(line, F.lit("www.")), F.regexp_replace(line, WEB_ADDRESS, "address")).otherwise(line)
    marked = (count(MARKS) * 4 > length) & (count(MARKS, plain) * 2 >= F.length(F.translate(plain, " \t\r", ""))) & (length > 0)
    return ~(marked | ((count(BARS) > 1) & ~line.rlike(TABLE_ROW) & line.rlike(LINK_BARS))
             | ((length <= LONGEST_BOILERPLATE) & line.rlike(BOILERPLATE)))


def judge_documents(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3,
                    least_kept: float = 0.5) -> DataFrame:
    """Each row of ``docs`` with its measures, its cleaned text and the verdict.

    ``document`` holds the row as it came (so no column name can clash),
    ``cleaned`` the text without failed lines, ``kept`` the verdict: false for
    fewer than ``least_words`` words, for more than ``most_repeated`` of the
    words in repeated 8-word windows, or if the passing lines hold less than
    ``least_kept`` of the text.  A missing text counts as empty and is rejected,
    as is a text of blanks; repeated rows each get their verdict.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = docs.select(F.struct("*").alias("document"), columns(
        words=F.array_remove(F.split(text, f"{BLANK}+"), ""),
        lines=F.split(text, "\n"), n_symbols=F.length(text) - F.length(F.translate(text, SYMBOLS, ""))))
    filled = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = parts.select("document", "n_symbols", columns(
        n_words=F.size("words"), word_chars=F.length(F.array_join("words", "")),
        n_dup_lines=bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        n_repeat_words=bind(word_windows(F.col("words"), 8), lambda w: repeated_words(w, 8)),
        length=F.length(F.array_join("lines", "")),
        passed=F.filter("lines", line_passes)))
    return measured.select(
        "document", F.array_join("passed", "\n").alias("cleaned"),
        *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((F.col("n_words") < least_words)
         | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(most_repeated * 100))).alias("base_failed"),
        (F.length(F.array_join("passed", "")) >= F.col("length") * F.lit(least_kept)).alias("enough_left"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("enough_left")).drop("enough_left")


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that pass, with failed lines removed from their text."""
    judged = judge_documents(docs, **limits).where("kept")
    return judged.select(*[F.col("cleaned").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_documents(spark, data_dir)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
