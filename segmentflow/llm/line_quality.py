"""Clean documents line by line, then reject those that lose too much text.

Each line is judged by itself: by its punctuation, as navigation, and as
boilerplate. Lines that fail are removed. A document whose removed lines hold
too large a share of its words is rejected, as are documents that fail two
base rules over the whole text: too few words, or mostly repeated word runs.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.llm.batches import map_rows

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of menus and breadcrumbs.
SEPARATORS = (b"|", b">", b"/", b"\xc2\xb7", b"\xc2\xbb", b"\xe2\x80\xa2")
#: Phrases of lines that sites repeat on every page; judged in short lines that hold little else.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "log in", "powered by", "privacy policy", "read more", "share this", "sign in", "sign up",
    "subscribe to", "terms of service", "terms of use", "use cookies",
)
PHRASES = re.compile(rf"\b(?:{'|'.join(BOILERPLATE)})\b")
#: Marks that headings and code are written with.
NOTATION = re.compile(r"^\s*#{1,6}(?=\s)|(?<!\S)(?:===|!==|<<<|>>>)(?!\S)")
MARKS = r"#*$%&<>{}\~^_="
MARK_RUNS = re.compile(rf"[{re.escape(MARKS)}]{{3,}}|!!|\?\?")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_SHARE = 0.3
MAX_MARKS_PER_WORD = 0.3
MIN_SEPARATOR_SHARE = 0.2
#: Least separators of one kind in a menu, and most words of an entry.
MIN_SEPARATORS = 2
MAX_ENTRY_WORDS = 4
#: Marks that tell code from a menu.
CODE = re.compile(r"[=(){};]|:\s*$")
BOILERPLATE_WORDS = 20
MIN_BOILERPLATE_SHARE = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found twice or more, its first place included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, covered = 0, 0
    for start, key in enumerate(windows):
        if counts[key] > 1:
            total += start + window - max(start, covered)
            covered = start + window
    return total


def is_junk(line: str, n_words: int) -> bool:
    """Whether a line with many marks has them in runs, or has little else; single ones are usual in code."""
    line = NOTATION.sub("", line)
    if sum(map(len, MARK_RUNS.findall(line))) > MAX_MARKS_PER_WORD * n_words:
        return True
    return sum(map(line.count, MARKS)) > max(2, sum(map(str.isalnum, line)))


def is_menu(line: str, words: list[bytes]) -> bool:
    """Whether a line is a row of short entries between equal separators.

    Rows of tables (``| a | b |``), quotes, single list items and code are not.
    """
    mark = max(SEPARATORS, key=words.count)
    if words.count(mark) < MIN_SEPARATORS or (words[0] == mark and (words[-1] == mark or mark != b"|")) or CODE.search(line):
        return False
    longest = length = 0
    for word in words:
        length = 0 if word == mark else length + 1
        longest = max(longest, length)
    return longest <= MAX_ENTRY_WORDS


def line_fault(line: str, words: list[bytes]) -> str | None:
    """The rule that a line with words fails, or None."""
    marks = sum(line.count(c) for c in MARKS) + line.count("!!") + line.count("??")
    if marks > MAX_MARKS_PER_WORD * len(words) and is_junk(line, len(words)):
        return "punctuation"
    if sum(words.count(s) for s in SEPARATORS) >= MIN_SEPARATOR_SHARE * len(words) and is_menu(line, words):
        return "navigation"
    if len(words) <= BOILERPLATE_WORDS:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            held = sum(len(phrase.split()) for phrase in PHRASES.findall(lower))
            if held and held >= MIN_BOILERPLATE_SHARE * len(words):
                return "boilerplate"
    return None


def judge_text(text: str | None, min_words: int = MIN_WORDS) -> tuple:
    """The measures, verdicts and cleaned text of one document."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n_words = len(words)
    kept, seen, repeated, lost = [], set(), 0, 0
    for line in text.split("\n"):
        own = line.encode("utf-8", "replace").split()
        if own:
            repeated += line in seen
            seen.add(line)
            if line_fault(line, own):
                lost += len(own)
                continue
        kept.append(line)
    repeats = repeated_words(words)
    failed = n_words < min_words or 100 * repeats > MAX_REPEAT_PERCENT * n_words
    return (
        n_words,
        len(text) - sum(text.count(c) for c in SPACES),
        sum(text.count(c) for c in SYMBOLS),
        repeated,
        repeats,
        failed,
        not failed and lost <= MAX_LOST_SHARE * n_words,
        lost,
        "\n".join(kept) if lost else text,
    )


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and lost_words. A null text counts as an
    empty one and is rejected for having too few words. Repeated rows are
    judged alike, each by itself; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return map_rows(
        documents,
        {"id": F.col(id_column), "text": F.col(text_column).cast("string")},
        lambda doc, text: (doc, *judge_text(text)[:-1]),
        f"{id_column} {kind}, {MEASURES}, base_failed boolean, kept boolean, lost_words long",
    )


def clean_documents(documents: DataFrame, text_column: str = "text", min_words: int = 1) -> DataFrame:
    """The documents that are kept, with their failed lines removed.

    All columns of ``documents`` come back in their order; only the text
    changes. A document with fewer than ``min_words`` words is rejected; short ones
    are as often good as long ones, so by default only those without text go.
    """

    def clean(text):
        *_, kept, _, cleaned = judge_text(text, min_words)
        # other white space than that of ASCII counts as a word, but is no text
        return cleaned if kept and not cleaned.isspace() else None

    # Spark would run a deterministic function once for the filter and once for the result
    cleaned = F.pandas_udf(lambda texts: texts.map(clean), "string").asNondeterministic()
    columns = documents.columns
    judged = documents.select(
        F.struct(*(documents[c] for c in columns)).alias("row"),
        cleaned(documents[text_column].cast("string")).alias("clean"),
    ).where("clean is not null")
    return judged.select(*(F.col("clean" if c == text_column else f"row.`{c}`").alias(c) for c in columns))
