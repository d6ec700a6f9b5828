"""URL filter and line quality: rules, odd rows and clashing column names. All inputs are made up."""

from __future__ import annotations

import pytest

from segmentflow.llm import line_quality, url_filter


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("http://a.b.net/x", "net/", "block"),
        ("http://Example.NET/en/1?q", "example.net/en/", "allow"),
        ("http://www.example.com/de/1", "example.com/de/", "block"),
        ("http://notexample.com/de/1", None, "allow"),
        ("http://x.org/fr/casino", "org/fr/", "allow"),
        ("http://x.org/casino", None, "block"),
        ("http://x.org/casinos", None, "allow"),
        ("http://x.org/cheap-cheap", None, "allow"),
        ("http://cheap-pills.org", None, "block"),
        ("http://a.net", None, "allow"),
        ("http://forum.example.com/list?cat=Porn", None, "block"),
        ("http://x.org/a#cheap-pills", None, "block"),
        ("x.org/casino", None, "block"),
        ("no address", None, "allow"),
        ("", None, "allow"),
        (None, None, "allow"),
    ],
)
def test_verdicts(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash"), (None, url, "clash")], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages).collect()
    assert [(r.rule, r.verdict) for r in found] == [(rule, verdict)] * 2


def repeated(words, size=3):
    """Plain count of the words in windows that occur twice or more."""
    windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
    return len(marked)


@pytest.mark.parametrize("text", ["a b c a b c", "a a a a", "a b c d", "", "x", "a b c x a b c d b c d"])
def test_repeated_words(text):
    assert line_quality.repeated_words(text.encode().split()) == repeated(text.split())


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("a design in wood", None),
        ("the catalog in print", None),
        ("I read more books than my sister", None),
        ("and whoever wants to sign in has to wait until the", None),
        ("Sign in", "boilerplate"),
        ("© Example. All rights reserved.", "boilerplate"),
        ("# Results", None),
        ("### Results", None),
        ("x = 1", None),
        ("if a === b {", None),
        ("}", None),
        ("some### words$$$ here%%%", "punctuation"),
        ("WHAT!! A!! DAY!!", "punctuation"),
        ("# $ % & *", "punctuation"),
    ],
)
def test_line_faults(line, fault):
    assert line_quality.line_fault(line, line.encode().split()) == fault


def test_documents(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"entry{i}" for i in range(60))
    texts = [good, f"{good}\nHome | News | Sport", menu, None, "", " " * 3, good]
    documents = spark.createDataFrame(
        [(i % 6, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string"
    )
    found = line_quality.judge_documents(documents).collect()
    assert [r.kept for r in found] == [True, True, False, False, False, False, True]
    assert found[1].lost_words == 5 and found[5].n_words == 1 and found[3].word_chars == 0
    cleaned = line_quality.clean_documents(documents)
    assert cleaned.columns == documents.columns
    assert [r.text for r in cleaned.collect()] == [good] * 3
    assert line_quality.clean_documents(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("line", "menu"), [
    ("| Name | Age |", False), ("if a > b:", False), ("y = a / b", False), ("> yes, I agree", False), ("\u2022 Buy milk", False),
    ("> > quoted twice", False), ("ratio = a / b / c", False), ("either this long part of a sentence | or that one | both", False),
    ("Home > News > World", True), ("Home | About us | Contact | Shop", True), ("shop / cart / pay |", True),
])
def test_menus(line, menu):
    assert (line_quality.line_fault(line, line.encode().split()) == "navigation") == menu
