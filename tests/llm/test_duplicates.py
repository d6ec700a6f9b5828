"""Near-duplicates and repeated passages against plain versions. Texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from segmentflow.llm import components, passages, simhash


def roots(links):
    """Smallest node reachable from each."""
    found = {x: x for pair in links for x in pair}
    for _ in found:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components(spark):
    chance = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(chance.randint(50, 150), chance.randint(50, 150)) for _ in range(60)]
    links = [pair for pair in links if pair[0] != pair[1]]
    found = components.connected_components(spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long"), "a", "b")
    assert dict(found.collect()) == roots(links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_all_near_pairs_are_found(spark):
    chance = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        start = chance.getrandbits(64)
        prints |= {start ^ sum(1 << b for b in chance.sample(range(64), n)) for n in (0, 1, 1, 2, 3)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    expected = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_copies_of_fingerprints_are_not_broadcast(spark, capsys):
    """There are over a hundred copies of each, more than Spark's driver could hold."""
    simhash.near_pairs(spark.range(1000).withColumnRenamed("id", "print"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_shuffles_the_copies_of_fingerprints(spark, monkeypatch, capsys):
    """Near-duplicates of a whole table are linked without broadcasting the copies."""
    link = simhash.connected_components
    monkeypatch.setattr(simhash, "connected_components", lambda pairs, *names: (pairs.explain(), link(pairs, *names))[1])
    documents = spark.createDataFrame([(i, f"some words {i // 2}") for i in range(6)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert groups == {i: i // 2 * 2 for i in range(6)}
    assert "Broadcast" not in capsys.readouterr().out


def test_groups(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text), (9, text), (4, "other words here"), (None, text), (7, None), (6, " \n")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, print string")
    found = simhash.near_duplicates(documents)
    groups = {(r.doc_id, r.component_id) for r in found.collect()}
    assert found.count() == 8
    assert groups == {(5, 3), (3, 3), (9, 3), (None, 3), (4, 4), (7, 6), (6, 6)}
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 6]
    assert simhash.without_near_duplicates(documents.limit(0)).count() == 0


def test_passages(spark):
    passage = " ".join(" ".join(f"{c}{i}" for i in range(9)).capitalize() + "." for c in "abcdefg")
    rows = [
        (1, f"One starts here.\n{passage}\nOne ends here."),
        (2, f"and in the middle of a line {passage} it goes on"),
        (3, "One starts here.\nA short line may repeat."),
        (4, None),
        (5, ""),
        (1, f"One starts here.\n{passage}\nOne ends here."),
    ]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int")
    (found,) = passages.repeated_passages(documents).collect()
    assert (found.doc_id, found.first_id, found.words) == (2, 1, 63)
    assert rows[1][1][found.start : found.end].strip() == passage
    cleaned = passages.without_repeated_passages(documents)
    assert cleaned.columns == documents.columns
    texts = sorted(((r.doc_id, r.text) for r in cleaned.collect()), key=repr)
    assert texts == sorted([r if r[0] != 2 else (2, "and in the middle of a line it goes on") for r in rows], key=repr)
    assert passages.repeated_passages(documents.limit(0)).count() == 0


def test_passages_need_one_source(spark):
    """Short lines that other documents hold in other places are no passage."""
    chance = random.Random(5)
    names = [f"Name{i}" for i in range(60)]
    documents = spark.createDataFrame([(i, "\n".join(chance.sample(names, 60))) for i in range(20)], "doc_id long, text string")
    assert passages.repeated_passages(documents).count() == 0


def test_passages_within_a_sentence(spark):
    shared = " ".join(f"w{i * i}" for i in range(51))
    rows = [(i, f"so {i} {shared} {i} more") for i in range(2)]
    (found,) = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (found.doc_id, found.first_id) == (1, 0) and 25 <= found.words <= 51
    assert rows[1][1][found.start : found.end].strip() in shared
